"""Dense 0-based positions in a global order, without a single-task window.

A window with no partition key moves every row into one task. Instead the rows
are range-partitioned on the order key and sorted inside each partition; each
row's position is its partition's offset plus its place inside the partition.
Only one count per partition travels to the driver, a table bounded by the
partition count. The ranged rows are checkpointed first: range boundaries are
sampled, and positions must not change if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revrec.session import materialize, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits


def dense_positions(df: DataFrame, order: list[Column], name: str = "pos",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint, 0..n-1) following ``order``, which must be a total order."""
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_part").count().collect()  # one row per partition
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_part", T.IntegerType()),
                               T.StructField("_offset", T.LongType())]))
    return (ranged.join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def ranks_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` (int, 1..n per group) following ``order`` inside each group.

    One global range-partitioned ranking over (group, order) replaces a window
    per group, so a group as large as the whole table is still spread over
    many tasks; each group's first position comes from a per-group minimum.
    """
    ranked = dense_positions(df, [F.asc(g) for g in group] + order, "_gpos")
    starts = ranked.groupBy(*group).agg(F.min("_gpos").alias("_start"))
    return (ranked.join(starts, group)
            .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
            .drop("_gpos", "_start"))
