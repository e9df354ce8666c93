"""How a delivery differs from the history, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.session import materialize


def compare_columns(history: DataFrame, delivery: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, nulls, delivered rows with unseen values, and the distributions' distance.

    The distance is half the summed difference of the values' shares: 0 for equal
    distributions, 1 without a common value, null if a side has no values. Both
    tables are read once; long values are compared by digest.
    """
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.md5(F.col(name).cast("string")).alias("value"))
                                 for name in columns)))
    sides = [table.select(values.alias("v"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))
             for table, old in ((history, 1), (delivery, 0))]
    counts = materialize(sides[0].union(sides[1]).groupBy("v.column_name", "v.value")
                         .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    null = F.col("value").isNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("history_rows"), F.coalesce(F.sum(F.when(null, F.col("old"))), F.lit(0)).alias("history_nulls"),
        F.sum("new").alias("delivery_rows"), F.coalesce(F.sum(F.when(null, F.col("new"))), F.lit(0)).alias("delivery_nulls"),
        F.coalesce(F.sum(F.when(~null & (F.col("old") == 0), F.col("new"))), F.lit(0)).alias("unseen_rows"))
    names = F.broadcast(history.sparkSession.createDataFrame([(name,) for name in columns], "column_name string"))
    totals = materialize(names.join(totals, "column_name", "left").na.fill(0))
    shares = (counts.where(~null).join(F.broadcast(totals), "column_name").select("column_name", F.abs(
        F.try_divide("old", F.col("history_rows") - F.col("history_nulls"))
        - F.try_divide("new", F.col("delivery_rows") - F.col("delivery_nulls"))).alias("difference")))
    distance = shares.groupBy("column_name").agg(F.round(F.sum("difference") / 2, 9).alias("distance"))
    return totals.join(distance, "column_name", "left").select(
        "column_name", "history_rows", "history_nulls", "delivery_rows", "delivery_nulls", "unseen_rows", "distance")
