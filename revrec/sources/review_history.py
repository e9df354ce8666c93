"""The review history with every review once, in its latest version.

Rows with one review_id are versions of one review: those of a later delivery
are later, whole rows replace each other, and the number of rows seen is kept.
Rows without a review_id can't be matched and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.schema import REVIEW_FIELDS
from revrec.session import materialize
from revrec.sources import review_text
from revrec.sources.parted_table import PartedTable

# What makes one version later than another, most important first.
ORDER = ("landed_at", "file_name", "line_no", "seq")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per review_id, the latest whole; ``versions`` adds up.

    Only ids that occur more than once are compared, by their order alone, so
    texts aren't moved to find the latest version.
    """
    order = F.struct(*ORDER)
    repeated = materialize(rows.where(F.col("review_id").isNotNull()).groupBy("review_id")
                           .agg(F.count("*").alias("rows"), F.sum("versions").alias("all"), F.max(order).alias("latest"))
                           .where(F.col("rows") > 1).drop("rows"))
    return (rows.join(repeated, "review_id", "left")
            .where(F.col("latest").isNull() | order.eqNullSafe(F.col("latest")))
            .withColumn("versions", F.coalesce("all", "versions")).select(*rows.columns))


class ReviewHistory:
    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.spark, self.table = spark, PartedTable(spark, path, "part_key", parts)

    def _typed(self, rows: DataFrame, source: str) -> DataFrame:
        typed = {"landed_at": "timestamp", "file_name": "string", "line_no": "bigint", "seq": "bigint"}
        missing = [F.lit(None).cast(kind).alias(name) for name, kind in typed.items() if name not in rows.columns]
        return rows.select("*", *missing).select(
            F.lit(source).alias("source"), F.lit(1).cast("bigint").alias("versions"), *REVIEW_FIELDS, *ORDER,
            # Rows without an id are spread by their place.
            F.coalesce("review_id", F.concat_ws(":", "file_name", "line_no", "seq")).alias("part_key"))

    def _add(self, rows: DataFrame, files: DataFrame) -> None:
        self.table.update(rows, lambda old, new: latest_versions(new if old is None else old.unionByName(new)),
                          {"files": files})

    def create(self, reviews: DataFrame, lines: DataFrame | None = None) -> None:
        """Start from reviews with a unique ``seq``, of which a larger one is later.

        A delivery of ``lines`` is merged in the same write, so that the history isn't rewritten for it.
        """
        rows, files = self._typed(reviews, "history"), self.spark.createDataFrame([], "file_name string")
        if lines is not None:
            rows = rows.unionByName(self._typed(review_text.parse_tolerant(lines), "delivery"))
            files = lines.select("file_name").distinct()
        self._add(rows, files)

    def merge(self, lines: DataFrame) -> bool:
        """Merge a landed delivery; files merged before are left out. False if nothing was new."""
        known = self.table.beside("files")
        fresh = lines.join(known, "file_name", "left_anti")
        files = materialize(fresh.select("file_name").distinct())
        if files.isEmpty():
            return False
        self._add(self._typed(review_text.parse_tolerant(fresh), "delivery"), known.union(files))
        return True

    def current(self) -> DataFrame:
        return self.table.read().select("source", "versions", *REVIEW_FIELDS)
