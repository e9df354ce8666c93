"""Figures per product that every delivery of reviews updates without rereading the history.

A table keeps one row of mergeable figures per product: sums, counts or small
quantile summaries. A delivery is summarised on its own, and only the stored
parts with its products are read and written again. The files merged are
recorded with each version, so a delivery that comes again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.session import materialize
from revrec.sources import review_text
from revrec.sources.parted_table import PartedTable

# Size of a quantile summary. Its rank error is about 0.3% with 99% confidence, before and after merging.
SUMMARY_SIZE = 1024


class ProductFigures:
    """``summarise`` are the aggregates that make a product's figures from reviews, ``combine`` those that merge figures."""

    summarise: list[Column]
    combine: list[Column]

    def __init__(self, spark: SparkSession, path: str, parts: int = 16):
        self.spark, self.table = spark, PartedTable(spark, path, "product_id", parts)

    def exists(self) -> bool:
        return self.table.versions.latest() is not None

    def version(self) -> int:
        """Number of updates since the table was created."""
        return self.table.versions.latest()[0]

    def _add(self, rows: DataFrame, version: int, files: DataFrame) -> None:
        figures = materialize(rows.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*self.summarise)
                              .withColumn("version", F.lit(version).cast("long")))
        self.table.update(figures, self._merge, {"files": files})

    def _merge(self, old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        return old.unionByName(new).groupBy("product_id").agg(*self.combine, F.max("version").alias("version"))

    def create(self, reviews: DataFrame) -> None:
        """Start the table from typed reviews."""
        self._add(reviews, 0, self.spark.createDataFrame([], "file_name string"))

    def merge(self, lines: DataFrame) -> bool:
        """Merge landed lines (file_name, line_no, line, landed_at).

        Files merged before are left out; returns False when nothing was new.
        """
        known = self.table.beside("files")
        fresh = lines.join(known, "file_name", "left_anti")
        files = materialize(fresh.select("file_name").distinct())
        if files.isEmpty():
            return False
        self._add(review_text.parse_tolerant(fresh), self.version() + 1, known.union(files))
        return True

    def figures(self) -> DataFrame:
        """The stored figures of every product."""
        rows = self.table.read()
        if rows is not None:
            return rows
        no_reviews = self.spark.createDataFrame([], "product_id string, star_rating int, total_votes int")
        return no_reviews.groupBy("product_id").agg(*self.summarise).withColumn("version", F.lit(0).cast("long"))


class StatsTable(ProductFigures):
    """Mean rating and number of reviews of every product."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 16):
        super().__init__(spark, path, parts)
        self.summarise = [F.sum("star_rating").cast("long").alias("rating_sum"),
                          F.count("star_rating").alias("rating_count"), F.count("*").alias("review_count"),
                          F.count("*").alias("last_rows")]
        self.combine = [*(F.sum(name).alias(name) for name in ("rating_sum", "rating_count", "review_count")),
                        F.max_by("last_rows", "version").alias("last_rows")]

    def current(self) -> DataFrame:
        """(product_id, average_rating, review_count, new_rows), the last being the rows of the latest delivery."""
        newest = self.version()
        is_new = (F.col("version") == newest) & F.lit(newest > 0)
        return self.figures().select(
            "product_id", F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count")).alias("average_rating"),
            "review_count", F.when(is_new, F.col("last_rows")).otherwise(0).cast("long").alias("new_rows"))


class QuantileTable(ProductFigures):
    """Quantiles of every product's ratings and votes, from summaries of bounded size."""

    def __init__(self, spark: SparkSession, path: str, parts: int = 16):
        super().__init__(spark, path, parts)
        self.summarise = [F.count("*").alias("review_count"),
                          F.kll_sketch_agg_bigint("star_rating", SUMMARY_SIZE).alias("ratings"),
                          F.kll_sketch_agg_bigint("total_votes", SUMMARY_SIZE).alias("votes")]
        self.combine = [F.sum("review_count").alias("review_count"),
                        *(F.kll_merge_agg_bigint(name, SUMMARY_SIZE).alias(name) for name in ("ratings", "votes"))]

    def current(self) -> DataFrame:
        """(product_id, review_count, rating_p50, votes_p50, votes_p90, votes_p99); null without any value."""
        def quantile(summary: str, rank: float) -> Column:
            some = F.kll_sketch_get_n_bigint(summary) > 0
            return F.when(some, F.kll_sketch_get_quantile_bigint(summary, F.lit(rank))).cast("int")
        return self.figures().select(
            "product_id", "review_count", quantile("ratings", 0.5).alias("rating_p50"), quantile("votes", 0.5).alias("votes_p50"),
            quantile("votes", 0.9).alias("votes_p90"), quantile("votes", 0.99).alias("votes_p99"))
