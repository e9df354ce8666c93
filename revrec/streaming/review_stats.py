"""Running review statistics over a stream of review rows.

The stream is aggregated by Spark's stateful aggregation (state and progress
in the checkpoint folder) in update mode: each micro-batch emits only the keys
it changed, which are upserted into a stored statistics table. The
figures kept are additive (row count, rating sum, rating count), so the
table after the last batch equals the batch aggregate over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revrec.session import job_folder
from revrec.streaming.sinks import keep_current, parquet_stream


def review_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """reviews files landing in ``folder`` as a stream."""
    return parquet_stream(spark, folder, glob, max_files_per_trigger)


def product_stats_stream(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.sum("star_rating").cast("long").alias("rating_sum"),
                 F.count("star_rating").alias("rating_count")))


def customer_counts_stream(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("review_count")))


def rating_counts_stream(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("star_rating").isNotNull()).groupBy("star_rating")
            .agg(F.count(F.lit(1)).alias("review_count")))


def run_product_stats(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    table = keep_current(product_stats_stream(stream), ["product_id"], table_root, checkpoint)
    return table.select(
        "product_id",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count")).alias("average_rating"),
        "review_count")


def run_customer_counts(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    table = keep_current(customer_counts_stream(stream), ["customer_id"], table_root, checkpoint)
    return table.select("customer_id", "review_count")


def run_rating_distribution(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    table = keep_current(rating_counts_stream(stream), ["star_rating"], table_root, checkpoint)
    total = F.sum("review_count").over(Window.partitionBy(F.lit(0)))
    # One row per distinct rating value reaches this window.
    return table.select("star_rating", "review_count",
                               (F.col("review_count") / total).alias("share"))


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_stream(spark, tables_dir, "reviews.parquet")


def stream_product_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "stream_product_rating_stats")
    return run_product_stats(_source(spark, tables_dir), f"{out}/table", f"{out}/checkpoint")


def stream_customer_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "stream_customer_review_counts")
    return run_customer_counts(_source(spark, tables_dir), f"{out}/table",
                               f"{out}/checkpoint")


def stream_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "stream_rating_distribution")
    return run_rating_distribution(_source(spark, tables_dir), f"{out}/table",
                                   f"{out}/checkpoint")
