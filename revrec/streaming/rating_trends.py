"""Monthly rating trends per product while review files land.

A review is late if it was written more than ``LATE_DAYS`` days before its file
landed. That depends on the row alone, not on how the stream is cut. Late rows go
to a table of their own; the others are counted by Spark's stateful aggregation,
whose watermark lets go of a month once only late rows could still reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.plans.feed_jobs import DELIVERY_CTES
from revrec.session import job_folder
from revrec.sources import review_text
from revrec.streaming.sinks import keep_current, read_batches, write_batch
from revrec.streaming.stage_feed import line_stream

LATE_DAYS = 180
# Files may be read this many days out of landing order without losing a row.
DISORDER_DAYS = 30

# Reference SQL (DuckDB) stating what the job returns, over views named as the tables.
STREAM_RATING_TRENDS_SQL = "WITH " + DELIVERY_CTES + f"""
SELECT product_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
       review_date < CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - {LATE_DAYS} AS late,
       count(*) AS review_count, avg(star_rating) AS average_rating
FROM kept WHERE product_id IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL
"""


def sums() -> list[Column]:
    return [F.count("*").alias("review_count"), F.sum("star_rating").cast("long").alias("rating_sum"),
            F.count("star_rating").alias("rating_count")]


def dated_reviews(lines: DataFrame) -> DataFrame:
    """Landed reviews with product and date: product_id, star_rating, month, landed (UTC date) and late."""
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    return (review_text.parse_tolerant(lines).where(F.col("product_id").isNotNull() & F.col("review_date").isNotNull())
            .select("product_id", "star_rating", "review_date", F.trunc("review_date", "month").alias("month"), landed.alias("landed"))
            .withColumn("late", F.col("review_date") < F.date_sub("landed", LATE_DAYS)))


def monthly_sums(reviews: DataFrame) -> DataFrame:
    """Running sums per product and month of the rows that aren't late.

    ``reached`` is the month, or that of landing for a date after it, so that a
    date far in the future doesn't move the watermark.
    """
    reached = F.trunc(F.least("review_date", "landed"), "month").cast("timestamp")
    return (reviews.where(~F.col("late")).withColumn("reached", reached)
            .withWatermark("reached", f"{LATE_DAYS + 31 + DISORDER_DAYS} days")
            .groupBy("product_id", "month", "reached").agg(*sums()))


def run_rating_trends(stream: DataFrame, out: str) -> DataFrame:
    """Count all lines that have landed; a later run with the same ``out`` goes on where this one stopped."""
    reviews = dated_reviews(stream)
    trends = keep_current(monthly_sums(reviews), ["product_id", "month", "reached"], f"{out}/trends", f"{out}/trends-checkpoint")
    query = (reviews.where("late").writeStream.option("checkpointLocation", f"{out}/late-checkpoint")
             .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out}/late", batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    late = read_batches(stream.sparkSession, f"{out}/late", reviews.schema).groupBy("product_id", "month").agg(*sums())
    both = trends.drop("reached").withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    return both.groupBy("product_id", "month", "late").agg(
        F.sum("review_count").alias("review_count"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rating_count")).alias("average_rating"))


def stream_rating_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews and mean rating per product and month from the landed delivery, late ones apart."""
    return run_rating_trends(line_stream(spark, tables_dir, "review_lines.parquet"),
                             out_dir or job_folder(spark, "stream_rating_trends"))
