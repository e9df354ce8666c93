"""Continuous staging of landed review lines into the review table.

Each micro-batch of landed lines is parsed exactly as the batch staging does;
kept rows are appended to the review table and dropped lines to the
quarantine, both in folders named by the batch id, so a replayed batch
replaces its own output. ``seq`` is the batch id in the high bits and the
row's position in the batch (by landing time, file and line) in the low 40.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.session import job_folder
from revrec.sources import review_text
from revrec.streaming.sinks import parquet_stream, read_batches, write_batch

_SEQ_SHIFT = 40
STREAM_COLUMNS = ["file_name", "line_no", "seq", "customer_id", "review_id", "product_id",
                  "product_title", "star_rating", "review_date", "landed_at"]


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """review_lines files landing in ``folder`` as a stream."""
    return parquet_stream(spark, folder, glob, max_files_per_trigger)


def stage_batch(lines: DataFrame, batch_id: int, review_table: str, quarantine: str) -> None:
    parsed = review_text.parse_tolerant(lines)
    staged = review_text.assign_seq(parsed, F.lit(batch_id).cast("long") * F.lit(1 << _SEQ_SHIFT))
    write_batch(staged.drop("field_count"), review_table, batch_id)
    write_batch(review_text.bad_lines(lines), quarantine, batch_id)


def run_staging(stream: DataFrame, review_table: str, quarantine: str, checkpoint: str) -> None:
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: stage_batch(df, batch_id, review_table, quarantine))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_stage_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "stream_stage_review_feed")
    run_staging(line_stream(spark, tables_dir, "review_lines.parquet"), f"{out}/reviews", f"{out}/quarantine", f"{out}/checkpoint")
    # A restart finds every file committed and adds nothing.
    run_staging(line_stream(spark, tables_dir, "review_lines.parquet"), f"{out}/reviews", f"{out}/quarantine", f"{out}/checkpoint")
    return read_batches(spark, f"{out}/reviews").select(*STREAM_COLUMNS)
