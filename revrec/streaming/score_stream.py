"""Scoring JSON requests as they arrive.

The model is fixed before the stream starts. Every micro-batch is answered
exactly as the batch path answers a table of requests and written to its own
output folder; nothing is kept between requests, so late requests are
answered like any other and no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revrec.model.two_tower import TwoTowerModel
from revrec.plans.serve import answer_requests
from revrec.streaming.sinks import parquet_stream, read_batches, write_batch


def request_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """score_requests files landing in ``folder`` as a stream."""
    return parquet_stream(spark, folder, glob, max_files_per_trigger)


def run_scoring(model: TwoTowerModel, stream: DataFrame, out: str, checkpoint: str) -> None:
    def answer(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_requests(model, batch), out, batch_id)

    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_responses(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).select("request_id", "response")
