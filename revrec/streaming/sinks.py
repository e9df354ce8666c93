"""Idempotent micro-batch sinks for Structured Streaming jobs.

``foreachBatch`` may run a micro-batch again after a failure. Each batch
therefore writes only to folders named by its batch id, with overwrite, so a
replay replaces its own earlier output and never adds to it. Progress lives in
the query's checkpoint folder, so a restarted query resumes after the last
committed batch: every input row is reflected exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revrec.sources.parted_table import PartedTable


def parquet_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` whose path matches ``glob`` as a stream.

    A match may be a file or a folder of part files. The schema is taken from
    the files already there, so the stream reads with a fixed schema rather
    than inferring one per batch.
    """
    # The pattern must hold a wildcard: the stream source lists single files only then.
    path = f"{folder.rstrip('/')}/{glob if '*' in glob else '{' + glob + '}'}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root``, with their batch_id."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root)


def keep_current(figures: DataFrame, keys: list[str], root: str, checkpoint: str) -> DataFrame:
    """Run a stream of aggregates until all that has landed is counted; returns the stored table of its newest rows.

    Every micro-batch emits the keys it changed with their whole figures, which
    replace the stored ones: a replayed batch writes the same rows again. Only the
    parts of the table that hold changed keys are rewritten.
    """
    table = PartedTable(figures.sparkSession, root, keys[0], parts=16)

    def replace(old: DataFrame | None, changed: DataFrame) -> DataFrame:
        return changed if old is None else old.join(changed.select(*keys), keys, "left_anti").unionByName(changed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used more than once
        table.update(batch, replace)
        batch.unpersist()

    query = (figures.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(upsert).trigger(availableNow=True).start())
    query.awaitTermination()
    rows = table.read()
    return figures.sparkSession.createDataFrame([], figures.schema) if rows is None else rows
