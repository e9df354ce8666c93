"""Versions of a stored table: each in a folder of its own, current once committed.

A write that dies leaves a folder that no commit names, so the next write can't
meet it, and readers never see it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, folder string"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; other errors are raised."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class Versions:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def latest(self, below: int | None = None) -> tuple[int, str] | None:
        """Number and folder of the newest committed version (before ``below``)."""
        commits = read_if_present(self.spark, f"{self.path}/_commits", COMMIT_SCHEMA)
        if commits is None:
            return None
        if below is not None:
            commits = commits.where(F.col("version") < below)
        newest = commits.orderBy(F.desc("version"), F.desc("folder")).first()
        return tuple(newest) if newest else None

    def new_folder(self, version: int) -> str:
        return f"{self.path}/v{version}-{uuid.uuid4().hex[:12]}"

    def commit(self, version: int, folder: str) -> None:
        self.spark.createDataFrame([(version, folder)], COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_commits")
