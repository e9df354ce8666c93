"""A stored table divided by key, of which an update rewrites only the parts it touches.

Every version lists the folder that each part was last written to, so an update
costs as much as the parts with changed keys, and earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.sources.versions import Versions


class PartedTable:
    """``part_key`` is the column whose hash names a row's part."""

    def __init__(self, spark: SparkSession, path: str, part_key: str, parts: int = 64):
        self.spark, self.part_key, self.parts = spark, part_key, parts
        self.versions = Versions(spark, path)

    def part(self) -> Column:
        return F.pmod(F.xxhash64(self.part_key), F.lit(self.parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where each part is: at most ``parts`` entries."""
        newest = self.versions.latest()
        return {} if newest is None else {
            row["part"]: row["folder"] for row in self.spark.read.parquet(f"{newest[1]}/parts").collect()}

    def read(self, parts: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None without any."""
        found: dict[str, list[int]] = {}
        for part, folder in self.folders().items():
            if parts is None or part in parts:
                found.setdefault(folder, []).append(part)
        table = None
        for folder, held in found.items():
            rows = self.spark.read.parquet(folder).where(F.col("_part").isin(held)).drop("_part")
            table = rows if table is None else table.unionByName(rows)
        return table

    def update(self, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame],
               beside: dict[str, DataFrame] | None = None) -> None:
        """Commit a version in which ``merge(old rows, changes)`` replaces the parts that ``changes`` touches.

        Tables in ``beside`` are written with the version and read by :meth:`beside`.
        """
        touched = {row[0] for row in changes.select(self.part()).distinct().collect()}
        newest, folders = self.versions.latest(), self.folders()
        version = 0 if newest is None else newest[0] + 1
        folder = self.versions.new_folder(version)
        if touched:
            # Rebalancing keeps a part in few files and divides a large one.
            rows = merge(self.read(touched), changes).withColumn("_part", self.part()).hint("rebalance", "_part")
            rows.write.partitionBy("_part").parquet(f"{folder}/rows")
        folders |= dict.fromkeys(touched, f"{folder}/rows")
        self.spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1).write.parquet(f"{folder}/parts")
        for name, table in (beside or {}).items():
            table.write.parquet(f"{folder}/{name}")
        self.versions.commit(version, folder)

    def beside(self, name: str) -> DataFrame | None:
        newest = self.versions.latest()
        return None if newest is None else self.spark.read.parquet(f"{newest[1]}/{name}")
