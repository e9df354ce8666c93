"""Spark session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``; it is read from the session and
never replaced by a machine-local folder.
"""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package expects: adaptive execution re-plans joins
# and splits skewed partitions at runtime, timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "revrec",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python-side operators (Arrow batches with NumPy) run functions of this
    package on the executors; the package is zipped on the driver and added
    with ``addPyFile``, the programmatic form of ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_revrec_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    handle, path = tempfile.mkstemp(prefix="revrec-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._revrec_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a folder in its warehouse when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            root = spark.sparkContext.getCheckpointDir()
    if root is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/revrec/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used wherever a result must not change on recomputation (sampled range
    boundaries, ranks) or where an iterative job would otherwise grow its plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """The shuffle files of DataFrames made in this context are removed as soon as their job ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_unused(spark: SparkSession, wait: bool = False) -> None:
    """Let Spark remove the checkpoints and broadcasts that no DataFrame refers to any more.

    It does so when the driver collects its garbage, and a loop over large tables with
    small plans fills the disks long before the driver's memory calls for that.

    The JVM learns within about a second that Python has dropped an object. What was dropped just
    before the call goes with the next one, or with this one if it may ``wait`` for that.
    """
    gc.collect()
    jvm = spark.sparkContext._jvm
    last = jvm.java.lang.ref.WeakReference(jvm.java.lang.Object())  # dropped at once, after all others
    deadline = time.monotonic() + 5
    jvm.System.gc()
    while wait and not last.refersTo(None) and time.monotonic() < deadline:
        time.sleep(0.3)
        jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
