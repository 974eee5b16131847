"""Session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
BATCH_ROWS = 1024
PACIFIC = "America/Los_Angeles"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All instants in the shop's tables are UTC; month and day boundaries of the reports are
    UTC boundaries, so every job analyses its expressions under a UTC session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand at most ``BATCH_ROWS`` rows at once to Python code in tasks.

    Each batch is in memory several times, in the executor and in its Python workers. With whole
    texts, Spark's default of 10,000 rows takes hundreds of megabytes for each task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode
    session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            # The setting names the folder but the context has not adopted it yet.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors (for Python code that runs in tasks).

    Zips the installed ``marketlens`` package once per Spark context and adds it with
    ``addPyFile``; a deployment that already ships the package loses nothing by it.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_marketlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketlens-pkg-"), "marketlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._marketlens_shipped = True
