"""Table access: read the shop's Parquet tables and publish results all-or-nothing.

A published table is a folder of immutable versions. ``publish`` writes a new version into a
staging folder and makes it visible with a single directory rename, so readers never see a
half-written table and a failed job leaves the previous version in place. ``read_published``
reads the newest version. Old versions are kept; pruning them is a retention decision left to
the operator. A rename is atomic on HDFS and local file systems; object stores need a
transactional table format for the same guarantee.

Large tables that take small updates are partitioned by a hash of their key instead, and Spark's
dynamic partition overwrite replaces the buckets that an update touches.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import fresh_dir

VERSION_PREFIX = "v"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the shop's landed tables, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(VERSION_PREFIX))


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest published version, or None when nothing was published."""
    versions = _versions(spark, table_path)
    return f"{table_path.rstrip('/')}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The newest published version of a table, or None when it has never been published."""
    path = latest_version(spark, table_path)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish(df: DataFrame, table_path: str, write=None) -> str:
    """Replace a table's contents with ``df``, all or nothing; returns the new version path.

    ``write(writer, path)`` writes a version in another format (default Parquet).
    """
    spark = df.sparkSession
    table_path = table_path.rstrip("/")
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    staging = f"{table_path}/_staging/{version}"
    writer = df.write.mode("errorifexists")
    if write is None:
        writer.parquet(staging)
    else:
        write(writer, staging)
    fs, _ = _fs(spark, table_path)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{version}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
        raise RuntimeError(f"could not publish {staging} as {final}")
    return f"{table_path}/{version}"


def replace_table(df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Publish ``df`` as the whole content of the table at ``target`` and return the stored rows.

    Without a target the table goes to a fresh folder, ``name``-..., in the shared folder.
    """
    spark = df.sparkSession
    return spark.read.parquet(publish(df, target or fresh_dir(spark, name)))


def append(df: DataFrame, table_path: str) -> None:
    """Append rows to an append-only table (for example the feed load ledger)."""
    df.write.mode("append").parquet(table_path)


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose key occurs in ``updates``, then insert every update row.

    Repeats inside ``updates`` are all kept, and NULL keys never match (an anti join on
    equality), exactly like ``DELETE ... WHERE key IN (updates)`` followed by ``INSERT``.
    Both sides shuffle once on the key; applying the same updates twice gives the same rows.
    """
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


BUCKET = "bucket"
BUCKETS = 64


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared one and read it back, so that its rows stay as
    they are whatever happens to its sources."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a plain, partitioned or bucketed table; none before its first write."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions of ``column`` that ``df`` has rows for; the others are not touched.

    Each partition is replaced when all tasks are done, so a failed job changes nothing.
    """
    df.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def merge_into_buckets(
    updates: DataFrame,
    path: str,
    key: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> None:
    """Change the rows of a table to ``merge(stored, updates)``, reading and writing only the buckets
    that ``updates`` fall into.

    The table is partitioned by a hash of ``key`` into ``buckets`` parts, a number that must stay
    the same; take one that keeps a bucket within a few gigabytes. ``merge`` may only change stored rows
    that share a bucket with an update. Applying the same updates again must give the same rows,
    as a job that was stopped applies them again.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    updates = stage(updates.withColumn(BUCKET, bucket), "updates")
    touched = [row[0] for row in updates.select(BUCKET).distinct().collect()]
    fields = [field for field in updates.schema if field.name != BUCKET]
    stored = read_stored(spark, path, updates.schema).where(F.col(BUCKET).isin(touched)).select(*[f.name for f in fields])
    merged = merge(stored, updates.drop(BUCKET))
    overwrite_partitions(merged.withColumn(BUCKET, bucket), path, BUCKET)
