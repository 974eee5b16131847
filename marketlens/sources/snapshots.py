"""Profile snapshot export: headed, pipe-delimited, gzip CSV with every field quoted.

Each export is published as a new version of the snapshot folder (see ``tables.publish``), so
a reader always sees one complete export and an interrupted export leaves the last one. Values
follow the lossless conventions of ``csvfiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.sources import csvfiles
from marketlens.sources.tables import latest_version, publish

_OPTIONS = csvfiles.options(sep="|")


def _write(writer, path):
    writer.options(**_OPTIONS).option("quoteAll", "true").option("compression", "gzip").csv(path)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Publish ``df`` as the new snapshot export under ``path``; returns the version path."""
    return publish(csvfiles.escape_text(df), path, write=_write)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The latest snapshot export with the columns of ``schema``, or None when none was written.

    Columns are found by their names; one that the export does not have yet is NULL.
    """
    version = latest_version(spark, path)
    if version is None:
        return None
    raw = spark.read.options(**_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(version)
    return csvfiles.typed(raw, schema)
