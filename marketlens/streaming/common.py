"""Helpers shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import overwrite_partitions


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the partition ``batch_id=<id>`` of an append-only log; a
    replayed batch replaces its own partition, so rows never double."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, "batch_id")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
