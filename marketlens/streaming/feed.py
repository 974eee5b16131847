"""Continuous ingest of the event feed as files land.

Each micro-batch holds whole feed files (a file lands at once). Its bad lines go to the
quarantine, its events are upserted into the events table by event id - within the batch the
greatest file key wins, across batches the later one - and its files are recorded in the
ledger. Every write is keyed by batch id or is an upsert, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import ingest
from marketlens.sources import feed
from marketlens.sources.tables import stage
from marketlens.streaming.common import run_available, write_batch


def process_feed_batch(spark: SparkSession, lines: DataFrame, batch_id: int, events_path: str, state_dir: str, now: dt.datetime | None) -> None:
    classified = stage(feed.classify_lines(lines), "feed-lines")
    write_batch(feed.quarantined(classified), f"{state_dir}/quarantine", batch_id)
    ingest.merge_feed_events(ingest.normalize_feed_events(feed.parsed_events(classified)), events_path)
    loaded_at = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    write_batch(feed.feed_files(classified).withColumn("loaded_at_utc", loaded_at), f"{state_dir}/ledger", batch_id)


def feed_stream(
    spark: SparkSession,
    landing_dir: str,
    lines_schema: T.StructType,
    events_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | None = None,
) -> None:
    """Load every landed feed-line file the checkpoint has not seen, then stop."""
    reader = spark.readStream.schema(lines_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_feed_batch(spark, batch, batch_id, events_path, state_dir, now)

    query = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
