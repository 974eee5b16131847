"""Event-feed jobs: load cursor, new files, parsing, normalisation, CSV staging, quality
report, and the incremental load that merges the events and then records the files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import ingest
from marketlens.session import fresh_dir, utc_session
from marketlens.sources import feed
from marketlens.sources.tables import append, overwrite_partitions, read_stored, read_table, stage

LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source_key", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified_utc", T.TimestampType()),
        T.StructField("loaded_at_utc", T.TimestampType()),
    ]
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "feed_lines")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")


def last_loaded_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load cursor: key and time of the most recently modified loaded file."""
    utc_session(spark)
    return ingest.last_loaded_file(_ledger(spark, tables_dir))


def list_unloaded_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose key sorts after the load cursor."""
    lines = _lines(spark, tables_dir)
    return ingest.unloaded_files(lines, ingest.load_cursor(_ledger(spark, tables_dir)))


def read_event_feed(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed event records of every landed line that is one JSON object; lines that are not are
    written to ``quarantine_path`` (by default a fresh folder in the shared one), partitioned by file."""
    classified = feed.classify_lines(_lines(spark, tables_dir))
    overwrite_partitions(feed.quarantined(classified), quarantine_path or fresh_dir(spark, "feed-quarantine"), "object_key")
    return feed.parsed_events(classified)


def normalize_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events as warehouse rows (kept fields renamed, epoch ms as UTC instants)."""
    return ingest.normalize_feed_events(feed.read_event_feed(_lines(spark, tables_dir)))


def record_loaded_files(spark: SparkSession, tables_dir: str, root: str | None = None, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The ledger after loading every unloaded file at ``now``: the events go to ``root``/events and,
    once they are there, the files to ``root``/ledger (by default below a fresh folder)."""
    root = root or fresh_dir(spark, "feed-load")
    load_event_feed(spark, tables_dir, f"{root}/events", f"{root}/ledger", f"{root}/quarantine", now)
    return _ledger(spark, tables_dir).select(*LEDGER_SCHEMA.names).unionByName(read_stored(spark, f"{root}/ledger", LEDGER_SCHEMA))


def feed_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file load report."""
    return ingest.feed_file_quality(_lines(spark, tables_dir), _ledger(spark, tables_dir))


def stage_and_load_feed_csv(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Stage each landed file's events as headed CSV and load them back by column name."""
    events = ingest.normalize_feed_events(feed.read_event_feed(_lines(spark, tables_dir)))
    stage_dir = stage_dir or fresh_dir(spark, "feed-stage")
    feed.stage_csv(events.withColumn("staged_name", ingest.staged_name("source_key")), stage_dir)
    return feed.load_csv(spark, stage_dir, EVENTS_SCHEMA)


def load_feed_lines(
    spark: SparkSession,
    lines: DataFrame,
    landed_ledger: DataFrame | None,
    events_path: str,
    ledger_path: str,
    quarantine_path: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load the feed files among ``lines`` that sort after the cursor of both ledgers and that
    ``ledger_path`` does not list yet; returns the events table at ``events_path``.

    Bad lines go to ``quarantine_path`` with key and line number, one partition per feed file. Then
    the events are merged, and only then are the files appended to the ledger. A load that was
    stopped in between applies the same files again, which gives the same tables.
    """
    utc_session(spark)
    recorded = read_stored(spark, ledger_path, LEDGER_SCHEMA)
    ledger = recorded if landed_ledger is None else recorded.unionByName(landed_ledger.select(*LEDGER_SCHEMA.names))
    cursor = ingest.load_cursor(ledger)
    new_lines = lines if cursor is None else lines.where(F.col("object_key") > F.lit(cursor))
    # The cursor's file is the one modified last; files loaded with it may have greater keys.
    file = ["object_key", "last_modified_utc"]
    classified = stage(feed.classify_lines(new_lines.join(recorded.select(*file).distinct(), file, "left_anti")), "feed-lines")
    if not classified.isEmpty():
        overwrite_partitions(feed.quarantined(classified), quarantine_path, "object_key")
        ingest.merge_feed_events(ingest.normalize_feed_events(feed.parsed_events(classified)), events_path)
        append(ingest.ledger_rows(feed.feed_files(classified), now or dt.datetime.now(dt.timezone.utc)), ledger_path)
    return read_stored(spark, events_path, EVENTS_SCHEMA)


def load_event_feed(
    spark: SparkSession,
    tables_dir: str,
    events_path: str,
    ledger_path: str,
    quarantine_path: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load new files of the landed ``feed_lines`` table (the ledger starts as the landed
    ``load_ledger`` table)."""
    return load_feed_lines(
        spark, _lines(spark, tables_dir), _ledger(spark, tables_dir), events_path, ledger_path, quarantine_path, now
    )


def load_event_files(
    spark: SparkSession,
    landing_dir: str,
    events_path: str,
    ledger_path: str,
    quarantine_path: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load new gzip JSON-lines files landed under ``landing_dir``: only files whose key sorts
    after the ledger's cursor are listed and read."""
    utc_session(spark)
    cursor = ingest.load_cursor(read_stored(spark, ledger_path, LEDGER_SCHEMA))
    new_files = feed.list_feed_files(spark, landing_dir, after=cursor).select("object_key").collect()
    if not new_files:
        return read_stored(spark, events_path, EVENTS_SCHEMA)
    base = landing_dir.rstrip("/").rsplit("/", 1)[0]
    lines = feed.read_feed_files(spark, [f"{base}/{r.object_key}" for r in new_files], landing_dir)
    return load_feed_lines(spark, lines, None, events_path, ledger_path, quarantine_path, now)
