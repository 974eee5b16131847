"""Incremental load of the landed event feed into the events table.

The load cursor is the key of the most recently modified file in the load ledger; files whose
key sorts after it are new. New files apply in key order, each replacing earlier rows of the
event ids it carries. The set-based equivalent, used here, keeps per non-null event id every
row of the greatest-keyed file that holds it (duplicates inside that file included), and keeps
all rows with a NULL id: one grouped maximum and one join instead of a loop over files.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import epoch_ms_to_utc
from marketlens.sources import feed
from marketlens.sources.tables import merge_into_buckets, upsert_by_key

EVENT_COLUMNS = ["event_id", "event_time", "visitor_id", "event_name", "page_url", "value", "source_key"]
# Feed field -> warehouse column of the fields the events table keeps.
KEEP_AND_RENAME = {
    "event_uid": "event_id",
    "eventtime": "event_time",
    "visitor": "visitor_id",
    "event_name": "event_name",
    "page_url": "page_url",
    "value": "value",
    "object_key": "source_key",
}


def keep_and_rename(df: DataFrame, rename: dict[str, str]) -> DataFrame:
    """Keep the mapped columns that exist, renamed, in the order of the map."""
    return df.select(*[F.col(src).alias(dst) for src, dst in rename.items() if src in df.columns])


def normalize_feed_events(parsed: DataFrame, rename: dict[str, str] = KEEP_AND_RENAME) -> DataFrame:
    """Parsed feed records as warehouse rows: fields kept and renamed, epoch milliseconds as
    UTC instants."""
    out = keep_and_rename(parsed, rename)
    if "event_time" in out.columns:
        out = out.withColumn("event_time", epoch_ms_to_utc("event_time"))
    return out


def last_loaded_file(ledger: DataFrame) -> DataFrame:
    """One row: key and modification time of the most recently modified loaded file (ties: the
    greatest key); NULLs when the ledger is empty."""
    latest = F.max_by(F.struct("last_modified_utc", "object_key"), F.struct("last_modified_utc", "object_key"))
    return ledger.agg(latest.alias("_l")).select(
        F.col("_l.object_key").alias("object_key"), F.col("_l.last_modified_utc").alias("last_modified_utc")
    )


def load_cursor(ledger: DataFrame) -> str | None:
    """The cursor key (a single scalar), None for an empty ledger."""
    return last_loaded_file(ledger).first()["object_key"]


def unloaded_files(lines: DataFrame, cursor: str | None) -> DataFrame:
    """Files of the landed lines whose key sorts after the cursor (all files without one)."""
    files = feed.feed_files(lines)
    return files if cursor is None else files.where(F.col("object_key") > F.lit(cursor))


def latest_file_rows(events: DataFrame) -> DataFrame:
    """Per non-null event id, every row of the greatest-keyed file holding it; NULL ids kept.

    The greatest key per id is a grouped maximum (map-side combined) joined back on the id.
    """
    latest = events.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.max("source_key").alias("_latest"))
    keyed = events.join(latest, "event_id", "left")
    keep = F.col("event_id").isNull() | (F.col("source_key") == F.col("_latest"))
    return keyed.where(keep).select(*events.columns)


def apply_feed_files(target: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert the events of new files into the target by event id, as if the files were applied
    one at a time in key order.

    Rows an earlier, interrupted load of the same files left behind are replaced, also those
    without an id, which no key could match.
    """
    increment = latest_file_rows(new_events.select(*EVENT_COLUMNS))
    others = target.join(new_events.select("source_key").distinct(), "source_key", "left_anti")
    return upsert_by_key(others.select(*EVENT_COLUMNS), increment, ["event_id"])


def merge_feed_events(new_events: DataFrame, events_path: str) -> None:
    """Apply the events of new files to the events table, which is bucketed by event id.

    Events without an id are dealt by their file, so that applying it again finds them.
    """
    key = F.coalesce("event_id", "source_key")
    merge_into_buckets(new_events.select(*EVENT_COLUMNS), events_path, key, apply_feed_files)


def ledger_rows(files: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows for loaded files."""
    return files.select("object_key", "last_modified_utc", F.lit(now).cast("timestamp").alias("loaded_at_utc"))


def record_loaded_files(ledger: DataFrame, files: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger with one appended row per loaded file; existing rows are never changed."""
    return ledger.select("object_key", "last_modified_utc", "loaded_at_utc").unionByName(ledger_rows(files, now))


def feed_file_quality(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed file: lines, blank, quarantined, parsed events, events without a time,
    distinct event ids, and whether the ledger lists the file."""
    classified = feed.classify_lines(lines)
    ok = ~F.col("is_blank") & ~F.col("is_bad")
    uid = F.when(ok, F.col("_ev.event_uid"))
    per_file = classified.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_blank"), 1)).alias("n_blank"),
        F.count(F.when(F.col("is_bad"), 1)).alias("n_bad"),
        F.count(F.when(ok, 1)).alias("n_events"),
        F.count(F.when(ok & feed._integer_text(F.col("_ev.eventtime")).isNull(), 1)).alias("n_null_time"),
        F.countDistinct(uid).alias("n_ids"),
    )
    loaded = ledger.select("object_key").distinct().withColumn("loaded", F.lit(True))
    out = per_file.join(loaded, "object_key", "left").withColumn("loaded", F.coalesce("loaded", F.lit(False)))
    return out.select("object_key", "n_lines", "n_blank", "n_bad", "n_events", "n_null_time", "n_ids", "loaded")


def staged_name(key, prefix: str = "landing/") -> F.Column:
    """Staging name of a feed file: the key without the landing prefix, '.gz' as '.csv'."""
    k = F.col(key) if isinstance(key, str) else key
    return F.regexp_replace(F.regexp_replace(k, "^" + re.escape(prefix), ""), r"\.gz$", ".csv")
