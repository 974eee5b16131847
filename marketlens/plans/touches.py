"""Clickstream jobs: UTM hits, identity stitching, campaign touches and reach reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import query_param
from marketlens.operators import identities
from marketlens.operators import touches as tc
from marketlens.session import utc_session
from marketlens.sources.tables import merge_into_buckets, read_stored, read_table, replace_table, upsert_by_key

# Column order of the parsed-fields report.
UTM_REPORT_ORDER = ("source", "medium", "campaign", "content", "term")


def _hits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    utc_session(spark)
    return read_table(spark, tables_dir, "web_hits"), read_table(spark, tables_dir, "visitor_map")


def filter_utm_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose landing query string looks like it carries UTM parameters."""
    hits, _ = _hits(spark, tables_dir)
    return tc.filter_utm_hits(hits)


def stitch_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit with the person it belongs to (known user, else visitor)."""
    hits, stitching = _hits(spark, tables_dir)
    out = tc.stitch_identity(hits, stitching)
    return out.select("event_id", "visitor_id", "stitched_id", "event_time_utc", "referrer_url_querystring")


def resolve_identities(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One person per visitor, through any chain of shared accounts; replaces the table at ``target``."""
    _, stitching = _hits(spark, tables_dir)
    return replace_table(identities.resolve_identities(stitching), target, "identities")


def extract_utm_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five UTM fields of every hit."""
    hits, _ = _hits(spark, tables_dir)
    fields = [query_param("referrer_url_querystring", f"utm_{f}").alias(f"utm_{f}") for f in UTM_REPORT_ORDER]
    return hits.select("event_id", *fields)


def drop_repeat_utm_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate touch flagged when it repeats the person's previous hit from the source."""
    hits, stitching = _hits(spark, tables_dir)
    return tc.repeat_flags(hits, stitching)


def utm_touches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Campaign touches; replaces the touches table at ``target``."""
    hits, stitching = _hits(spark, tables_dir)
    out = tc.utm_touches(hits, stitching)
    return replace_table(out, target, "utm-touches")


def touches_by_source_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly kept touches and distinct people per UTM source and medium."""
    hits, stitching = _hits(spark, tables_dir)
    return tc.touches_by_source_month(tc.utm_touches(hits, stitching))


def approx_people_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily distinct people per UTM source."""
    hits, stitching = _hits(spark, tables_dir)
    return tc.approx_people_by_source_day(tc.utm_touches(hits, stitching))


def upsert_hits(spark: SparkSession, updates: DataFrame, target_path: str) -> DataFrame:
    """Merge late and re-delivered rows into the table at ``target_path`` by event id, writing only
    the buckets of ids that they touch; returns the table."""
    utc_session(spark)
    merge_into_buckets(updates, target_path, F.col("event_id"), lambda stored, new: upsert_by_key(stored, new, ["event_id"]))
    return read_stored(spark, target_path, updates.schema)


def utm_touches_incremental(
    spark: SparkSession, tables_dir: str, target_path: str, with_context: bool = False
) -> DataFrame:
    """Rebuild touches newer than the touches table's latest time minus one day and upsert them by
    event id; returns the table."""
    hits, stitching = _hits(spark, tables_dir)
    target = read_stored(spark, target_path, tc.utm_touches(hits, stitching).schema)
    return upsert_hits(spark, tc.touch_increment(hits, stitching, target, with_context=with_context), target_path)


def last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful orders attributed to their user's latest campaign touch in the 30 days before."""
    hits, stitching = _hits(spark, tables_dir)
    orders = read_table(spark, tables_dir, "shop_orders")
    return tc.last_touch_attribution(tc.utm_touches(hits, stitching), orders)
