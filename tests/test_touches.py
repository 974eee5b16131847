"""Repeat detection and incremental touches on hand-made hits, and against a brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import touches as tc
from marketlens.sources.tables import read_table
from tests.conftest import data_dir

UTC = dt.timezone.utc
HIT_SCHEMA = "event_id long, visitor_id string, event_time_utc timestamp, loaded_at_utc timestamp, page_path string, referrer_url_querystring string"


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def hits(spark, rows):
    return spark.createDataFrame([(i, v, ts, ts, "/", q) for i, v, ts, q in rows], HIT_SCHEMA)


def no_stitching(spark):
    return spark.createDataFrame([], "visitor_id string, user_id string")


def test_chain_compares_with_previous_hit_kept_or_not(spark):
    times = [t(1, 10, 59), t(2, 10, 1), t(3, 6), t(4, 2), t(5, 2)]
    h = hits(spark, [(i, "v1", ts, "utm_source=s") for i, ts in enumerate(times)])
    kept = sorted(r.event_id for r in tc.utm_touches(h, no_stitching(spark)).collect())
    assert kept == [0, 1, 4]


def test_copies_null_groups_and_stitching_fan_out(spark):
    rows = [
        (1, "v1", t(1, 9), "utm_source=s"),
        (1, "v1", t(1, 9), "utm_source=s"),
        (2, "v1", t(1, 9, 30), "utm_medium=m"),
        (3, None, t(1, 9), "utm_source=s"),
        (4, None, t(3, 9), "utm_source=s"),
        (5, "v2", t(1, 9), "utm_source=s"),
    ]
    stitching = spark.createDataFrame([("v2", "u7"), ("v2", "u8"), ("v2", "u8")], "visitor_id string, user_id string")
    out = sorted(tuple(r) for r in tc.utm_touches(hits(spark, rows), stitching).select("event_id", "stitched_id").collect())
    assert out == [(1, "v1"), (2, "v1"), (3, None), (4, None), (5, "u7"), (5, "u8")]


def test_incremental_reads_only_after_the_bound(spark):
    times = [t(1, 10, 59), t(2, 10, 1), t(3, 6), t(4, 2), t(5, 2)]
    h = hits(spark, [(i, "v1", ts, "utm_source=s") for i, ts in enumerate(times)])
    target = spark.createDataFrame(
        [(99, "other", t(4, 12), "s", None, None, None, None)],
        "event_id long, stitched_id string, event_time_utc timestamp, utm_source string, utm_campaign string, "
        "utm_medium string, utm_content string, utm_term string",
    )
    plain = sorted(r.event_id for r in tc.incremental_touches(h, no_stitching(spark), target).collect())
    assert plain == [3, 4, 99]
    context = sorted(r.event_id for r in tc.incremental_touches(h, no_stitching(spark), target, with_context=True).collect())
    assert context == [4, 99]
    again = tc.incremental_touches(h, no_stitching(spark), tc.incremental_touches(h, no_stitching(spark), target))
    assert sorted(r.event_id for r in again.collect()) == plain


def brute_force_flags(candidates):
    """The plain definition: lag over the whole (person, source) group."""
    w = Window.partitionBy("stitched_id", "utm_source").orderBy("event_time_utc", "event_id")
    prev = F.lag("event_time_utc").over(w)
    hours = F.floor(F.unix_seconds("event_time_utc") / 3600) - F.floor(F.unix_seconds(prev) / 3600)
    return candidates.withColumn("is_repeat", F.coalesce(hours < 24, F.lit(False)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_flags_equal_brute_force(spark, scale):
    tables = data_dir(scale)
    cand = tc.touch_candidates(read_table(spark, tables, "web_hits"), read_table(spark, tables, "visitor_map"))
    cols = ["event_id", "stitched_id", "utm_source", "is_repeat"]
    ours = tc.flag_repeats(cand).groupBy(*cols).count()
    brute = brute_force_flags(cand).groupBy(*cols).count()
    assert ours.exceptAll(brute).count() == 0 and brute.exceptAll(ours).count() == 0


def test_approx_people_small_groups_exact(spark):
    tables = data_dir("sf0.01")
    touches = tc.utm_touches(read_table(spark, tables, "web_hits"), read_table(spark, tables, "visitor_map"))
    approx = tc.approx_people_by_source_day(touches)
    exact = touches.groupBy(F.to_date("event_time_utc").alias("day"), "utm_source").agg(
        F.countDistinct("stitched_id").alias("exact")
    )
    j = approx.join(exact, [approx.day == exact.day, approx.utm_source.eqNullSafe(exact.utm_source)], "full")
    assert j.where(F.col("approx_people").isNull() | F.col("exact").isNull()).count() == 0
    assert j.where((F.col("exact") < 100) & (F.col("approx_people") != F.col("exact"))).count() == 0


def test_last_touch_attribution_rules(spark):
    touches = spark.createDataFrame(
        [(1, "7", t(1, 9), "a", None, "m", None, None), (2, "7", t(3, 9), "b", None, "m", None, None),
         (3, "8", t(1, 9), "c", None, "m", None, None)],
        "event_id long, stitched_id string, event_time_utc timestamp, utm_source string, utm_campaign string, "
        "utm_medium string, utm_content string, utm_term string",
    )
    orders = spark.createDataFrame(
        [(10, 7, t(3, 9), None, None, "received"), (11, 7, t(2, 0), None, None, "received"),
         (12, 7, t(1, 8), None, None, "received"), (13, 8, t(31, 10), None, None, "received"),
         (14, 7, t(3, 10), None, None, "failed")],
        "order_id long, user_id long, submitted_at_utc timestamp, ordered_at_pt timestamp_ntz, amount decimal(18,2), status string",
    )
    got = {r.order_id: r.utm_source for r in tc.last_touch_attribution(touches, orders).collect()}
    assert got == {10: "b", 11: "a", 12: None, 13: None}
