"""Campaign touches from the clickstream.

A touch is a landing hit whose query string carries UTM parameters, attributed to a person
(the known user when identity stitching knows the visitor, else the anonymous visitor id).
A person's hit from the same source that follows their previous hit (kept or not) by fewer
than 24 hour boundaries is a repeat and is dropped.

Repeat detection is skew-safe: one shared kiosk browser can hold a tenth of all hits, so no
step gathers a whole person x source group into one task. The rule only compares
hour-truncated times, so within one (person, source, hour) bucket every hit but the first
is a repeat, and the first hit of a bucket is a repeat exactly when the group's previous
non-empty hour lies fewer than 24 hours back. Rows are ranked within their hour bucket, and
only the first row of each bucket (at most one per hour) is compared with the group's previous
non-empty hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import hour_index, looks_like_utm, month_start, utm_fields
from marketlens.sources.tables import upsert_by_key

TOUCH_COLUMNS = [
    "event_id",
    "stitched_id",
    "event_time_utc",
    "utm_source",
    "utm_campaign",
    "utm_medium",
    "utm_content",
    "utm_term",
]
REPEAT_HOURS = 24


def filter_utm_hits(hits: DataFrame) -> DataFrame:
    """Hits whose query string matches ``%utm_%`` (case-sensitive); NULL strings are dropped."""
    return hits.where(looks_like_utm("referrer_url_querystring"))


def stitch_identity(hits: DataFrame, stitching: DataFrame) -> DataFrame:
    """Adds ``stitched_id``: the mapped user id when a stitching row names one, else the visitor id.

    A visitor with k mapping rows yields k rows. A hot visitor id is handled by adaptive skew-join
    splitting of the hit side; the mapping side holds a handful of rows per visitor.
    """
    m = stitching.select("visitor_id", F.col("user_id").alias("_mapped_user"))
    joined = hits.join(m, "visitor_id", "left")
    return joined.withColumn("stitched_id", F.coalesce("_mapped_user", "visitor_id")).drop("_mapped_user")


def touch_candidates(hits: DataFrame, stitching: DataFrame) -> DataFrame:
    """UTM hits, stitched and with the five UTM fields parsed: the rows repeat detection sees."""
    utm = filter_utm_hits(hits).select("event_id", "visitor_id", "event_time_utc", "referrer_url_querystring")
    stitched = stitch_identity(utm, stitching)
    return stitched.select("event_id", "stitched_id", "event_time_utc", *utm_fields("referrer_url_querystring"))


def flag_repeats(rows: DataFrame, hours: int = REPEAT_HOURS) -> DataFrame:
    """Adds ``is_repeat`` per (stitched_id, utm_source) group ordered by time then event_id.

    NULL ids and sources form groups of their own. Rows are ranked inside their
    (person, source, hour) bucket; every row but the first is a repeat. The first rows - one
    per non-empty hour of a group, a number bounded by the calendar - then take the previous
    non-empty hour of their group with ``lag``, and are repeats when it lies fewer than
    ``hours`` hour boundaries back. Identical copies of a hit rank one after the other, so only
    the first copy can be kept.
    """
    group = ["stitched_id", "utm_source"]
    rows = rows.withColumn("_hour", hour_index("event_time_utc"))
    in_bucket = Window.partitionBy(*group, "_hour").orderBy("event_time_utc", "event_id")
    ranked = rows.withColumn("_rank", F.row_number().over(in_bucket))
    later = ranked.where(F.col("_rank") > 1).withColumn("is_repeat", F.lit(True))
    by_hour = Window.partitionBy(*group).orderBy("_hour")
    prev_hour = F.lag("_hour").over(by_hour)
    first = ranked.where(F.col("_rank") == 1).withColumn(
        "is_repeat", F.coalesce((F.col("_hour") - prev_hour) < F.lit(hours), F.lit(False))
    )
    return first.unionByName(later).drop("_hour", "_rank")


def first_hits(candidates: DataFrame) -> DataFrame:
    """The first hit of each person and source in every hour; all others are repeats.

    Taking the first hits of parts of the clickstream, and then those of the parts together, gives the
    same rows.
    """
    in_hour = Window.partitionBy("stitched_id", "utm_source", hour_index("event_time_utc")).orderBy("event_time_utc", "event_id")
    return candidates.withColumn("_rank", F.row_number().over(in_hour)).where("_rank = 1").drop("_rank")


def drop_repeats_by_hours(firsts: DataFrame) -> DataFrame:
    """``first_hits`` that are no repeats, by a mask of the hours in which the person had hits.

    Each person, source and day has one number whose bits stand for the hours of that day and the
    day before. Bits are merged with OR, so no hits are sorted, and a hit is a repeat if any of
    the 23 bits before its own is set.
    """
    hours = firsts.withColumn("_hour", hour_index("event_time_utc"))
    hours = hours.withColumn("_day", F.floor(F.col("_hour") / 24)).withColumn("_bit", F.expr("CAST(pmod(_hour, 24) AS INT)"))
    days = hours.select(
        F.col("stitched_id").alias("_person"),
        F.col("utm_source").alias("_source"),
        F.expr("inline(array(struct(_day AS _mask_day, shiftleft(1L, _bit + 24) AS _mask), struct(_day + 1 AS _mask_day, shiftleft(1L, _bit) AS _mask)))"),
    )
    masks = days.groupBy("_person", "_source", "_mask_day").agg(F.bit_or("_mask").alias("_mask"))
    same = F.col("stitched_id").eqNullSafe(F.col("_person")) & F.col("utm_source").eqNullSafe(F.col("_source"))
    seen = hours.join(masks, same & (F.col("_day") == F.col("_mask_day")))
    return seen.where(f"shiftright(_mask, _bit + 1) & {(1 << REPEAT_HOURS - 1) - 1} = 0").select(*firsts.columns)


def utm_touches(hits: DataFrame, stitching: DataFrame) -> DataFrame:
    """One row per kept campaign touch, columns as ``TOUCH_COLUMNS``."""
    flagged = flag_repeats(touch_candidates(hits, stitching))
    return flagged.where(~F.col("is_repeat")).select(*TOUCH_COLUMNS)


def repeat_flags(hits: DataFrame, stitching: DataFrame) -> DataFrame:
    """Every candidate touch with its ``is_repeat`` flag."""
    flagged = flag_repeats(touch_candidates(hits, stitching))
    return flagged.select("event_id", "stitched_id", "event_time_utc", "utm_source", "is_repeat")


def newest_touch_micros(target: DataFrame) -> int | None:
    """Latest event time in a touches table as epoch microseconds (one scalar aggregate), None
    when empty. Carrying microseconds keeps the bound exact whatever the driver's time zone."""
    return target.agg(F.unix_micros(F.max("event_time_utc"))).first()[0]


def touch_increment(
    hits: DataFrame,
    stitching: DataFrame,
    target: DataFrame,
    lookback: dt.timedelta = dt.timedelta(days=1),
    with_context: bool = False,
) -> DataFrame:
    """Touches newer than the target's latest time minus ``lookback``, built anew.

    Hits at or before the bound are not read (the bound is a literal, so it reaches the scan as
    a pushed filter). Repeat detection sees only the re-read hits unless ``with_context`` adds
    the 24 hours before the bound for comparison only; an empty target means a full load.
    """
    newest = newest_touch_micros(target)
    if newest is None:
        return utm_touches(hits, stitching)
    bound_us = newest - int(lookback / dt.timedelta(microseconds=1))
    read_from_us = bound_us - (REPEAT_HOURS * 3600 * 1_000_000 if with_context else 0)
    bound, read_from = F.timestamp_micros(F.lit(bound_us)), F.timestamp_micros(F.lit(read_from_us))
    recent = hits.where(F.col("event_time_utc") > read_from)
    flagged = flag_repeats(touch_candidates(recent, stitching))
    return flagged.where(~F.col("is_repeat") & (F.col("event_time_utc") > bound)).select(*TOUCH_COLUMNS)


def incremental_touches(
    hits: DataFrame,
    stitching: DataFrame,
    target: DataFrame,
    lookback: dt.timedelta = dt.timedelta(days=1),
    with_context: bool = False,
) -> DataFrame:
    """The target with its rows replaced by those of ``touch_increment`` with the same event_id."""
    increment = touch_increment(hits, stitching, target, lookback, with_context)
    return upsert_by_key(target.select(*TOUCH_COLUMNS), increment, ["event_id"])


def touches_by_source_month(touches: DataFrame) -> DataFrame:
    """Kept touches and distinct people per UTC month, source and medium."""
    return touches.groupBy(
        month_start("event_time_utc").alias("month"), "utm_source", "utm_medium"
    ).agg(F.count(F.lit(1)).alias("n_touches"), F.countDistinct("stitched_id").alias("n_people"))


def approx_people_by_source_day(touches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct people per UTC day and source, from mergeable HLL sketches.

    The sketch keeps exact coupon lists while a group is small, so small groups come out
    exact, and its partial sketches merge map-side, so no group's ids are ever gathered.
    """
    sketch = F.hll_sketch_agg("stitched_id", lg_k)
    return touches.groupBy(F.to_date("event_time_utc").alias("day"), "utm_source").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("approx_people")
    )


def last_touch_attribution(touches: DataFrame, orders: DataFrame, lookback: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Each successful order with its user's latest kept touch at or before the order time and
    no more than ``lookback`` earlier (NULL touch fields when there is none).

    An as-of join written as a union: touches and orders of a person are ordered by time (a
    touch before an order at the same instant) and every order takes the last touch seen so
    far with ``last(..., ignorenulls)``. Touches are matched on the stitched id, which is the
    user id as text for known users. Touches are first restricted to people with an order, and
    the window holds one such person's touches and orders.
    """
    # A re-delivered order counts once, by the rule of ``cohorts.collapse_orders``.
    ok = (
        orders.where(F.col("status") == "received")
        .groupBy("order_id")
        .agg(F.max("user_id").alias("user_id"), F.min("submitted_at_utc").alias("submitted_at_utc"), F.max("amount").alias("amount"))
        .where(F.col("user_id").isNotNull())
    )
    buyers = ok.select(F.col("user_id").cast("string").alias("stitched_id")).distinct()
    # Only people who ordered can receive credit, so anonymous visitors' touches (a shared
    # kiosk browser among them) never reach the per-person window.
    touches = touches.join(buyers, "stitched_id", "left_semi")
    touch = F.struct(
        F.col("event_time_utc").alias("touch_time"), "utm_source", "utm_medium", "utm_campaign", F.col("event_id").alias("touch_event_id")
    )
    t = touches.where(F.col("stitched_id").isNotNull()).select(
        F.col("stitched_id").alias("_person"), F.col("event_time_utc").alias("_at"), F.lit(0).alias("_kind"),
        touch.alias("_touch"), *[F.lit(None).cast(c.dataType).alias(c.name) for c in ok.select("order_id", "user_id", "amount").schema.fields],
    )
    o = ok.select(
        F.col("user_id").cast("string").alias("_person"), F.col("submitted_at_utc").alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(touches.select(touch.alias("t")).schema["t"].dataType).alias("_touch"), "order_id", "user_id", "amount",
    )
    w = Window.partitionBy("_person").orderBy("_at", "_kind", F.col("_touch.touch_event_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = t.unionByName(o).withColumn("_last", F.last("_touch", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    fresh = F.col("_last.touch_time") >= F.col("_at") - F.lit(lookback)
    last = F.when(fresh, F.col("_last"))
    return both.select(
        "order_id", "user_id", F.col("_at").alias("submitted_at_utc"), "amount",
        last["utm_source"].alias("utm_source"), last["utm_medium"].alias("utm_medium"),
        last["utm_campaign"].alias("utm_campaign"), last["touch_time"].alias("touch_time"),
    )

