"""Each stream, fed file by file with a stop and restart in the middle, ends equal to its batch job."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import ingest
from marketlens.operators import touches as tc
from marketlens.plans import feed as feed_plans
from marketlens.sources import feed
from marketlens.sources.tables import read_stored, read_table
from marketlens.streaming import touches as touches_module
from marketlens.streaming.feed import feed_stream
from marketlens.streaming.touches import read_touches, touches_stream
from tests.conftest import data_dir


def land(parts, landing, run):
    """Append each part as new files; run the stream after the first half and at the end."""
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(landing)
        if i in (len(parts) // 2 - 1, len(parts) - 1):
            run()


def by_rank(df, col, chunks):
    ranked = df.withColumn("_c", F.ntile(chunks).over(Window.orderBy(col)))
    return [ranked.where(F.col("_c") == i + 1).drop("_c") for i in range(chunks)]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_touches_stream_equals_batch(spark, scratch, scale):
    hits, stitching = read_table(spark, data_dir(scale), "web_hits"), read_table(spark, data_dir(scale), "visitor_map")
    land(by_rank(hits, "loaded_at_utc", 6), f"{scratch}/landing",
         lambda: touches_stream(spark, f"{scratch}/landing", hits.schema, stitching, f"{scratch}/state", f"{scratch}/touches", max_files_per_trigger=3))
    assert same(read_touches(spark, f"{scratch}/touches"), tc.utm_touches(hits, stitching))


def test_feed_stream_equals_loading_all_files(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "feed_lines")
    files = lines.select("object_key").distinct().withColumn("_c", F.ntile(4).over(Window.orderBy("object_key")))
    tagged = lines.join(files, "object_key")
    parts = [tagged.where(F.col("_c") == i + 1).drop("_c").repartition("object_key") for i in range(4)]
    land(parts, f"{scratch}/landing",
         lambda: feed_stream(spark, f"{scratch}/landing", lines.schema, f"{scratch}/events", f"{scratch}/state"))
    expected = ingest.latest_file_rows(ingest.normalize_feed_events(feed.read_event_feed(lines)))
    assert same(read_stored(spark, f"{scratch}/events", feed_plans.EVENTS_SCHEMA), expected)
    ledger = spark.read.parquet(f"{scratch}/state/ledger")
    assert ledger.count() == files.count() and ledger.select("object_key").distinct().count() == files.count()


def test_late_hit_that_turns_a_day_into_repeats(spark, scratch):
    import datetime as dt

    utc = dt.timezone.utc
    schema = "event_id long, visitor_id string, event_time_utc timestamp, loaded_at_utc timestamp, page_path string, referrer_url_querystring string"
    first = spark.createDataFrame([(1, "v", dt.datetime(2024, 1, 2, 3, tzinfo=utc), dt.datetime(2024, 1, 2, 4, tzinfo=utc), "/", "utm_source=s")], schema)
    late = spark.createDataFrame([(2, "v", dt.datetime(2024, 1, 1, 20, tzinfo=utc), dt.datetime(2024, 1, 5, tzinfo=utc), "/", "utm_source=s")], schema)
    stitching = spark.createDataFrame([], "visitor_id string, user_id string")
    land([first, late], f"{scratch}/landing",
         lambda: touches_stream(spark, f"{scratch}/landing", first.schema, stitching, f"{scratch}/state", f"{scratch}/touches"))
    assert [r.event_id for r in read_touches(spark, f"{scratch}/touches").collect()] == [2]


def test_a_late_hit_changes_only_its_own_and_the_next_touch(spark, scratch):
    """Made-up hits of one person 30 hours apart, which are all touches at first."""
    import datetime as dt

    start = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    schema = "event_id long, visitor_id string, event_time_utc timestamp, loaded_at_utc timestamp, page_path string, referrer_url_querystring string"

    def hits(hours):
        return spark.createDataFrame([(h, "v", start + dt.timedelta(hours=h), start, "/", "utm_source=s") for h in hours], schema)

    def touches():
        touches_stream(spark, f"{scratch}/landing", hits([]).schema, stitching, f"{scratch}/state", f"{scratch}/touches")
        return sorted(r.event_id for r in read_touches(spark, f"{scratch}/touches").collect())

    stitching = spark.createDataFrame([], "visitor_id string, user_id string")
    hits([0, 30, 60, 90, 120]).write.parquet(f"{scratch}/landing")
    assert touches() == [0, 30, 60, 90, 120]
    hits([37]).write.mode("append").parquet(f"{scratch}/landing")
    assert touches() == [0, 30, 90, 120]
    hits([-24, 143]).write.mode("append").parquet(f"{scratch}/landing")
    assert touches() == [-24, 0, 30, 90, 120]


def test_a_replayed_batch_changes_nothing(spark, scratch, monkeypatch):
    hits, stitching = read_table(spark, data_dir("odd"), "web_hits"), read_table(spark, data_dir("odd"), "visitor_map")
    hits.write.parquet(f"{scratch}/landing")
    run = lambda: touches_stream(spark, f"{scratch}/landing", hits.schema, stitching, f"{scratch}/state", f"{scratch}/touches")
    written = touches_module.write_batch

    def write_and_stop(*args):
        written(*args)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(touches_module, "write_batch", write_and_stop)
        with pytest.raises(Exception):
            run()
    run()
    assert same(read_touches(spark, f"{scratch}/touches"), tc.utm_touches(hits, stitching))
