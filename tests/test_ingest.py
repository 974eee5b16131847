"""Feed parsing, the incremental load and CSV staging on hand-made feed lines."""

from __future__ import annotations

import datetime as dt
import json

from marketlens.operators import ingest
from marketlens.plans import feed as plans
from marketlens.sources import feed, tables

UTC = dt.timezone.utc
LINES = "object_key string, last_modified_utc timestamp, line_no int, line string"


def line(uid, **kw):
    return json.dumps({"event_uid": uid, "eventtime": 1720417833490, "visitor": "v", **kw})


def lines_df(spark, files):
    rows = []
    for day, (key, texts) in enumerate(files.items(), start=1):
        for i, text in enumerate(texts, start=1):
            rows.append((key, dt.datetime(2024, 7, day, tzinfo=UTC), i, text))
    return spark.createDataFrame(rows, LINES)


def test_only_single_whole_objects_are_events(spark):
    # made-up lines that lenient parsers accept, and valid ones with white space around them
    good = ["\t" + line("a"), line("b") + "  ", line("c", note="} , {")]
    bad = [line("d") + " x", line("e") + line("f"), line("g") + "," + line("h"), "{'event_uid': 'i'}", '{"event_uid": "j"', "[" + line("k") + "]"]
    classified = feed.classify_lines(lines_df(spark, {"landing/f1.json.gz": good + bad}))
    assert {r.event_uid for r in feed.parsed_events(classified).collect()} == {"a", "b", "c"}
    assert sorted(r.line_no for r in feed.quarantined(classified).collect()) == [4, 5, 6, 7, 8, 9]


def test_parsing_rules(spark):
    # made-up feed lines, including deliberately blank and corrupted ones
    texts = [
        line("a", value=1.5, consent=True, device={"os": "ios", "app_version": "4.1"}, extra=1),
        json.dumps({"event_uid": "b", "eventtime": "1720417833490", "event_name": "Café ☕"}),
        json.dumps({"event_uid": "c", "eventtime": 1.5}),
        "   ",
        "",
        '{"event_uid": "d", "eventtime": 17',
        "[1, 2]",
    ]
    df = lines_df(spark, {"landing/f1.json.gz": texts})
    classified = feed.classify_lines(df)
    events = {r.event_uid: r for r in feed.parsed_events(classified).collect()}
    assert set(events) == {"a", "b", "c"}
    assert events["a"].eventtime == 1720417833490 and events["a"].device_os == "ios" and events["a"].consent is True
    assert events["b"].eventtime == 1720417833490 and events["b"].event_name == "Café ☕"
    assert events["c"].eventtime is None
    assert sorted(r.line_no for r in feed.quarantined(classified).collect()) == [6, 7]
    q = ingest.feed_file_quality(df, spark.createDataFrame([], "object_key string, last_modified_utc timestamp, loaded_at_utc timestamp")).first()
    assert (q.n_lines, q.n_blank, q.n_bad, q.n_events, q.n_null_time, q.n_ids, q.loaded) == (7, 2, 2, 3, 1, 3, False)


def test_later_file_replaces_ids_and_keeps_its_duplicates(spark):
    # made-up feed files
    df = lines_df(spark, {"landing/f1.json.gz": [line("1"), line("2"), line("2"), line(None)], "landing/f2.json.gz": [line("1", value=9.0)]})
    events = ingest.normalize_feed_events(feed.read_event_feed(df))
    empty = spark.createDataFrame([], plans.EVENTS_SCHEMA)
    out = sorted((r.event_id or "", r.source_key) for r in ingest.apply_feed_files(empty, events).collect())
    assert out == [("", "landing/f1.json.gz"), ("1", "landing/f2.json.gz"), ("2", "landing/f1.json.gz"), ("2", "landing/f1.json.gz")]


def test_applying_a_file_again_changes_nothing(spark):
    # made-up feed files, one with events that have no id
    df = lines_df(spark, {"landing/f1.json.gz": [line(None), line("1")], "landing/f2.json.gz": [line(None), line(None), line("2")]})
    events = ingest.normalize_feed_events(feed.read_event_feed(df))
    once = ingest.apply_feed_files(spark.createDataFrame([], plans.EVENTS_SCHEMA), events)
    again = ingest.apply_feed_files(once, events.where("source_key = 'landing/f2.json.gz'"))
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    assert again.count() == 5


def test_cursor_and_unloaded_files(spark):
    df = lines_df(spark, {"landing/a.gz": [line("1")], "landing/b.gz": [line("2")], "landing/c.gz": [line("3")]})
    ledger = spark.createDataFrame(
        [("landing/b.gz", dt.datetime(2024, 7, 2, tzinfo=UTC), dt.datetime(2024, 7, 2, tzinfo=UTC))],
        "object_key string, last_modified_utc timestamp, loaded_at_utc timestamp",
    )
    assert ingest.load_cursor(ledger) == "landing/b.gz"
    assert [r.object_key for r in ingest.unloaded_files(df, "landing/b.gz").collect()] == ["landing/c.gz"]
    empty = ledger.limit(0)
    assert ingest.last_loaded_file(empty).first() == (None, None)
    assert ingest.unloaded_files(df, ingest.load_cursor(empty)).count() == 3


def test_load_publishes_then_records_and_replays_idempotently(spark, scratch, tmp_path):
    # made-up feed files; the second holds a deliberately cut-off line
    df = lines_df(spark, {"landing/a.gz": [line("1")], "landing/b.gz": [line("1", value=2.0), "{bad"]})
    tables = tmp_path / "tables"
    df.write.parquet(str(tables / "feed_lines.parquet"))
    spark.createDataFrame([], plans.LEDGER_SCHEMA).write.parquet(str(tables / "load_ledger.parquet"))
    paths = [f"{scratch}/events", f"{scratch}/ledger", f"{scratch}/quarantine"]
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    first = plans.load_event_feed(spark, str(tables), *paths, now)
    assert [(r.event_id, r.source_key) for r in first.collect()] == [("1", "landing/b.gz")]
    again = plans.load_event_feed(spark, str(tables), *paths, now)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in first.collect()]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_staged_csv_round_trip_is_exact(spark, scratch):
    # made-up event values exercising CSV quoting, NULL and empty text
    rows = [
        ("1", dt.datetime(2024, 7, 1, 1, 2, 3, 456000, tzinfo=UTC), "v,1", 'say "hi"', "line\nbreak", 0.1, "landing/a.json.gz"),
        ("2", None, "", None, "\\N", None, "landing/a.json.gz"),
        ("3", None, " x ", "Zoë", "", 1e-300, "landing/b.json.gz"),
    ]
    events = spark.createDataFrame(rows, plans.EVENTS_SCHEMA)
    feed.stage_csv(events.withColumn("staged_name", ingest.staged_name("source_key")), f"{scratch}/stage")
    back = feed.load_csv(spark, f"{scratch}/stage", plans.EVENTS_SCHEMA)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    names = {r[0] for r in events.select(ingest.staged_name("source_key")).collect()}
    assert names == {"a.json.csv", "b.json.csv"}


def test_feed_files_read_back_line_by_line(spark, scratch):
    import gzip
    import os

    landing = os.path.join(scratch, "landing", "events")
    os.makedirs(landing)
    # made-up feed files: one gzip with a blank and a cut-off line, one plain
    files = {
        "a.json.gz": [line("1"), "", '{"event_uid": "2", "eventtime": 17', line("3", event_name="Zoë")],
        "b.json.gz": [line("4")],
    }
    for name, texts in files.items():
        with gzip.open(os.path.join(landing, name), "wt", encoding="utf-8") as fh:
            fh.write("\n".join(texts) + "\n")
    listed = feed.list_feed_files(spark, os.path.join(scratch, "landing"))
    assert sorted(r.object_key for r in listed.collect()) == ["landing/events/a.json.gz", "landing/events/b.json.gz"]
    after = feed.list_feed_files(spark, os.path.join(scratch, "landing"), after="landing/events/a.json.gz")
    assert [r.object_key for r in after.collect()] == ["landing/events/b.json.gz"]
    paths = [os.path.join(landing, n) for n in files]
    lines = feed.read_feed_files(spark, paths, os.path.join(scratch, "landing"))
    got = sorted((r.object_key, r.line_no, r.line) for r in lines.collect())
    want = sorted((f"landing/events/{n}", i, t) for n, texts in files.items() for i, t in enumerate(texts, start=1))
    assert got == want
    parsed = feed.read_event_feed(lines)
    assert sorted(r.event_uid for r in parsed.collect()) == ["1", "3", "4"]


def test_loading_landed_files_twice_changes_nothing(spark, scratch):
    import gzip
    import os

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # made-up feed files; "{cut" is a deliberately corrupted line
    for name, texts in {"a.json.gz": [line("1"), line("2")], "b.json.gz": [line("1", value=5.0), "{cut"]}.items():
        with gzip.open(os.path.join(landing, name), "wt", encoding="utf-8") as fh:
            fh.write("\n".join(texts) + "\n")
    out = [f"{scratch}/events", f"{scratch}/ledger", f"{scratch}/quarantine"]
    first = sorted((r.event_id, r.source_key, r.value) for r in plans.load_event_files(spark, landing, *out).collect())
    assert first == [("1", "landing/b.json.gz", 5.0), ("2", "landing/a.json.gz", None)]
    again = sorted((r.event_id, r.source_key, r.value) for r in plans.load_event_files(spark, landing, *out).collect())
    assert again == first
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_reading_the_feed_can_write_its_quarantine(spark, scratch, tmp_path):
    # made-up feed file with one deliberately cut-off line
    df = lines_df(spark, {"landing/a.gz": [line("1"), '{"event_uid": "2"']})
    tables = tmp_path / "tables"
    df.write.parquet(str(tables / "feed_lines.parquet"))
    events = plans.read_event_feed(spark, str(tables), quarantine_path=f"{scratch}/q")
    assert [r.event_uid for r in events.collect()] == ["1"]
    bad = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.object_key, r.line_no) for r in bad] == [("landing/a.gz", 2)]


def test_a_load_is_recorded_once_also_after_a_stop(spark, scratch, monkeypatch):
    """Files sort otherwise than they were modified, so the cursor alone would load some again."""
    # made-up feed files, one with an event that has no id
    df = lines_df(spark, {"landing/a.gz": [line("1")], "landing/c.gz": [line(None), line("2"), "{cut"], "landing/b.gz": [line("1", value=3.0)]})
    landed = spark.createDataFrame([], plans.LEDGER_SCHEMA)
    out = [f"{scratch}/events", f"{scratch}/ledger", f"{scratch}/quarantine"]

    def load():
        return sorted(map(str, plans.load_feed_lines(spark, df, landed, *out).collect()))

    def stop(*_):
        raise RuntimeError("made-up failure")

    for module, step in ((plans, "overwrite_partitions"), (ingest, "merge_into_buckets"), (tables, "overwrite_partitions"), (plans, "append")):
        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            try:
                load()
            except RuntimeError:
                pass
    first = load()
    assert len(first) == 3
    assert load() == first and load() == first
    assert spark.read.parquet(out[1]).count() == 3
    assert spark.read.parquet(out[2]).count() == 1
