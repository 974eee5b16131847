"""Property tests against plain-Python definitions: UTM parsing and filter, repeat detection,
the set-based feed upsert, and the batching of profile payloads."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions import columns as C
from marketlens.operators import ingest
from marketlens.operators.profiles import batch_payloads
from marketlens.operators.touches import flag_repeats

PIECES = ["utm_source=", "utm_medium=", "UTM_SOURCE=", "x_utm_source=", "&", "=", "a", "é", "%20", "utm", "_", "b&c"]


def parse(q, name):
    """Text after the first 'name=' up to the next '&'; None when absent or empty."""
    if q is None:
        return None
    i = q.find(name + "=")
    if i < 0:
        return None
    value = q[i + len(name) + 1:].split("&", 1)[0]
    return value or None


def looks_like_utm(q):
    if q is None:
        return None
    i = q.find("utm")
    while i >= 0:
        if i + 3 < len(q):
            return True
        i = q.find("utm", i + 1)
    return False


strings = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(strings, min_size=50, max_size=200))
def test_parsing_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = df.select(C.query_param("q", "utm_source"), C.query_param("q", "utm_medium"), C.looks_like_utm("q")).collect()
    for v, r in zip(values, got):
        assert (r[0], r[1], r[2]) == (parse(v, "utm_source"), parse(v, "utm_medium"), looks_like_utm(v))


HOUR = 3600


@st.composite
def hit_rows(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    rows = []
    for i in range(n):
        person = draw(st.sampled_from(["p1", "p2", None]))
        source = draw(st.sampled_from(["s", "t", None]))
        seconds = draw(st.integers(min_value=0, max_value=6 * 24 * HOUR))
        rows.append((i % 40, person, seconds, source))
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append((i % 40, person, seconds, source))
    return rows


def brute_flags(rows):
    """Whole-group definition: sort by (time, id); repeat when the previous row of the group is
    fewer than 24 hour boundaries back."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[3]), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[2], r[0]))
        for k, r in enumerate(members):
            prev = members[k - 1] if k else None
            out.append((r[0], r[1], r[3], prev is not None and r[2] // HOUR - prev[2] // HOUR < 24))
    return sorted(out, key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hit_rows())
def test_bucketed_repeat_flags_equal_whole_group_definition(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i, p, base + dt.timedelta(seconds=s), src) for i, p, s, src in rows],
        "event_id long, stitched_id string, event_time_utc timestamp, utm_source string",
    )
    got = sorted(
        (tuple(r) for r in flag_repeats(df).select("event_id", "stitched_id", "utm_source", "is_repeat").collect()), key=str
    )
    assert got == brute_flags(rows)


@st.composite
def feed_files(draw):
    n_files = draw(st.integers(min_value=1, max_value=5))
    files = {}
    for f in range(n_files):
        ids = draw(st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=0, max_size=6))
        files[f"landing/f{f}.gz"] = ids
    target = draw(st.lists(st.sampled_from(["a", "b", "e", None]), max_size=4))
    return target, files


def sequential_load(target, files):
    """Files one at a time in key order: delete rows whose id occurs in the file, insert its rows."""
    rows = [(i, "old") for i in target]
    for key in sorted(files):
        ids = {i for i in files[key] if i is not None}
        rows = [r for r in rows if r[0] is None or r[0] not in ids] + [(i, key) for i in files[key]]
    return sorted(rows, key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed_files())
def test_set_based_feed_upsert_equals_file_by_file_load(spark, case):
    target, files = case
    schema = "event_id string, event_time timestamp, visitor_id string, event_name string, page_url string, value double, source_key string"
    t = spark.createDataFrame([(i, None, None, None, None, None, "old") for i in target], schema)
    new = spark.createDataFrame([(i, None, None, None, None, None, k) for k, ids in files.items() for i in ids], schema)
    got = sorted(((r.event_id, r.source_key) for r in ingest.apply_feed_files(t, new).collect()), key=str)
    assert got == sequential_load(target, files)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=300)), min_size=1, max_size=400),
    st.integers(min_value=1, max_value=40),
)
def test_batches_hold_every_user_once_within_size(spark, user_ids, size):
    rows = spark.createDataFrame([(u, json.dumps({"id": u})) for u in user_ids], "user_id long, payload string")
    batches = batch_payloads(rows, size=size).collect()
    ids = [item["id"] for b in batches for item in json.loads(b.body)]
    assert sorted(ids) == sorted({u for u in user_ids if u is not None})
    assert all(1 <= b.n_profiles <= size for b in batches)
    assert len({b.batch_id for b in batches}) == len(batches)
