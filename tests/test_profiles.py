"""Change detection, payloads, batching, delivery retries and the sync on hand-made profiles."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlens.operators import profiles as pf
from marketlens.plans import profiles as plans
from marketlens.sources.snapshots import read_snapshot, write_snapshot

UTC = dt.timezone.utc
SCHEMA = (
    "user_id long, name string, email string, created_at_utc timestamp, is_customer string, n_purchases long, "
    "last_purchase_utc timestamp, total_revenue double, clv double, cac double, persona string, updated_at_utc timestamp, key string"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def profile(uid, key, name="Ann"):
    """A made-up profile row (name and e-mail are invented for the test)."""
    return (uid, name, f"u{uid}@example.org", T0, "t", 1, None, 1.0, None, 2.0, None, T0, key)


def snapshots(spark):
    previous = spark.createDataFrame([profile(1, "a"), profile(2, "b"), profile(3, "c")], SCHEMA)
    current = spark.createDataFrame([profile(1, "a"), profile(2, "x"), profile(4, "d"), profile(5, None)], SCHEMA)
    return current, previous


def test_changes_and_next_snapshot(spark):
    current, previous = snapshots(spark)
    changed = pf.detect_changes(current, previous)
    assert sorted(r.user_id for r in changed.collect()) == [2, 4, 5]
    nxt = pf.advance_snapshot(previous, changed)
    assert sorted((r.user_id, r.key) for r in nxt.collect()) == [(1, "a"), (2, "x"), (3, "c"), (4, "d"), (5, None)]
    assert pf.detect_changes(current, nxt).select("user_id").collect() == [(5,)]


def test_payload_envelope(spark):
    current, previous = snapshots(spark)
    p = {r.user_id: json.loads(r.payload) for r in pf.payloads(pf.detect_changes(current, previous), "tok").collect()}
    env = p[2]
    assert set(env) == {"$token", "$distinct_id", "$ip", "$set"}
    assert env["$token"] == "tok" and env["$ip"] == "0" and env["$distinct_id"] == 2
    assert env["$set"]["Is Customer"] == "true" and env["$set"]["CLV"] is None and "key" not in env["$set"]
    assert env["$set"]["Internal User ID"] == 2 and len(env["$set"]) == 12


def test_batches_hold_each_user_once_and_at_most_size(spark):
    rows = spark.createDataFrame([(i, json.dumps({"id": i})) for i in range(1, 48)] + [(None, "{}"), (3, json.dumps({"id": 3}))], "user_id long, payload string")
    batches = pf.batch_payloads(rows, size=5).collect()
    ids = [item["id"] for b in batches for item in json.loads(b.body)]
    assert sorted(ids) == list(range(1, 48))
    assert all(1 <= b.n_profiles <= 5 and b.n_profiles == len(json.loads(b.body)) for b in batches)
    assert len({b.batch_id for b in batches}) == len(batches)


class Replies:
    """Made-up endpoint replies, one status per call."""

    def __init__(self, statuses):
        self.statuses = list(statuses)

    def __call__(self, body):
        return self.statuses.pop(0)


def test_retry_rules():
    waits = []
    status, attempts = pf.deliver_one("[]", Replies([429, 503, 200]), pf.RetryPolicy(), sleep=waits.append)
    assert (status, attempts) == (200, 3) and len(waits) == 2 and 3 <= waits[0] <= 7 and 5 <= waits[1] <= 9
    with pytest.raises(pf.DeliveryError):
        pf.deliver_one("[]", Replies([500] * 6), pf.RetryPolicy(), sleep=waits.append)
    with pytest.raises(pf.DeliveryError):
        pf.deliver_one("[]", Replies([400, 200]), pf.RetryPolicy(), sleep=waits.append)


def always(status):
    def send(body):
        return status

    return send


def test_failed_delivery_leaves_the_snapshot(spark, scratch):
    current, previous = snapshots(spark)
    write_snapshot(previous, f"{scratch}/snap")
    with pytest.raises(Exception):
        plans.sync(current, previous, always(400), f"{scratch}/snap", f"{scratch}/outbox", "tok")
    kept = read_snapshot(spark, f"{scratch}/snap", previous.schema)
    assert sorted(r.user_id for r in kept.collect()) == [1, 2, 3]


def test_sync_advances_and_a_second_run_sends_only_null_keys(spark, scratch):
    current, previous = snapshots(spark)
    rows, _ = plans.sync(current, previous, always(200), f"{scratch}/snap", f"{scratch}/outbox", "tok")
    assert sorted(r.user_id for r in rows.collect()) == [2, 4, 5]
    nxt = read_snapshot(spark, f"{scratch}/snap", previous.schema)
    assert sorted(r.user_id for r in nxt.collect()) == [1, 2, 3, 4, 5]
    rows2, _ = plans.sync(current, nxt, always(200), f"{scratch}/snap", f"{scratch}/outbox", "tok")
    assert [r.user_id for r in rows2.collect()] == [5]
    assert spark.read.parquet(f"{scratch}/outbox/receipts").count() == 2


def test_snapshot_round_trip_is_exact(spark, scratch):
    # made-up names exercising pipes, quotes, line breaks, trailing spaces, NULL and empty text
    rows = [profile(1, "k", name="a|b \"q\"\nc  "), profile(2, "k", name=""), profile(3, None, name=None), profile(4, "\\N", name="Zoë\\")]
    df = spark.createDataFrame(rows, SCHEMA)
    write_snapshot(df, f"{scratch}/snap")
    back = read_snapshot(spark, f"{scratch}/snap", df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


class Recorder:
    """A made-up endpoint that notes each body it accepts in a file and rejects those of some users."""

    def __init__(self, path, rejected=()):
        self.path, self.rejected = path, rejected

    def __call__(self, body):
        users = sorted(p["$distinct_id"] for p in json.loads(body))
        if set(users) & set(self.rejected):
            return 400
        with open(self.path, "a") as file:
            file.write(f"{users[0]}\n")
        return 200

    def accepted(self):
        with open(self.path) as file:
            return sorted(map(int, file))


def test_a_failed_delivery_goes_on_where_it_stopped(spark, scratch):
    previous = spark.createDataFrame([profile(i, "old") for i in range(1, 9)], SCHEMA)
    current = spark.createDataFrame([profile(i, "new") for i in range(1, 8)], SCHEMA)
    later = spark.createDataFrame([profile(i, "newer" if i == 2 else "new") for i in range(1, 8)], SCHEMA)
    out = [f"{scratch}/snap", f"{scratch}/outbox", "tok"]
    first, second = Recorder(f"{scratch}/first", rejected=[3, 6]), Recorder(f"{scratch}/second")
    with pytest.raises(pf.DeliveryError):
        plans.sync(current, previous, first, *out, batch_size=1)
    assert read_snapshot(spark, out[0], previous.schema) is None
    assert first.accepted() == [1, 2, 4, 5, 7]
    rows, following = plans.sync(later, previous, second, *out, batch_size=1)
    assert second.accepted() == [2, 3, 6]
    assert [r.user_id for r in rows.collect()] == [2]
    assert {r.user_id: r.key for r in following.collect()} == {**dict.fromkeys(range(1, 8), "new"), 2: "newer", 8: "old"}
    third = Recorder(f"{scratch}/third")
    plans.sync(later, following, third, *out, update_all=True, batch_size=1)
    assert third.accepted() == [1, 2, 3, 4, 5, 6, 7]


def test_a_new_property_is_null_in_rows_kept_from_the_old_snapshot(spark, scratch):
    previous = spark.createDataFrame([profile(1, "a"), profile(2, "b")], SCHEMA)
    write_snapshot(previous.drop("persona"), f"{scratch}/snap")
    current = spark.createDataFrame([profile(1, "a")], SCHEMA).select("user_id", F.lit(True).alias("is_new"), *previous.columns[1:])
    before = read_snapshot(spark, f"{scratch}/snap", current.schema)
    rows, following = plans.sync(current, before, always(200), f"{scratch}/snap", f"{scratch}/outbox", "tok", update_all=True)
    assert rows.count() == 1 and following.columns == current.columns
    assert {r.user_id: (r.is_new, r.key, r.name) for r in following.collect()} == {
        1: (True, "a", current.first().name), 2: (None, "b", previous.where("user_id = 2").first().name)
    }
