"""Atomic publish and key upserts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from marketlens.sources.tables import merge_into_buckets, overwrite_partitions, publish, read_published, read_stored, upsert_by_key


def test_publish_versions_and_reads_the_newest(spark, scratch):
    assert read_published(spark, f"{scratch}/t") is None
    publish(spark.createDataFrame([(1,)], "a int"), f"{scratch}/t")
    publish(spark.createDataFrame([(2,), (3,)], "a int"), f"{scratch}/t")
    assert sorted(r.a for r in read_published(spark, f"{scratch}/t").collect()) == [2, 3]


def test_upsert_replaces_keys_keeps_update_repeats_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "null")], "id long, v string")
    updates = spark.createDataFrame([(1, "new"), (1, "new"), (None, "u")], "id long, v string")
    once = upsert_by_key(target, updates, ["id"])
    twice = upsert_by_key(once, updates, ["id"])
    expected = sorted([(1, "new"), (1, "new"), (2, "old"), (None, "null"), (None, "u")], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expected + [(None, "u")], key=str)


def test_partitions_without_new_rows_are_left_alone(spark, scratch):
    path = f"{scratch}/p"
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, "k")
    overwrite_partitions(spark.createDataFrame([(2, "c")], "k int, v string"), path, "k")
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [(1, "a"), (2, "c")]


def files(path):
    """Data files of a bucketed table by bucket."""
    return {folder.name: sorted(f.name for f in folder.iterdir() if f.suffix == ".parquet") for folder in Path(path).glob("bucket=*")}


def test_a_small_update_writes_only_its_buckets(spark, scratch):
    def upsert(rows):
        updates = spark.createDataFrame(rows, "id long, v string")
        merge_into_buckets(updates, f"{scratch}/t", F.col("id"), lambda stored, new: upsert_by_key(stored, new, ["id"]))
        return {r.id: r.v for r in read_stored(spark, f"{scratch}/t", updates.schema).collect()}

    assert upsert([(i, "old") for i in range(500)]) == dict.fromkeys(range(500), "old")
    before = files(f"{scratch}/t")
    assert len(before) == 64
    assert upsert([(7, "new"), (1000, "new")]) == {i: "old" for i in range(500)} | {7: "new", 1000: "new"}
    after = files(f"{scratch}/t")
    hashed = spark.createDataFrame([(7,), (1000,)], "id long").select(F.pmod(F.xxhash64("id"), F.lit(64)))
    assert {bucket for bucket in after if after[bucket] != before[bucket]} == {f"bucket={r[0]}" for r in hashed.collect()}


def test_an_update_reads_only_its_buckets(spark, scratch):
    rows = spark.range(500).withColumn("v", F.lit("old"))
    merge_into_buckets(rows, f"{scratch}/t", F.col("id"), lambda _, new: new)
    plans = []

    def merge(stored, new):
        plans.append(stored._jdf.queryExecution().executedPlan().toString())
        return upsert_by_key(stored, new, ["id"])

    merge_into_buckets(rows.where("id = 7"), f"{scratch}/t", F.col("id"), merge)
    assert "PartitionFilters: [isnotnull(bucket" in plans[0]
