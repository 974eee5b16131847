"""Column expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import columns as C

UTC = dt.timezone.utc


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_query_param_rules(spark):
    rows = [
        ("utm_source=a&utm_medium=b",),
        ("UTM_SOURCE=x",),
        ("utm_source=&x=1",),
        ("x_utm_source=bad&utm_source=s",),
        ("utm_source=a%20b",),
        ("utm_source=café",),
        ("utm_source=utm_source=x&y",),
        (None,),
    ]
    got = one(spark, C.query_param("q", "utm_source"), rows, "q string")
    assert got == ["a", None, None, "bad", "a%20b", "café", "utm_source=x", None]


def test_utm_filter_is_a_single_character_wildcard(spark):
    rows = [("utm_source=a",), ("ref=xutmost",), ("UTM_SOURCE=a",), ("utm",), (None,)]
    assert one(spark, C.looks_like_utm("q"), rows, "q string") == [True, True, False, False, None]


def test_surrogate_key_separates_null_and_empty(spark):
    rows = [("a", None), ("a", ""), ("a", None)]
    keys = one(spark, C.surrogate_key("x", "y"), rows, "x string, y string")
    assert keys[0] == keys[2] and keys[0] != keys[1]
    assert all(len(k) == 32 for k in keys)


def test_hour_index_counts_boundaries(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 59, tzinfo=UTC), dt.datetime(2024, 1, 2, 10, 1, tzinfo=UTC))]
    diff = C.hour_index("b") - C.hour_index("a")
    assert one(spark, diff, rows, "a timestamp, b timestamp") == [24]


def test_to_pacific_and_parse(spark):
    rows = [("2024-03-10T10:30:00Z",), ("NaT",), (None,)]
    got = one(spark, C.to_pacific(C.parse_utc_text("t")), rows, "t string")
    assert got == [dt.datetime(2024, 3, 10, 3, 30), None, None]


def test_test_names(spark):
    rows = [
        ("not_null_orders_user_id", "user_id"),
        ("accepted_values_orders_status__received__failed", "status"),
        ("assert_finance_ok", None),
        ("unique_a.b_x", "a.b_x"),
        ("unique_orders_id", None),
    ]
    df = spark.createDataFrame(rows, "name string, column_name string")
    got = [tuple(r) for r in df.select(C.test_type("name"), C.tested_table("name", "column_name")).collect()]
    assert got == [
        ("Not Null", "orders"),
        ("Accepted Values", "orders"),
        ("Custom", "assert_finance_ok"),
        ("Unique", "unique_a.b_x".replace("unique_", "").replace("_a.b_x", "")),
        ("Unique", "orders_id"),
    ]


def test_normalize_flags_whole_cells_only(spark):
    df = spark.createDataFrame([("t", "f", 1), ("T", " t", 2), ("true", None, 3)], "a string, b string, n int")
    got = [tuple(r) for r in C.normalize_flags(df).collect()]
    assert got == [("true", "false", 1), ("T", " t", 2), ("true", None, 3)]


def test_pattern_key(spark):
    assert one(spark, C.pattern_key(F.lit(2), F.lit(5), F.lit(5)), [(1,)], "a int") == ["2_5_5"]
