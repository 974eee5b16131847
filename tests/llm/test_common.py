"""Joins of a wide table with few rows."""

from __future__ import annotations

import pytest

from marketlens.llm import common
from tests.llm.conftest import rows_moved


@pytest.mark.parametrize("most_bits", [common.MOST_BITS, common.BITMAP_BITS], ids=["sparse", "full"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_few_equals_a_plain_join(spark, no_broadcasts, monkeypatch, how, most_bits):
    monkeypatch.setattr(common, "MOST_BITS", most_bits)
    docs = spark.createDataFrame([(i, None if i % 7 else f"text {i}") for i in [-(2**63), *range(-50, 3000), 2**63 - 1]], "row long, text string")
    few = spark.range(-60, 6000, 3).selectExpr("id AS row", "id * 2 AS twice")
    for some in (few, few.limit(0)):
        key = lambda rows: sorted(map(str, rows))
        assert key(common.join_few(docs, some, "row", how).collect()) == key(docs.join(some, "row", how).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_few_leaves_rows_without_a_match_where_they_are(spark, no_broadcasts, how):
    docs = spark.range(20_000).selectExpr("id AS row", "'text' AS text")
    few = spark.range(0, 20_000, 200).selectExpr("id AS row", "1 AS found")
    assert rows_moved(common.join_few(docs, few, "row", how)) < 2000
