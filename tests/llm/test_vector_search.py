"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import vector_search

SCHEMA = "vec_id long, vector array<float>"


def brute_force(rows, queries, k):
    good = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()}
    out = []
    for q in queries:
        if q in good:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


def result(spark, rows, every, k=5):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return sorted(map(tuple, vector_search.top_k(df, df.where(f"vec_id % {every} = 0"), k).collect()))


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_matches_brute_force(spark, monkeypatch, spread):
    """Clustered vectors of unequal length, a common one, and rows that take no part."""
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 8))
    vectors = (centers[rng.integers(0, 12, 1500)] + spread * rng.normal(size=(1500, 8))) * rng.uniform(0.5, 2, (1500, 1))
    vectors[300:700] = vectors[300]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(10_000, None), (10_010, [None] * 8), (10_020, [float("nan")] * 8), (10_030, [float("inf")] * 8), (None, [1.0] * 8), (10_040, [])]
    assert result(spark, rows, 10) == brute_force(rows, range(0, 20_000, 10), 5)


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-1.0, 0.0])]
    assert result(spark, rows, 1) == brute_force(rows, range(3), 5)
    assert result(spark, rows[:1], 1) == [] == result(spark, [], 1)
