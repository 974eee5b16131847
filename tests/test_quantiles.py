"""Approximate quantiles against exact ranks computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from marketlens.operators import monitoring as mon
from marketlens.sources.tables import read_table
from tests.conftest import data_dir


def rank_distance(values, q, v):
    ordered = sorted(values)
    k = math.ceil(q * len(ordered))
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    return min(abs(r - k) for r in ranks) if ranks else math.inf


def test_runtime_percentiles_within_one_percent_of_rank(spark):
    models = mon.flatten_models(read_table(spark, data_dir("sf0.01"), "run_artifacts")).where(F.col("execution_time").isNotNull())
    groups = {}
    for r in models.select("unique_id", "execution_time").collect():
        groups.setdefault(r.unique_id, []).append(r.execution_time)
    for r in mon.model_runtime_percentiles(models).collect():
        vals = groups[r.unique_id]
        assert (r.n_runs, r.max_time) == (len(vals), max(vals))
        assert rank_distance(vals, 0.5, r.p50) <= 0.01 * len(vals)
        assert rank_distance(vals, 0.95, r.p95) <= 0.01 * len(vals)
