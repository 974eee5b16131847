"""Physical-plan properties that matter at scale: no pair-generating joins, filters and column
selection reaching the scans, and early group limits for first-of-bucket logic."""

from __future__ import annotations

import pytest
from marketlens.operators import touches as tc
from marketlens.plans import lifetime
from marketlens.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hits(spark):
    return read_table(spark, data_dir("sf0.01"), "web_hits"), read_table(spark, data_dir("sf0.01"), "visitor_map")


def test_order_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(lifetime.successful_orders(spark, data_dir("sf0.01")))
    assert "EqualTo(status,received)" in plan
    assert "loaded_at_utc" not in plan and "_soft_deleted" not in plan


def test_first_hit_per_hour_is_limited_before_the_shuffle(spark):
    plan = plan_text(tc.utm_touches(*hits(spark)))
    assert "WindowGroupLimit" in plan
    assert "page_path" not in plan
