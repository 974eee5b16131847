"""Jobs that maintain a table write it, and jobs read their inputs anew each time."""

from __future__ import annotations

import pytest

from marketlens.plans import lifetime, monitoring, touches
from marketlens.sources.tables import read_published
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "job", [ monitoring.run_details, monitoring.run_test_results, touches.utm_touches]
)
def test_job_returns_the_stored_rows(spark, scratch, job):
    rows = job(spark, data_dir("sf0.001"), target=f"{scratch}/table")
    stored = read_published(spark, f"{scratch}/table")
    assert stored.columns == rows.columns and stored.count() == rows.count()
    assert rows.exceptAll(stored).isEmpty()
    assert job(spark, data_dir("sf0.001")).count() == stored.count()


def test_replaced_orders_are_read_again(spark, scratch):
    table = f"{scratch}/shop_orders.parquet"
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet")
    users = [r.user_id for r in orders.where("status = 'received' AND user_id IS NOT NULL").select("user_id").distinct().orderBy("user_id").limit(8).collect()]
    orders.where(orders.user_id.isin(users[:4])).write.parquet(table)
    lifetime.order_matrix(spark, scratch).count()
    before = lifetime.monthly_activity(spark, scratch).select("user_id").distinct().count()
    orders.where(orders.user_id.isin(users)).write.mode("overwrite").parquet(table)
    after = lifetime.monthly_activity(spark, scratch).select("user_id").distinct().count()
    assert (before, after) == (4, 8)


def test_redelivered_orders_are_attributed_once(spark):
    rows = touches.last_touch_attribution(spark, data_dir("sf0.01")).select("order_id").collect()
    assert len(rows) == len(set(rows))
