"""The value scores kept by the order streams, also when they are stopped at any point."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import cohorts as co
from marketlens.operators.bgbb import BgbbParams
from marketlens.sources.tables import read_table
from marketlens.streaming import lifetime
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

PARAMS = BgbbParams(1.204, 0.750, 0.657, 2.783)
ORDERS = "order_id long, user_id long, ordered_at_pt timestamp_ntz, amount decimal(18,2), status string"


def batch_activity(orders):
    return co.monthly_activity(co.successful_orders(orders)).select("user_id", "month", "amount")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_equal_the_batch_job(spark, scratch, scale):
    orders = read_table(spark, data_dir(scale), "shop_orders")
    ranked = orders.withColumn("_c", F.ntile(3).over(Window.orderBy("loaded_at_utc")))
    for i in range(3):
        ranked.where(F.col("_c") == i + 1).drop("_c").write.mode("append").parquet(f"{scratch}/landing")
        if i != 1:
            lifetime.clv_stream(spark, f"{scratch}/landing", orders.schema, f"{scratch}/state", max_files_per_trigger=2)
    expected = batch_activity(orders)
    assert_same_rows(spark_rows(lifetime.read_activity(spark, f"{scratch}/state")), spark_rows(expected))
    assert_same_rows(spark_rows(lifetime.read_scores(spark, f"{scratch}/state", PARAMS)), spark_rows(lifetime.activity_scores(expected, PARAMS)))


def order(order_id, user_id, month, amount):
    """A made-up order of 2024."""
    return order_id, user_id, dt.datetime(2024, month, 3), None if amount is None else Decimal(amount), "received"


# Copies of order 1 bring its amount, an earlier month and another user; order 4 opens a new month.
FIRST = [order(1, 7, 5, None), order(2, 7, 3, "10.00"), order(3, 8, 3, "4.50"), order(6, None, 2, "1.00")]
SECOND = [order(1, None, 4, "20.05"), order(4, 8, 6, "1.00"), order(1, 9, 5, "3.00"), order(2, 7, 3, "10.00"), order(5, 7, 4, None)]


class Stop(Exception):
    """A made-up failure of the driver."""


@pytest.mark.parametrize("stop", ["before changes", "after changes", "before customers", "in a customer", "before the end"])
def test_a_stop_changes_no_score(spark, scratch, monkeypatch, stop):
    def land(rows):
        spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        lifetime.clv_stream(spark, f"{scratch}/landing", spark.createDataFrame([], ORDERS).schema, f"{scratch}/state")

    land(FIRST)
    run()
    land(SECOND)
    with monkeypatch.context() as patch:
        writer = type(spark.range(1).write)
        write, wait, runs = writer.parquet, lifetime.run_available, []

        def failing_write(self, path, *args, **kwargs):
            if stop == "after changes":
                write(self, path, *args, **kwargs)
            raise Stop

        def failing_wait(query):
            runs.append(query)
            if len(runs) == 2 and stop == "before customers":
                query.stop()
                raise Stop
            wait(query)
            if len(runs) == 2 and stop == "before the end":
                raise Stop

        if stop.endswith("changes"):
            patch.setattr(writer, "parquet", failing_write)
        patch.setattr(lifetime, "run_available", failing_wait)
        if stop == "in a customer":
            patch.setattr(lifetime, "CustomerMonths", FailingCustomer)
        with pytest.raises(Exception):
            run()
    run()
    orders = spark.createDataFrame(FIRST + SECOND, ORDERS)
    got = sorted(map(tuple, lifetime.read_activity(spark, f"{scratch}/state").collect()))
    assert got == sorted(map(tuple, batch_activity(orders).collect()))
    patterns = {r.user_id: (r.x, r.tx, r.n) for r in lifetime.read_scores(spark, f"{scratch}/state", PARAMS).collect()}
    assert patterns == {7: (1, 1, 2), 8: (1, 2, 2), 9: (0, 0, 1)}


class FailingCustomer(lifetime.CustomerMonths):
    """Fails after the states of some customers have been updated."""

    def handleInputRows(self, key, rows, timerValues):
        yield from super().handleInputRows(key, rows, timerValues)
        if key[0] == 8:
            raise Stop
