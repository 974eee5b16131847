"""Customer value scores kept current as orders land, with fixed model parameters.

Two streams run one after the other, and Spark's state store keeps what each of them knows:

* ``orders``: one state per order. A repeated delivery may differ in NULLs and even in the user, so
  all copies of an order are resolved here, by the rules of the batch job.
* ``customers``: one state per customer, the amounts of all months with an order. A changed order
  updates the state of its customer, whose new months are appended to a log of versions.

The state is committed together with a stream's progress, and the log takes each micro-batch once, so
a stop at any point loses and doubles nothing. Changes of an order can be applied again, and in any
order, without harm. Scores depend on the months observed anywhere, since a new month gives every
customer one more opportunity; they are computed from the latest months of all customers when read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marketlens.functions.columns import month_start
from marketlens.operators import cohorts as co
from marketlens.operators import forecast as fc
from marketlens.operators.bgbb import BgbbParams
from marketlens.session import ship_package
from marketlens.streaming.common import run_available

# One change of an order for one of the users it was ever delivered with: the month as a number of
# months, the amount in cents, and whether the order is this user's (it belongs to the largest id).
CHANGES = "user_id long, order_id long, month int, cents long, owned boolean"
# The latest months of a customer, oldest first; the amount is NULL in a month without any.
CUSTOMERS = "user_id long, version long, months array<int>, cents array<long>"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_changes(orders: DataFrame) -> DataFrame:
    """Successful orders with all copies resolved, one row per user that any copy names."""
    resolved = (
        orders.where(F.col("status") == "received")
        .groupBy("order_id")
        .agg(
            F.collect_set("user_id").alias("users"),
            F.max("user_id").alias("owner"),
            F.min("ordered_at_pt").alias("ordered_at_pt"),
            F.max("amount").alias("amount"),
        )
    )
    month = month_start("ordered_at_pt")
    return resolved.withColumn("user_id", F.explode("users")).select(
        "user_id",
        "order_id",
        (F.year(month) * 12 + F.month(month) - 1).alias("month"),
        (F.col("amount") * 100).cast("long").alias("cents"),
        (F.col("user_id") == F.col("owner")).alias("owned"),
    )


class CustomerMonths(StatefulProcessor):
    """The months of one customer, from the changes of their orders.

    Orders are kept one by one, so that a change replaces what the order added before; a customer
    with very many orders never has them read all at once.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._orders = handle.getMapState("orders", "order_id long", "month int, cents long, owned boolean")
        self._months = handle.getValueState("months", "version long, months array<int>, orders array<long>, priced array<long>, cents array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        version, *columns = self._months.get() if self._months.exists() else (0, [], [], [], [])
        totals = {month: list(counts) for month, *counts in zip(*columns)}
        for batch in rows:
            for order_id, month, cents, owned in zip(batch["order_id"].tolist(), batch["month"].tolist(), batch["cents"], batch["owned"].tolist()):
                new = (month, None if pd.isna(cents) else int(cents), owned)
                if self._orders.containsKey((order_id,)):
                    old = tuple(self._orders.getValue((order_id,)))
                    # As all copies together: the earliest month and the largest amount, and an order that went
                    # to another user stays there.
                    prices = [c for c in (old[1], new[1]) if c is not None]
                    new = (min(old[0], new[0]), max(prices, default=None), old[2] and new[2])
                    if new == old:
                        continue
                    self._add(totals, old, -1)
                self._add(totals, new, 1)
                self._orders.updateValue((order_id,), new)
        months = sorted(month for month, (orders, _, _) in totals.items() if orders)
        orders, priced, cents = ([totals[m][i] for m in months] for i in range(3))
        self._months.update((version + 1, months, orders, priced, cents))
        amounts = [c if n else None for c, n in zip(cents, priced)]
        yield pd.DataFrame({"user_id": [key[0]], "version": [version + 1], "months": [months], "cents": [amounts]})

    @staticmethod
    def _add(totals: dict[int, list[int]], order: tuple[int, int | None, bool], sign: int) -> None:
        month, cents, owned = order
        if owned:
            total = totals.setdefault(month, [0, 0, 0])
            total[0] += sign
            total[1] += sign * (cents is not None)
            total[2] += sign * (cents or 0)

    def close(self) -> None:
        pass


def clv_stream(spark: SparkSession, orders_dir: str, orders_schema: T.StructType, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every landed order file that ``state_dir`` has not seen, then stop.

    Run it again after more files land or after a failure. ``read_scores`` returns the scores.
    """
    ship_package(spark)
    reader = spark.readStream.schema(orders_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = f"{state_dir}/changes"

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(changes)

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB)
    try:
        orders = order_changes(reader.parquet(orders_dir)).writeStream.outputMode("update").foreachBatch(log_changes)
        run_available(orders.option("checkpointLocation", f"{state_dir}/orders-progress").trigger(availableNow=True).start())
        customers = (
            spark.readStream.schema(CHANGES)
            .parquet(changes)
            .groupBy("user_id")
            .transformWithStateInPandas(CustomerMonths(), CUSTOMERS, "Append", "None")
            .writeStream.option("checkpointLocation", f"{state_dir}/customers-progress")
            .trigger(availableNow=True)
        )
        run_available(customers.start(f"{state_dir}/customers", format="parquet"))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def read_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """Amounts per customer and month, from the latest version of each customer the stream has logged."""
    log = spark.read.schema(CUSTOMERS).parquet(f"{state_dir}/customers")
    latest = log.groupBy("user_id").agg(F.max_by(F.arrays_zip("months", "cents"), "version").alias("active"))
    active = latest.select("user_id", F.inline("active"))
    return active.select(
        "user_id",
        F.make_date((F.col("months") / 12).cast("int"), F.col("months") % 12 + 1, F.lit(1)).alias("month"),
        (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast(co.MONEY_SUM).alias("amount"),
    )


def activity_scores(activity: DataFrame, params: BgbbParams, horizon: int = 5, rate: float = 0.1) -> DataFrame:
    """customer_value over all observed months (none dropped) for every user with a successful
    order: patterns over the full history, expected amount the mean non-null monthly amount."""
    users = co.customer_patterns(activity, co.period_index(activity)).select("user_id", "x", "tx", "n")
    amounts = activity.groupBy("user_id").agg(F.avg("amount").cast("double").alias("expected_amount"))
    return fc.customer_value(users, amounts, params, horizon, rate, "max")


def read_scores(spark: SparkSession, state_dir: str, params: BgbbParams) -> DataFrame:
    """Scores of all customers as of the orders taken in so far."""
    return activity_scores(read_activity(spark, state_dir), params)
