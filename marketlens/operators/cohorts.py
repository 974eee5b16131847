"""Purchase cohorts and the inputs of the lifetime-value model.

The model's unit of time is a calendar month (Pacific wall time) and its unit of activity a
month with at least one successful order. After ``monthly_activity`` every user holds at most
one row per month, so per-user windows below work on a bounded number of rows no matter how
often a reseller buys. Month dimensions (``period_index``, ``split_periods``) hold one row per
observed month, so ordering them globally and broadcasting them is bounded by the calendar,
not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import month_start, pattern_key

MONEY_SUM = "decimal(28,2)"


def collapse_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: the largest non-null user id, the earliest Pacific order time and
    the largest non-null amount. The rules are order-independent, so collapsing already
    collapsed rows together with new copies gives the same result as collapsing everything."""
    return orders.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("ordered_at_pt").alias("ordered_at_pt"),
        F.max("amount").alias("amount"),
    )


def successful_orders(orders: DataFrame) -> DataFrame:
    """One row per order with status exactly 'received' (repeats collapsed as in
    ``collapse_orders``); orders without a user id are dropped."""
    one = collapse_orders(orders.where(F.col("status") == "received"))
    return one.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "ordered_at_pt", "amount")


def monthly_activity(successful: DataFrame) -> DataFrame:
    """Spend and order count per user and Pacific month; a month with a NULL or 0 sum is still
    active."""
    return successful.groupBy("user_id", month_start("ordered_at_pt").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias("n_orders")
    )


def period_index(activity: DataFrame, calendar: bool = False) -> DataFrame:
    """Number the months 1..T in ascending order.

    By default only months with activity get a number; ``calendar=True`` numbers every calendar
    month from the first to the last active one.
    """
    if calendar:
        bounds = activity.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    else:
        months = activity.select("month").distinct()
    return months.select("month", F.row_number().over(Window.orderBy("month")).cast("int").alias("period"))


def user_cohorts(activity: DataFrame) -> DataFrame:
    """Cohort (first active month), number of active months and the cohort month's amount."""
    return activity.groupBy("user_id").agg(
        F.min("month").alias("cohort_month"),
        F.count(F.lit(1)).alias("n_active_months"),
        F.min_by("amount", "month").alias("first_amount"),
    )


def customer_patterns(activity: DataFrame, periods: DataFrame) -> DataFrame:
    """Frequency x, recency tx and opportunities n per user over the numbered months.

    For a user active in c months, first in period f and last in l: x = c - 1, tx = l - f,
    n = T - f, where T is the last period.
    """
    last = F.max("period").over(Window.partitionBy())
    numbered = F.broadcast(periods.withColumn("_t", last))
    a = activity.join(numbered, "month")
    p = a.groupBy("user_id").agg(
        F.min("month").alias("cohort_month"),
        F.count(F.lit(1)).alias("_c"),
        F.min("period").alias("_f"),
        F.max("period").alias("_l"),
        F.max("_t").alias("_t"),
    )
    return p.select(
        "user_id",
        "cohort_month",
        (F.col("_c") - 1).cast("int").alias("x"),
        (F.col("_l") - F.col("_f")).cast("int").alias("tx"),
        (F.col("_t") - F.col("_f")).cast("int").alias("n"),
    ).withColumn("pattern_key", pattern_key("x", "tx", "n"))


def split_periods(
    periods: DataFrame,
    first_cohort: dt.date,
    holdout: int = 5,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Label each observed month 'train', 'holdout' or 'excluded'.

    The last observed month is incomplete and excluded (with ``as_of``, months from ``as_of`` on
    are excluded instead). Of the rest, the last ``holdout`` months are the holdout; earlier
    months from ``first_cohort`` on train. ``eligible_cohort`` marks train months other than the
    last one, so every eligible cohort has at least one training opportunity. Adds
    ``train_period``, the 1-based number of a train month.
    """
    if as_of is None:
        kept = F.col("period") < F.max("period").over(Window.partitionBy())
    else:
        kept = F.col("month") < F.lit(as_of)
    p = periods.withColumn("_kept", kept)
    back = Window.partitionBy("_kept").orderBy(F.col("month").desc())
    p = p.withColumn("_from_end", F.row_number().over(back))
    role = (
        F.when(~F.col("_kept"), F.lit("excluded"))
        .when(F.col("_from_end") <= holdout, F.lit("holdout"))
        .when(F.col("month") >= F.lit(first_cohort), F.lit("train"))
        .otherwise(F.lit("excluded"))
    )
    p = p.withColumn("role", role)
    is_train = F.col("role") == "train"
    p = p.withColumn("train_period", F.when(is_train, F.row_number().over(Window.partitionBy("role").orderBy("month"))))
    last_train = F.max(F.when(is_train, F.col("month"))).over(Window.partitionBy())
    p = p.withColumn("eligible_cohort", is_train & (F.col("month") < last_train))
    return p.select("month", "period", "role", "eligible_cohort", F.col("train_period").cast("int"))


def train_test_split(activity: DataFrame, roles: DataFrame) -> DataFrame:
    """Training and holdout activity of users whose first month (over the full history) is an
    eligible cohort, each row carrying the user's pattern over the train months only.

    Train months are numbered 1..T'; for a user active in c train months, first f and last l:
    x = c - 1, tx = l - f, n = T' - f (so n >= 1). Activity in excluded months is dropped.
    """
    dims = F.broadcast(
        roles.select(
            "month",
            "role",
            "eligible_cohort",
            "train_period",
            F.max("train_period").over(Window.partitionBy()).alias("_t_train"),
        )
    )
    a = activity.join(dims, "month")
    user = Window.partitionBy("user_id")
    a = a.withColumn("_cohort_ok", F.min_by("eligible_cohort", "month").over(user))
    a = a.where(F.col("_cohort_ok"))
    tp = F.col("train_period")
    a = (
        a.withColumn("_c", F.count(tp).over(user))
        .withColumn("_f", F.min(tp).over(user))
        .withColumn("_l", F.max(tp).over(user))
    )
    a = a.where(F.col("role").isin("train", "holdout"))
    return a.select(
        "user_id",
        "month",
        "role",
        "amount",
        (F.col("_c") - 1).cast("int").alias("x"),
        (F.col("_l") - F.col("_f")).cast("int").alias("tx"),
        (F.col("_t_train") - F.col("_f")).cast("int").alias("n"),
    )


def training_users(split: DataFrame) -> DataFrame:
    """One row per training user with the training pattern."""
    return split.select("user_id", "x", "tx", "n").dropDuplicates(["user_id"])


def pattern_counts(split: DataFrame) -> DataFrame:
    """Users per training pattern (x, tx, n), the model's sufficient statistic."""
    users = training_users(split)
    return (
        users.groupBy("x", "tx", "n")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("x", "tx", "n", pattern_key("x", "tx", "n").alias("pattern_key"), "count")
    )


def order_patterns(patterns: DataFrame) -> DataFrame:
    """Report order of a pattern table: n, tx, x, all descending."""
    return patterns.orderBy(F.col("n").desc(), F.col("tx").desc(), F.col("x").desc())


def select_cohort(patterns: DataFrame, roles: DataFrame, cohort: dt.date) -> DataFrame:
    """Training patterns of one cohort: within training, n = T' - (the cohort's train number)
    identifies it. Empty when the cohort month is not an eligible cohort."""
    t_train = F.max("train_period").over(Window.partitionBy())
    cohort_n = roles.select(
        "month", "eligible_cohort", (t_train - F.col("train_period")).cast("int").alias("n")
    ).where((F.col("month") == F.lit(cohort)) & F.col("eligible_cohort"))
    return patterns.join(F.broadcast(cohort_n.select("n")), "n", "left_semi").select("x", "tx", "n", "count")


def holdout_actuals(split: DataFrame) -> DataFrame:
    """Active holdout months and their revenue per training user (0 when inactive)."""
    hold = F.col("role") == "holdout"
    return split.groupBy("user_id", "x", "tx", "n").agg(
        F.count(F.when(hold, F.lit(1))).alias("holdout_transactions"),
        F.coalesce(F.sum(F.when(hold, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("holdout_revenue"),
    )


def expected_amounts(split: DataFrame) -> DataFrame:
    """Mean month amount over each training user's active train months (NULL amounts skipped)."""
    train_amount = F.when(F.col("role") == "train", F.col("amount"))
    return split.groupBy("user_id").agg(F.avg(train_amount).cast("double").alias("expected_amount"))


def _with_cohort(activity: DataFrame) -> DataFrame:
    user = Window.partitionBy("user_id")
    a = activity.withColumn("cohort_month", F.min("month").over(user))
    return a.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))


def cohort_revenue_by_month(activity: DataFrame) -> DataFrame:
    """Active users and revenue of each cohort in every month it was active."""
    return _with_cohort(activity).groupBy("cohort_month", "month", "months_since").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Share of each cohort active k months after acquisition, for every k up to the last
    observed month (months without activity give 0).

    The cells (cohort x month offset) are bounded by the calendar, so the last month is a
    window maximum over them and the full grid is generated per cohort with ``explode``.
    """
    cells = _with_cohort(activity).groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("n_active")
    )
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    cells = cells.withColumn("_last", last)
    sizes = cells.where(F.col("months_since") == 0)
    grid = sizes.select(
        "cohort_month",
        F.col("n_active").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int"))).alias("months_since"),
    )
    out = grid.join(cells.drop("_last"), ["cohort_month", "months_since"], "left").withColumn(
        "n_active", F.coalesce("n_active", F.lit(0)).cast("long")
    )
    return out.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def order_matrix(activity: DataFrame, months: list[dt.date]) -> DataFrame:
    """Wide user x month spend matrix, one column ``tYYYY-MM-DD`` per observed month, plus the
    cohort month. ``months`` lists the columns (one per observed month)."""
    user = Window.partitionBy("user_id")
    a = activity.withColumn("cohort_month", F.min("month").over(user))
    label = F.concat(F.lit("t"), F.col("month").cast("string"))
    values = [f"t{m.isoformat()}" for m in months]
    return a.withColumn("_col", label).groupBy("user_id", "cohort_month").pivot("_col", values).agg(F.first("amount"))


def cohort_value_curve(activity: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort member k months after acquisition, for every k up to the
    last observed month: the empirical lifetime-value curve of each cohort.

    Built on the cohort retention grid (bounded by the calendar), so months without activity
    carry the running total forward; the running sum is a window over one cohort's months.
    """
    cells = _with_cohort(activity).groupBy("cohort_month", "months_since").agg(F.sum("amount").alias("_revenue"))
    grid = cohort_retention(activity).select("cohort_month", "months_since", "cohort_size")
    j = grid.join(cells, ["cohort_month", "months_since"], "left")
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("_revenue").over(running), F.lit(0)).cast(MONEY_SUM)
    return j.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        total.alias("cumulative_revenue"),
        (total.cast("double") / F.col("cohort_size")).alias("cumulative_revenue_per_member"),
    )
