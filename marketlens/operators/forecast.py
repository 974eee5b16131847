"""Turning BG/BB scores into customer values, revenue forecasts and calibration reports.

Scores are computed once per distinct purchase pattern (a table bounded by the calendar) and
broadcast back onto customers. Forecast totals never expand customers by horizon: customers'
expected amounts are first summed per pattern, and only the pattern table is expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.bgbb import BgbbParams, score_patterns, spread
from marketlens.functions import bgbb

PATTERN = ["x", "tx", "n"]


def customer_value(
    users: DataFrame,
    amounts: DataFrame,
    params: BgbbParams,
    horizon: int = 5,
    rate: float = 0.1,
    tail: str = "max",
    tail_n: int | None = None,
) -> DataFrame:
    """Per user: expected transactions CE(horizon), DERT, expected amount, expected revenue
    (CE x amount) and residual value (DERT x amount); NULL amounts give NULL values.

    ``users`` holds (user_id, x, tx, n); ``amounts`` holds (user_id, expected_amount).
    ``tail_n`` fixes N of the DERT series when only some users are scored.
    """
    patterns = users.select(*PATTERN).distinct()
    scores = score_patterns(patterns, params, horizon=horizon, rate=rate, tail=tail, tail_n=tail_n)
    scored = users.join(F.broadcast(scores), PATTERN).join(amounts, "user_id", "left")
    return scored.select(
        "user_id",
        "x",
        "tx",
        "n",
        F.col("ce").alias("expected_transactions"),
        "dert",
        "expected_amount",
        (F.col("ce") * F.col("expected_amount")).alias("expected_revenue"),
        (F.col("dert") * F.col("expected_amount")).alias("residual_value"),
    )


def revenue_by_horizon(users: DataFrame, amounts: DataFrame, params: BgbbParams, horizon: int = 5) -> DataFrame:
    """Cumulative predicted revenue for h = 1..horizon, and its monthly increments.

    sum over users of CE(h) x expected_amount = sum over patterns of CE(h) x (sum of the
    pattern's users' amounts), so users are summed per pattern first (NULL amounts add nothing).
    """
    per_pattern = (
        users.join(amounts, "user_id", "left")
        .groupBy(*PATTERN)
        .agg(F.sum("expected_amount").alias("_amount"))
        .where(F.col("_amount").isNotNull())
    )
    a = params.as_tuple()
    expanded = spread(per_pattern).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    expanded = expanded.withColumn("_lik", bgbb.log_likelihood("x", "tx", "n", *a))
    ce = bgbb.expected_transactions("x", "tx", "n", *a, F.col("h"), lik=F.col("_lik"))
    sums = expanded.groupBy("h").agg(F.sum(ce * F.col("_amount")).alias("rev_pred_cuml"))
    hs = per_pattern.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("h"))
    out = hs.join(sums, "h", "left").withColumn("rev_pred_cuml", F.coalesce("rev_pred_cuml", F.lit(0.0)))
    prev = F.lag("rev_pred_cuml", 1, 0.0).over(Window.orderBy("h"))
    return out.select(F.col("h").cast("int"), "rev_pred_cuml", (F.col("rev_pred_cuml") - prev).alias("rev_pred"))


def actual_revenue_by_month(split: DataFrame, roles: DataFrame) -> DataFrame:
    """Holdout revenue per holdout month from training users (0 when nobody was active)."""
    months = roles.where(F.col("role") == "holdout").select("month")
    rev = split.where(F.col("role") == "holdout").groupBy("month").agg(F.sum("amount").alias("_rev"))
    return months.join(rev, "month", "left").select(
        "month", F.coalesce("_rev", F.lit(0)).cast("decimal(28,2)").alias("rev_actual")
    )


def forecast_vs_actual(by_horizon: DataFrame, actual: DataFrame) -> DataFrame:
    """Monthly and cumulative predicted and actual revenue; the h-th holdout month is horizon h.
    Both inputs hold one row per holdout month, so the windows are bounded."""
    numbered = actual.withColumn("h", F.row_number().over(Window.orderBy("month")))
    j = numbered.join(by_horizon, "h", "left")
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "month",
        "rev_pred",
        "rev_pred_cuml",
        F.col("rev_actual").cast("double").alias("rev_actual"),
        F.sum(F.col("rev_actual").cast("double")).over(running).alias("rev_actual_cuml"),
    ).orderBy("month")


def revenue_forecast_total(users: DataFrame, amounts: DataFrame, actuals: DataFrame, params: BgbbParams, horizon: int = 5) -> DataFrame:
    """One row: predicted revenue over the horizon, actual holdout revenue and the residual
    (actual - predicted). The two totals are combined by a union and one global aggregate."""
    pred = revenue_by_horizon(users, amounts, params, horizon).where(F.col("h") == horizon)
    pred = pred.select(F.col("rev_pred_cuml").alias("rev_pred"), F.lit(None).cast("double").alias("rev_actual"))
    act = actuals.select(F.lit(None).cast("double").alias("rev_pred"), F.col("holdout_revenue").cast("double").alias("rev_actual"))
    tot = pred.unionByName(act).agg(
        F.coalesce(F.sum("rev_pred"), F.lit(0.0)).alias("rev_pred"),
        F.coalesce(F.sum("rev_actual"), F.lit(0.0)).alias("rev_actual"),
    )
    return tot.withColumn("residual", F.col("rev_actual") - F.col("rev_pred"))


def calibration(actuals: DataFrame, params: BgbbParams, by: str, horizon: int = 5) -> DataFrame:
    """Users, actual and predicted holdout transactions (total and per user) per value of
    ``by`` ('x' for frequency, 'tx' for recency)."""
    patterns = actuals.select(*PATTERN).distinct()
    scores = score_patterns(patterns, params, horizon=horizon)
    scored = actuals.join(F.broadcast(scores), PATTERN)
    g = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("holdout_transactions").cast("long").alias("actual"),
        F.sum("ce").alias("predicted"),
    )
    return g.select(
        by,
        "n_users",
        "actual",
        "predicted",
        (F.col("actual") / F.col("n_users")).alias("actual_per_user"),
        (F.col("predicted") / F.col("n_users")).alias("predicted_per_user"),
    )
