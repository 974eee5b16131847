"""Lifetime-value jobs: cohorts, purchase patterns, the BG/BB model, scores and the holdout
backtest of its revenue forecast.

Defaults: training cohorts from 2022-01, a five-month holdout after dropping the incomplete
last month, and - where a job runs with fixed model parameters - the published BG/BB
estimates of Fader, Hardie and Shang (2010), alpha 1.204, beta 0.750, gamma 0.657,
delta 2.783.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bgbb as model
from marketlens.operators import cohorts as co
from marketlens.operators import forecast as fc
from marketlens.operators.bgbb import BgbbParams
from marketlens.session import fresh_dir, utc_session
from marketlens.sources.tables import publish, read_table, replace_table

log = logging.getLogger(__name__)

FIRST_COHORT = dt.date(2022, 1, 1)
HOLDOUT = 5
HORIZON = 5
RATE = 0.1
# Published BG/BB estimates (alpha, beta, gamma, delta) used as fixed parameters.
PUBLISHED = BgbbParams(1.204, 0.750, 0.657, 2.783)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "shop_orders").select("order_id", "user_id", "ordered_at_pt", "amount", "status")


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.monthly_activity(co.successful_orders(_orders(spark, tables_dir)))


def _split(spark, tables_dir, first_cohort=FIRST_COHORT, holdout=HOLDOUT, as_of=None):
    activity = _activity(spark, tables_dir)
    roles = co.split_periods(co.period_index(activity), first_cohort, holdout, as_of)
    return activity, roles, co.train_test_split(activity, roles)


def successful_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful orders, one row per order id."""
    return co.successful_orders(_orders(spark, tables_dir))


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and orders per customer and Pacific month."""
    return _activity(spark, tables_dir)


def period_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observed months numbered 1..T."""
    return co.period_index(_activity(spark, tables_dir))


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's cohort month, active months and first-month amount."""
    return co.user_cohorts(_activity(spark, tables_dir))


def order_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide customer x month spend matrix (one column per observed month) with the cohort."""
    activity = _activity(spark, tables_dir)
    months = [r["month"] for r in co.period_index(activity).orderBy("month").collect()]
    return co.order_matrix(activity, months)


def customer_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency, recency and opportunities of each customer over the whole history."""
    activity = _activity(spark, tables_dir)
    return co.customer_patterns(activity, co.period_index(activity))


def split_periods(spark: SparkSession, tables_dir: str, first_cohort=FIRST_COHORT, holdout=HOLDOUT, as_of=None) -> DataFrame:
    """Observed months labelled train, holdout or excluded, with the eligible cohorts."""
    activity = _activity(spark, tables_dir)
    roles = co.split_periods(co.period_index(activity), first_cohort, holdout, as_of)
    return roles.drop("train_period")


def holdout_split_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and holdout activity of eligible cohorts with each user's training pattern."""
    return _split(spark, tables_dir)[2]


def pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training customers per purchase pattern, ordered by n, tx, x descending."""
    return co.order_patterns(co.pattern_counts(_split(spark, tables_dir)[2]))


def select_cohort_patterns(spark: SparkSession, tables_dir: str, cohort: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """The training patterns of one cohort."""
    _, roles, split = _split(spark, tables_dir)
    return co.select_cohort(co.pattern_counts(split), roles, cohort)


def holdout_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training customer's active holdout months and holdout revenue."""
    return co.holdout_actuals(_split(spark, tables_dir)[2])


def expected_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training customer's mean spend per active training month."""
    return co.expected_amounts(_split(spark, tables_dir)[2])


def pattern_likelihoods(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """ln L of each training pattern at fixed parameters."""
    patterns = co.pattern_counts(_split(spark, tables_dir)[2]).select("x", "tx", "n", "count")
    return model.with_likelihood(patterns, params)


def likelihood_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative log-likelihood of the training patterns on a 4^4 parameter grid."""
    patterns = co.pattern_counts(_split(spark, tables_dir)[2])
    return model.likelihood_grid(patterns)


def _training_patterns(spark, tables_dir) -> DataFrame:
    return co.pattern_counts(_split(spark, tables_dir)[2])


def fit_bgbb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood BG/BB parameters of the training patterns, as one row."""
    result = model.fit(_training_patterns(spark, tables_dir))
    return model.fit_result_frame(spark, result)


def bgbb_standard_errors(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Parameter, estimate and standard error from the likelihood's curvature."""
    rows = model.standard_errors(_training_patterns(spark, tables_dir), params)
    return spark.createDataFrame(rows, "parameter string, estimate double, std_error double")


def conditional_expected_transactions(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED, horizon: int = HORIZON) -> DataFrame:
    """Expected active months in the next ``horizon`` for each training pattern."""
    patterns = _training_patterns(spark, tables_dir).select("x", "tx", "n", "count")
    return model.score_patterns(patterns, params, horizon=horizon)


def residual_transaction_value(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED, rate: float = RATE, tail: str = "max") -> DataFrame:
    """Discounted expected residual transactions of each training pattern."""
    patterns = _training_patterns(spark, tables_dir).select("x", "tx", "n", "count")
    return model.score_patterns(patterns, params, rate=rate, tail=tail)


def customer_value(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Per training customer: expected purchases, revenue and residual lifetime value."""
    split = _split(spark, tables_dir)[2]
    return fc.customer_value(co.training_users(split), co.expected_amounts(split), params, HORIZON, RATE, "max")


def actual_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout revenue per holdout month from training customers."""
    _, roles, split = _split(spark, tables_dir)
    return fc.actual_revenue_by_month(split, roles)


def revenue_by_horizon(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Cumulative predicted revenue of training customers for horizons 1..5."""
    split = _split(spark, tables_dir)[2]
    return fc.revenue_by_horizon(co.training_users(split), co.expected_amounts(split), params, HORIZON)


def revenue_forecast_total(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Predicted against actual holdout revenue of training customers."""
    split = _split(spark, tables_dir)[2]
    return fc.revenue_forecast_total(
        co.training_users(split), co.expected_amounts(split), co.holdout_actuals(split), params, HORIZON
    )


def forecast_vs_actual(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Monthly and cumulative predicted and actual holdout revenue at fixed parameters."""
    _, roles, split = _split(spark, tables_dir)
    by_h = fc.revenue_by_horizon(co.training_users(split), co.expected_amounts(split), params, HORIZON)
    return fc.forecast_vs_actual(by_h, fc.actual_revenue_by_month(split, roles))


def calibration_by_frequency(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Predicted against actual holdout transactions per training frequency x."""
    return fc.calibration(co.holdout_actuals(_split(spark, tables_dir)[2]), params, "x", HORIZON)


def calibration_by_recency(spark: SparkSession, tables_dir: str, params: BgbbParams = PUBLISHED) -> DataFrame:
    """Predicted against actual holdout transactions per training recency tx."""
    return fc.calibration(co.holdout_actuals(_split(spark, tables_dir)[2]), params, "tx", HORIZON)


def clv_backtest(
    spark: SparkSession,
    tables_dir: str,
    first_cohort: dt.date = FIRST_COHORT,
    holdout: int = HOLDOUT,
    as_of: dt.date | None = None,
    params_target: str | None = None,
) -> DataFrame:
    """Fit the model on training months and compare its monthly forecast with the holdout.

    The fitted parameters and whether the search converged are logged and published as a one-row
    table at ``params_target`` (by default a fresh folder in the shared one).
    """
    _, roles, split = _split(spark, tables_dir, first_cohort, holdout, as_of)
    result = model.fit(co.pattern_counts(split))
    log.info("clv_backtest fit %s converged=%s", result.params, result.converged)
    publish(model.fit_result_frame(spark, result), params_target or fresh_dir(spark, "clv-parameters"))
    by_h = fc.revenue_by_horizon(co.training_users(split), co.expected_amounts(split), result.params, holdout)
    return fc.forecast_vs_actual(by_h, fc.actual_revenue_by_month(split, roles))


def lifetime_users(activity: DataFrame) -> DataFrame:
    """Patterns over all observed months but the incomplete last one, without the users whose
    cohort is the last kept month; carries each user's mean non-null monthly amount."""
    periods = co.period_index(activity)
    last = periods.agg(F.max("period")).first()[0]
    kept = activity.join(F.broadcast(periods.where(F.col("period") < F.lit(last))), "month", "left_semi")
    users = co.customer_patterns(kept, co.period_index(kept)).where(F.col("n") > 0)
    amounts = kept.groupBy("user_id").agg(F.avg("amount").cast("double").alias("expected_amount"))
    return users.join(amounts, "user_id")


def customer_lifetime_scores(
    spark: SparkSession,
    tables_dir: str,
    horizon: int = 12,
    rate: float = RATE,
    target: str | None = None,
    params_target: str | None = None,
) -> DataFrame:
    """Expected purchases over ``horizon`` months and residual lifetime value of every customer,
    from a model fitted on the full purchase history; publishes scores and parameters."""
    users = lifetime_users(_activity(spark, tables_dir))
    counts = users.groupBy("x", "tx", "n").agg(F.count(F.lit(1)).alias("count"))
    result = model.fit(counts)
    log.info("customer_lifetime_scores fit %s converged=%s", result.params, result.converged)
    scores = fc.customer_value(
        users.select("user_id", "x", "tx", "n"), users.select("user_id", "expected_amount"), result.params, horizon, rate, "max"
    )
    out = scores.select(
        "user_id", "x", "tx", "n", "expected_transactions", "dert", "expected_amount",
        F.col("residual_value").alias("clv"),
    )
    publish(model.fit_result_frame(spark, result), params_target or fresh_dir(spark, "clv-parameters"))
    return replace_table(out, target, "clv-scores")


def cohort_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and active customers of each cohort in every later month."""
    return co.cohort_revenue_by_month(_activity(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort active k months after acquisition."""
    return co.cohort_retention(_activity(spark, tables_dir))


def cohort_value_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue per cohort member by months since acquisition."""
    return co.cohort_value_curve(_activity(spark, tables_dir))
