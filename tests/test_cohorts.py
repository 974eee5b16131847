"""Purchase patterns and the holdout split on hand-made activity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import cohorts as co


def m(month):
    return dt.date(2024, month, 1)


def activity(spark, rows):
    return spark.createDataFrame([(u, m(mo), Decimal("1"), 1) for u, mo in rows], "user_id long, month date, amount decimal(28,2), n_orders long")


def patterns(df, calendar=False):
    p = co.customer_patterns(df, co.period_index(df, calendar=calendar))
    return {r.user_id: (r.x, r.tx, r.n) for r in p.collect()}


def test_patterns_count_active_months(spark):
    a = activity(spark, [(1, 1), (1, 3), (1, 6), (2, 2), (3, 4), (3, 5)])
    assert patterns(a) == {1: (2, 5, 5), 2: (0, 0, 4), 3: (1, 1, 2)}


def test_months_without_activity_vanish_unless_calendar(spark):
    a = activity(spark, [(1, 1), (1, 3), (1, 6), (3, 4), (3, 5)])
    assert patterns(a)[1] == (2, 4, 4)
    assert patterns(a, calendar=True)[1] == (2, 5, 5)


def test_successful_orders_collapse_repeats(spark):
    t = dt.datetime
    rows = [
        (1, None, t(2024, 1, 5), None, "received"),
        (1, 7, t(2024, 1, 4), Decimal("3"), "received"),
        (2, None, t(2024, 1, 4), Decimal("3"), "received"),
        (3, 8, t(2024, 1, 4), Decimal("3"), "Received"),
    ]
    df = spark.createDataFrame(rows, "order_id long, user_id long, ordered_at_pt timestamp_ntz, amount decimal(18,2), status string")
    assert [tuple(r) for r in co.successful_orders(df).collect()] == [(1, 7, t(2024, 1, 4), Decimal("3.00"))]


def test_split_and_training_patterns(spark):
    # months 1..9 observed; 9 is incomplete, 4..8 holdout, 1..3 train, cohorts 1 and 2 eligible
    rows = [(1, 1), (1, 3), (1, 5), (2, 2), (3, 3), (3, 4), (4, 1), (4, 9)]
    a = activity(spark, rows + [(9, mo) for mo in range(1, 10)])
    roles = co.split_periods(co.period_index(a), first_cohort=m(1), holdout=5)
    r = {x.month.month: (x.role, x.eligible_cohort) for x in roles.collect()}
    assert r[9] == ("excluded", False) and r[4] == ("holdout", False) and r[3] == ("train", False)
    assert r[1] == ("train", True) and r[2] == ("train", True)
    split = co.train_test_split(a, roles)
    pats = {x.user_id: (x.x, x.tx, x.n) for x in co.training_users(split).collect()}
    assert pats == {1: (1, 2, 2), 2: (0, 0, 1), 4: (0, 0, 2), 9: (2, 2, 2)}
    actual = {x.user_id: x.holdout_transactions for x in co.holdout_actuals(split).collect()}
    assert actual == {1: 1, 2: 0, 4: 0, 9: 5}
    counts = co.pattern_counts(split)
    assert sum(x["count"] for x in counts.collect()) == 4


def test_order_matrix_has_one_column_per_month(spark):
    a = spark.createDataFrame(
        [(1, m(1), Decimal("5"), 1), (1, m(3), None, 1), (2, m(2), Decimal("7"), 2)],
        "user_id long, month date, amount decimal(28,2), n_orders long",
    )
    wide = co.order_matrix(a, [m(1), m(2), m(3)])
    assert wide.columns == ["user_id", "cohort_month", "t2024-01-01", "t2024-02-01", "t2024-03-01"]
    rows = {r.user_id: tuple(r)[1:] for r in wide.collect()}
    assert rows[1] == (m(1), Decimal("5.00"), None, None)
    assert rows[2] == (m(2), None, Decimal("7.00"), None)
