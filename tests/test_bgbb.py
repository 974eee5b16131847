"""BG/BB maths against published values, laws of the model, and the fit on the donor table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import bgbb
from marketlens.operators import bgbb as model

P = (1.204, 0.750, 0.657, 2.783)
# (x, tx, n): ln L, CE(5), DERT row tail, DERT with N = 6 (published parameters, r = 0.1)
KNOWN_VALUES = {
    (0, 0, 6): (-1.167262, 0.072803, 0.114647, 0.114647),
    (1, 1, 6): (-2.288532, 0.085635, 0.134855, 0.134855),
    (3, 4, 6): (-5.059308, 1.034228, 1.628661, 1.628661),
    (6, 6, 6): (-2.182248, 3.752116, 5.908678, 5.908678),
    (0, 0, 1): (-0.690132, 0.871340, 1.251751, 1.507693),
    (1, 1, 1): (-0.696171, 2.576089, 3.700760, 4.457443),
    (2, 2, 3): (-2.395570, 1.437504, 2.160819, 2.361865),
}
# Donor table of Fader, Hardie and Shang (2010): tx -> {x: donors}, all with n = 6.
DONORS = {
    6: {6: 1203, 5: 728, 4: 512, 3: 357, 2: 234, 1: 129},
    5: {5: 335, 4: 284, 3: 225, 2: 173, 1: 119},
    4: {4: 240, 3: 181, 2: 155, 1: 78},
    3: {3: 322, 2: 255, 1: 129},
    2: {2: 613, 1: 277},
    1: {1: 1091},
    0: {0: 3464},
}


def donor_patterns(spark):
    rows = [(x, tx, 6, c) for tx, d in DONORS.items() for x, c in d.items()]
    return spark.createDataFrame(rows, "x int, tx int, n int, count long")


def test_known_values(spark):
    df = spark.createDataFrame(list(KNOWN_VALUES), "x int, tx int, n int").withColumn("lik", bgbb.log_likelihood("x", "tx", "n", *P))
    out = df.select(
        "x", "tx", "n", "lik.log_likelihood",
        bgbb.expected_transactions("x", "tx", "n", *P, 5, lik=F.col("lik")),
        bgbb.residual_transactions("x", "tx", "n", *P, 0.1, F.col("n"), lik=F.col("lik")),
        bgbb.residual_transactions("x", "tx", "n", *P, 0.1, F.lit(6), lik=F.col("lik")),
    ).collect()
    for r in out:
        expected = KNOWN_VALUES[(r[0], r[1], r[2])]
        for got, want in zip(r[3:], expected):
            assert got == pytest.approx(want, abs=2e-6)


def test_closed_form_breaks_at_gamma_one_but_the_sum_does_not(spark):
    df = spark.createDataFrame([(1, 1, 2)], "x int, tx int, n int")
    got = df.select(bgbb.expected_transactions("x", "tx", "n", 1, 1, 1, 1, 5)).first()[0]
    assert got == pytest.approx(0.530714, abs=1e-6)


@pytest.mark.parametrize("params", [P, (1e-4, 1e4, 1e4, 1e-4), (50.0, 0.3, 2.0, 0.01)])
def test_likelihoods_of_all_histories_sum_to_one(spark, params):
    n = 7
    rows = [(0, 0, n, 1)] + [(x, tx, n, math.comb(tx - 1, x - 1)) for tx in range(1, n + 1) for x in range(1, tx + 1)]
    df = spark.createDataFrame(rows, "x int, tx int, n int, c long")
    total = df.select(F.sum(F.col("c") * F.exp(bgbb.log_likelihood("x", "tx", "n", *params)["log_likelihood"]))).first()[0]
    assert total == pytest.approx(1.0, abs=1e-12)


def test_ce_bounded_and_row_dert_is_discounted_sum(spark):
    pats = [(x, tx, n) for n in range(0, 8) for tx in range(0, n + 1) for x in range(0, tx + 1) if (x == 0) == (tx == 0)]
    df = spark.createDataFrame(pats, "x int, tx int, n int").withColumn("lik", bgbb.log_likelihood("x", "tx", "n", *P))
    k = F.col("k")
    terms = df.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(400))))
    w = bgbb.expected_transactions("x", "tx", "n", *P, k, lik=F.col("lik")) - bgbb.expected_transactions("x", "tx", "n", *P, k - 1, lik=F.col("lik"))
    brute = terms.groupBy("x", "tx", "n").agg(F.sum(w / F.pow(F.lit(1.1), k)).alias("brute"))
    scored = df.select(
        "x", "tx", "n",
        bgbb.expected_transactions("x", "tx", "n", *P, 12, lik=F.col("lik")).alias("ce"),
        bgbb.residual_transactions("x", "tx", "n", *P, 0.1, F.col("n"), lik=F.col("lik")).alias("dert"),
    ).join(brute, ["x", "tx", "n"])
    for r in scored.collect():
        assert 0 <= r.ce <= 12
        assert r.dert == pytest.approx(r.brute, rel=1e-9)


def test_fit_reproduces_the_donor_estimates(spark):
    fit = model.fit(donor_patterns(spark))
    assert fit.converged
    assert fit.params.as_tuple() == pytest.approx(P, abs=1e-3)
    assert fit.neg_log_likelihood == pytest.approx(33225.5813, abs=1e-3)
    assert fit.start_neg_log_likelihood == pytest.approx(37231.9767, abs=1e-3)


def test_standard_errors_on_the_donor_table(spark):
    fit = model.fit(donor_patterns(spark))
    errors = [e for _, _, e in model.standard_errors(donor_patterns(spark), fit.params)]
    assert errors == pytest.approx([0.069, 0.029, 0.051, 0.321], abs=1e-3)


def test_grid_matches_pattern_likelihoods(spark):
    pats = donor_patterns(spark)
    grid = {tuple(r[:4]): r[4] for r in model.likelihood_grid(pats, values=(0.5, 2.0)).collect()}
    assert len(grid) == 16
    one = model.with_likelihood(pats, model.BgbbParams(0.5, 2.0, 0.5, 2.0)).select(F.sum(-F.col("count") * F.col("log_likelihood"))).first()[0]
    assert grid[(0.5, 2.0, 0.5, 2.0)] == pytest.approx(one, rel=1e-12)


def test_fit_reaches_the_box_edge_when_nobody_lapses(spark):
    # made-up patterns in which every customer bought in every period
    pats = spark.createDataFrame([(n, n, n, 100) for n in range(1, 8)], "x int, tx int, n int, count long")
    fit = model.fit(pats)
    corner = model.neg_log_likelihoods(pats, [(1e4, 1e-4, 1e-4, 1e4)]).first().neg_log_likelihood
    assert fit.converged
    assert all(1e-4 <= v <= 1e4 for v in fit.params.as_tuple())
    assert fit.neg_log_likelihood <= corner * (1 + 1e-6)
