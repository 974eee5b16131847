"""Fitting and scoring the BG/BB lifetime-value model on purchase-pattern counts.

The data enter only through ``pattern_counts`` (x, tx, n, count): at most one row per distinct
pattern, a number bounded by the calendar (T months give fewer than T^3/6 patterns), not by the
number of customers. Every objective evaluation is one Spark job over the cached patterns: the
candidate parameter sets are exploded onto the patterns, each (pattern, candidate) likelihood is
computed in the JVM and summed per candidate. Only one number per candidate comes back, so the
driver holds nothing but the optimiser's step.
"""

from __future__ import annotations

import itertools
import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import bgbb
from marketlens.session import shared_dir

log = logging.getLogger(__name__)

PARAMS = ("alpha", "beta", "gamma", "delta")
MAX_PATTERN_PARTITIONS = 64


def spread(patterns: DataFrame) -> DataFrame:
    """Round-robin a pattern table over up to ``MAX_PATTERN_PARTITIONS`` partitions.

    Pattern tables come out of aggregations that adaptive execution coalesces into one
    partition (they are small), which would run every per-pattern likelihood loop in a single
    task. The table is bounded by the calendar, so this shuffle is cheap.
    """
    n = min(patterns.sparkSession.sparkContext.defaultParallelism, MAX_PATTERN_PARTITIONS)
    return patterns.repartition(max(n, 1))


@dataclass(frozen=True)
class BgbbParams:
    alpha: float
    beta: float
    gamma: float
    delta: float

    def as_tuple(self) -> tuple[float, float, float, float]:
        return (self.alpha, self.beta, self.gamma, self.delta)


@dataclass(frozen=True)
class BgbbFit:
    params: BgbbParams
    neg_log_likelihood: float
    start_neg_log_likelihood: float
    converged: bool
    iterations: int


def with_likelihood(patterns: DataFrame, params: BgbbParams) -> DataFrame:
    """Adds ``log_likelihood`` (ln L) to each pattern row."""
    lik = bgbb.log_likelihood("x", "tx", "n", *params.as_tuple())
    return patterns.withColumn("log_likelihood", lik["log_likelihood"])


def _candidate_array(candidates) -> F.Column:
    """The candidates as one array-of-structs literal, parsed from a single SQL expression."""
    items = ", ".join(
        "named_struct('cid', {i}, {fields})".format(
            i=i, fields=", ".join(f"'{p}', CAST({float(v)!r} AS DOUBLE)" for p, v in zip(PARAMS, c))
        )
        for i, c in enumerate(candidates)
    )
    return F.expr(f"array({items})")


def _candidate_likelihood() -> F.Column:
    return bgbb.log_likelihood("x", "tx", "n", *[F.col(f"c.{p}") for p in PARAMS])["log_likelihood"]


def neg_log_likelihoods(patterns: DataFrame, candidates, likelihood: F.Column | None = None) -> DataFrame:
    """-sum(count * ln L) of the patterns at every candidate (alpha, beta, gamma, delta).

    Candidates are literals exploded onto each pattern row (a generator, bounded by the number
    of candidates), then summed per candidate: one row per candidate with ``cid`` its position.
    ``likelihood`` may pass a prebuilt ``ln L`` column over ``c.alpha`` .. ``c.delta``.
    """
    lik = _candidate_likelihood() if likelihood is None else likelihood
    c = patterns.select("x", "tx", "n", "count", F.explode(_candidate_array(candidates)).alias("c"))
    return c.groupBy(F.col("c.cid").alias("cid"), *[F.col(f"c.{p}").alias(p) for p in PARAMS]).agg(
        (-F.sum(F.col("count") * lik)).alias("neg_log_likelihood")
    )


def likelihood_grid(patterns: DataFrame, values=(0.5, 1.0, 2.0, 4.0)) -> DataFrame:
    """Negative log-likelihood at every combination of the values for the four parameters."""
    grid = list(itertools.product(values, repeat=4))
    return neg_log_likelihoods(spread(patterns), grid).drop("cid")


class _Objective:
    """Negative log-likelihood of the patterns, evaluated a batch of points per Spark job.

    The pattern table is checkpointed to the shared folder once (it is small and read by every
    evaluation), so a lost executor costs a re-read of that table, not a rerun of its lineage.
    """

    def __init__(self, patterns: DataFrame):
        shared_dir(patterns.sparkSession)
        self.patterns = spread(patterns.select("x", "tx", "n", "count")).checkpoint(eager=True).cache()
        self.likelihood = _candidate_likelihood()
        self.jobs = 0

    def __call__(self, points: list[np.ndarray]) -> np.ndarray:
        self.jobs += 1
        values = neg_log_likelihoods(self.patterns, [tuple(np.exp(p)) for p in points], self.likelihood)
        rows = values.select("cid", "neg_log_likelihood").collect()
        out = np.full(len(points), np.inf)
        for r in rows:
            v = r["neg_log_likelihood"]
            out[r["cid"]] = v if v is not None and math.isfinite(v) else np.inf
        return out

    def close(self):
        self.patterns.unpersist()


def _stencil(u: np.ndarray, h: float) -> list[np.ndarray]:
    pts = [u.copy()]
    eye = np.eye(4) * h
    for i in range(4):
        pts += [u + eye[i], u - eye[i]]
    for i, j in itertools.combinations(range(4), 2):
        for si, sj in itertools.product((1, -1), repeat=2):
            pts.append(u + si * eye[i] + sj * eye[j])
    return pts


def _derivatives(vals: np.ndarray, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = vals[0]
    g = np.zeros(4)
    hess = np.zeros((4, 4))
    for i in range(4):
        fp, fm = vals[1 + 2 * i], vals[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        hess[i, i] = (fp - 2 * f0 + fm) / (h * h)
    k = 9
    for i, j in itertools.combinations(range(4), 2):
        fpp, fpm, fmp, fmm = vals[k : k + 4]
        hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
        k += 4
    return f0, g, hess


def _trial_points(u, g, hess, free, lam, lo, hi) -> list[np.ndarray]:
    """Newton steps at three dampings and four step lengths, then three gradient steps, all
    clipped into the box; the first is the full, least damped Newton step."""
    trials = []
    idx = np.where(free)[0]
    hf = hess[np.ix_(idx, idx)]
    scale = max(1.0, float(np.abs(np.diag(hf)).max()))
    for damp in (lam, lam * 100, lam * 1e4):
        try:
            step = -np.linalg.solve(hf + damp * scale * np.eye(len(idx)), g[idx])
        except np.linalg.LinAlgError:
            continue
        for t in (1.0, 0.5, 0.25, 0.05):
            d = np.zeros(4)
            d[idx] = t * step
            trials.append(np.clip(u + d, lo, hi))
    gn = np.zeros(4)
    gn[idx] = g[idx] / max(np.linalg.norm(g[idx]), 1e-300)
    for s in (1.0, 0.1, 0.01):
        trials.append(np.clip(u - s * gn, lo, hi))
    return trials


def fit(
    patterns: DataFrame,
    start: tuple[float, float, float, float] = (1.0, 1.0, 1.0, 1.0),
    lower: float = 1e-4,
    upper: float = 1e4,
    max_iter: int = 100,
    rtol: float = 1e-12,
) -> BgbbFit:
    """Maximum-likelihood parameters within the box [lower, upper]^4.

    Projected, damped Newton on log-parameters with finite-difference derivatives. One Spark
    job per iteration evaluates a batch of trial steps (Newton steps at several dampings and
    step lengths, and gradient steps, clipped into the box) together with the 33-point stencil
    around the full Newton step, which is the step taken near the optimum; only when another
    trial wins does a second job evaluate its stencil. Parameters pushed against a bound by the
    gradient are held there. The search stops when the projected gradient is negligible
    relative to the objective, or no trial improves it by more than ``rtol`` relative.
    """
    lo, hi = math.log(lower), math.log(upper)
    h = 1e-3
    obj = _Objective(patterns)
    try:
        u = np.clip(np.log(np.asarray(start, dtype=float)), lo, hi)
        f, g, hess = _derivatives(obj(_stencil(u, h)), h)
        start_value = f
        lam = 1e-3
        converged = False
        it = 0
        for it in range(1, max_iter + 1):
            at_lo = (u <= lo + 1e-12) & (g > 0)
            at_hi = (u >= hi - 1e-12) & (g < 0)
            free = ~(at_lo | at_hi)
            pg = np.abs(g[free]).max() if free.any() else 0.0
            if pg <= 1e-8 * max(1.0, abs(f)):
                converged = True
                break
            trials = _trial_points(u, g, hess, free, lam, lo, hi)
            vals = obj(trials + _stencil(trials[0], h)[1:])
            tv = vals[: len(trials)]
            best = int(np.argmin(tv))
            if not tv[best] < f:
                converged = pg <= 1e-4 * max(1.0, abs(f))
                break
            gain = (f - tv[best]) / max(1.0, abs(f))
            u = trials[best]
            if best == 0:
                f, g, hess = _derivatives(np.concatenate([[tv[0]], vals[len(trials):]]), h)
            else:
                f, g, hess = _derivatives(obj(_stencil(u, h)), h)
            lam = max(lam / 10, 1e-9) if best < 4 else min(lam * 10, 1e6)
            if gain < rtol:
                converged = True
                break
        p = BgbbParams(*[float(v) for v in np.clip(np.exp(u), lower, upper)])
        log.info("bgbb fit: %s nll=%.6f start=%.6f converged=%s iterations=%d jobs=%d", p, f, start_value, converged, it, obj.jobs)
        return BgbbFit(p, float(f), float(start_value), bool(converged), it)
    finally:
        obj.close()


def fit_result_frame(spark, result: BgbbFit) -> DataFrame:
    """The fit as a one-row DataFrame."""
    p = result.params
    return spark.createDataFrame(
        [(p.alpha, p.beta, p.gamma, p.delta, result.neg_log_likelihood, result.start_neg_log_likelihood, result.converged)],
        "alpha double, beta double, gamma double, delta double, neg_log_likelihood double, "
        "start_neg_log_likelihood double, converged boolean",
    )


def standard_errors(patterns: DataFrame, params: BgbbParams, rel_step: float = 1e-3) -> list[tuple[str, float, float | None]]:
    """(parameter, estimate, standard error) from the inverse Hessian of the negative
    log-likelihood at ``params``; all errors are None when the Hessian is not positive definite.

    The Hessian comes from a 33-point central-difference stencil evaluated in one Spark job.
    """
    p = np.asarray(params.as_tuple())
    steps = rel_step * p
    obj = _Objective(patterns)
    try:
        # Evaluate the stencil in parameter space by handing the objective log-points.
        pts = [p.copy()]
        for i in range(4):
            e = np.zeros(4)
            e[i] = steps[i]
            pts += [p + e, p - e]
        for i, j in itertools.combinations(range(4), 2):
            for si, sj in itertools.product((1, -1), repeat=2):
                e = np.zeros(4)
                e[i], e[j] = si * steps[i], sj * steps[j]
                pts.append(p + e)
        vals = obj([np.log(q) for q in pts])
    finally:
        obj.close()
    f0 = vals[0]
    hess = np.zeros((4, 4))
    for i in range(4):
        hess[i, i] = (vals[1 + 2 * i] - 2 * f0 + vals[2 + 2 * i]) / steps[i] ** 2
    k = 9
    for i, j in itertools.combinations(range(4), 2):
        fpp, fpm, fmp, fmm = vals[k : k + 4]
        hess[i, j] = hess[j, i] = (fpp - fpm - fmp + fmm) / (4 * steps[i] * steps[j])
        k += 4
    try:
        np.linalg.cholesky(hess)
        errors = [float(math.sqrt(v)) for v in np.diag(np.linalg.inv(hess))]
    except np.linalg.LinAlgError:
        errors = [None] * 4
    return [(name, float(v), e) for name, v, e in zip(PARAMS, p, errors)]


def score_patterns(
    patterns: DataFrame,
    params: BgbbParams,
    horizon: int | None = None,
    rate: float | None = None,
    tail: str = "max",
    tail_n: int | None = None,
) -> DataFrame:
    """Adds ``ce`` (expected transactions in ``horizon`` periods) and/or ``dert`` (discounted
    residual transactions at ``rate``) per pattern.

    ``tail='max'`` uses the largest n of the table as N in the DERT series (a window maximum over
    the pattern table, which is bounded by the calendar), or ``tail_n`` when given (for scoring a
    subset of the patterns); ``tail='row'`` uses each row's own n.
    """
    a = params.as_tuple()
    out = spread(patterns).withColumn("_lik", bgbb.log_likelihood("x", "tx", "n", *a))
    if horizon is not None:
        out = out.withColumn("ce", bgbb.expected_transactions("x", "tx", "n", *a, horizon, lik=F.col("_lik")))
    if rate is not None:
        if tail == "max" and tail_n is not None:
            big_n = F.lit(int(tail_n))
        elif tail == "max":
            big_n = F.max("n").over(Window.partitionBy())
        elif tail == "row":
            big_n = F.col("n")
        else:
            raise ValueError("tail must be 'max' or 'row'")
        out = out.withColumn("dert", bgbb.residual_transactions("x", "tx", "n", *a, rate, big_n, lik=F.col("_lik")))
    return out.drop("_lik")
