"""Beta-geometric/beta-Bernoulli (BG/BB) model maths as Spark column expressions.

Fader, Hardie and Shang (2010), *Customer-Base Analysis in a Discrete-Time Noncontractual
Setting*. A living customer buys in each period with probability p ~ Beta(a, b) and dies
between periods with probability t ~ Beta(g, d). Every gamma-function ratio of the paper
differs from a parameter by a whole number, so it is a rising factorial
(z)_k = z (z+1) ... (z+k-1), accumulated here as a sum of logs:

    S(j)  = (a)_x (b)_(j-x) / (a+b)_j * (d)_j / (g+d)_j
    L     = S(n) + sum[j = tx .. n-1] S(j) * g / (g+d+j)
    w(k)  = S(n)/L * (a+x)/(a+b+n) * (d+n)_k / (g+d+n)_k      P(purchase in period n+k)
    CE(h) = sum[k = 1 .. h] w(k)
    DERT  = w(1)/(1+r) * sum[j >= 0] (d+N+1)_j / (g+d+N+1)_j * (1+r)^(-j)

The sums run as ``aggregate`` over short integer sequences (at most n, h or the series length
terms), evaluated once per distinct purchase pattern, never per customer. L is accumulated
relative to its first term S(tx), so parameters far from 1 neither overflow nor underflow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    """A double column: a Column, a column name, or a number."""
    if isinstance(v, Column):
        return v
    return F.col(v) if isinstance(v, str) else F.lit(float(v))


def _i(v) -> Column:
    """An int column: a Column, a column name, or a number."""
    if isinstance(v, Column):
        return v.cast("int")
    return F.col(v).cast("int") if isinstance(v, str) else F.lit(int(v))


def _upto(count: Column) -> Column:
    """The array [0, 1, ..., count - 1], empty when count <= 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def log_likelihood(x, tx, n, a, b, g, d) -> Column:
    """Struct ``(log_s_n, log_likelihood)``: ln S(n) and ln L of a pattern (x, tx, n).

    L = S(tx) * [sum over j = tx..n-1 of r(j) g / (g+d+j) + r(n)] with r(j) = S(j) / S(tx).
    ln S(tx) is one sum of logs; r follows from the step ratio
    S(j+1)/S(j) = (b+j-x)/(a+b+j) * (d+j)/(g+d+j), which is below 1, so the bracket is a
    product-and-add loop that can neither overflow nor lose its leading terms.
    """
    x, tx, n = _i(x), _i(tx), _i(n)
    a, b, g, d = _c(a), _c(b), _c(g), _c(d)

    def head(acc, i):
        buy = F.when(i < x, F.ln(a + i)).otherwise(F.ln(b + i - x))
        return acc + buy - F.ln(a + b + i) + F.ln(d + i) - F.ln(g + d + i)

    log_s_tx = F.aggregate(_upto(tx), F.lit(0.0), head)

    def tail(acc, k):
        j = k + tx
        ratio = (b + j - x) / (a + b + j) * (d + j) / (g + d + j)
        return F.struct(
            (acc["r"] * ratio).alias("r"),
            (acc["total"] + acc["r"] * g / (g + d + j)).alias("total"),
        )

    init = F.struct(F.lit(1.0).alias("r"), F.lit(0.0).alias("total"))
    bracket = F.aggregate(_upto(n - tx), init, tail)
    log_r_n = F.ln(bracket["r"])
    return F.struct(
        (log_s_tx + log_r_n).alias("log_s_n"),
        (log_s_tx + F.ln(bracket["total"] + bracket["r"])).alias("log_likelihood"),
    )


def _alive_buy_prob(x, n, a, b, log_s_n, log_l) -> Column:
    """S(n)/L * (a+x)/(a+b+n): probability of being alive and buying, before the death terms."""
    return F.exp(log_s_n - log_l) * (a + x) / (a + b + n)


def expected_transactions(x, tx, n, a, b, g, d, horizon, lik: Column | None = None) -> Column:
    """CE(horizon): expected active periods among the next ``horizon`` (finite sum, so it is
    defined at g = 1 too). ``lik`` may pass a precomputed ``log_likelihood`` struct."""
    x, tx, n, h = _i(x), _i(tx), _i(n), _i(horizon)
    a, b, g, d = _c(a), _c(b), _c(g), _c(d)
    lik = log_likelihood(x, tx, n, a, b, g, d) if lik is None else lik
    p = _alive_buy_prob(x, n, a, b, lik["log_s_n"], lik["log_likelihood"])
    init = F.struct(F.lit(1.0).alias("r"), F.lit(0.0).alias("total"))

    def step(acc, i):
        r = acc["r"] * (d + n + i) / (g + d + n + i)
        return F.struct(r.alias("r"), (acc["total"] + r).alias("total"))

    return p * F.aggregate(_upto(h), init, step, lambda acc: acc["total"])


def series_terms(rate: float, tolerance: float = 1e-17) -> int:
    """Terms needed for the DERT series at a per-period discount ``rate``: every term ratio is
    below 1/(1+rate), so the tail after J terms is below ``tolerance`` relative."""
    if rate <= 0:
        raise ValueError("the discount rate must be positive")
    return int(math.ceil(math.log(tolerance) / -math.log1p(rate))) + 1


def residual_transactions(x, tx, n, a, b, g, d, rate: float, tail_n, lik: Column | None = None) -> Column:
    """DERT: present value at ``rate`` per period of all future expected transactions.

    ``tail_n`` is N in the series: the row's own n follows the paper (then DERT equals
    sum w(k)/(1+r)^k); a constant such as the largest n reproduces a common shortcut.
    """
    x, tx, n, big_n = _i(x), _i(tx), _i(n), _i(tail_n)
    a, b, g, d = _c(a), _c(b), _c(g), _c(d)
    lik = log_likelihood(x, tx, n, a, b, g, d) if lik is None else lik
    w1 = _alive_buy_prob(x, n, a, b, lik["log_s_n"], lik["log_likelihood"]) * (d + n) / (g + d + n)
    q = 1.0 / (1.0 + rate)
    init = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def step(acc, j):
        term = acc["term"] * (d + big_n + 1 + j) / (g + d + big_n + 1 + j) * F.lit(q)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(_upto(F.lit(series_terms(rate))), init, step, lambda acc: acc["total"])
    return w1 * F.lit(q) * total
