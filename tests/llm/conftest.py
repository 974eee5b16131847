"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

# Columns named as the operators' own, which must not disturb them.
SCHEMA = "doc_id long, text string, row long, `group` string, size int, kept boolean, _row string, block int"


def make_docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "g", 2, None, "x", 3) for i, t in rows], SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: NULL, empty, blank, very long, non-ASCII, copies in other case, repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, long = text(60), text(30_000)
    near = base.split()
    near[30] = "changed"
    rows = [(1, None), (2, ""), (3, "   \n "), (4, base), (5, base.upper().replace("É", "é")), (6, " ".join(near)), (7, long), (8, long + " end")]
    rows += [(9, "Ünï  çode　\t日本語 😀 <|endoftext|> it's  \n \n x"), (10, "a" * 5000), (11, "one"), (12, "ONE"), (13, "\0 nul \x01 a\x01b  "), (14, base[:300])]
    rows += [(i, text(rng.randint(1, 200))) for i in range(20, 40)]
    return rows


def rows_moved(df) -> int:
    """How many rows the shuffles of ``df`` write when it runs."""
    df.collect()

    def written(plan) -> int:
        kind, total = plan.getClass().getSimpleName(), 0
        if kind == "AdaptiveSparkPlanExec":
            return written(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(plan.plan())
        if kind == "ShuffleExchangeExec":
            total = plan.metrics().apply("shuffleRecordsWritten").value()
        children = plan.children()
        return total + sum(written(children.apply(i)) for i in range(children.size()))

    return written(df._jdf.queryExecution().executedPlan())


@pytest.fixture()
def no_broadcasts(spark):
    """Joins are planned as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with unique ids."""
    return make_docs(spark, odd_rows()).repartition(5)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Also rows that repeat an id, with the same text and another, and rows without an id."""
    return make_docs(spark, [*odd_rows(), (4, odd_rows()[3][1]), (11, "two"), (None, "one"), (None, None)]).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])
