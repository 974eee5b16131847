"""Pipeline-health reporting for transformation-job runs.

Run lists and saved metadata responses are landed tables (``job_runs``, ``run_artifacts``).
Metadata documents are parsed with ``from_json`` against explicit schemas and flattened with
``inline``; times are ISO-8601 text parsed to instants, with Pacific wall-clock copies for the
dashboard.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import parse_utc_text, test_type, tested_table, to_pacific

log = logging.getLogger(__name__)

_S, _L, _B, _D = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType()
MODEL_FIELDS = [
    ("runId", "run_id", _L), ("jobId", "job_id", _L), ("uniqueId", "unique_id", _S), ("name", "name", _S),
    ("description", "description", _S), ("schema", "schema", _S), ("error", "error", _S), ("status", "status", _S),
    ("skip", "skip", _B), ("compileStartedAt", "compile_started_at", _S), ("compileCompletedAt", "compile_completed_at", _S),
    ("executeStartedAt", "execute_started_at", _S), ("executeCompletedAt", "execute_completed_at", _S),
    ("runGeneratedAt", "run_generated_at", _S), ("executionTime", "execution_time", _D), ("runElapsedTime", "run_elapsed_time", _D),
]
TEST_FIELDS = [
    ("runId", "run_id", _L), ("jobId", "job_id", _L), ("name", "name", _S), ("description", "description", _S),
    ("state", "state", _S), ("columnName", "column_name", _S), ("status", "status", _S), ("error", "error", _S),
    ("fail", "fail", _B), ("warn", "warn", _B), ("skip", "skip", _B),
]
MODEL_TIMES = ["compile_started_at", "compile_completed_at", "execute_started_at", "execute_completed_at", "run_generated_at"]


def _doc_schema(kind: str, fields) -> T.StructType:
    item = T.StructType([T.StructField(src, t) for src, _, t in fields])
    return T.StructType([T.StructField("data", T.StructType([T.StructField(kind, T.ArrayType(item))]))])


def latest_documents(artifacts: DataFrame, kind: str) -> DataFrame:
    """Per run, the ``kind`` document fetched last (ties: the greater text)."""
    docs = artifacts.where(F.col("kind") == kind)
    return docs.groupBy("run_id").agg(F.max_by("document", F.struct("fetched_at", "document")).alias("document"))


def _flatten(artifacts: DataFrame, kind: str, fields) -> DataFrame:
    docs = latest_documents(artifacts, kind)
    parsed = docs.select(F.from_json("document", _doc_schema(kind, fields)).alias("d"))
    items = parsed.select(F.inline(F.col(f"d.data.{kind}")))
    return items.select(*[F.col(src).alias(dst) for src, dst, _ in fields])


def skipped_documents(artifacts: DataFrame, kind: str) -> int:
    """Number of latest ``kind`` documents whose data is null or unparseable (they give no rows)."""
    docs = latest_documents(artifacts, kind)
    return docs.where(~_data_is_object("document")).count()


def _data_is_object(document) -> F.Column:
    data = F.get_json_object(document if not isinstance(document, str) else F.col(document), "$.data")
    return F.coalesce(F.ltrim(data).startswith("{"), F.lit(False))


def flatten_models(artifacts: DataFrame) -> DataFrame:
    """One row per model execution of each run's latest models document; times as instants."""
    rows = _flatten(artifacts, "models", MODEL_FIELDS)
    return rows.select(*[parse_utc_text(c).alias(c) if c in MODEL_TIMES else F.col(c) for c in rows.columns])


def flatten_tests(artifacts: DataFrame) -> DataFrame:
    """One row per data-test result of each run's latest tests document."""
    return _flatten(artifacts, "tests", TEST_FIELDS)


def classify_tests(tests: DataFrame) -> DataFrame:
    """Test type and tested table of each distinct (name, column_name)."""
    pairs = tests.select("name", "column_name").distinct()
    return pairs.select(
        "name", "column_name", test_type("name").alias("test_type"), tested_table("name", "column_name").alias("table_name")
    )


def recent_runs(runs: DataFrame, limit: int = 10, job_id: int | None = None, run_id: int | None = None) -> DataFrame:
    """The ``limit`` newest runs by created_at (ties: larger run_id), optionally of one job or
    one run id; a top-k, so no full sort of the run list is needed."""
    r = runs
    if job_id is not None:
        r = r.where(F.col("job_id") == F.lit(job_id))
    if run_id is not None:
        r = r.where(F.col("run_id") == F.lit(run_id))
    return r.orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(limit)


def latest_scheduled_run(runs: DataFrame, job_id: int, run_id: int | None = None, depth: int = 10) -> DataFrame:
    """The run to report: the given run id, else the scheduled run with the greatest
    should_start_at (ties: larger run_id) among the job's ``depth`` newest runs; may be empty."""
    if run_id is not None:
        return runs.where(F.col("run_id") == F.lit(run_id)).limit(1)
    last = recent_runs(runs, depth, job_id).where(F.col("is_scheduled"))
    return last.orderBy(F.col("should_start_at").desc(), F.col("run_id").desc()).limit(1)


def _run_context(run: DataFrame) -> DataFrame:
    started = parse_utc_text("started_at")
    return run.select("run_id", "href", started.alias("run_started_at"))


def run_details(run: DataFrame, models: DataFrame, now: dt.datetime) -> DataFrame:
    """Model status and timings of one run (``run`` holds at most one row), UTC and Pacific."""
    m = models.join(F.broadcast(_run_context(run)), "run_id")

    def pt(c):
        return to_pacific(c).alias(f"{c}_pt")

    return m.select(
        "run_id", "job_id", "unique_id", "name", "description", "schema", "error", "status", "skip",
        "compile_started_at", pt("compile_started_at"),
        "compile_completed_at", pt("compile_completed_at"),
        "execute_started_at", pt("execute_started_at"),
        "execute_completed_at", pt("execute_completed_at"),
        "execution_time",
        "run_started_at", pt("run_started_at"),
        "run_elapsed_time", "href",
        to_pacific(F.lit(now).cast("timestamp")).alias("updated_at_pt"),
    )


def run_test_results(run: DataFrame, tests: DataFrame, now: dt.datetime) -> DataFrame:
    """Data-test outcomes of one run with test type and tested table."""
    t = tests.join(F.broadcast(_run_context(run)), "run_id")
    return t.select(
        "run_id", "job_id", "name", "description", "state", "column_name", "status", "error", "fail", "warn", "skip",
        "href", "run_started_at",
        test_type("name").alias("test_type"), tested_table("name", "column_name").alias("table_name"),
        to_pacific("run_started_at").alias("run_started_at_pt"),
        to_pacific(F.lit(now).cast("timestamp")).alias("updated_at_pt"),
    )


def run_health_daily(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Daily health per job: runs, scheduled runs, model errors and skips, failed and warned
    tests, and runs without a models document whose data is an object.

    Models and tests are pre-aggregated per run before they meet the run list.
    """
    models = flatten_models(artifacts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_m"),
        F.count(F.when(F.col("status") == "error", 1)).alias("_me"),
        F.count(F.when(F.col("skip"), 1)).alias("_ms"),
    )
    tests = flatten_tests(artifacts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_t"),
        F.count(F.when(F.col("fail"), 1)).alias("_tf"),
        F.count(F.when(F.col("warn"), 1)).alias("_tw"),
    )
    with_models = (
        artifacts.where((F.col("kind") == "models") & _data_is_object("document"))
        .select("run_id").distinct().withColumn("_has_models", F.lit(True))
    )
    r = runs.select("run_id", "job_id", "created_at", "is_scheduled")
    r = r.join(models, "run_id", "left").join(tests, "run_id", "left").join(with_models, "run_id", "left")

    def z(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return r.groupBy(F.to_date("created_at").alias("day"), "job_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(F.col("is_scheduled"), 1)).alias("n_scheduled"),
        z("_m").alias("n_models"),
        z("_me").alias("n_model_errors"),
        z("_ms").alias("n_model_skipped"),
        z("_t").alias("n_tests"),
        z("_tf").alias("n_test_fail"),
        z("_tw").alias("n_test_warn"),
        F.count(F.when(F.col("_has_models").isNull(), 1)).alias("n_runs_without_models"),
    )


def slowest_models(models: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest executions per job (ties: unique_id, then run_id ascending).

    ``row_number() <= k`` lets the optimizer insert a per-partition group limit before the
    shuffle, so no task ever holds more than k rows of a job from each input partition.
    """
    timed = models.where(F.col("execution_time").isNotNull())
    w = Window.partitionBy("job_id").orderBy(F.col("execution_time").desc(), F.col("unique_id").asc(), F.col("run_id").asc())
    ranked = timed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("job_id", F.col("rank").cast("int"), "run_id", "unique_id", "execution_time")


def model_runtime_percentiles(models: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model: executions, approximate median and 95th percentile (values present in the
    data, rank error at most n / accuracy) and exact maximum; mergeable sketches per task."""
    timed = models.where(F.col("execution_time").isNotNull())
    q = F.percentile_approx("execution_time", [0.5, 0.95], accuracy)
    g = timed.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("n_runs"), q.alias("_q"), F.max("execution_time").alias("max_time")
    )
    return g.select("unique_id", "n_runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "max_time")
