"""Run choice and metadata flattening on hand-made runs and documents."""

from __future__ import annotations

import datetime as dt
import json

from marketlens.operators import monitoring as mon

UTC = dt.timezone.utc
RUNS = "run_id long, job_id long, href string, created_at timestamp, should_start_at timestamp, started_at string, is_scheduled boolean"
ARTIFACTS = "run_id long, kind string, fetched_at timestamp, document string"


def at(day, hour=0):
    return dt.datetime(2024, 7, day, hour, tzinfo=UTC)


def runs(spark):
    rows = [(i, 1, f"h{i}", at(i), at(i) if i % 3 else None, f"2024-07-{i:02d}T01:00:00Z", i % 3 != 0) for i in range(1, 15)]
    rows.append((99, 2, "h99", at(20), at(20), "2024-07-20T01:00:00Z", True))
    return spark.createDataFrame(rows, RUNS)


def test_recent_and_latest_scheduled(spark):
    r = runs(spark)
    assert [x.run_id for x in mon.recent_runs(r, 3, job_id=1).collect()] == [14, 13, 12]
    assert mon.latest_scheduled_run(r, 1).first().run_id == 14
    assert mon.latest_scheduled_run(r, 1, run_id=3).first().run_id == 3
    only_manual = r.where(r.run_id.isin(3, 6))
    assert mon.latest_scheduled_run(only_manual, 1).count() == 0


def model(uid, status="success", skip=False, execute=1.5, started="2024-07-01T00:00:01Z"):
    return {
        "runId": 5, "jobId": 1, "uniqueId": uid, "name": uid, "description": None, "schema": "s", "error": None,
        "status": status, "skip": skip, "compileStartedAt": "2024-07-01T00:00:00Z", "compileCompletedAt": "not a time",
        "executeStartedAt": started, "executeCompletedAt": None, "runGeneratedAt": "2024-07-01T00:00:09.5Z",
        "executionTime": execute, "runElapsedTime": 9.0,
    }


def test_latest_document_wins_and_bad_documents_give_no_rows(spark):
    # made-up metadata responses: a refetch, a null-data error response and a truncated text
    docs = [
        (5, "models", at(1, 1), json.dumps({"data": {"models": [model("a")]}})),
        (5, "models", at(1, 2), json.dumps({"data": {"models": [model("a", "error"), model("b", skip=True, execute=None, started=None)]}})),
        (6, "models", at(1, 2), json.dumps({"data": None, "errors": [{"message": "x"}]})),
        (7, "models", at(1, 2), '{"data": {"models": [{"runId": 7'),
        (5, "tests", at(1, 2), json.dumps({"data": {"tests": [{"runId": 5, "jobId": 1, "name": "unique_t_id", "columnName": "id", "fail": True}]}})),
    ]
    art = spark.createDataFrame(docs, ARTIFACTS)
    models = {r.unique_id: r for r in mon.flatten_models(art).collect()}
    assert set(models) == {"a", "b"}
    assert models["a"].status == "error" and models["a"].compile_completed_at is None
    assert models["a"].run_generated_at == dt.datetime(2024, 7, 1, 0, 0, 9, 500000)
    assert models["b"].execute_started_at is None and models["b"].execution_time is None
    assert mon.skipped_documents(art, "models") == 2
    tests = mon.flatten_tests(art).collect()
    assert [(t.name, t.column_name, t.fail, t.warn) for t in tests] == [("unique_t_id", "id", True, None)]


def test_daily_health_counts(spark):
    r = spark.createDataFrame(
        [(5, 1, "h", at(1), at(1), "x", True), (6, 1, "h", at(1, 5), None, None, False), (7, 1, "h", at(2), at(2), None, True)], RUNS
    )
    docs = [
        (5, "models", at(1, 2), json.dumps({"data": {"models": [model("a", "error"), model("b", skip=True)]}})),
        (6, "models", at(1, 6), json.dumps({"data": None})),
        (5, "tests", at(1, 2), json.dumps({"data": {"tests": [{"runId": 5, "jobId": 1, "name": "t", "fail": True, "warn": True}]}})),
    ]
    out = {x.day: x for x in mon.run_health_daily(r, spark.createDataFrame(docs, ARTIFACTS)).collect()}
    d1, d2 = out[dt.date(2024, 7, 1)], out[dt.date(2024, 7, 2)]
    assert (d1.n_runs, d1.n_scheduled, d1.n_models, d1.n_model_errors, d1.n_model_skipped) == (2, 1, 2, 1, 1)
    assert (d1.n_tests, d1.n_test_fail, d1.n_test_warn, d1.n_runs_without_models) == (1, 1, 1, 1)
    assert (d2.n_runs, d2.n_models, d2.n_runs_without_models) == (1, 0, 1)


def test_slowest_models_tie_breaks(spark):
    rows = [(1, "b", 2, 5.0), (1, "a", 3, 5.0), (1, "a", 1, 5.0), (1, "c", 1, 9.0), (1, "d", 1, None), (2, "z", 1, 1.0)]
    models = spark.createDataFrame(rows, "job_id long, unique_id string, run_id long, execution_time double")
    got = [(r.job_id, r.rank, r.unique_id, r.run_id) for r in mon.slowest_models(models, k=3).orderBy("job_id", "rank").collect()]
    assert got == [(1, 1, "c", 1), (1, 2, "a", 1), (1, 3, "a", 3), (2, 1, "z", 1)]
