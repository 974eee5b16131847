"""Run-monitoring jobs for the pipeline-health dashboard."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import monitoring as mon
from marketlens.session import utc_session
from marketlens.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

JOB_ID = 70101
NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "job_runs")


def _artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    utc_session(spark)
    return read_table(spark, tables_dir, "run_artifacts")


def recent_runs(spark: SparkSession, tables_dir: str, limit: int = 10, job_id: int | None = JOB_ID, run_id: int | None = None) -> DataFrame:
    """The newest runs, optionally of one job or one run id."""
    return mon.recent_runs(_runs(spark, tables_dir), limit, job_id, run_id)


def latest_scheduled_run(spark: SparkSession, tables_dir: str, job_id: int = JOB_ID) -> DataFrame:
    """The most recent scheduled run among the job's last ten runs."""
    return mon.latest_scheduled_run(_runs(spark, tables_dir), job_id)


def flatten_run_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model execution from every run's latest models document; documents with
    null or unparseable data give no rows and are counted in the log."""
    artifacts = _artifacts(spark, tables_dir)
    log.info("skipped %d models documents without data", mon.skipped_documents(artifacts, "models"))
    return mon.flatten_models(artifacts)


def flatten_run_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data-test result from every run's latest tests document; documents with
    null or unparseable data give no rows and are counted in the log."""
    artifacts = _artifacts(spark, tables_dir)
    log.info("skipped %d tests documents without data", mon.skipped_documents(artifacts, "tests"))
    return mon.flatten_tests(artifacts)


def classify_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test type and tested table of each distinct data test."""
    return mon.classify_tests(mon.flatten_tests(_artifacts(spark, tables_dir)))


def run_details(
    spark: SparkSession, tables_dir: str, job_id: int = JOB_ID, run_id: int | None = None, now: dt.datetime = NOW, target: str | None = None
) -> DataFrame:
    """Model status and timings of the reported run; replaces ``target``."""
    run = mon.latest_scheduled_run(_runs(spark, tables_dir), job_id, run_id)
    out = mon.run_details(run, mon.flatten_models(_artifacts(spark, tables_dir)), now)
    return replace_table(out, target, "run-details")


def run_test_results(
    spark: SparkSession, tables_dir: str, job_id: int = JOB_ID, run_id: int | None = None, now: dt.datetime = NOW, target: str | None = None
) -> DataFrame:
    """Data-test outcomes of the reported run; replaces ``target``."""
    run = mon.latest_scheduled_run(_runs(spark, tables_dir), job_id, run_id)
    out = mon.run_test_results(run, mon.flatten_tests(_artifacts(spark, tables_dir)), now)
    return replace_table(out, target, "run-test-results")


def run_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per job."""
    return mon.run_health_daily(_runs(spark, tables_dir), _artifacts(spark, tables_dir))


def slowest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest model executions of each job."""
    return mon.slowest_models(mon.flatten_models(_artifacts(spark, tables_dir)))


def model_runtime_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile execution time per model."""
    return mon.model_runtime_percentiles(mon.flatten_models(_artifacts(spark, tables_dir)))
