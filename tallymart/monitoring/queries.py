"""Run monitoring queries over a data folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymart.monitoring import overdue, runs
from tallymart.monitoring.error_causes import summarise_causes
from tallymart.monitoring.events import append_ended_runs, build_ended_runs
from tallymart.plans.run_log import RUN_LOG
from tallymart.sources.scratch import scratch_folder
from tallymart.sources.stores import ParquetStore
from tallymart.sources.tables import DataFolder


def job_log_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build run-log rows, with stage timings and errors, from raw progress events."""
    ended_runs = build_ended_runs(DataFolder(spark, data_dir)["run_events"])
    counter_cols = [column for column in ended_runs.columns if column.endswith("_cnt")]
    return ended_runs.drop("job_exec_info", *counter_cols)


def job_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the run log to a scratch store, append newly ended runs, and return all stored runs."""
    tables = DataFolder(spark, data_dir)
    log_store = ParquetStore(spark, scratch_folder(spark, "log"))
    log_store.append(RUN_LOG, tables[RUN_LOG])
    append_ended_runs(log_store, tables["run_events"])
    return log_store.read(RUN_LOG).select(
        "job_run_id", "job_name", "total_start_time", "seq", "error_id"
    )


def job_daily_health(
    spark: SparkSession, data_dir: str, zone: str = runs.BUSINESS_ZONE
) -> DataFrame:
    """Count runs and per-step failures for each job and local date."""
    return runs.daily_health(DataFolder(spark, data_dir)[RUN_LOG], zone)


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum duration for each job and stage."""
    return runs.duration_percentiles(DataFolder(spark, data_dir)[RUN_LOG])


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of failed runs and when a successful run refreshed the mart again."""
    return runs.find_outages(DataFolder(spark, data_dir)[RUN_LOG])


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same job, which may have overwritten each other's output."""
    return runs.find_overlapping_runs(DataFolder(spark, data_dir)[RUN_LOG])


def missed_refreshes(
    spark: SparkSession, data_dir: str, max_hours: int = 36
) -> DataFrame:
    """Find mart refresh gaps longer than ``max_hours``, whether the job failed or never ran."""
    return overdue.find_refresh_gaps(
        DataFolder(spark, data_dir)[RUN_LOG], timedelta(hours=max_hours)
    )


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished runs that have exceeded their job's p95 duration."""
    tables = DataFolder(spark, data_dir)
    return overdue.find_stalled_runs(tables["run_events"], tables[RUN_LOG])


def error_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by cause, ignoring hosts, numbers and stack traces in error messages."""
    return summarise_causes(DataFolder(spark, data_dir)[RUN_LOG])
