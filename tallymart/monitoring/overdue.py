"""Detect overdue loads, which, unlike failures, leave no error in the log.

The latest timestamp in the data is used as the current time, so reports are deterministic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import as_micros, micros_between
from tallymart.monitoring.events import is_error_event
from tallymart.monitoring.runs import deduplicate_runs, stopped_at
from tallymart.operators.joins import join_on_keys
from tallymart.operators.ordered import Lead, RunningSum, scan_large_groups
from tallymart.operators.percentiles import exact_percentiles

# Fallback timeout for jobs with no finished run in the log to use as a baseline.
_NEW_JOB_TIMEOUT = timedelta(days=1)


def find_refresh_gaps(run_log: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive successful runs of a job.

    ``next_refresh_at`` is null if the gap is still open. ``failed_runs`` counts the failures within
    it; 0 means that the job never started or never finished. Before a job's first success,
    ``refreshed_at`` is null and the gap is measured from the start of its first logged run.
    """
    refreshed_at = F.when(F.col("error_id").isNull(), stopped_at()).alias(
        "refreshed_at"
    )
    runs = deduplicate_runs(run_log, "total_start_time", stopped_at(), refreshed_at)
    runs = runs.dropna(subset="stopped_at")
    runs_with_counts = scan_large_groups(
        runs.withColumn("success", F.col("refreshed_at").isNotNull().cast("int")),
        keys=["job_name"],
        order=["stopped_at", "job_run_id"],
        measures={
            "successes": RunningSum("success"),
            "next_refresh": Lead("refreshed_at"),
        },
    )
    # A successful run and the failures after it share the same running success count.
    gaps = runs_with_counts.groupBy("job_name", "successes").agg(
        F.max("refreshed_at").alias("refreshed_at"),
        F.max("next_refresh").alias("next_refresh_at"),
        F.count_if(F.col("success") == 0).alias("failed_runs"),
        F.coalesce(F.max("refreshed_at"), F.min("total_start_time")).alias("gap_start"),
    )
    gap_end = F.coalesce("next_refresh_at", run_log.agg(F.max(stopped_at())).scalar())
    return (
        gaps.withColumn("gap_micros", micros_between("gap_start", gap_end))
        .drop("successes", "gap_start")
        .where(F.col("gap_micros") > as_micros(max_gap))
    )


def find_stalled_runs(events: DataFrame, run_log: DataFrame) -> DataFrame:
    """Find runs with no end event, error or log row that exceed their job's p95 duration.

    ``last_event_type`` shows each run's progress, and ``usual_micros`` the p95 it exceeded.
    """
    has_ended = F.bool_or(is_error_event() | (F.col("event_type") == "total_end"))
    unfinished = (
        events.groupBy("job_run_id")
        .agg(
            F.min_by("job_name", "event_id").alias("job_name"),
            F.min("event_time").alias("started_at"),
            F.max_by("event_type", F.struct("event_time", "event_id")).alias(
                "last_event_type"
            ),
            F.max("event_time").alias("last_event_time"),
            has_ended.alias("has_ended"),
        )
        .where(~F.col("has_ended"))
        .join(run_log.select("job_run_id").distinct(), "job_run_id", "left_anti")
    )
    duration = micros_between("total_start_time", "total_end_time").alias("micros")
    durations = deduplicate_runs(run_log, duration).where(F.col("micros") >= 0)
    p95_durations = exact_percentiles(
        durations, ["job_name"], "micros", {"usual_micros": 95}
    )
    timeout_micros = F.coalesce("usual_micros", F.lit(as_micros(_NEW_JOB_TIMEOUT)))
    latest_event_time = events.agg(F.max("event_time")).scalar()
    return (
        join_on_keys(unfinished, p95_durations, ["job_name"], "left")
        .withColumn("running_micros", micros_between("started_at", latest_event_time))
        .where(F.col("running_micros") > timeout_micros)
        .drop("has_ended", "value_count")
    )
