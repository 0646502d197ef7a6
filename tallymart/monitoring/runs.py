"""Health, duration, outage and overlap reports over the run log.

The log may be heavily skewed towards one job, so these avoid windows partitioned only by job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import local_date, micros_between
from tallymart.operators.ordered import RunningSum, scan_large_groups
from tallymart.operators.percentiles import exact_percentiles
from tallymart.plans.run_log import STAGES, STEPS

# The time zone in which the loads are scheduled.
BUSINESS_ZONE = "Asia/Seoul"


def deduplicate_runs(run_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct run ID, job name and ``columns``, since a run may have been logged twice."""
    return run_log.select("job_run_id", "job_name", *columns).distinct()


def stopped_at() -> Column:
    """Return the time at which a run finished or failed."""
    return F.coalesce("total_end_time", "error_time").alias("stopped_at")


def error_counts_per_step() -> list[Column]:
    """Return one aggregate per load step, counting the runs that failed in it."""
    error_id = F.col("error_id")
    return [
        F.count_if(error_id == step.error_id).alias(f"{step.name}_errors")
        for step in STEPS
    ]


def daily_health(run_log: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count runs, successes and per-step failures for each job and calendar day in ``zone``."""
    return (
        deduplicate_runs(
            run_log, local_date("total_start_time", zone).alias("run_date"), "error_id"
        )
        .groupBy("job_name", "run_date")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.col("error_id").isNull()).alias("succeeded"),
            F.count("error_id").alias("failed"),
            *error_counts_per_step(),
        )
    )


def duration_percentiles(run_log: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum duration for each job and stage.

    Unfinished stages and negative durations caused by clock resets are excluded.
    """
    duration_cols = [
        micros_between(f"{s}_start_time", f"{s}_end_time").alias(s) for s in STAGES
    ]
    durations = (
        deduplicate_runs(run_log, *duration_cols)
        .unpivot("job_name", STAGES, "stage", "micros")
        .where(F.col("micros") >= 0)
    )
    percentiles = {"p50_micros": 50, "p95_micros": 95, "max_micros": 100}
    return exact_percentiles(
        durations, ["job_name", "stage"], "micros", percentiles
    ).toDF("job_name", "stage", "run_count", *percentiles)


def find_outages(run_log: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures of a job, and the successful run that ended it."""
    runs = deduplicate_runs(run_log, "total_start_time", "total_end_time", "error_id")
    has_failed = F.col("error_id").isNotNull()
    runs_with_counts = scan_large_groups(
        runs.withColumn("success", (~has_failed).cast("int")),
        keys=["job_name"],
        order=["total_start_time", "job_run_id"],
        measures={"successes": RunningSum("success")},
    )
    failure = F.when(has_failed, F.struct("total_start_time", "job_run_id", "error_id"))
    # A failure streak and its recovery run share the same number of preceding successes.
    streaks = runs_with_counts.groupBy(
        "job_name", F.col("successes") - F.col("success")
    ).agg(
        F.min(failure).alias("first"),
        F.count_if(has_failed).alias("failed_runs"),
        F.min(F.when(~has_failed, F.struct("job_run_id", "total_end_time"))).alias(
            "recovery"
        ),
    )
    return streaks.where(F.col("failed_runs") > 0).select(
        "job_name",
        F.col("first.job_run_id").alias("first_run_id"),
        F.col("first.error_id").alias("first_error_id"),
        F.col("first.total_start_time").alias("started_at"),
        "failed_runs",
        F.col("recovery.job_run_id").alias("recovery_run_id"),
        F.col("recovery.total_end_time").alias("recovered_at"),
    )


def find_overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Find runs that overlap other runs of the same job, and count their overlaps.

    Uses a sweep line over each job's start and stop times to avoid pairwise comparisons. A run
    overlaps all other runs that start before it stops, minus those that have stopped by its start.
    """
    runs = deduplicate_runs(
        run_log, F.col("total_start_time").alias("started_at"), stopped_at()
    ).where(F.col("stopped_at") > F.col("started_at"))
    is_start = F.col("starts") == 1
    endpoints = runs.withColumn("starts", F.explode(F.lit([0, 1]))).withColumns(
        {
            "stops": 1 - F.col("starts"),
            "time": F.when(is_start, F.col("started_at")).otherwise(
                F.col("stopped_at")
            ),
        }
    )
    # On equal timestamps, stops sort before starts so back-to-back runs do not count as overlaps.
    measures = {"started": RunningSum("starts"), "stopped": RunningSum("stops")}
    running_counts = scan_large_groups(
        endpoints, ["job_name"], ["time", "starts"], measures
    )
    contribution = F.when(is_start, -F.col("stopped")).otherwise(F.col("started") - 1)
    return (
        running_counts.groupBy(runs.columns)
        .agg(F.sum(contribution).alias("overlap_count"))
        .where(F.col("overlap_count") > 0)
    )
