"""Build run-log rows from the raw progress events that runs emit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import elapsed_text, micros_between
from tallymart.plans.run_log import RUN_LOG, STAGES, STEPS, conform_to_log_schema
from tallymart.sources.scratch import materialize_and_count
from tallymart.sources.stores import TableStore


def is_error_event() -> Column:
    """Return whether an event reports a step failure."""
    return F.col("event_type").isin([step.error_event for step in STEPS])


def build_ended_runs(events: DataFrame) -> DataFrame:
    """Build one 29-column log row per run that has finished or failed.

    If a run has duplicate events or multiple errors, the earliest is used.
    """
    event_type = F.col("event_type")
    stage_events = [
        f"{stage}_{boundary}" for stage in STAGES for boundary in ("start", "end")
    ]
    error = F.when(
        is_error_event(), F.struct("event_time", "event_id", "event_type", "detail")
    )
    runs = events.groupBy("job_run_id").agg(
        F.min_by("job_name", "event_id").alias("job_name"),
        F.min(error).alias("error"),
        *(
            F.min(F.when(event_type == name, F.col("event_time"))).alias(f"{name}_time")
            for name in stage_events
        ),
    )
    elapsed_cols = {
        f"{stage}_elapsed_time": elapsed_text(
            micros_between(f"{stage}_start_time", f"{stage}_end_time")
        )
        for stage in STAGES
    }
    failed_in_step = {
        step: F.col("error.event_type") == step.error_event for step in STEPS
    }
    error_cols = {
        "seq": F.coalesce(*(F.when(failed_in_step[step], step.seq) for step in STEPS)),
        "error_id": F.coalesce(
            *(F.when(failed_in_step[step], step.error_id) for step in STEPS)
        ),
        "error_desc": F.col("error.detail"),
        "error_time": F.col("error.event_time"),
    }
    has_ended = F.col("total_end_time").isNotNull() | F.col("error").isNotNull()
    return conform_to_log_schema(
        runs.where(has_ended).withColumns(elapsed_cols | error_cols)
    )


def append_ended_runs(log_store: TableStore, events: DataFrame) -> int:
    """Append ended runs not yet in the log and return their count. Existing rows are unchanged."""
    runs = build_ended_runs(events)
    logged_runs = log_store.find(RUN_LOG)
    if logged_runs is not None:
        runs = runs.join(
            logged_runs.select("job_run_id").distinct(), "job_run_id", "left_anti"
        )
    new_runs, count = materialize_and_count(conform_to_log_schema(runs))
    if count or logged_runs is None:
        log_store.append(RUN_LOG, new_runs)
    return count
