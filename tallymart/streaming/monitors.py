"""Streaming jobs for change counters and run statuses.

Both jobs deduplicate by ID, no matter how late a duplicate arrives. Seen IDs are stored in a
separate table partitioned by ID range, so a batch of recent IDs scans only a small part of it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymart.functions.times import start_of_utc_hour
from tallymart.monitoring.events import is_error_event
from tallymart.operators.changes import DELETE, INSERT, UPDATE
from tallymart.plans.run_log import LOAD_STAGES
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByDays, ByIdRange
from tallymart.sources.scratch import materialize
from tallymart.streaming.inbox import idempotent_batch_writer

_DAYS_PER_PARTITION = 7
_IDS_PER_RANGE, _ID_PARTITIONS = 2**26, 1024
_COUNTERS_SCHEMA = """
    hour_start timestamp, ingest_cnt bigint, insert_cnt bigint, update_cnt bigint, delete_cnt bigint
"""
_STATUS_SCHEMA = """
    job_run_id string, job_name string, run_status string, stage_reached string,
    first_event_time timestamp, last_event_time timestamp, event_count bigint, first_event_id bigint
"""
# Ordered from lowest to highest precedence.
_STATUSES = ("RUNNING", "SUCCEEDED", "FAILED")


def count_changes_per_hour(
    changes: DataFrame, counters: PartitionedTable
) -> DataStreamWriter:
    """Count ingested rows and distinct inserts, updates and deletes per UTC hour."""
    schema = StructType.fromDDL(_COUNTERS_SCHEMA)

    def upsert_counters(batch_df: DataFrame) -> None:
        op = F.when(F.col("is_new"), F.col("change_type"))
        hourly_df = materialize(
            batch_df.groupBy(start_of_utc_hour("changed_at"))
            .agg(
                F.sum("deliveries"),
                *(F.count_if(op == t) for t in (INSERT, UPDATE, DELETE)),
            )
            .toDF(*schema.names)
        )
        existing_df = counters.rows_with_keys(hourly_df.select("hour_start"))
        totals_df = (
            existing_df.union(hourly_df).groupBy("hour_start").sum().toDF(*schema.names)
        )
        counters.upsert(totals_df, ["hour_start"])

    counters.create_if_absent(schema, ByDays("hour_start", _DAYS_PER_PARTITION))
    projected_df = changes.select("change_id", "change_type", "changed_at")
    return _write_with_id_tracking(projected_df, "change_id", counters, upsert_counters)


def track_run_status(events: DataFrame, statuses: PartitionedTable) -> DataStreamWriter:
    """Track each run's status (running, succeeded or failed) and the furthest stage reached."""

    def max_by_precedence(column: str, order: tuple[str, ...]) -> Column:
        return F.max_by(
            column, F.array_position(F.lit(list(order)), F.col(column))
        ).alias(column)

    def upsert_statuses(batch_df: DataFrame) -> None:
        event_type = F.col("event_type")
        status = F.when(is_error_event(), "FAILED").when(
            event_type == "total_end", "SUCCEEDED"
        )
        stage = F.coalesce(
            *(F.when(event_type == f"{name}_start", name) for name in LOAD_STAGES)
        )
        updates_df = batch_df.where("is_new").select(
            "job_run_id",
            "job_name",
            status.otherwise("RUNNING").alias("run_status"),
            stage.alias("stage_reached"),
            F.col("event_time").alias("first_event_time"),
            F.col("event_time").alias("last_event_time"),
            F.lit(1).alias("event_count"),
            F.col("event_id").alias("first_event_id"),
        )
        existing_df = statuses.rows_with_keys(
            updates_df.select("job_run_id").distinct()
        )
        runs_df = (
            existing_df.unionByName(updates_df)
            .groupBy("job_run_id")
            .agg(
                F.min_by("job_name", "first_event_id").alias("job_name"),
                max_by_precedence("run_status", _STATUSES),
                max_by_precedence("stage_reached", LOAD_STAGES),
                F.min("first_event_time").alias("first_event_time"),
                F.max("last_event_time").alias("last_event_time"),
                F.sum("event_count").alias("event_count"),
                F.min("first_event_id").alias("first_event_id"),
            )
        )
        statuses.upsert(runs_df, ["job_run_id"])

    partitioning = ByDays("first_event_time", _DAYS_PER_PARTITION)
    statuses.create_if_absent(StructType.fromDDL(_STATUS_SCHEMA), partitioning)
    return _write_with_id_tracking(
        events.drop("detail"), "event_id", statuses, upsert_statuses
    )


def read_run_statuses(statuses: PartitionedTable) -> DataFrame:
    """Read the run statuses maintained by :func:`track_run_status`."""
    return statuses.read().drop("first_event_id")


def _write_with_id_tracking(
    stream_df: DataFrame,
    id_column: str,
    totals: PartitionedTable,
    update_totals: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Pass each deduplicated batch to ``update_totals``, with ``deliveries`` and ``is_new`` added.

    IDs are recorded only after the totals are updated. If the job stops in between, the totals are
    one version ahead on restart and the batch is not counted twice.
    """
    seen_ids = PartitionedTable(totals.spark, f"{totals.path}/_seen_ids")

    def merge_batch(df: DataFrame) -> None:
        deduped_df = materialize(
            df.groupBy(df.columns).agg(F.count("*").alias("deliveries"))
        )
        seen_df = seen_ids.rows_with_keys(deduped_df.select(id_column)).withColumn(
            "is_new", F.lit(False)
        )
        flagged_df = materialize(
            deduped_df.join(seen_df, id_column, "left").fillna({"is_new": True})
        )
        if totals.version() == seen_ids.version():
            update_totals(flagged_df)
        seen_ids.append(flagged_df.where("is_new"))

    partitioning = ByIdRange(id_column, _IDS_PER_RANGE, _ID_PARTITIONS)
    seen_ids.create_if_absent(stream_df.select(id_column).schema, partitioning)
    return idempotent_batch_writer(stream_df, seen_ids, merge_batch)
