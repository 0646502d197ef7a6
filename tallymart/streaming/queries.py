"""Run the streaming jobs on a data folder. Each backfills a scratch table and returns it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tallymart.sources.partitioned import scratch_table
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.scratch import scratch_folder
from tallymart.sources.tables import DataFolder
from tallymart.streaming import monitors, orders, sales
from tallymart.streaming.inbox import backfill


def stream_landing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order header and order line streams into the landing table."""
    tables = DataFolder(spark, data_dir)
    landed = scratch_table(spark, "order_items")
    headers = tables["order_headers"]
    lines = tables["order_items"]
    partitioning = ByIdRange.sized_for("order_id", lines.count())
    job = partial(orders.land_order_streams, landed=landed, partitioning=partitioning)
    backfill(job, headers, lines)
    return orders.read_landed_rows(landed)


def stream_sales_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming order lines with header, names and category, and append them to a table."""
    tables = DataFolder(spark, data_dir)
    path = scratch_folder(spark, "sales")
    backfill(
        partial(sales.append_sales, tables=tables, path=path), tables["order_items"]
    )
    return sales.read_appended_sales(spark, path)


def stream_monthly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming lines into monthly amounts per customer, salesman and product."""
    tables = DataFolder(spark, data_dir)
    totals = scratch_table(spark, "monthly_amounts")
    job = partial(sales.keep_monthly_amounts, tables=tables, totals=totals)
    backfill(job, tables["order_items"])
    return totals.read()


def stream_change_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes by hour into the run log's ingest, insert, update and delete counters."""
    counters = scratch_table(spark, "change_counters")
    job = partial(monitors.count_changes_per_hour, counters=counters)
    backfill(job, DataFolder(spark, data_dir)["order_item_changes"])
    return counters.read()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's status (running, succeeded or failed) from the run event stream."""
    statuses = scratch_table(spark, "run_status")
    job = partial(monitors.track_run_status, statuses=statuses)
    backfill(job, DataFolder(spark, data_dir)["run_events"])
    return monitors.read_run_statuses(statuses)
