"""Incremental jobs that run on a data directory: each writes a scratch table, then updates it."""

from collections import ChainMap
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_amount
from tallymart.incremental import customers, orders
from tallymart.incremental.dimensions import refresh_dimensions
from tallymart.incremental.history import HEADER_HISTORY, build_header_history
from tallymart.marts.sales import SALES_MART
from tallymart.operators.changes import count_changes, count_column_changes
from tallymart.operators.joins import union_all
from tallymart.session import run_concurrently
from tallymart.sources.partitioned import scratch_table
from tallymart.sources.schemas import HEADER_KEY, HEADER_VALUES, LINE_KEY, LINE_VALUES
from tallymart.sources.scratch import materialize, scratch_folder
from tallymart.sources.stores import ParquetStore, store_in_scratch
from tallymart.sources.tables import DataFolder


def order_items_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored order lines, avoiding a full reload."""
    tables = DataFolder(spark, data_dir)
    target = scratch_table(spark, "order_items")
    orders.store_order_table(target, tables["order_items"])
    orders.merge_changes(target, tables["order_item_changes"], LINE_KEY)
    return target.read()


def order_headers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored order headers for the next nightly run."""
    tables = DataFolder(spark, data_dir)
    target = scratch_table(spark, "order_headers")
    orders.store_order_table(target, tables["order_headers"])
    orders.merge_changes(target, tables["order_header_changes"], HEADER_KEY)
    return target.read()


def order_header_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each order's customer, salesman and date."""
    tables = DataFolder(spark, data_dir)
    versions = build_header_history(
        tables["order_headers"], tables["order_header_changes"]
    )
    return store_in_scratch(HEADER_HISTORY, versions)


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes between the stored customers and the next extract, for the run log."""
    tables = DataFolder(spark, data_dir)
    return count_changes(tables["customers"], tables["customers_next"], ["customer_id"])


def customer_edit_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cosmetic and substantive changes per customer column in the next extract."""
    tables = DataFolder(spark, data_dir)
    return count_column_changes(
        tables["customers"], tables["customers_next"], ["customer_id"]
    )


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next customer extract, soft-deleting missing customers."""
    tables = DataFolder(spark, data_dir)
    target = scratch_table(spark, "customers")
    customers.store_customers(target, tables["customers"])
    customers.upsert_customers(target, tables["customers_next"])
    return target.read()
