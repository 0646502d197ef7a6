"""Sales tables built by joining a stream of order lines to static headers and dimensions."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallymart.functions.months import order_month
from tallymart.functions.numbers import AMOUNT_TYPE
from tallymart.marts.lines import get_dated_lines
from tallymart.marts.monthly import (
    MONTHLY_KEY,
    MONTHLY_MART_PARTITIONING,
    SERIES,
    monthly_amounts,
)
from tallymart.marts.sales import build_traceable_sales
from tallymart.operators.sifting import split_by_bloom_filter
from tallymart.sizing import fits_broadcast
from tallymart.sources.files import compressed_parquet_writer
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables
from tallymart.streaming.inbox import foreach_batch_writer, idempotent_batch_writer

_TOTALS_SCHEMA = f"""
    customer_id bigint, salesman_id bigint, product_id bigint, order_month string,
    line_count bigint, curr_mm_amount {AMOUNT_TYPE}
"""
_METRIC_COLUMNS = ("line_count", "curr_mm_amount")


def append_sales(lines: DataFrame, tables: Tables, path: str) -> DataStreamWriter:
    """Enrich incoming lines and append them to the Parquet table at ``path``.

    Each micro-batch overwrites its own partition, so retries are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = build_traceable_sales(
            batch_df, _filter_tables_to_batch(batch_df, tables)
        )
        compressed_parquet_writer(sales_df).mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    return foreach_batch_writer(lines, write_batch)


def read_appended_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales written by :func:`append_sales`."""
    return spark.read.parquet(path).drop("batch_id")


def keep_monthly_amounts(
    lines: DataFrame, tables: Tables, totals: PartitionedTable
) -> DataStreamWriter:
    """Add incoming lines to the stored totals per customer, salesman, product and month.

    Late lines can arrive for any month, so totals are stored in the table, not in streaming state.
    Each batch writes only the totals it changes and records delete keys only for existing rows,
    since every later read has to join against those keys.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        amounts_df = monthly_amounts(
            get_dated_lines(_filter_tables_to_batch(batch_df, tables))
        )
        incoming_df = materialize(
            amounts_df.select(*SERIES, order_month(), *_METRIC_COLUMNS)
        )
        existing_df = materialize(
            totals.rows_with_keys(incoming_df.select(*MONTHLY_KEY))
        )
        sum_exprs = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        merged_df = existing_df.union(incoming_df).groupBy(*MONTHLY_KEY).agg(*sum_exprs)
        totals.replace_keys(existing_df.select(*MONTHLY_KEY), merged_df)

    totals.create_if_absent(
        StructType.fromDDL(_TOTALS_SCHEMA), MONTHLY_MART_PARTITIONING
    )
    return idempotent_batch_writer(lines, totals, merge_batch)


def _filter_tables_to_batch(lines: DataFrame, tables: Tables) -> Tables:
    """Filter the tables to a batch's lines and the orders, customers and products they reference.

    A stream-static join would shuffle the large tables in full for every micro-batch. Most lines
    belong to recent orders, so an order ID range filter skips most headers. Prefiltering avoids
    shuffling the tables, so it may retain rows that no line references.
    """

    def prefilter_by_key(
        referencing_df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        if fits_broadcast(lookup_df):
            return lookup_df
        if fits_broadcast(keys_df := referencing_df.select(join_key)):
            return lookup_df.join(keys_df.distinct(), join_key, "left_semi")
        return split_by_bloom_filter(lookup_df, keys_df)[0]

    headers = tables["order_headers"]
    if not fits_broadcast(headers):
        min_id, max_id = lines.agg(F.min("order_id"), F.max("order_id")).first()
        in_range_df = headers.where(
            F.col("order_id").between(F.lit(min_id), F.lit(max_id))
        )
        headers = materialize(prefilter_by_key(lines, in_range_df, "order_id"))
    filtered_tables = {
        "order_items": lines,
        "order_headers": headers,
        "customers": prefilter_by_key(headers, tables["customers"], "customer_id"),
        "products": prefilter_by_key(lines, tables["products"], "product_id"),
    }
    return ChainMap(filtered_tables, tables)
