"""Streaming jobs that maintain the order tables.

Rows may arrive out of order and arbitrarily late, which rules out watermarks. The target table is
therefore the only state, and each micro-batch is applied as a single update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.incremental.tracked import apply_pending, pending_changes
from tallymart.marts.lines import attach_headers
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.schemas import HEADER_VALUES, LINE_KEY
from tallymart.sources.scratch import materialize
from tallymart.streaming.inbox import foreach_batch_writer, idempotent_batch_writer


def land_order_streams(
    headers: DataFrame,
    lines: DataFrame,
    landed: PartitionedTable,
    partitioning: ByIdRange,
) -> DataStreamWriter:
    """Maintain ``landed`` as the full outer join of all headers and lines received so far.

    An unmatched header or line is written immediately, padded with nulls, and completed when its
    match arrives. Complete rows are never rewritten, even if their order receives more lines.
    """
    incoming_df = headers.unionByName(lines, allowMissingColumns=True)
    incoming_df = incoming_df.withColumn("is_half_empty", F.lit(True))

    def merge_batch(batch_df: DataFrame) -> None:
        order_ids_df = materialize(batch_df.select("order_id").distinct())
        existing_df = materialize(landed.rows_with_keys(order_ids_df))
        # Every later read joins against these keys, so include only those that delete a row.
        delete_keys_df = (
            existing_df.where("is_half_empty")
            .select("order_id", "is_half_empty")
            .distinct()
        )
        landed.replace_keys(
            delete_keys_df,
            _join_incomplete_rows(existing_df.unionByName(batch_df), batch_df),
        )

    landed.create_if_absent(incoming_df.schema, partitioning)
    return idempotent_batch_writer(incoming_df, landed, merge_batch)


def _join_incomplete_rows(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Outer join the unmatched headers and lines, existing or new, of the batch's orders."""
    is_line = F.col("item_id").isNotNull()
    is_unmatched_line = is_line & F.col("is_half_empty")
    # An order has one header, so its rows hold either that header's values or nulls.
    headers = materialize(
        df.groupBy("order_id")
        .agg(
            *(F.max(column).alias(column) for column in HEADER_VALUES),
            F.bool_and(~is_line).alias("is_half_empty"),
            F.bool_or(~is_unmatched_line).alias("has_come"),
        )
        .where("has_come")
        .drop("has_come")
    )
    unmatched_df = df.where(is_unmatched_line).drop(*HEADER_VALUES, "is_half_empty")
    lines = attach_headers(unmatched_df, headers, stored=batch_df).fillna(
        {"is_half_empty": True}
    )
    return lines.unionByName(headers.where("is_half_empty"), allowMissingColumns=True)


def read_landed_rows(landed: PartitionedTable) -> DataFrame:
    """Read the order rows maintained by :func:`land_order_streams`."""
    return landed.read().drop("is_half_empty")


def merge_line_change_stream(
    changes: DataFrame, target: PartitionedTable
) -> DataStreamWriter:
    """Merge a CDC stream with out-of-order and duplicate events into tracked order lines."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_pending(target, pending_changes(target, batch_df, LINE_KEY), LINE_KEY)

    return foreach_batch_writer(changes, merge_batch)
