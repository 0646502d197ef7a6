"""Merge order changes into stored order tables. Merges are idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.marts.lines import combine_orders
from tallymart.operators.changes import is_delete, get_latest_changes
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.schemas import HEADER_KEY
from tallymart.sources.scratch import materialize


def store_order_table(target: PartitionedTable, df: DataFrame) -> None:
    """Write order headers or lines, range-partitioned by order ID, for :func:`merge_changes`."""
    target.overwrite(df, ByIdRange.sized_for("order_id", df.count()))


def store_landed_orders(
    landed: PartitionedTable, headers: DataFrame, lines: DataFrame
) -> None:
    """Write joined order rows, range-partitioned by order ID, for :func:`repair_landed_headers`."""
    landed.overwrite(
        combine_orders(headers, lines), ByIdRange.sized_for("order_id", lines.count())
    )


def merge_changes(
    target: PartitionedTable, changes: DataFrame, merge_key: Sequence[str]
) -> None:
    """Apply the latest change for each key, without reading existing rows."""
    target.upsert(
        get_latest_changes(changes, merge_key), merge_key, is_gone=is_delete()
    )


def repair_landed_headers(landed: PartitionedTable, header_changes: DataFrame) -> None:
    """Apply late-arriving, updated and deleted headers to landed order rows, partitioned by order.

    Every line is kept and joined to its order's current header, so the result matches a full reload.
    """
    latest_changes = materialize(get_latest_changes(header_changes, HEADER_KEY))
    changed_keys = latest_changes.select(*HEADER_KEY)
    existing_rows = landed.rows_with_keys(changed_keys)
    value_columns = [
        c
        for c in latest_changes.columns
        if c in existing_rows.columns and c not in HEADER_KEY
    ]

    headers = latest_changes.where(~is_delete()).select(*HEADER_KEY, *value_columns)
    # Every order line has an item_id, so a null item_id indicates a header with no lines.
    lines = materialize(
        existing_rows.where(F.col("item_id").isNotNull()).drop(*value_columns)
    )
    landed.replace_keys(changed_keys, combine_orders(headers, lines))
