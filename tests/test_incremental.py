"""Test that incremental jobs match a full rebuild, are idempotent and write only changed data."""

from datetime import datetime

import pytest
from tallymart.incremental.customers import (
    update_customer_names,
    store_customers,
    upsert_customers,
)
from tallymart.incremental.dimensions import refresh_dimensions
from tallymart.incremental.orders import merge_changes, repair_landed_headers
from tallymart.marts.lines import combine_orders
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tests.support.frames import row_multiset, list_data_files, make_df, make_dfs
from tests.support.shop import SHOP, make_change

# Order 3, the only December order, moves to February, and order 7 gets its missing header.
HEADER_CHANGES = [
    make_change(2, "U", 3, 99, 77, datetime(2017, 2, 1)),
    make_change(1, "D", 3),
    make_change(3, "I", 7, 10, 100, datetime(2017, 2, 5)),
    make_change(4, "D", 5),
    make_change(5, "I", 8, None, None, None),
]
LINE_CHANGES = [make_change(1, "I", 3, 0, 501, 1, 1), make_change(2, "D", 6, 1)]
ONE_PARTITION_PER_ORDER = ByIdRange("order_id", span=1, partitions=100)


@pytest.fixture
def tables(spark):
    change_feeds = {
        "order_header_changes": HEADER_CHANGES,
        "order_item_changes": LINE_CHANGES,
    }
    return make_dfs(spark, SHOP | change_feeds)


@pytest.fixture
def target(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path))


def build_landed_orders(tables):
    return combine_orders(tables["order_headers"], tables["order_items"])


def read_values_from_new_files(spark, files_before, table_dir, column):
    """Return a column's distinct values in new files, asserting that no old file was removed."""
    assert files_before <= list_data_files(table_dir)
    new_files = [
        str(table_dir / path) for path in list_data_files(table_dir) - files_before
    ]
    return {value for (value,) in row_multiset(spark.read.parquet(*new_files), column)}


def test_upsert_soft_deletes_and_reinserts_customer(spark, target):
    def upsert(*customers):
        upsert_customers(target, make_df(spark, "customers", customers))
        return sorted(
            row_multiset(target.read(), "customer_id", "name", "last_action").elements()
        )

    store_customers(
        target, make_df(spark, "customers", [(1, "Acme", 1), (2, "Beta", 1)])
    )
    assert upsert((1, None, 1)) == [(1, None, "updated"), (2, "Beta", "deleted")]
    assert upsert((1, None, 1)) == [(1, None, "unchanged"), (2, "Beta", "deleted")]
    assert upsert((2, "Beta", 1)) == [(1, None, "deleted"), (2, "Beta", "inserted")]
