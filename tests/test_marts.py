"""Tests for mart invariants and physical query plans."""

import re
from datetime import datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymart.marts.lines import combine_orders, get_dated_lines
from tallymart.marts.sales import build_sales_mart, build_traceable_sales
from tallymart.quality.mart_checks import find_dropped_rows
from tallymart.session import session_settings
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import DataFolder
from tests.support.frames import row_multiset, make_dfs
from tests.support.shop import SHOP

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ORDER_IDS = st.integers(1, 5)
ORDER_HEADER_STRATEGY = st.tuples(
    ORDER_IDS,
    st.sampled_from([None, 10]),
    st.sampled_from([None, 0, 100]),
    st.sampled_from([None, datetime(2016, 12, 31, 23, 59), datetime(2017, 1, 1)]),
)
ORDER_ITEM_STRATEGY = st.tuples(
    ORDER_IDS,
    st.integers(1, 2),
    st.sampled_from([500, 501, 502, None]),
    st.none() | st.decimals("-999999.99", "999999.99", places=2),
    st.none() | st.decimals("0", "9999999999.99", places=2),
)


@pytest.fixture
def tables(spark, sample_data):
    return DataFolder(spark, sample_data)


def build_order_rows(tables):
    return materialize(combine_orders(tables["order_headers"], tables["order_items"]))


def test_sales_mart_is_independent_of_input_order(tables):
    orders_df = build_order_rows(tables)
    shuffled_df = materialize(orders_df.orderBy(F.rand(seed=1)))
    assert row_multiset(build_sales_mart(shuffled_df, tables)) == row_multiset(
        build_sales_mart(orders_df, tables)
    )


def test_sales_mart_does_not_require_item_id(spark):
    tables = make_dfs(spark, SHOP)
    mart_df = build_sales_mart(build_order_rows(tables).drop("item_id"), tables).where(
        "salesman_id = 100"
    )
    totals = row_multiset(mart_df, "quantity", "curr_mm_accm_amount")
    assert set(totals) == {(None, None), (1, 4.25), (2, 11.25)}


@pytest.fixture
def steps(capsys):
    """Return a helper that lists the physical plan node descriptions of a given type."""

    def get_plan_nodes(df, node_type):
        df.explain("formatted")
        blocks = capsys.readouterr().out.split("\n\n")
        return [
            block for block in blocks if re.match(rf"\s*\(\d+\) {node_type}\b", block)
        ]

    return get_plan_nodes


def test_sales_mart_uses_one_shuffle_and_one_window_with_small_dimensions(
    tables, steps
):
    mart_df = build_sales_mart(build_order_rows(tables), tables)
    assert len(steps(mart_df, "Exchange")) == len(steps(mart_df, "Window")) == 1


def test_non_broadcast_plans_shuffle_lines_twice_without_descriptions(
    spark, tables, steps
):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        mart_df = build_sales_mart(build_order_rows(tables), tables)
        for sales_df, expected_shuffles in [
            (mart_df, 2),
            (build_traceable_sales(tables["order_items"], tables), 2),
        ]:
            line_shuffles = [
                node for node in steps(sales_df, "Exchange") if "quantity" in node
            ]
            assert len(
                line_shuffles
            ) == expected_shuffles and "description" not in "".join(line_shuffles)


def test_reports_prune_unused_columns_and_do_not_broadcast_lines(tables, steps):
    amounts_df = get_dated_lines(tables).groupBy("category_id", "month").sum("amount")
    scans = steps(amounts_df, "Scan")
    broadcasts = steps(amounts_df, "BroadcastExchange")
    assert len(scans) == 4 and not re.search(
        "_name|description|item_id", "".join(scans)
    )
    assert len(broadcasts) == 3 and "quantity" not in "".join(broadcasts)
