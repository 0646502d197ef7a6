"""Tests for source data quality checks, using hand-computed cases and fictional names."""

from datetime import datetime

from tallymart.quality.suspects import (
    find_excess_returns,
    find_outlier_lines,
    find_duplicate_customers,
)
from tests.support.frames import row_multiset, make_df, make_dfs
from tests.support.shop import SHOP


def test_flags_only_lines_beyond_outlier_thresholds(spark):
    quantity_price_pairs = [
        (2, 10),
        (2, 10),
        (2, 10),
        (40, 20),
        (1, 5),
        (None, None),
        (-41, 0),
        (2, 21),
        (2, 0),
    ]
    lines = [
        (1, item_id, 500, *values)
        for item_id, values in enumerate(quantity_price_pairs)
    ]
    lines += [(2, 1, 501, 9999, 9999), (2, 2, None, 9999, 0)]
    outliers_df = find_outlier_lines(
        make_df(spark, "order_items", lines), 20, price_factor=2
    )
    assert set(
        row_multiset(outliers_df, "item_id", "usual_quantity", "usual_price", "reason")
    ) == {
        (6, 2, 10, "huge_quantity"),
        (7, 2, 10, "high_price"),
        (8, 2, 10, "low_price"),
    }


def test_returns_are_offset_only_by_prior_purchases_of_same_customer(spark):
    transactions = [(10, 5), (11, 99), (10, -5), (10, -2), (10, 50)]
    orders = {
        "order_headers": [
            (9 - day, customer_id, None, datetime(2025, 1, 1 + day))
            for day, (customer_id, _) in enumerate(transactions)
        ],
        "order_items": [
            (9 - day, 1, 500, quantity, 1)
            for day, (_, quantity) in enumerate(transactions)
        ],
    }
    excess_returns_df = find_excess_returns(make_dfs(spark, SHOP | orders))
    assert row_multiset(excess_returns_df, "order_id", "quantity", "excess_units") == {
        (6, -2, 2): 1
    }


def test_duplicate_customers_map_to_customer_with_most_orders(spark):
    names = {
        1: " GROSS  Ltd",
        11: "Groß Ltd",
        2: "Gros Ltd",
        3: "",
        4: " ",
        5: None,
        6: None,
    }
    duplicates_df = find_duplicate_customers(
        make_dfs(spark, SHOP | {"customers": list(names.items())})
    )
    assert set(row_multiset(duplicates_df.drop("name"))) == {
        (1, 0, 11, 2),
        (11, 3, 11, 2),
    }
