"""Test the legacy mart comparison against brute-force permutation of each group's lines."""

from collections import Counter
from datetime import datetime
from itertools import permutations
from random import Random

from tallymart.quality.legacy_mart import compare_with_legacy
from tests.support.frames import row_multiset, make_df, make_dfs
from tests.support.shop import SHOP


def make_legacy_rows(quantities, running_total=None, previous_amount=0):
    """Build rows of quantity, unit price and the four amount columns, using a unit price of 1."""
    rows = []
    for amount in quantities:
        running_total = (
            running_total if amount is None else (running_total or 0) + amount
        )
        previous_total = None if amount is None else running_total - amount
        rows.append((amount, 1, amount, previous_amount, running_total, previous_total))
        previous_amount = amount or 0
    return rows


def get_comparison_verdicts(spark, groups):
    """Return a verdict per group, where each group is one customer's (quantities, legacy rows)."""
    orders = {
        "order_headers": [
            (n, n, None, datetime(2025, 1, 1)) for n in range(len(groups))
        ],
        "order_items": [
            (n, 1, 500, q, 1)
            for n, (quantities, _) in enumerate(groups)
            for q in quantities
        ],
    }
    legacy_rows = [
        (500, n, 0, "202501", *row)
        for n, (_, rows) in enumerate(groups)
        for row in rows
    ]
    result_df = compare_with_legacy(
        make_dfs(spark, SHOP | orders), make_df(spark, "dm_sales_legacy", legacy_rows)
    )
    assert row_multiset(
        result_df, "customer_id", "rebuilt_rows", "legacy_rows"
    ) == Counter(
        (n, len(quantities), len(rows)) for n, (quantities, rows) in enumerate(groups)
    )
    return [row.verdict for row in result_df.orderBy("customer_id").collect()]


def test_group_is_accepted_iff_a_permutation_matches_legacy_amounts(spark):
    rng, groups = Random(0), []
    for _ in range(1500):
        quantities = rng.choices([None, 0, 1, 1, -1, 2, -2], k=rng.randint(1, 5))
        # Synthetic data: rows after the split start from a random, often incorrect, running state.
        split = rng.randint(0, len(quantities))
        state = rng.choices([None, 0, 0, 1, -1], k=2)
        groups.append(
            (
                quantities,
                make_legacy_rows(quantities[:split])
                + make_legacy_rows(quantities[split:], *state),
            )
        )
    expected = [
        (
            "accepted"
            if any(
                Counter(make_legacy_rows(ordering)) == Counter(rows)
                for ordering in set(permutations(quantities))
            )
            else "amounts_differ"
        )
        for quantities, rows in groups
    ]
    assert 400 < expected.count("accepted") < 1100
    assert get_comparison_verdicts(spark, groups) == expected


def test_detects_row_mismatches_and_disconnected_cycle_in_large_group(spark):
    quantities = Random(1).choices([None, 0, -3, 1, 2, 3, 5], k=30_000)
    groups = {
        "missing": ([1], []),
        "extra": ([], make_legacy_rows([1])),
        "lines_differ": ([1, 2], make_legacy_rows([1, 1])),
        "accepted": (quantities, make_legacy_rows(quantities[::-1])),
        "amounts_differ": (
            [*quantities, 7, -7],
            make_legacy_rows(quantities) + make_legacy_rows([7, -7], 50, -7),
        ),
    }
    assert get_comparison_verdicts(spark, list(groups.values())) == list(groups)
