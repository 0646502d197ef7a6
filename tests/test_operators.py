"""Tests for DataFrame operators against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallymart.operators.admission import deduplicate_in_order
from tallymart.operators.changes import apply_changes, compare_extracts
from tallymart.operators.co_occurrence import find_frequent_pairs
from tallymart.operators.components import connected_components, merge_within_batches
from tallymart.operators.hierarchy import roll_up
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import join_on_keys
from tallymart.operators.ordered import (
    Lead,
    GroupSum,
    Lag,
    RunningSum,
    scan_groups,
    scan_large_groups,
)
from tallymart.sources.scratch import materialize
from tests.support.frames import row_multiset, make_df
from tests.support.shop import make_change

MEASURES = {
    "so_far": RunningSum("value"),
    "whole": GroupSum("value"),
    "before": Lag("value"),
    "after": Lead("value"),
}


def compute_expected_scan(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        groups[row[0]].append(row)
    for group in groups.values():
        values = [None, *(value for _, _, value in group), None]
        non_null_values = [value for value in values if value is not None]
        running_sum = None
        group_sum = sum(non_null_values) if non_null_values else None
        for index, row in enumerate(group):
            running_sum = running_sum if row[2] is None else (running_sum or 0) + row[2]
            yield (*row, running_sum, group_sum, values[index], values[index + 2])


@pytest.mark.parametrize("scan", [scan_groups, scan_large_groups])
def test_ordered_scan_handles_skew_duplicates_and_consecutive_nulls(spark, scan):
    rng = Random(1)
    rows = [(None, rng.randrange(50), rng.choice([None, -1, 3])) for _ in range(4000)]
    rows += [(1, 5, 2)] * 3000 + [
        (1, position, None) for position in range(-3000, 3000)
    ]
    rows += [(rng.randrange(2, 300), rng.choice([None, 1, 2]), 7) for _ in range(600)]
    df = make_df(spark, "key bigint, place bigint, value bigint", rows).repartition(6)
    assert row_multiset(scan(df, ["key"], ["place", "value"], MEASURES)) == Counter(
        compute_expected_scan(rows)
    )


def test_ordered_scan_splits_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 80_000, numPartitions=16).select(F.lit(1), F.lit(2))
    scanned_df = scan_groups(
        materialize(duplicates_df.toDF("key", "value")), ["key"], ["value"], MEASURES
    )
    rows = row_multiset(scanned_df, F.spark_partition_id(), "so_far")
    assert sorted(running_sum for _, running_sum in rows.elements()) == list(
        range(2, 160_001, 2)
    )
    assert max(Counter(partition_id for partition_id, _ in rows).values()) <= 40_000


def test_hot_groups_matches_only_skewed_keys(spark):
    df = spark.range(90_000)
    assert (
        HotGroups(df.select((F.col("id") % 30).alias("key"))).condition(["key"]) is None
    )
    skewed_df = df.select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))
    assert row_multiset(skewed_df.where(HotGroups(skewed_df).condition(["key"]))) == {
        (None,): 30_000
    }


def compute_expected_rollup(nodes):
    parents = {node: parent for node, parent, _ in nodes}
    sizes, totals = Counter(), Counter()
    for node, _, value in nodes:
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            sizes[node] += 1
            totals[node] += value
            node = parents[node]
    return Counter((node, value, sizes[node], totals[node]) for node, _, value in nodes)


@pytest.mark.parametrize(
    "parent_of",
    [
        pytest.param(lambda n, _: n + 1, id="one long chain"),
        pytest.param(lambda n, _: (n + 1) % 300, id="one long cycle"),
        pytest.param(lambda n, _: n ^ 1, id="pairs that manage each other"),
        pytest.param(
            lambda n, _: n + 1 if n < 299 else 236, id="a chain into a cycle of 64"
        ),
        pytest.param(lambda _, rng: rng.choice([None, *range(305)]), id="random"),
    ],
)
def test_roll_up(spark, parent_of):
    rng = Random(2)
    nodes = [(n, parent_of(n, rng), rng.randrange(-5, 50)) for n in range(300)]
    df = make_df(spark, "node bigint, parent bigint, value bigint", nodes)
    assert row_multiset(roll_up(df)) == compute_expected_rollup(nodes)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_reference_across_basket_sizes(spark, min_baskets):
    rng = Random(3)
    baskets = [
        rng.choices(range(60), k=rng.choice([1, 3, 4, 9, 70])) for _ in range(30)
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )

    df = make_df(spark, "basket bigint, item bigint", rows)
    pairs_df = find_frequent_pairs(df, min_baskets, tile_size=4)
    assert row_multiset(pairs_df.drop("lift")) == Counter(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_frequent_pairs_count_oversized_baskets_without_enumerating_all_pairs(spark):
    oversized_df = spark.range(200_000).select(
        F.col("id") % 2, F.floor(F.col("id") / 2)
    )
    small_df = make_df(spark, "basket bigint, item bigint", [(2, 5), (2, 99_999)])
    assert row_multiset(
        find_frequent_pairs(small_df.union(oversized_df), 3).drop("lift")
    ) == {(5, 99_999, 3, 3, 3): 1}


def compute_expected_greedy_matches(candidates):
    used_keys = set()
    for position, *values in sorted(candidates):
        if used_keys.isdisjoint(enumerate(values)):
            used_keys.update(enumerate(values))
            yield (position, *values)


@pytest.mark.parametrize(
    ("keys_of", "count", "block_rows"),
    [
        pytest.param(
            lambda n, _: (n // 2, (n + 1) // 2), 5000, 2000, id="one long chain"
        ),
        pytest.param(lambda n, _: (n, 0 if n % 3 else n), 300, 50, id="one hot value"),
        pytest.param(
            lambda _, rng: (rng.randrange(150), rng.randrange(150)),
            900,
            60,
            id="dense clashes",
        ),
    ],
)
def test_deduplicate_in_order_matches_sequential_reference(
    spark, keys_of, count, block_rows
):
    rng = Random(4)
    candidates = [
        (n, *map(str, keys_of(n, rng))) for n in rng.sample(range(count), count)
    ]
    df = make_df(spark, "position bigint, a string, b string", candidates)
    deduplicated_df = deduplicate_in_order(df, "position", ["a", "b"], block_rows)
    assert row_multiset(deduplicated_df) == Counter(
        compute_expected_greedy_matches(candidates)
    )


def test_deduplicate_in_order_resolves_64_block_chain_without_sequential_pass(
    spark, monkeypatch
):
    monkeypatch.delattr("tallymart.operators.admission._block_walk")
    # Each key pair appears in two consecutive rows.
    candidates = [(n, str(n // 4), str((n + 2) // 4)) for n in range(1280)]
    df = make_df(spark, "position bigint, a string, b string", candidates)
    deduplicated_df = deduplicate_in_order(df, "position", ["a", "b"], block_rows=20)
    assert row_multiset(deduplicated_df) == Counter(
        compute_expected_greedy_matches(candidates)
    )


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = Random(0).sample(range(100), 100)
    leaves = range(200, 260)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in leaves),
        (-5, 300),
        (300, -5),
    ]
    expected = (
        dict.fromkeys(path, 0) | dict.fromkeys([*leaves, 900], 200) | {-5: -5, 300: -5}
    )
    schema = "one bigint, other bigint"
    with_degenerate_edges_df = make_df(spark, schema, [*edges, (400, 400), (None, 401)])
    for df in (
        with_degenerate_edges_df,
        merge_within_batches(make_df(spark, schema, edges)),
    ):
        assert dict(connected_components(df).collect()) == expected


def test_join_on_keys_is_null_safe(spark):
    left_df = make_df(spark, "key bigint, a string", [(None, "x"), (0, "y"), (1, "z")])
    right_df = make_df(spark, "key bigint, b string", [(None, "null"), (1, "one")])
    joined_df = join_on_keys(left_df, right_df, ["key"], "left")
    assert row_multiset(joined_df) == Counter(
        [(None, "x", "null"), (0, "y", None), (1, "z", "one")]
    )


def test_apply_changes_uses_highest_change_id_per_key(spark):
    df = make_df(spark, "order_items", [(1, n, 5, 1, 1) for n in (1, 1, 2, 2, 3, 3)])
    changes = [
        make_change(9, "U", 1, 1, None, 2, 2),
        make_change(9, "U", 1, 1, None, 2, 2),
        make_change(8, "D", 1, 1),
        make_change(7, "D", 1, 2),
        make_change(6, "I", 1, 2, 5, 3, 3),
        make_change(5, "U", 1, 4, 6, 4, 4),
        make_change(4, "D", 1, 5),
    ]
    updated_df = apply_changes(
        df, make_df(spark, "order_item_changes", changes), df.columns[:2]
    )
    assert row_multiset(updated_df) == {
        (1, 1, None, 2, 2): 1,
        (1, 3, 5, 1, 1): 2,
        (1, 4, 6, 4, 4): 1,
    }


def test_compare_extracts_uses_exact_null_safe_equality(spark):
    schema = "id bigint, name string"
    old_df = make_df(
        spark, schema, [(None, "a"), (1, None), (2, None), (3, "a"), (4, None)]
    )
    new_df = make_df(
        spark, schema, [(None, "a"), (1, None), (2, ""), (3, "a "), (5, None)]
    )
    assert dict(
        row_multiset(compare_extracts(old_df, new_df, ["id"]), "id", "action").keys()
    ) == {
        None: "unchanged",
        1: "unchanged",
        2: "updated",
        3: "updated",
        4: "deleted",
        5: "inserted",
    }
