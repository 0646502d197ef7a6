"""Tests for source mixing: target allocation, min-cost flow optimality and document sampling."""

from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.mixing import plan_mix, word_count
from tallymart.llm.quota_flow import (
    COST_STEPS_PER_PASS,
    allocate_capped_targets,
    route_tokens,
)
from tests.support.frames import row_multiset

MEMBERS_SCHEMA = "doc_id long, sources array<string>, size long"
PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def test_redistributes_excess_until_targets_are_within_caps():
    caps = {"a": 10, "b": 35, "c": 1000, None: 1000, "unwanted": 50}
    targets = allocate_capped_targets(
        Fraction(100), {"a": 3, "b": 2, "c": 1, None: 1}, caps
    )
    assert targets == {"a": 10, "b": 35, "c": 27.5, None: 27.5, "unwanted": 0}


@settings(max_examples=40, deadline=None)
@given(st.tuples(*[st.integers(0, 3)] * 3), st.tuples(*[st.integers(0, 5)] * 3))
def test_route_tokens_finds_min_cost_max_flow(pattern_sizes, source_quotas):
    sizes = dict(zip(PATTERNS, pattern_sizes))
    quotas = dict(zip("abc", source_quotas))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(arc_flows):
        pattern_outflow = Counter()
        source_inflow = Counter()
        for (pattern, source), flow in zip(arcs, arc_flows):
            pattern_outflow[pattern] += flow
            source_inflow[source] += flow
        if source_inflow - Counter(quotas) or any(
            pattern_outflow[p] > 2 * sizes[p] for p in PATTERNS
        ):
            return -1, 0
        return sum(arc_flows), sum(
            -token * COST_STEPS_PER_PASS // sizes[pattern]
            for pattern in PATTERNS
            for token in range(1, pattern_outflow[pattern] + 1)
        )

    flows = route_tokens(sizes, quotas, 2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_splits_shortfall_between_competing_sources():
    flow = route_tokens({("a", "b"): 1000}, {"a": 1000, "b": 1000}, 1)["a", "b"]
    assert flow == {"a": 500, "b": 500}


def test_overlapping_sources_meet_targets_with_minimal_upsampling(spark):
    memberships = [
        ["web"],
        ["web"],
        ["books", "web"],
        ["web", "books", "web"],
        ["code"],
    ]
    rows = [(n, memberships[n % 5], 1 + n % 19) for n in range(3000)]
    docs_df = create_local_dataframe(spark, MEMBERS_SCHEMA, rows)

    def plan_and_apply_mix(df, seed):
        weights = {"web": 4, "books": 3, "code": 3}
        mix = plan_mix(df, F.col("sources"), F.col("size"), weights, seed=seed)
        return mix, row_multiset(mix.apply(df), "doc_id", "copy", "taken_for", "size")

    mix, sampled_rows = plan_and_apply_mix(docs_df, 0)
    for summary_row in mix.summary.collect():
        sampled_words = sum(
            size for _, _, source, size in sampled_rows if source == summary_row.source
        )
        assert abs(sampled_words - summary_row.target) <= 19
    assert all(
        source in memberships[doc_id % 5] for doc_id, _, source, _ in sampled_rows
    )
    assert {source for _, copy_index, source, _ in sampled_rows if copy_index} == {
        "code"
    }
    assert (
        plan_and_apply_mix(docs_df.repartition(3), 0)[1]
        == sampled_rows
        != plan_and_apply_mix(docs_df, 1)[1]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, [None], "one two"),
        (1, [None], "one two"),
        (None, ["a"], "no break\tthree\x0bwords"),
        (2, ["a"], "w " * 200_000),
        (3, ["silent"], None),
        (4, ["silent"], ""),
        (5, None, "no source"),
        (6, ["unwanted"], "no weight"),
    ]
    schema = "doc_id long, sources array<string>, text string, pattern int, ends int, copy string"
    docs_df = create_local_dataframe(spark, schema, [(*row, 1, 2, "x") for row in rows])
    weights = {None: 1, "a": 1, "silent": 1}
    mix = plan_mix(docs_df, F.col("sources"), word_count(), weights, total_share=9)
    assert dict(row_multiset(mix.summary, "source", "target").keys()) == {
        None: 8,
        "a": 400_006,
        "silent": 0,
        "unwanted": 0,
    }
    assert row_multiset(
        mix.apply(docs_df), "doc_id", "taken_for", "copy", "pattern", "ends"
    ) == Counter(
        (doc_id, sources[0], copy_index, 1, 2)
        for doc_id, sources, _ in rows[:4]
        for copy_index in (0, 1)
    )


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    mix_args = F.col("sources"), F.col("size"), {"a": 1}
    empty_df = create_local_dataframe(spark, MEMBERS_SCHEMA, [])
    assert plan_mix(empty_df, *mix_args).apply(empty_df).count() == 0
    with pytest.raises(ValueError, match="patterns"):
        plan_mix(
            create_local_dataframe(spark, MEMBERS_SCHEMA, [(1, ["a", "b"], 1)]),
            *mix_args,
            max_memberships=1,
        )
