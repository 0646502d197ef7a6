"""Reconciliation of source lines with a legacy mart computed in an unknown line order.

Testing every permutation is infeasible for large groups, but the stored amounts imply the order.
Each row is a directed edge between two (running total, previous amount) states. A valid ordering
exists if and only if the edges form an Eulerian trail: one that starts at (0, 0) and uses each
edge once. By Euler's theorem, checking this requires only vertex degrees and connectivity, which
Spark can compute for groups of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import as_amount, line_amount, null_to_zero
from tallymart.marts.lines import fill_missing_salesman, mart_lines
from tallymart.marts.sales import MART_FACTS, with_mart_group_key
from tallymart.operators.components import connected_components, merge_within_batches
from tallymart.operators.hot_groups import HotGroups, any_of
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join, rows_with_keys
from tallymart.operators.periods import PERIOD_AMOUNTS
from tallymart.operators.small_groups import aggregate_per_group
from tallymart.sizing import estimate_task_count, estimate_task_count_by_memory
from tallymart.sources.scratch import materialize, materialize_for_size_estimate
from tallymart.sources.tables import Tables

_GROUP_KEY = ("customer_id", "salesman_id", "product_id", "order_date")


def compare_with_legacy(tables: Tables, legacy: DataFrame) -> DataFrame:
    """Return ``rebuilt_rows``, ``legacy_rows`` and a ``verdict`` for each group on either side.

    The verdict is ``missing`` if the group is absent from the legacy mart, ``extra`` if it is
    absent from the source, and ``lines_differ`` if quantities or prices do not match. Otherwise
    it is ``accepted`` if some line order reproduces the legacy amounts exactly, and
    ``amounts_differ`` if none does.
    """
    legacy = fill_missing_salesman(legacy)
    is_hot = HotGroups(legacy).condition(_GROUP_KEY)
    num_tasks = estimate_task_count_by_memory(legacy)
    # Source groups are unknown before the join, but a hot group always has a hot product key.
    may_be_hot = any_of(
        is_hot, HotGroups(tables["order_items"]).condition(["product_id"])
    )
    combined = _union_source_and_legacy(with_mart_group_key(mart_lines(tables)), legacy)
    total_tasks = num_tasks + estimate_task_count_by_memory(tables["order_items"])
    groups = materialize(
        aggregate_per_group(
            _compare_lines, combined, _GROUP_KEY, may_be_hot, total_tasks
        )
    )
    # If all amounts are positive, the total strictly increases, ruling out disconnected cycles.
    cycle_candidates = groups.where(
        F.col("may_loop") & ~F.col("lines_differ") & F.col("is_sound")
    )
    disconnected = _find_disconnected_groups(
        _build_state_transitions(
            rows_with_keys(
                legacy,
                materialize_for_size_estimate(cycle_candidates.select(*_GROUP_KEY)),
            )
        )
    )
    unbalanced = aggregate_per_group(
        lambda df: _find_unbalanced_groups(_build_state_transitions(df)),
        legacy,
        _GROUP_KEY,
        is_hot,
        num_tasks,
    )
    invalid_groups = materialize_for_size_estimate(
        unbalanced.union(disconnected).distinct()
    ).withColumn("no_trail", F.lit(True))
    verdict = (
        F.when(F.col("legacy_rows") == 0, "missing")
        .when(F.col("rebuilt_rows") == 0, "extra")
        .when(F.col("lines_differ"), "lines_differ")
        .when(F.col("is_sound") & F.col("no_trail").isNull(), "accepted")
        .otherwise("amounts_differ")
    )
    return join_on_keys(groups, invalid_groups, _GROUP_KEY, "left").select(
        *_GROUP_KEY, "rebuilt_rows", "legacy_rows", verdict.alias("verdict")
    )


def _union_source_and_legacy(lines: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union source lines with legacy rows.

    ``is_sound`` indicates whether a legacy row is internally consistent. It is null for source
    lines.
    """
    amount, prev_amount, total, prev_total = map(F.col, PERIOD_AMOUNTS)
    is_consistent = (
        amount.eqNullSafe(line_amount())
        & prev_total.eqNullSafe(total - amount)
        & prev_amount.isNotNull()
        & (total.isNotNull() | (amount.isNull() & (prev_amount == 0)))
    )
    flags = {
        "is_sound": is_consistent,
        "may_loop": total.isNotNull() & (null_to_zero(amount) <= 0),
    }
    flagged = legacy.withColumns(flags).select(*_GROUP_KEY, *MART_FACTS, *flags)
    return flagged.unionByName(
        lines.select(*_GROUP_KEY, *MART_FACTS), allowMissingColumns=True
    )


def _compare_lines(both: DataFrame) -> DataFrame:
    """Compare source and legacy lines per group. A group ``is_sound`` if all its legacy rows are."""
    flag_aggs = F.bool_and("is_sound").alias("is_sound"), F.bool_or("may_loop").alias(
        "may_loop"
    )
    rebuilt_count = F.col("rebuilt_rows")
    legacy_count = F.col("legacy_rows")
    return (
        both.groupBy(*_GROUP_KEY, *MART_FACTS)
        .agg(
            F.count_if(F.col("is_sound").isNull()).alias("rebuilt_rows"),
            F.count("is_sound").alias("legacy_rows"),
            *flag_aggs,
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            F.bool_or(rebuilt_count != legacy_count).alias("lines_differ"),
            F.sum(rebuilt_count).alias("rebuilt_rows"),
            F.sum(legacy_count).alias("legacy_rows"),
            *flag_aggs,
        )
    )


def _hash_state(total: Column, prev_amount: Column) -> Column:
    return F.xxhash64(
        *_GROUP_KEY,
        *map(F.isnull, _GROUP_KEY),
        as_amount(total),
        as_amount(prev_amount),
    )


def _build_state_transitions(legacy: DataFrame) -> DataFrame:
    """Map each row to an edge from its source state (``left``) to its target state (``reached``).

    Rows with a null running total precede all others and are excluded.
    """
    total = F.col("curr_mm_accm_amount")
    amount = null_to_zero("curr_mm_amount")
    return legacy.where(total.isNotNull()).select(
        *_GROUP_KEY,
        total.alias("total"),
        F.col("curr_mm_amount").isNotNull().alias("has_amount"),
        _hash_state(F.lit(0), F.lit(0)).alias("start"),
        _hash_state(total - amount, F.col("prev_mm_amount")).alias("left"),
        _hash_state(total, amount).alias("reached"),
    )


def _find_unbalanced_groups(transitions: DataFrame) -> DataFrame:
    """Find groups with a state whose out-degree exceeds its in-degree (plus 1 for the start state).

    A row with a null amount cannot be the first to have a running total, so the trail must enter
    its state through another edge.
    """
    is_null_self_loop = ~F.col("has_amount") & (F.col("left") == F.col("reached"))
    net_in_degree = F.sum(F.when(F.col("end") == 1, 1).otherwise(-1))
    is_start = F.bool_or(F.col("state") == F.col("start"))
    is_unreachable = F.bool_or(is_null_self_loop) & ~F.bool_or(
        (F.col("end") == 1) & ~is_null_self_loop
    )
    return (
        transitions.select(
            "*", F.posexplode(F.array("left", "reached")).alias("end", "state")
        )
        .groupBy(*_GROUP_KEY, "state")
        .agg(
            ((net_in_degree + is_start.cast("int") < 0) | is_unreachable).alias(
                "is_faulty"
            )
        )
        .where("is_faulty")
        .select(*_GROUP_KEY)
    )


def _find_disconnected_groups(transitions: DataFrame) -> DataFrame:
    """Find groups with a transition that is not connected to the start state."""
    # Consecutive transitions usually have similar totals, so sorting lets them merge within a batch.
    transitions = materialize(transitions.drop("has_amount").distinct())
    partitioned = transitions.repartitionByRange(
        estimate_task_count(transitions), "start", "total", "left"
    )
    edges = partitioned.sortWithinPartitions("start", "total").select("left", "reached")
    components = connected_components(merge_within_batches(edges))
    states = transitions.select(
        *_GROUP_KEY, F.explode(F.array("start", "left")).alias("id")
    )
    component = F.coalesce("component", "id")
    return (
        lookup_join(states, components, "id")
        .groupBy(*_GROUP_KEY)
        .agg((F.min(component) < F.max(component)).alias("is_faulty"))
        .where("is_faulty")
        .select(*_GROUP_KEY)
    )
