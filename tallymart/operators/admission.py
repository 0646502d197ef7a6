"""Order-preserving deduplication across multiple unique keys.

A database that inserts rows one at a time accepts a row unless an earlier *accepted* row has one
of its keys. Rejected rows do not block later ones, so a row's outcome can depend on a long chain
of conflicts, and keeping the first row per key is incorrect. This module computes the same result
as sequential inserts, in parallel.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.joins import union_all
from tallymart.operators.lookups import rows_without_keys
from tallymart.sources.scratch import materialize, materialize_and_count, release


def deduplicate_in_order(
    df: DataFrame, order_col: str, unique_keys: Sequence[str], block_rows: int = 250_000
) -> DataFrame:
    """Return the ``order_col`` and ``unique_keys`` columns of the accepted rows.

    ``order_col`` must be a unique arrival order, keys non-null, and ``df`` a materialized table.

    Rows that are the first occurrence of all their keys are accepted immediately, and rows that
    conflict with them are rejected. Usually few rows remain. Among these, conflict chains of any
    length are resolved by pointer jumping. That leaves conflicts in which a row depends on several
    others, which are scanned in order, in parallel blocks of about ``block_rows`` rows. The two
    steps alternate until every row is resolved.
    """
    pending = df.select(order_col, *unique_keys)
    first_occurrences = _with_first_occurrence_keys(
        pending, order_col, unique_keys
    ).where(F.size("leads") == len(unique_keys))
    accepted_dfs = [materialize(first_occurrences.drop("leads"))]
    for resolve_chains in cycle((True, False)):
        remaining = pending
        for key in unique_keys:
            remaining = rows_without_keys(remaining, accepted_dfs[-1].select(key))
        # Among rows with identical keys, only the earliest can be accepted.
        deduplicated = remaining.groupBy(*unique_keys).agg(
            F.min(order_col).alias(order_col)
        )
        previous_pending = pending
        pending, pending_count = materialize_and_count(
            deduplicated.select(order_col, *unique_keys)
        )
        release(previous_pending)
        if not pending_count:
            return union_all(accepted_dfs)
        if resolve_chains:
            newly_accepted = _resolve_conflict_chains(pending, order_col, unique_keys)
        else:
            newly_accepted = (
                _with_first_occurrence_keys(pending, order_col, unique_keys)
                .repartitionByRange(math.ceil(pending_count / block_rows), order_col)
                .sortWithinPartitions(order_col)
                .mapInPandas(_block_walk(unique_keys), pending.schema)
            )
        accepted_dfs.append(materialize(newly_accepted))


def _resolve_conflict_chains(
    df: DataFrame, order_col: str, unique_keys: Sequence[str]
) -> DataFrame:
    """Resolve linear conflict chains by pointer jumping and return the accepted rows.

    A row that conflicts with exactly one earlier row is accepted if and only if that row is
    rejected, so its outcome is the parity of its distance from a row with no earlier conflict.
    Until ``is_settled`` is true, ``agrees`` indicates whether the row has the same outcome as the
    row at ``jump``; afterwards, whether it is accepted. Chains that lead to a row with multiple
    earlier conflicts are left unresolved and excluded from the result.
    """

    def get_first_two_per_key(key: str) -> DataFrame:
        window = Window.partitionBy(key).orderBy(order_col)
        ranked = df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= 2
        )
        return ranked.select(order_col, F.lag(order_col).over(window).alias("rival"))

    is_root = F.col("rival").isNull()
    is_unresolved = ~F.col("is_settled")
    pointers = (
        union_all(map(get_first_two_per_key, unique_keys))
        .groupBy(order_col)
        .agg(
            F.count("*").alias("n"),
            F.min("rival").alias("rival"),
            F.max("rival").alias("last"),
        )
        .where(
            (F.col("n") == len(unique_keys)) & F.col("rival").eqNullSafe(F.col("last"))
        )
        .select(order_col, F.coalesce("rival", order_col), is_root, is_root)
        .toDF(order_col, "jump", "agrees", "is_settled")
    )
    state, unresolved_count = materialize_and_count(pointers, is_unresolved)
    while unresolved_count:
        ancestors = state.toDF("jump", "next_jump", "next_agrees", "next_is_settled")
        next_state = state.join(ancestors, "jump").select(
            order_col,
            F.when(F.col("next_is_settled"), F.col(order_col)).otherwise(
                F.col("next_jump")
            ),
            F.when(is_unresolved, F.col("agrees") == F.col("next_agrees")).otherwise(
                F.col("agrees")
            ),
            "next_is_settled",
        )
        previous_state = state
        state, unresolved_count = materialize_and_count(
            next_state.toDF(*state.columns), is_unresolved
        )
        release(previous_state)
    return df.join(state.where("agrees"), order_col, "left_semi")


def _with_first_occurrence_keys(
    df: DataFrame, order_col: str, unique_keys: Sequence[str]
) -> DataFrame:
    """Add ``leads``, the keys whose value first occurs in the row, without joining on the keys."""
    first_occurrences = union_all(
        df.groupBy(key)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col, F.lit(key).alias("key"))
        for key in unique_keys
    )
    first_keys = first_occurrences.groupBy(order_col).agg(
        F.collect_list("key").alias("leads")
    )
    return df.join(first_keys, order_col, "left").withColumn(
        "leads", F.coalesce("leads", F.array())
    )


def _block_walk(
    unique_keys: Sequence[str],
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that yields a partition's definitely accepted rows.

    A key value is known to be available from its first occurrence for as long as every row with
    that value is rejected. Once such a row is left unresolved, the value's status is unknown.
    """

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        available_keys, accepted_keys = set(), set()
        for batch in batches:
            accepted_mask = []
            for first_keys, *values in zip(
                batch["leads"], *(batch[key] for key in unique_keys)
            ):
                row_keys = set(zip(unique_keys, values))
                available_keys.update(
                    pair for pair in row_keys if pair[0] in first_keys
                )
                accepted_mask.append(row_keys <= available_keys)
                if row_keys.isdisjoint(accepted_keys):
                    available_keys -= row_keys
                if accepted_mask[-1]:
                    accepted_keys |= row_keys
            yield batch.loc[accepted_mask].drop(columns="leads")

    return scan_partition
