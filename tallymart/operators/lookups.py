"""Skew-tolerant joins of a large table to a lookup table with at most one row per key.

A lookup table within Spark's broadcast threshold needs no shuffle, so skew does not matter. Above
the threshold, hot keys are detected by sampling and salted: their rows are spread over many tasks,
and the matching lookup row is replicated to each. Adaptive query execution alone is not enough,
because it measures skew in compressed bytes, and heavily duplicated rows compress to very few.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallymart.functions.names import get_unique_column_name
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import join_on_keys
from tallymart.operators.sifting import common_key_types, split_by_bloom_filter
from tallymart.sizing import fits_broadcast, parallelism, estimate_task_count_by_memory

_MAX_SALT_BUCKETS = 4096


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    stored: DataFrame | HotGroups | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a ``left`` or ``inner`` join. Null keys never match.

    Detecting hot keys takes an extra scan of ``rows``. If that would recompute upstream joins, set
    ``stored`` to the materialized table that the rows and their key come from, to scan it instead,
    or to that table's :class:`HotGroups`, which several lookups can share.
    """
    keys = [key] if isinstance(key, str) else key
    rows, table, salt_cols = _salted(
        rows, table, keys, rows if stored is None else stored
    )
    return rows.join(table, [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_join_null_safe(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    stored: DataFrame | HotGroups | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, but with null-safe key equality."""
    rows, table, salt_cols = _salted(
        rows, table, keys, rows if stored is None else stored
    )
    return join_on_keys(rows, table, [*keys, *salt_cols], how).drop(*salt_cols)


def selective_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, hot_groups: HotGroups | None = None
) -> DataFrame:
    """Run an inner :func:`lookup_join` against a materialized table that few rows match.

    Rows are prefiltered to avoid shuffling those that cannot match.
    """
    keys = table.select(key)
    hot_groups = hot_groups or HotGroups(rows)
    if not fits_broadcast(table):
        rows = (
            rows.join(keys, key, "left_semi")
            if fits_broadcast(keys)
            else split_by_bloom_filter(rows, keys)[0]
        )
    return lookup_join(rows, table, key, "inner", hot_groups)


def lookup_join_after_step(
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    group_cols: Sequence[str],
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_groups: HotGroups,
    how: str = "inner",
) -> DataFrame:
    """Apply a per-group ``transform``, then a :func:`lookup_join` that reuses its shuffle.

    ``group_cols`` must include ``key``, and no group may be hot. ``transform`` receives the
    shuffled rows and the salt columns that it must add to its grouping. A shuffled hash join is
    used, so the row order produced by ``transform`` is preserved.
    """
    num_partitions = max(
        estimate_task_count_by_memory(hot_groups.rows),
        estimate_task_count_by_memory(table),
    )
    rows, table, salt_cols = _salted(rows, table, [key], hot_groups, group_cols)
    transformed = transform(
        rows.repartition(num_partitions, key, *salt_cols), salt_cols
    )
    return transformed.join(table.hint("shuffle_hash"), [key, *salt_cols], how).drop(
        *salt_cols
    )


def rows_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the materialized ``rows`` to ``keys`` on all its columns, null-safely."""
    candidates, _ = split_by_bloom_filter(rows, keys)
    return lookup_join_null_safe(candidates, keys, keys.columns, "left_semi", rows)


def rows_without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the materialized ``rows`` to ``keys``; the complement of :func:`rows_with_keys`."""
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return lookup_join_null_safe(
        candidates, keys, keys.columns, "left_anti", rows
    ).union(unmatched)


def _salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    stored: DataFrame | HotGroups,
    group_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both join sides if needed, and return them with the salt column's name, if any.

    Rows with equal ``group_cols`` values get the same salt.
    """
    if fits_broadcast(table):
        return rows, table, []
    hot_groups = stored if isinstance(stored, HotGroups) else HotGroups(stored)
    is_hot = hot_groups.condition(keys, common_key_types(rows, table, keys))
    if is_hot is None:
        return rows, table, []
    num_buckets = min(8 * parallelism(rows.sparkSession), _MAX_SALT_BUCKETS)
    # Hash the numeric columns, plus the input partition id to spread duplicates. Unlike a random
    # salt, this is deterministic across task retries.
    numeric_cols = [
        f"`{f.name}`" for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    hash_cols = group_cols or [*numeric_cols, F.spark_partition_id()]
    salt = F.pmod(F.xxhash64(*hash_cols), F.lit(num_buckets)).cast("int")
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    salt_col = get_unique_column_name(rows, "_salt")
    return (
        rows.withColumn(salt_col, F.when(is_hot, salt).otherwise(0)),
        table.withColumn(salt_col, F.explode(salt_values)),
        [salt_col],
    )
