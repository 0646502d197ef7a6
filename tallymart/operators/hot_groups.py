"""Detect data skew: hot groups that are too large for a single task."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.sizing import parallelism

# Groups below this size are not worth splitting, regardless of their share of the table.
MIN_HOT_GROUP_ROWS = 2_000

# Expected number of sampled rows for a group exactly at the hot threshold.
_SAMPLED_ROWS_AT_THRESHOLD = 200

# A key's (column name, data type) pairs. Columns are cast to these types before hashing.
_TypedKey = tuple[tuple[str, str], ...]


class HotGroups:
    """Detect the groups of a materialized table that exceed the average row count per task.

    Sizes are estimated from a sample that scales with the task count, not the table size, and the
    number of hot groups is roughly bounded by the task count. The first lookup costs one count and
    one sampled scan, which also cover all ``expected_keys``.
    """

    def __init__(self, rows: DataFrame, *expected_keys: Sequence[str]):
        self.rows = rows
        self._expected = expected_keys
        self._found: dict[_TypedKey, list[int]] = {}

    def condition(
        self, keys: Sequence[str], key_types: Sequence[str] = ()
    ) -> Column | None:
        """Return a predicate matching rows in hot groups, or None if there are no hot groups.

        The predicate depends only on the keys, so a misclassified group is still handled as a
        whole: the estimate affects performance, never results. It also applies to any other table
        whose keys are equal after casting to ``key_types``, which default to this table's types.
        """
        typed_key = tuple(zip(keys, key_types)) or self._typed(keys)
        if typed_key not in self._found:
            self._probe(
                list(
                    {typed_key, *map(self._typed, self._expected)} - self._found.keys()
                )
            )
        return (
            _hash_key(typed_key).isin(self._found[typed_key])
            if self._found[typed_key]
            else None
        )

    def _typed(self, keys: Sequence[str]) -> _TypedKey:
        return tuple(zip(keys, (dtype for _, dtype in self.rows.select(*keys).dtypes)))

    def _probe(self, typed_keys: list[_TypedKey]) -> None:
        self._found.update({key: [] for key in typed_keys})
        row_count = self.rows.count()
        threshold = max(
            MIN_HOT_GROUP_ROWS, row_count / parallelism(self.rows.sparkSession)
        )
        if row_count <= threshold:
            return
        hot_groups = (
            self.rows.select(*sorted({name for key in typed_keys for name, _ in key}))
            .sample(_SAMPLED_ROWS_AT_THRESHOLD / threshold, seed=0)
            .select(
                F.posexplode(F.array(*map(_hash_key, typed_keys))).alias(
                    "key", "fingerprint"
                )
            )
            .groupBy("key", "fingerprint")
            .count()
            .where(F.col("count") >= _SAMPLED_ROWS_AT_THRESHOLD)
        )
        for group in hot_groups.collect():
            self._found[typed_keys[group.key]].append(group.fingerprint)


def any_of(*conditions: Column | None) -> Column | None:
    """Combine the conditions with OR, ignoring None. Return None if all are None."""
    predicates = [condition for condition in conditions if condition is not None]
    return reduce(or_, predicates) if predicates else None


def _hash_key(key: _TypedKey) -> Column:
    return F.xxhash64(*(F.col(name).cast(dtype) for name, dtype in key))
