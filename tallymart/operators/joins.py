"""Join and union helpers for nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's join keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Also use this join next to an aggregation on the same keys. Adaptive query execution (AQE)
    splits a skewed key only when each side has a shuffle dedicated to the join. A plain
    equi-join would reuse the aggregation's shuffle; a null-safe one always gets its own.
    """
    right_aliases = {key: get_unique_column_name(left, f"_right_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
