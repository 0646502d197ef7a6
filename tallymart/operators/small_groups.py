"""Aggregations on high-cardinality keys, with nearly as many groups as rows.

Spark runs a partial aggregation before each shuffle, which for such tables fills task memory
without reducing the data. This module repartitions first, to a given partition count, and later
steps on the same keys reuse that shuffle. Only rows matching ``is_hot`` are still pre-aggregated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_per_group(
    aggregate: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    num_partitions: int,
) -> DataFrame:
    """Run aggregations that all group by at least ``keys``. ``is_hot`` may use only ``keys``."""
    if is_hot is None:
        return aggregate(df.repartition(num_partitions, *keys))
    small_group_results = aggregate(
        df.where(~is_hot).repartition(num_partitions, *keys)
    )
    return small_group_results.unionByName(aggregate(df.where(is_hot)))


def sum_groups(
    df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    num_partitions: int,
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum all other columns by ``keys`` and ``subgroup_cols``; partition the result by ``keys``."""
    group_cols = [*keys, *subgroup_cols]
    sums = [F.sum(name).alias(name) for name in df.columns if name not in group_cols]
    if is_hot is not None:
        df = df.where(~is_hot).unionByName(
            df.where(is_hot).groupBy(group_cols).agg(*sums)
        )
    return df.repartition(num_partitions, *keys).groupBy(group_cols).agg(*sums)
