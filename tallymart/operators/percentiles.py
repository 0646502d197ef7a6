"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.ordered import GroupSum, RunningSum, scan_large_groups


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's non-null ``value_count`` and one named column per percentile.

    Uses the nearest-rank method: percentile *p* of *n* ascending values has rank *n* * *p* / 100,
    rounded up. Spark's ``percentile`` would hold a group's distinct values in one task's memory.
    """
    frequencies = df.where(F.col(column).isNotNull()).groupBy(*keys, column).count()
    measures = {"last_place": RunningSum("count"), "value_count": GroupSum("count")}

    def compute_percentile(percentile: int) -> Column:
        reaches_rank = F.col("last_place") * 100 >= F.col("value_count") * percentile
        return F.min(F.when(reaches_rank, F.col(column)))

    return (
        scan_large_groups(frequencies, keys, [column], measures)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                compute_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
