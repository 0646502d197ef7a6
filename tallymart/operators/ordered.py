"""Skew-tolerant window functions (sums, lag and lead) over ordered groups of any size.

Spark evaluates each window partition in one task, and adaptive query execution cannot split it.
This module range-partitions a large group into consecutive slices, evaluates the window per slice,
and uses one summary row per slice to carry values across slice boundaries. The result is identical
to that of a plain window.

Groups are sorted ascending with nulls first, and null keys form a group like any other. Rows
that tie on all order columns are adjacent, in unspecified order.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import join_on_keys
from tallymart.sizing import estimate_task_count
from tallymart.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Measure(ABC):
    """A window function over one column, evaluated for each row in a group."""

    column: str

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Return the window expression for an unsliced group."""

    def within(self, rows: WindowSpec) -> Column:
        """Return the partial result within the row's own slice."""
        return self.over(rows)

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carryover from the summaries of the other slices in its group."""

    @abstractmethod
    def finish(self, partial: Column, carryover: Column) -> Column:
        """Merge the partial result with ``carryover``, which is null if the slice has none."""


class RunningSum(Measure):
    """Cumulative sum of non-null values through the current row; null until the first value."""

    def over(self, rows):
        return F.sum(self.column).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key):
        return F.sum(self.column)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, partial, carryover):
        return F.coalesce(partial + carryover, partial, carryover)


class GroupSum(Measure):
    """Sum of non-null values over the whole group."""

    def over(self, rows):
        return self.carried(F.col(self.column), rows)

    def summary(self, sort_key):
        return F.sum(self.column)

    def carried(self, summary, slice_window):
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(summary).over(full_window)

    def finish(self, partial, carryover):
        return F.coalesce(carryover, partial)


class _OffsetMeasure(Measure):
    """Base for lag and lead. Slices wrap values in a struct to tell a null from a missing row."""

    def wrapped(self) -> Column:
        return F.struct(F.col(self.column).alias("value"))

    def over(self, rows):
        return self.carried(F.col(self.column), rows)

    def within(self, rows):
        return self.carried(self.wrapped(), rows)

    def finish(self, partial, carryover):
        return F.coalesce(partial, carryover)["value"]


class Lag(_OffsetMeasure):
    """Value of the previous row; null for the first row."""

    def summary(self, sort_key):
        return F.max_by(self.wrapped(), sort_key)

    def carried(self, summary, slice_window):
        return F.lag(summary).over(slice_window)


class Lead(_OffsetMeasure):
    """Value of the next row; null for the last row."""

    def summary(self, sort_key):
        return F.min_by(self.wrapped(), sort_key)

    def carried(self, summary, slice_window):
        return F.lead(summary).over(slice_window)


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    groups: HotGroups | None = None,
    layout: Sequence[str] = (),
) -> DataFrame:
    """Add one column per measure, for a table of mostly small groups.

    Only hot groups are split into slices; all others use a plain window with one shuffle.
    ``rows`` is scanned more than once, so it should be a stored or materialized table. Its
    ``groups`` may be shared with other steps. ``layout`` lists columns that are constant within
    a group: the window sorts by them first and can reuse a partitioning that includes them.
    """
    is_hot = (groups or HotGroups(rows)).condition(keys)
    window = Window.partitionBy(*layout, *keys).orderBy(*order)
    measure_cols = {name: measure.over(window) for name, measure in measures.items()}
    if is_hot is None:
        return rows.withColumns(measure_cols)
    hot_results = scan_large_groups(rows.where(is_hot), keys, order, measures)
    return rows.where(~is_hot).withColumns(measure_cols).unionByName(hot_results)


def scan_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add one column per measure, for a table whose groups are expected to be large."""
    num_slices = estimate_task_count(rows)
    sliced = _assign_range_slices(rows, [*keys, *order], num_slices)
    window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    # Force one task per slice; otherwise Spark would coalesce slices that compress well.
    partial_results = sliced.repartitionById(num_slices, _SLICE_COLUMN).withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    carryover = F.broadcast(_compute_slice_carryover(sliced, keys, order, measures))
    measure_cols = [
        measure.finish(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return join_on_keys(
        partial_results, carryover, [*keys, _SLICE_COLUMN], "left"
    ).select(*rows.columns, *measure_cols)


def _assign_range_slices(
    rows: DataFrame, sort_cols: Sequence[str], num_slices: int
) -> DataFrame:
    """Range-partition the rows and assign slice ids that increase in sort order.

    The input partition id breaks ties, which spreads even duplicate rows and, unlike a random salt,
    is deterministic across task retries. Materializing fixes the sampled range boundaries.
    """
    return materialize(
        rows.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        .repartitionByRange(num_slices, *sort_cols, _SLICE_COLUMN)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one carryover row per slice of each group that spans multiple slices."""
    sort_key = F.struct(*order)
    summaries = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    carryover_cols = [
        measure.carried(F.col(name), group_window.orderBy(_SLICE_COLUMN)).alias(
            f"_carried_{name}"
        )
        for name, measure in measures.items()
    ]
    spans_slices = (F.count("*").over(group_window) > 1).alias("_is_cut")
    return (
        summaries.select(*keys, _SLICE_COLUMN, *carryover_cols, spans_slices)
        .where("_is_cut")
        .drop("_is_cut")
    )
