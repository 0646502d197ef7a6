"""Partitioning schemes that assign the rows of a stored table to partition directories.

Each scheme computes an integer partition value per row. Its parameters are encoded in the
partition column name, so a job that opens the table later always uses the same parameters as the
job that wrote it.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.numbers import integer_divide

UNDATED_PARTITION = 0

# A table with n partitions has about n times this many rows per partition.
_ROWS_TO_PARTITIONS = 5_000
_MIN_PARTITIONS = 8
_MAX_PARTITIONS = 4096
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class ByMonth:
    """Partition by a ``yyyyMM`` string column, with a separate partition for undated rows."""

    column: str

    @property
    def name(self) -> str:
        return f"{self.column}__month"

    def label(self) -> Column:
        return F.coalesce(F.col(self.column).cast("int"), F.lit(UNDATED_PARTITION))


@dataclass(frozen=True)
class ByDays:
    """Partition by a timestamp column in intervals of ``days`` UTC days."""

    column: str
    days: int

    @property
    def name(self) -> str:
        return f"{self.column}__days_{self.days}"

    def label(self) -> Column:
        interval_index = integer_divide(F.unix_seconds(self.column), self.days * 86_400)
        return F.coalesce(interval_index.cast("int"), F.lit(UNDATED_PARTITION))


@dataclass(frozen=True)
class ByIdRange:
    """Assign ranges of ``span`` consecutive IDs round-robin to a fixed number of partitions.

    Changes to recent IDs touch few partitions, and the partition count never exceeds
    ``partitions``, even for sparse or unbounded IDs.
    """

    column: str
    span: int
    partitions: int

    @classmethod
    def sized_for(cls, column: str, expected_rows: int) -> "ByIdRange":
        """Return a partitioning scheme sized for a table of about ``expected_rows`` rows.

        Partition count and partition size grow together, so both the directories to list and the
        rows to rewrite per change grow sublinearly with the table.
        """
        target_partitions = math.isqrt(expected_rows // _ROWS_TO_PARTITIONS)
        partitions = min(max(target_partitions, _MIN_PARTITIONS), _MAX_PARTITIONS)
        span = max(1, expected_rows // (partitions * _RANGES_PER_PARTITION))
        return cls(column, span, partitions)

    @property
    def name(self) -> str:
        return f"{self.column}__range_{self.span}_{self.partitions}"

    def label(self) -> Column:
        range_index = integer_divide(F.coalesce(self.column, F.lit(0)), self.span)
        return F.pmod(range_index, F.lit(self.partitions)).cast("int")


Partitioning = ByMonth | ByDays | ByIdRange

_PARTITIONING_TYPES = {"month": ByMonth, "days": ByDays, "range": ByIdRange}
_PARTITION_COLUMN_PATTERN = re.compile(
    r"(?P<column>\w+)__(?P<rule>month|days|range)(?P<settings>(_\d+)*)"
)


def infer_partitioning(columns: Iterable[str]) -> Partitioning | None:
    """Infer a table's partitioning scheme from its stored column names, or return None."""
    for column in columns:
        if match := _PARTITION_COLUMN_PATTERN.fullmatch(column):
            params = map(int, match["settings"].split("_")[1:])
            return _PARTITIONING_TYPES[match["rule"]](match["column"], *params)
    return None
