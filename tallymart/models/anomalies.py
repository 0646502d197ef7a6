"""Detect monthly sales anomalies that suggest a bad load or a mistyped line.

Each customer and each category is a time series of monthly amounts. All series are scored by the
same model, however short or sparse they are; see :mod:`tallymart.models.seasonal`.
"""

from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.months import order_month
from tallymart.functions.numbers import as_amount, null_to_zero
from tallymart.marts.lines import get_dated_lines
from tallymart.models.seasonal import SERIES_KEY, with_deviations
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def find_anomalies(tables: Tables, threshold: float = 4.0) -> DataFrame:
    """Return the expected amount, ``deviation`` in sigmas and anomaly flag per series and month.

    A customer's series runs from the first sale to the last, since customers may churn; a
    category's runs to the end of the trading period. A month beyond ``threshold`` gets a
    ``likely_cause``: ``mistyped_line`` if one line explains most of the residual, otherwise
    ``extra_rows`` or ``missing_rows``. Sales far outside the trading period are flagged as
    ``stray_date``.
    """
    monthly = materialize(_build_monthly_series(tables))
    first, last = _find_trading_period(monthly)
    out_of_range = ~F.col("month").between(first, last)
    scored = with_deviations(
        _fill_missing_months(monthly.withColumn("is_stray", out_of_range), last)
    )

    deviation = F.col("deviation")
    expected = F.col("expected")
    has_dominant_line = F.try_divide("largest_line", F.col("amount") - expected) > 0.5
    cause = (
        F.when(out_of_range, "stray_date")
        .when(F.abs(deviation) < threshold, None)
        .when(has_dominant_line, "mistyped_line")
        .when(deviation > 0, "extra_rows")
        .otherwise("missing_rows")
    )
    return scored.select(
        *SERIES_KEY,
        order_month(),
        "line_count",
        as_amount("amount"),
        F.round(expected, 2).alias("expected_amount"),
        F.round(deviation, 3).alias("deviation"),
        cause.isNotNull().alias("is_anomaly"),
        cause.alias("likely_cause"),
    )


def _build_monthly_series(tables: Tables) -> DataFrame:
    """Aggregate by series and month. ``line_size`` is the size-weighted mean absolute amount."""
    amount = F.col("amount")
    highest = F.max(amount)
    lowest = F.min(amount)
    abs_amount = F.abs(amount.cast("double"))
    return (
        get_dated_lines(tables)
        .withColumnsRenamed({"customer_id": "customer", "category_id": "category"})
        .unpivot(["month", "amount"], ["customer", "category"], *SERIES_KEY)
        .where(F.col("series_id").isNotNull())
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.count("*").alias("line_count"),
            F.when(highest >= -lowest, highest).otherwise(lowest).alias("largest_line"),
            F.try_divide(F.sum(abs_amount**2), F.sum(abs_amount)).alias("line_size"),
            F.sum(amount).alias("amount"),
        )
    )


def _find_trading_period(monthly: DataFrame) -> tuple[int, int]:
    """Return the first and last month of the trading period, expanding from the busiest year.

    A month of typical volume is included across a gap up to the period's current length or a year,
    whichever is longer. The allowed gap shrinks proportionally for low-volume months. This bridges
    a year of missing data but excludes distant placeholder dates.
    """
    counts = dict(monthly.groupBy("month").sum("line_count").collect()) or {0: 1}
    median_count = median(counts.values())
    start = max(
        sorted(counts),
        key=lambda month: sum(counts.get(month + n, 0) for n in range(12)),
    )
    bounds = {1: start, -1: start}
    for direction in (1, -1, 1):
        for month in sorted(counts, reverse=direction < 0):
            gap = (month - bounds[direction]) * direction - 1
            max_gap = max(bounds[1] - bounds[-1] + 1, 12) * min(
                4 * counts[month] / median_count, 1
            )
            if 0 <= gap <= max_gap:
                bounds[direction] = month
    return bounds[-1], bounds[1]


def _fill_missing_months(monthly: DataFrame, last_month: int) -> DataFrame:
    """Add a zero-filled row for each missing month in each series."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    month = F.col("month")
    next_sale_month = F.lead(F.when(~F.col("is_stray"), month)).over(window)
    end = F.when(F.col("series_type") == "category", last_month).otherwise(month)
    fill_until = F.when(F.col("is_stray"), month).otherwise(
        F.coalesce(next_sale_month - 1, end)
    )
    measures = [
        null_to_zero(F.when(F.col("filled") == month, F.col(name))).alias(name)
        for name in ("line_count", "amount", "largest_line", "line_size")
    ]
    return (
        monthly.withColumn("until", fill_until)
        .withColumn("filled", F.explode(F.sequence(month, "until")))
        .select(*SERIES_KEY, F.col("filled").alias("month"), "is_stray", *measures)
    )
