"""Trend, seasonality and noise estimates for monthly series, partially pooled by series type.

On a log scale, the expected value of a month with sales is the series' linear trend plus a
seasonal effect. The less data a series has for an estimate, the more it is shrunk towards the
pooled estimate for its type, so one model fits both a customer with three order lines and a
category with millions. All estimates are robust, so the outliers being detected do not bias them.
A series has one row per month, so its window partitions are small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.numbers import null_to_zero
from tallymart.sources.scratch import materialize

SERIES_KEY = ("series_type", "series_id")

# For normal noise, the standard deviation is this multiple of the median absolute deviation.
_MAD_TO_SIGMA = 1.4826
# Noise floor: even a high-volume series varies by about this fraction from month to month.
_RELATIVE_NOISE = 0.03
# Prior weights: the evidence at which the per-series and pooled estimates are weighted equally.
# Units are lines for the level, lines times squared months for the slope, lines in the same month
# of other years for seasonality, and months for line size and noise.
_PRIOR_LINES = 4
_PRIOR_LEVERAGE = 20_000
_PRIOR_SEASON_LINES = 50
_PRIOR_MONTHS = 3


def with_deviations(months: DataFrame) -> DataFrame:
    """Add the ``expected`` amount, and the ``deviation`` from it in standard deviations.

    ``months`` must have no gaps and contain the ``SERIES_KEY`` columns, ``month``, ``amount``,
    ``line_count``, ``line_size`` and ``is_stray``. Months flagged ``is_stray`` have an expected
    amount of 0 and are excluded from all estimates.
    """
    months = months.withColumn("season", F.pmod("month", F.lit(12)))
    return _with_noise_scale(_with_trend_and_season(_with_baseline_stats(months)))


def _with_baseline_stats(months: DataFrame) -> DataFrame:
    """Add per-series statistics and ``rise``, the outlier-clipped log amount minus its mean."""
    series_window = Window.partitionBy(*SERIES_KEY)
    month = F.col("month")
    # Null for a month without a positive amount, which excludes it from every estimate.
    log_amount = F.when(~F.col("is_stray"), F.log("amount"))

    def when_sold(value: Column | str) -> Column:
        return F.when(
            log_amount.isNotNull(), F.col(value) if isinstance(value, str) else value
        )

    median = F.col("middle")
    clip_margin = 3 * _MAD_TO_SIGMA * F.col("spread")
    clipped = when_sold(
        F.greatest(median - clip_margin, F.least(log_amount, median + clip_margin))
    )
    sold_next_month = F.lead("line_count", 1, 0).over(series_window.orderBy(month)) > 0
    return materialize(
        months.withColumns(
            {
                "middle": F.median(log_amount).over(series_window),
                "sells_on": sold_next_month,
            }
        )
        .withColumn("spread", F.median(F.abs(log_amount - median)).over(series_window))
        .withColumns(
            {
                "actual": log_amount,
                "own_level": F.avg(clipped).over(series_window),
                "rise": clipped - F.avg(clipped).over(series_window),
                "time": month - F.avg(when_sold(month)).over(series_window),
                "months_sold": F.count(log_amount).over(series_window),
                "usual_lines": null_to_zero(
                    F.median(when_sold("line_count")).over(series_window)
                ),
                "own_line_size": F.median(when_sold(F.log("line_size"))).over(
                    series_window
                ),
                "continuity": null_to_zero(
                    F.avg(when_sold("sells_on").cast("int")).over(series_window)
                ),
            }
        )
    )


def _with_trend_and_season(months: DataFrame) -> DataFrame:
    """Add ``expected`` and ``surprise``, the residual standardised assuming independent lines."""
    series_window = Window.partitionBy(*SERIES_KEY)
    time = F.col("time")
    median_lines = F.col("usual_lines")
    pooled = _with_pooled_aggregates(
        months,
        ["series_type"],
        pooled_level=F.approx_percentile("actual", 0.5),
        pooled_slope=F.regr_slope("rise", time),
        pooled_line_size=F.approx_percentile("own_line_size", 0.5),
    )
    pooled = _with_pooled_aggregates(
        pooled,
        ["series_type", "season"],
        pooled_season=F.avg(F.col("rise") - F.col("pooled_slope") * time),
    )
    level = _shrink_toward_pooled(
        "own_level", "pooled_level", median_lines * F.col("months_sold"), _PRIOR_LINES
    )
    own_slope = F.regr_slope("rise", time)
    leverage = F.regr_sxx("rise", time)
    slope = _shrink_toward_pooled(
        "own_slope",
        "pooled_slope",
        median_lines * leverage.over(series_window),
        _PRIOR_LEVERAGE,
    )
    season_lines = median_lines * F.greatest(F.size("other_years") - 1, F.lit(0))
    seasonality = _shrink_toward_pooled(
        "own_season", "pooled_season", season_lines, _PRIOR_SEASON_LINES
    )
    # For a month without sales, scale the expectation by how often sales continue month to month.
    scale = F.when(F.col("is_stray"), 0).when(
        F.col("line_count") == 0, F.col("continuity")
    )
    line_size = F.exp(
        _shrink_toward_pooled(
            "own_line_size", "pooled_line_size", F.col("months_sold"), _PRIOR_MONTHS
        )
    )
    return materialize(
        pooled.withColumn("own_slope", own_slope.over(series_window))
        .withColumn("trend", level + slope * null_to_zero(time))
        .withColumn(
            "other_years", _same_month_in_other_years(F.col("actual") - F.col("trend"))
        )
        .withColumn("own_season", _median_toward_zero(F.col("other_years")))
        .withColumn(
            "expected", scale.otherwise(1) * F.exp(F.col("trend") + seasonality)
        )
        .withColumn(
            "surprise",
            _stabilise_variance("amount", line_size)
            - _stabilise_variance("expected", line_size),
        )
        .select(*months.columns, "expected", "surprise")
    )


def _with_noise_scale(months: DataFrame) -> DataFrame:
    """Add ``deviation``, correcting for overdispersion because lines of an order are correlated."""
    abs_residual = F.when(F.col("actual").isNotNull(), F.abs("surprise"))
    pooled = _with_pooled_aggregates(
        months, ["series_type"], pooled_miss=F.approx_percentile(abs_residual, 0.5)
    )
    sigma = _MAD_TO_SIGMA * _shrink_toward_pooled(
        "own_miss", "pooled_miss", F.col("months_sold"), _PRIOR_MONTHS
    )
    series_mad = F.median(abs_residual).over(Window.partitionBy(*SERIES_KEY))
    deviation = F.col("surprise") / F.hypot(sigma, 1.0)
    return pooled.withColumn("own_miss", series_mad).withColumn("deviation", deviation)


def _with_pooled_aggregates(
    months: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over all series of a type, broadcasting at most twelve rows per type."""
    pooled = months.groupBy(*keys).agg(
        *(null_to_zero(expr).alias(name) for name, expr in aggregates.items())
    )
    return months.join(F.broadcast(pooled), list(keys))


def _shrink_toward_pooled(
    own_col: str, pooled_col: str, evidence: Column, prior_weight: float
) -> Column:
    weight = null_to_zero(evidence / (evidence + prior_weight))
    return F.col(pooled_col) + weight * null_to_zero(F.col(own_col) - F.col(pooled_col))


def _stabilise_variance(amount_col: str, line_size: Column) -> Column:
    """Transform an amount so that its noise has approximately unit variance.

    Behaves like a square root for few lines and transitions smoothly to a logarithm for many.
    """
    lines = F.col(amount_col).cast("double") / line_size
    return (
        F.signum(lines)
        * 2
        / _RELATIVE_NOISE
        * F.asinh(_RELATIVE_NOISE * F.sqrt(F.abs(lines)))
    )


def _same_month_in_other_years(value: Column) -> Column:
    """Collect the series' values for the same calendar month of other years into a sorted array."""
    season_window = Window.partitionBy(*SERIES_KEY, "season").orderBy("month")
    before = F.collect_list(value).over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after = F.collect_list(value).over(
        season_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return F.sort_array(F.concat(before, after))


def _median_toward_zero(values: Column) -> Column:
    """Return the median of a sorted array, choosing the one nearer 0 of two middle values.

    This keeps a single outlier year from creating a seasonal effect.
    """
    count = F.size(values)
    lower, upper = (F.get(values, (n / 2).cast("int")) for n in (count - 1, count))
    return F.when(F.abs(lower) < F.abs(upper), lower).otherwise(upper)
