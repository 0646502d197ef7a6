"""Forecast each product's monthly revenue with a linear trend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.months import parse_month
from tallymart.marts.lines import get_dated_lines
from tallymart.sources.tables import Tables


def forecast_product_sales(
    tables: Tables, first_month: str, last_month: str
) -> DataFrame:
    """Fit a least-squares line to the given months (``yyyyMM``) and forecast one month ahead.

    Months are numbered from 1, and months without sales count as 0. The slope, intercept and
    forecast are weighted sums of the amounts, so missing months need no gap filling. The sums are
    exact decimals; only the final division uses floating point.
    """
    first = parse_month(first_month)
    last = parse_month(last_month)
    n = last - first + 1
    if n < 2:
        raise ValueError("a trend needs at least two months")
    # Offset from the midpoint of the period, doubled so that it is always an integer.
    offset = 2 * F.col("month") - (first + last)

    def weighted_sum(weight: Column, divisor: int) -> Column:
        return (
            F.sum(weight.cast("decimal(8,0)") * F.col("amount")).cast("double")
            / divisor
        )

    return (
        get_dated_lines(tables)
        .where(F.col("month").between(first, last))
        .groupBy("product_id")
        .agg(
            F.count_distinct("month").cast("int").alias("active_months"),
            weighted_sum(6 * offset, n**3 - n).alias("slope"),
            weighted_sum(n - 1 - 3 * offset, n**2 - n).alias("intercept"),
            weighted_sum(n - 1 + 3 * offset, n**2 - n).alias("forecast_amount"),
        )
    )
