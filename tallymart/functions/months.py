"""Calendar month helpers.

Jobs represent a month as a *month number*, the count of months since January of year 0, so offsets
such as "previous month" and "a year earlier" are subtractions. Output uses ``yyyyMM`` strings.
Wall-clock dates undergo no time zone conversion here, so the session time zone cannot shift a month.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.numbers import integer_divide


def month_number(date: Column | str) -> Column:
    """Return the month number of a date or timestamp."""
    return F.year(date) * 12 + F.month(date) - 1


def month_number_to_year(month: Column) -> Column:
    """Return the calendar year of a month number."""
    return integer_divide(month, 12).cast("int")


def format_month(month: Column) -> Column:
    """Format a month number as ``yyyyMM``."""
    return _format_year_month(month_number_to_year(month), month % 12 + 1)


def month_text_of_date(date: Column | str) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return _format_year_month(F.year(date), F.month(date))


def parse_month_column(text: Column) -> Column:
    """Parse a ``yyyyMM`` column into a month number."""
    year_month = text.cast("int")
    return (integer_divide(year_month, 100) * 12 + year_month % 100 - 1).cast("int")


def order_month() -> Column:
    """Format the intermediate ``month`` column as the ``order_month`` output column."""
    return format_month(F.col("month")).alias("order_month")


def parse_month(text: str) -> int:
    """Parse a ``yyyyMM`` string into a month number."""
    if len(text) != 6:
        raise ValueError(f"expected a month as yyyyMM, got {text!r}")
    month_start = datetime.strptime(text, "%Y%m")
    return month_start.year * 12 + month_start.month - 1


def _format_year_month(year: Column, month_of_year: Column) -> Column:
    """Format as ``yyyyMM`` without truncation, so a mistyped five-digit year cannot look valid."""
    year_month = year * 100 + month_of_year
    text = year_month.cast("string")
    return F.when(year_month.between(0, 99_999), F.lpad(text, 6, "0")).otherwise(text)
