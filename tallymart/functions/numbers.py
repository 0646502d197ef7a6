"""Exact arithmetic on monetary amounts and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of all output amounts. Sums are exact because amounts are never converted to double.
AMOUNT_TYPE = "decimal(38,4)"


def line_amount() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return F.col("quantity") * F.col("unit_price")


def multiply_amount(amount: Column, row_count: Column) -> Column:
    """Multiply a line amount by a row count, downcasting the count to preserve the decimal scale."""
    return amount * row_count.cast("decimal(16,0)")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def as_amount(value: Column | str) -> Column:
    """Cast a value to ``AMOUNT_TYPE``. A column passed by name keeps its name."""
    return (F.col(value) if isinstance(value, str) else value).cast(AMOUNT_TYPE)


def sum_amount(value: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``; return 0 if there is nothing to sum."""
    amount = F.col(value) if isinstance(value, str) else value
    return as_amount(
        null_to_zero(F.sum(amount if where is None else F.when(where, amount)))
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, since decimal division would lose precision; return null for a zero divisor."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))
