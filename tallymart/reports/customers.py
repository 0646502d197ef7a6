"""Sales by customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.months import format_month, order_month, month_number_to_year
from tallymart.functions.numbers import sum_amount, as_amount, null_to_zero, safe_divide
from tallymart.marts.lines import get_customer_lines, get_dated_lines
from tallymart.operators.ordered import GroupSum, RunningSum, scan_large_groups
from tallymart.operators.periods import PERIOD_AMOUNTS, with_period_amounts
from tallymart.sources.tables import Tables


def monthly_statement(tables: Tables) -> DataFrame:
    """Return twelve monthly rows for each customer and year with sales.

    Months without sales carry the year-to-date amount forward.
    """
    years = (
        _aggregate_customer_months(get_customer_lines(tables))
        # Repartition once so the yearly aggregation and the windows share a shuffle.
        .repartition("customer_id")
        .groupBy(
            "customer_id", (month_number_to_year(F.col("month")) * 12).alias("january")
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias(
                "amounts"
            )
        )
    )
    months = years.withColumn(
        "month", F.explode(F.sequence("january", F.col("january") + 11))
    )
    amount = null_to_zero(F.try_element_at("amounts", "month")).alias("curr_mm_amount")
    filled = months.select("customer_id", "month", amount)
    return with_period_amounts(filled, ["customer_id"]).select(
        "customer_id", order_month(), *PERIOD_AMOUNTS
    )


def monthly_movement(tables: Tables) -> DataFrame:
    """Break down monthly revenue change by customers who started, stopped, grew or shrank.

    Lines with a null customer are treated as a single customer.
    """
    month = F.col("month")
    amount = F.col("amount")
    null_amount = as_amount(F.lit(None))
    current_month_row = F.struct(
        month, amount.alias("now"), null_amount.alias("before")
    )
    next_month = (month + 1).alias("month")
    next_month_row = F.struct(
        next_month, null_amount.alias("now"), amount.alias("before")
    )
    compared = (
        _aggregate_customer_months(get_dated_lines(tables))
        .select("customer_id", F.inline(F.array(current_month_row, next_month_row)))
        .groupBy("customer_id", "month")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    current, previous = F.col("now"), F.col("before")
    return (
        compared.groupBy(order_month())
        .agg(
            as_amount(F.sum(current)).alias("curr_mm_amount"),
            sum_amount(previous).alias("prev_mm_amount"),
            sum_amount(current, where=previous.isNull()).alias("started_amount"),
            sum_amount(-previous, where=current.isNull()).alias("stopped_amount"),
            sum_amount(current - previous, where=current > previous).alias(
                "grown_amount"
            ),
            sum_amount(current - previous, where=current < previous).alias(
                "shrunk_amount"
            ),
        )
        .where(F.col("curr_mm_amount").isNotNull())
    )


def revenue_concentration(tables: Tables) -> DataFrame:
    """Rank each year's customers by descending revenue, with their cumulative revenue share."""
    yearly = (
        get_customer_lines(tables)
        .groupBy(F.year("order_date").alias("order_year"), "customer_id")
        .agg(sum_amount("amount").alias("amount"))
    )
    ranked = scan_large_groups(
        yearly.withColumns({"descending_amount": -F.col("amount"), "one": F.lit(1)}),
        keys=["order_year"],
        order=["descending_amount", "customer_id"],
        measures={
            "sales_rank": RunningSum("one"),
            "cumulative_amount": RunningSum("amount"),
            "year_amount": GroupSum("amount"),
        },
    )
    share = safe_divide(F.col("cumulative_amount"), F.col("year_amount")).alias(
        "cumulative_share"
    )
    return ranked.select(
        *yearly.columns, "sales_rank", as_amount("cumulative_amount"), share
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Return active customers and revenue by acquisition month and months since acquisition."""
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        _aggregate_customer_months(get_customer_lines(tables))
        .withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), sum_amount("amount").alias("amount")
        )
    )
    # All of a cohort's customers are active in its first month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.select(
        format_month(F.col("cohort")).alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "amount",
    )


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "month").agg(
        sum_amount("amount").alias("amount")
    )
