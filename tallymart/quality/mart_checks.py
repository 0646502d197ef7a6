"""Mart checks for dropped rows, completeness, PII leaks and amounts that depend on line order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.months import month_text_of_date, order_month
from tallymart.functions.numbers import sum_amount, as_amount, line_amount, null_to_zero
from tallymart.functions.people import count_unmasked_digits, mask_phone_in_any_script
from tallymart.marts.lines import (
    NO_SALESMAN,
    attach_headers,
    fill_missing_salesman,
    find_headers_without_lines,
    get_mart_items,
    mart_lines,
)
from tallymart.marts.monthly import SERIES
from tallymart.operators.lookups import lookup_join
from tallymart.sources.schemas import HEADER_VALUES, LINE_VALUES
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables

QUARANTINE_TABLE = "mart_quarantine"


def find_dropped_rows(tables: Tables) -> DataFrame:
    """Return warehouse order rows excluded from the mart, with the first matching ``reason``."""
    headers = tables["order_headers"]
    dropped_lines = _lines_with_drop_reason(tables).where(F.col("reason").isNotNull())
    empty_orders = find_headers_without_lines(headers, tables["order_items"])
    return (
        attach_headers(dropped_lines, headers, stored=tables["order_items"])
        .unionByName(
            empty_orders.withColumn("reason", F.lit("no_lines")),
            allowMissingColumns=True,
        )
        .select("order_id", *HEADER_VALUES, "item_id", *LINE_VALUES, "reason")
    )


def reconcile_layers(tables: Tables) -> DataFrame:
    """Reconcile monthly landing row counts and amounts against mart rows and dropped rows."""
    is_dropped = F.col("reason").isNotNull()
    order_totals = (
        _lines_with_drop_reason(tables)
        .groupBy("order_id")
        .agg(
            F.count_if(is_dropped).alias("dropped_lines"),
            F.count_if(~is_dropped).alias("mart_rows"),
            F.sum(F.when(is_dropped, line_amount())).alias("dropped_amount"),
            F.sum(F.when(~is_dropped, line_amount())).alias("mart_amount"),
        )
    )
    # Both sides now have one row per order, so this full join has no hot keys.
    monthly_totals = (
        order_totals.join(tables["order_headers"], "order_id", "full")
        .groupBy(month_text_of_date("order_date").alias("order_month"))
        .agg(
            F.count_if(F.col("mart_rows").isNull()).alias("header_only_rows"),
            null_to_zero(F.sum("dropped_lines")).alias("dropped_lines"),
            null_to_zero(F.sum("mart_rows")).alias("mart_rows"),
            sum_amount("dropped_amount").alias("dropped_amount"),
            sum_amount("mart_amount").alias("mart_amount"),
        )
    )
    landing_rows = (
        F.col("header_only_rows") + F.col("dropped_lines") + F.col("mart_rows")
    )
    return monthly_totals.select(
        "order_month",
        landing_rows.alias("landing_rows"),
        "header_only_rows",
        "dropped_lines",
        "mart_rows",
        as_amount(F.col("dropped_amount") + F.col("mart_amount")).alias(
            "landing_amount"
        ),
        "dropped_amount",
        "mart_amount",
    )


def measure_completeness(tables: Tables) -> DataFrame:
    """Count mart lines per month that lack a header, a known customer or salesman, or an amount.

    Lines are pre-aggregated before each lookup to avoid join skew.
    """
    match_flag = F.lit(True)
    headers = tables["order_headers"].withColumn("header_found", match_flag)
    customers = tables["customers"].select(
        "customer_id", match_flag.alias("customer_found")
    )
    employees = tables["employees"].select(
        F.col("employee_id").alias("salesman_id"), match_flag.alias("salesman_found")
    )
    order_totals = (
        get_mart_items(tables)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(line_amount().isNull()).alias("no_amount"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    sum_aggs = [
        F.sum(metric).alias(metric) for metric in ("lines", "no_amount", "amount")
    ]
    no_customer = F.col("customer_id").isNull().alias("no_customer")
    by_salesman = (
        fill_missing_salesman(order_totals.join(headers, "order_id", "left"))
        .withColumn("order_month", month_text_of_date("order_date"))
        .groupBy("order_month", "header_found", "salesman_id", "customer_id")
        .agg(*sum_aggs)
        .join(customers, "customer_id", "left")
        .groupBy(
            "order_month", "header_found", "salesman_id", no_customer, "customer_found"
        )
        .agg(*sum_aggs)
        .join(employees, "salesman_id", "left")
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    unknown_customer = ~F.col("no_customer") & F.col("customer_found").isNull()
    no_salesman = F.col("salesman_id") == NO_SALESMAN
    unknown_salesman = ~no_salesman & F.col("salesman_found").isNull()
    return by_salesman.groupBy("order_month").agg(
        F.sum("lines").alias("line_count"),
        count_lines_where(F.col("header_found").isNull()).alias("no_header"),
        count_lines_where(F.col("no_customer")).alias("no_customer"),
        count_lines_where(unknown_customer).alias("unknown_customer"),
        count_lines_where(no_salesman).alias("no_salesman"),
        count_lines_where(unknown_salesman).alias("unknown_salesman"),
        F.sum("no_amount").alias("no_amount"),
        sum_amount("amount", where=no_salesman | unknown_salesman).alias(
            "unassigned_amount"
        ),
    )


def find_phone_leaks(tables: Tables) -> DataFrame:
    """Find employees whose masked phone still exposes digits, and count the affected mart rows."""
    leaks = (
        tables["employees"]
        .select(
            "employee_id",
            count_unmasked_digits("phone").alias("leaked_digits"),
            mask_phone_in_any_script("phone").alias("safe_phone"),
        )
        .where(F.col("leaked_digits") > 0)
    )
    line_counts = (
        mart_lines(tables).groupBy(F.col("salesman_id").alias("employee_id")).count()
    )
    return leaks.join(line_counts, "employee_id", "left").select(
        *leaks.columns, null_to_zero("count").alias("mart_rows")
    )


def find_tie_groups(tables: Tables) -> DataFrame:
    """Find mart groups whose previous-line amounts depend on line order.

    Every amount except the last appears once as a previous amount, so their sum ranges from the
    group total minus the largest amount to the group total minus the smallest.
    """
    total = F.sum("amount")
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    return (
        mart_lines(tables)
        .groupBy(*SERIES, order_month())
        .agg(
            F.count("*").alias("line_count"),
            as_amount(total).alias("amount"),
            as_amount(total - max_amount).alias("min_prev_total"),
            as_amount(total - min_amount).alias("max_prev_total"),
        )
        .where(F.col("min_prev_total") != F.col("max_prev_total"))
    )


def _lines_with_drop_reason(tables: Tables) -> DataFrame:
    """Return all order lines with the ``reason`` they are dropped from the mart, or null if kept."""
    categories = tables["product_categories"].select(
        "category_id", F.lit(True).alias("is_known")
    )
    products = tables["products"].select(
        "product_id", "category_id", F.lit(True).alias("product_found")
    )
    product_lookup = materialize(lookup_join(products, categories, "category_id"))
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("product_found").isNull(), "unknown_product")
        .when(F.col("category_id").isNull(), "null_category")
        .when(F.col("is_known").isNull(), "unknown_category")
    )
    lines = tables["order_items"]
    return lookup_join(lines, product_lookup, "product_id").select(
        *lines.columns, reason.alias("reason")
    )
