"""Sales by product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.months import order_month, month_number_to_year
from tallymart.functions.numbers import as_amount, null_to_zero, safe_divide
from tallymart.marts.lines import get_dated_lines, get_mart_items
from tallymart.operators.co_occurrence import find_frequent_pairs
from tallymart.operators.ordered import Lag, RunningSum, scan_groups
from tallymart.operators.periods import in_previous_month, year_to_date
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def year_over_year(tables: Tables) -> DataFrame:
    """Compare each product's monthly and year-to-date sales with the same period a year earlier."""
    monthly = (
        get_dated_lines(tables)
        .groupBy("product_id", "month")
        .agg(F.sum("amount").alias("amount"))
        .repartition("product_id")
        .withColumn("ytd_amount", year_to_date(F.sum("amount"), ["product_id"]))
    )
    # Find the product's latest month with sales that is at least 12 months earlier.
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -12)
    )
    compared = monthly.withColumn(
        "earlier",
        F.last(F.struct("month", "amount", "ytd_amount")).over(lookback_window),
    )
    month, prior = F.col("month"), F.col("earlier")
    last_year_amount = F.when(prior["month"] == month - 12, prior["amount"])
    last_year_ytd = F.when(
        month_number_to_year(prior["month"]) == month_number_to_year(month) - 1,
        prior["ytd_amount"],
    )
    return compared.select(
        "product_id",
        order_month(),
        as_amount("amount"),
        as_amount("ytd_amount"),
        as_amount(null_to_zero(last_year_amount)).alias("last_year_amount"),
        as_amount(null_to_zero(last_year_ytd)).alias("last_year_ytd_amount"),
    )


def running_total(tables: Tables) -> DataFrame:
    """Return each order line with its product's year-to-date running revenue."""
    sort_columns = ["order_date", "order_id", "item_id", "amount"]
    lines = materialize(get_dated_lines(tables).select("product_id", *sort_columns))
    running_totals = scan_groups(
        lines.withColumn("order_year", F.year("order_date")),
        keys=["product_id", "order_year"],
        order=sort_columns,
        measures={"before": Lag("amount"), "running_amount": RunningSum("amount")},
    )
    return running_totals.select(
        "product_id",
        "order_date",
        "order_id",
        "item_id",
        as_amount("amount"),
        as_amount(null_to_zero("before")).alias("prev_amount"),
        as_amount("running_amount"),
    )


def monthly_price(tables: Tables) -> DataFrame:
    """Return each product's monthly price range and average price, weighted by units sold."""
    sold = get_dated_lines(tables).where(
        (F.col("quantity") > 0) & F.col("unit_price").isNotNull()
    )
    monthly = sold.groupBy("product_id", "month").agg(
        F.sum("quantity").cast("decimal(38,2)").alias("units"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        safe_divide(F.sum("amount"), F.sum("quantity")).alias("avg_price"),
    )
    prev_avg_price = in_previous_month("avg_price", ["product_id"]).alias(
        "prev_avg_price"
    )
    return monthly.select(
        "product_id",
        order_month(),
        "units",
        "min_price",
        "max_price",
        "avg_price",
        prev_avg_price,
    )


def bought_together(tables: Tables, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = get_mart_items(tables).select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return find_frequent_pairs(materialize(baskets), min_orders).toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", "lift"
    )
