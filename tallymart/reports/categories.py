"""Sales by product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.months import month_number, order_month, month_number_to_year
from tallymart.functions.numbers import sum_amount, line_amount
from tallymart.marts.lines import get_dated_lines, get_mart_items
from tallymart.operators.hot_groups import HotGroups, any_of
from tallymart.operators.periods import PERIOD_AMOUNTS, with_period_amounts
from tallymart.operators.small_groups import sum_groups
from tallymart.sizing import estimate_task_count_by_memory
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def monthly_sales(tables: Tables) -> DataFrame:
    """Compute the mart's four monthly amounts per category, with line and customer counts."""
    monthly_totals = (
        get_dated_lines(tables)
        .groupBy("category_id", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("amount").alias("curr_mm_amount"),
        )
    )
    enriched = with_period_amounts(monthly_totals, ["category_id"]).join(
        tables["product_categories"], "category_id"
    )
    count_cols = ("line_count", "customer_count")
    return enriched.select(
        "category_id", order_month(), "category_name", *count_cols, *PERIOD_AMOUNTS
    )


def subtotals(tables: Tables) -> DataFrame:
    """Compute exact monthly, yearly and overall totals, per category and across categories.

    Undated lines are included under a null year and month. Order counts are additive because each
    order belongs to one month. Customer counts are made additive by counting each customer only in
    their first month of a period. This avoids expanding every line once per grain and distinct
    count.
    """
    group_cols = ["category_id", "order_year", "month"]
    customer_window = Window.partitionBy("customer_id", "category_id").orderBy("month")
    is_first = F.row_number().over(customer_window) == 1
    is_first_in_year = is_first | ~F.lag("order_year").over(customer_window).eqNullSafe(
        F.col("order_year")
    )
    has_customer = F.col("customer_id").isNotNull()
    monthly_totals = (
        _aggregate_customer_months(tables)
        .withColumns({"is_first": is_first, "opens_year": is_first_in_year})
        .groupBy(*group_cols)
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("lines", "orders", "amount")),
            F.count_if(has_customer).alias("customers"),
            F.count_if(has_customer & F.col("opens_year")).alias("first_in_year"),
            F.count_if(has_customer & F.col("is_first")).alias("first_ever"),
        )
    )
    is_month = F.grouping("month") == 0
    is_year = F.grouping("order_year") == 0
    customer_count = F.when(is_month, F.sum("customers")).when(
        is_year, F.sum("first_in_year")
    )
    totals = monthly_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.when(is_month, "month").when(is_year, "year").alias("period"),
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        customer_count.otherwise(F.sum("first_ever")).alias("customer_count"),
        sum_amount("amount").alias("amount"),
    )
    grain = F.when(
        F.col("category_id").isNull(), F.coalesce("period", F.lit("all"))
    ).otherwise(F.concat_ws("_", F.lit("category"), "period"))
    metrics = ("line_count", "order_count", "customer_count", "amount")
    return totals.select(
        grain.alias("grain"), "category_id", "order_year", order_month(), *metrics
    )


def _aggregate_customer_months(tables: Tables) -> DataFrame:
    """Aggregate monthly metrics per customer and category, with a rollup under a null category."""
    items = tables["order_items"]
    headers = tables["order_headers"]
    hot_groups = HotGroups(items, ["product_id"], ["order_id"])
    num_tasks = estimate_task_count_by_memory(items)
    lines = get_mart_items(tables, hot_groups).select(
        "order_id",
        "category_id",
        F.lit(1).alias("lines"),
        line_amount().alias("amount"),
    )
    row_number_in_order = F.row_number().over(
        Window.partitionBy("order_id").orderBy("category_id")
    )
    order_totals = materialize(
        sum_groups(
            lines,
            ["order_id"],
            hot_groups.condition(["order_id"]),
            num_tasks,
            ["category_id"],
        )
        .withColumns(
            {"orders": F.lit(1), "whole_orders": (row_number_in_order == 1).cast("int")}
        )
        .join(headers, "order_id", "left")
        .withColumn("month", month_number("order_date"))
        .select(
            "customer_id",
            "month",
            "orders",
            "whole_orders",
            "category_id",
            "lines",
            "amount",
        )
    )
    is_hot = any_of(
        F.isnull("customer_id"), HotGroups(headers).condition(["customer_id"])
    )
    order_count = F.when(F.isnull("category_id"), F.col("whole_orders")).otherwise(
        F.col("orders")
    )
    return (
        sum_groups(
            order_totals, ["customer_id"], is_hot, num_tasks, ["category_id", "month"]
        )
        .withColumn("category_id", F.explode(F.array("category_id", F.lit(None))))
        .groupBy("category_id", "month", "customer_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(order_count).alias("orders"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("order_year", month_number_to_year(F.col("month")))
    )


def top_products(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by sales per category and year, with the category total.

    Spark applies the rank limit within each task before the shuffle, so even a very large
    category shuffles only its top candidates for the final ranking.
    """
    group_cols = ["category_id", "order_year"]
    yearly_sales = (
        get_dated_lines(tables)
        .withColumn("order_year", F.year("order_date"))
        .groupBy(*group_cols, "product_id")
        .agg(sum_amount("amount").alias("amount"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("amount"), "product_id"
    )
    top_ranked = yearly_sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).where(F.col("sales_rank") <= top_n)
    totals = yearly_sales.groupBy(*group_cols).agg(
        sum_amount("amount").alias("category_amount")
    )
    return (
        top_ranked.join(totals, group_cols)
        .join(
            tables["products"].select("product_id", "product_name"),
            "product_id",
            "left",
        )
        .select(
            *group_cols,
            "sales_rank",
            "product_id",
            "product_name",
            "amount",
            "category_amount",
        )
    )
