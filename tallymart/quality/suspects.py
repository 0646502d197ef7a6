"""Anomaly checks for rows that load successfully but are likely incorrect at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import null_to_zero
from tallymart.marts.lines import get_customer_lines
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join, rows_with_keys
from tallymart.operators.ordered import RunningSum, scan_groups
from tallymart.operators.percentiles import exact_percentiles
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def find_outlier_lines(
    lines: DataFrame, quantity_factor: int, price_factor: int
) -> DataFrame:
    """Find order lines that deviate from their product's baseline by more than the given factors.

    The baseline is the median of the product's positive values, which is robust to outliers.
    ``reason`` is the first match among ``huge_quantity`` (including returns), ``high_price``
    and ``low_price``.
    """
    median_aliases = {"quantity": "usual_quantity", "unit_price": "usual_price"}
    positive_values = lines.unpivot(
        "product_id", list(median_aliases), "figure", "value"
    ).where(F.col("product_id").isNotNull() & (F.col("value") > 0))
    median_aggs = [
        F.max(F.when(F.col("figure") == metric, F.col("median")))
        .cast(lines.schema[metric].dataType)
        .alias(name)
        for metric, name in median_aliases.items()
    ]
    product_medians = materialize(
        exact_percentiles(
            positive_values, ["product_id", "figure"], "value", {"median": 50}
        )
        .groupBy("product_id")
        .agg(*median_aggs)
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    reason = (
        F.when(
            F.abs("quantity") > F.col("usual_quantity") * quantity_factor,
            "huge_quantity",
        )
        .when(price > median_price * price_factor, "high_price")
        .when(price * price_factor < median_price, "low_price")
    )
    return (
        lookup_join(lines, product_medians, "product_id")
        .select(*lines.columns, *median_aliases.values(), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def find_excess_returns(tables: Tables) -> DataFrame:
    """Find returns that leave a customer with a negative cumulative quantity of a product.

    A return is a mart line with a negative quantity. ``excess_units`` is the cumulative excess of
    returns over purchases, with lines sorted by date, order ID, line number and quantity.
    """
    group_cols = ["customer_id", "product_id"]
    sort_cols = ["order_date", "order_id", "item_id", "quantity"]
    lines = materialize(get_customer_lines(tables).select(*group_cols, *sort_cols))
    is_return = F.col("quantity") < 0
    keys_with_returns = lines.where(is_return).select(*group_cols).distinct()
    histories = materialize(rows_with_keys(lines, keys_with_returns))
    return (
        scan_groups(
            histories, group_cols, sort_cols, {"units_held": RunningSum("quantity")}
        )
        .where(is_return & (F.col("units_held") < 0))
        .select(
            *group_cols,
            *sort_cols,
            (-F.col("units_held")).cast("decimal(38,2)").alias("excess_units")
        )
    )


def find_duplicate_customers(tables: Tables) -> DataFrame:
    """Find potential duplicate customers by name, ignoring case and extra spaces.

    ``main_customer_id`` is the customer with the most orders in each group, with ties broken by
    lowest ID. Customers without a name are excluded.
    """
    normalized_name = F.upper(F.trim(F.regexp_replace("name", " +", " "))).alias(
        "plain_name"
    )
    order_counts = tables["order_headers"].groupBy("customer_id").count()
    customers = (
        tables["customers"]
        .join(order_counts, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            null_to_zero("count").alias("order_count"),
            normalized_name,
        )
        .where(F.col("plain_name") != "")
    )
    main_customer_id = F.min_by(
        "customer_id", F.struct(-F.col("order_count"), "customer_id")
    )
    duplicate_groups = (
        customers.groupBy("plain_name")
        .agg(
            main_customer_id.alias("main_customer_id"), F.count("*").alias("group_size")
        )
        .where(F.col("group_size") > 1)
    )
    return join_on_keys(customers, duplicate_groups, ["plain_name"], "inner").drop(
        "plain_name"
    )
