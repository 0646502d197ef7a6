"""Category revenue changes from price and volume effects or product reclassification."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import (
    sum_amount,
    as_amount,
    line_amount,
    null_to_zero,
    safe_divide,
)
from tallymart.marts.lines import attach_headers, get_dated_lines, get_mart_products
from tallymart.operators.changes import UNCHANGED, compare_extracts
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def reclassified_revenue(tables: Tables) -> DataFrame:
    """Return the yearly sales that the next product and category extracts reclassify.

    A null category represents sales outside the mart, so ``movement`` is ``enters``, ``leaves`` or
    ``moves``. The extracts are compared first, so only lines of reclassified products are joined
    to order headers.
    """
    next_extracts = {
        name: tables[f"{name}_next"] for name in ("products", "product_categories")
    }
    before = get_mart_products(tables)
    after = get_mart_products(ChainMap(next_extracts, tables))
    reclassified = materialize(
        compare_extracts(before, after, ["product_id"])
        .where(F.col("action") != UNCHANGED)
        .select("product_id", "old.category_id", "new.category_id")
        .toDF("product_id", "old_category_id", "new_category_id")
    )
    hot_groups = HotGroups(tables["order_items"], ["product_id"], ["order_id"])
    lines = lookup_join(
        hot_groups.rows, reclassified, "product_id", "inner", hot_groups
    )
    old = F.col("old_category_id")
    new = F.col("new_category_id")
    movement = (
        F.when(old.isNull(), "enters").when(new.isNull(), "leaves").otherwise("moves")
    )
    return (
        attach_headers(lines, tables["order_headers"], hot_groups)
        .groupBy(F.year("order_date").alias("order_year"), old, new)
        .agg(
            movement.alias("movement"),
            F.count_distinct("product_id").alias("product_count"),
            F.count("*").alias("line_count"),
            sum_amount(line_amount()).alias("amount"),
        )
    )


def price_and_volume_effects(tables: Tables) -> DataFrame:
    """Decompose each category's year-over-year growth into price, volume and assortment effects.

    For a product sold in both years, valuing this year's units at last year's price separates the
    volume effect from the price effect. All other products contribute to the assortment effect.
    Returns and lines without a price are excluded. Prior-year values are aligned by aggregation
    rather than a self-join.
    """
    yearly = (
        get_dated_lines(tables)
        .where((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .groupBy("category_id", "product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    )
    pivot_exprs = [
        F.max(F.when(F.col("age") == year_offset, F.col(name))).alias(f"{prefix}{name}")
        for year_offset, prefix in enumerate(("", "last_"))
        for name in ("units", "revenue")
    ]
    revenue = F.col("revenue")
    last_revenue = F.col("last_revenue")
    at_last_price = safe_divide(last_revenue, F.col("last_units")) * F.col("units")

    def sum_effect(change: Column) -> Column:
        """Sum as decimals so the result does not depend on row order."""
        return null_to_zero(F.sum(change.cast("decimal(38,10)"))).cast("double")

    return (
        yearly.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            "category_id",
            "product_id",
            (F.col("year") + F.col("age")).alias("order_year"),
        )
        .agg(*pivot_exprs)
        .groupBy("category_id", "order_year")
        .agg(
            as_amount(F.sum(revenue)).alias("amount"),
            sum_amount(last_revenue).alias("last_year_amount"),
            sum_effect(revenue - at_last_price).alias("price_effect"),
            sum_effect(at_last_price - last_revenue).alias("volume_effect"),
            sum_amount(
                F.coalesce(revenue, -last_revenue), where=at_last_price.isNull()
            ).alias("assortment_effect"),
        )
        .where(F.col("amount").isNotNull())
    )
