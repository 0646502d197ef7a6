"""Approximate reports using mergeable sketches, which keep shuffles small at any input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.months import order_month
from tallymart.functions.numbers import as_amount, line_amount
from tallymart.marts.lines import attach_headers, get_customer_lines, get_dated_lines
from tallymart.operators.joins import join_on_keys
from tallymart.operators.periods import year_to_date
from tallymart.sources.scratch import materialize_and_count
from tallymart.sources.tables import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Below this magnitude, an amount with four decimals round-trips through a double without loss.
_DOUBLE_PRECISION_LIMIT = 10**11

_DOMINANT_KEY_COLUMNS = ("customer_id", "salesman_id", "product_id")
# Tracking this many values bounds each count's error to 0.03% of the total line count.
_MAX_TRACKED_VALUES = 10_000
# Number of tasks that partially merge sketches before the final single-task merge.
_MERGE_TASKS = 64


def estimate_ytd_buyers(tables: Tables) -> DataFrame:
    """Estimate monthly and year-to-date distinct buyers per category.

    Distinct counts are not additive across months, but their sketches can be merged.
    """
    sketches = (
        get_customer_lines(tables)
        .groupBy("category_id", "month")
        .agg(F.hll_sketch_agg("customer_id", _HLL_REGISTER_BITS).alias("buyers"))
    )
    ytd_sketch = year_to_date(F.hll_union_agg("buyers"), ["category_id"])
    return sketches.select(
        "category_id",
        order_month(),
        F.hll_sketch_estimate("buyers").alias("month_buyers"),
        F.hll_sketch_estimate(ytd_sketch).alias("ytd_buyers"),
    )


def estimate_amount_percentiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line amounts per category and year.

    Each estimate is an amount present in the data. The sketch uses doubles, so if an estimate is
    large enough to lose precision, a second pass looks up the original decimal amount.
    """
    group_keys = ["category_id", "order_year"]
    lines = (
        get_dated_lines(tables)
        .where(line_amount().isNotNull())
        .select("category_id", F.year("order_date").alias("order_year"), "amount")
    )
    amount = F.col("amount").cast("double")
    percentiles = F.percentile_approx(
        amount, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates, lossy_group_count = materialize_and_count(
        lines.groupBy(*group_keys).agg(
            F.count("*").alias("line_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        ),
        where=F.greatest(*map(F.abs, _QUANTILES)) >= _DOUBLE_PRECISION_LIMIT,
    )
    if lossy_group_count:
        exact_amounts = [
            F.min(F.when(amount == F.col(q), F.col("amount"))).alias(q)
            for q in _QUANTILES
        ]
        matched = join_on_keys(lines, estimates, group_keys, "inner")
        estimates = matched.groupBy(*group_keys, "line_count").agg(*exact_amounts)
    return estimates.select(*group_keys, "line_count", *map(as_amount, _QUANTILES))


def estimate_dominant_keys(tables: Tables, share: float = 0.005) -> DataFrame:
    """Find customer, salesman and product IDs, including null, on at least ``share`` of all lines.

    The threshold is 75% of ``share``, so sketch error can neither drop a qualifying value nor
    include one whose frequency is below half of ``share``.
    """
    if share < 0.002:
        raise ValueError("shares below 0.2% are within the sketch's error")
    lines = attach_headers(tables["order_items"], tables["order_headers"])

    def apply_to_keys(function_name: str, size: int) -> list[Column]:
        return [
            F.call_function(function_name, F.col(key), F.lit(size)).alias(key)
            for key in _DOMINANT_KEY_COLUMNS
        ]

    top_k = (
        lines.withColumn("merge_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.count("*").alias("lines"),
            *apply_to_keys("approx_top_k_accumulate", _MAX_TRACKED_VALUES),
        )
        # Produce one group, or none for empty input: Spark fails to combine zero sketches.
        .groupBy(F.col("lines") > 0)
        .agg(
            F.sum("lines").alias("lines"),
            *apply_to_keys("approx_top_k_combine", _MAX_TRACKED_VALUES),
        )
        .select("lines", *apply_to_keys("approx_top_k_estimate", int(2 / share)))
    )
    return (
        top_k.unpivot("lines", _DOMINANT_KEY_COLUMNS, "key_name", "values")
        .select(
            "lines", "key_name", F.inline("values").alias("key_value", "line_estimate")
        )
        .where(F.col("line_estimate") >= F.col("lines") * share * 0.75)
        .drop("lines")
    )
