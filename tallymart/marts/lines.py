"""Join order lines to their headers and select the lines that count as sales.

A *mart line* is a row of ``order_items``, duplicates included, whose product has a known category.
Lines are never dropped because of a missing header, customer or salesman.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.months import month_number
from tallymart.functions.numbers import line_amount, null_to_zero
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize_for_size_estimate
from tallymart.sources.tables import Tables

# Default salesman_id in the marts for sales without a salesman.
NO_SALESMAN = 0


def attach_headers(
    lines: DataFrame, headers: DataFrame, stored: DataFrame | HotGroups | None = None
) -> DataFrame:
    """Left join order lines to their headers on ``order_id``.

    If ``lines`` is itself the result of a join, pass its source table as ``stored``.
    """
    return lookup_join(lines, headers, "order_id", stored=stored)


def find_headers_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the headers of orders that have no lines."""
    return headers.join(lines.select("order_id").distinct(), "order_id", "left_anti")


def combine_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every line with its header, plus one row per header without lines.

    Equivalent to a full outer join on ``order_id``. It is implemented as a left join plus the
    unmatched headers because a hot key can be split in a left join but not in a full outer join.
    """
    header_columns = {column.lower() for column in headers.columns}
    line_columns = [column for column in lines.columns if column.lower() != "order_id"]
    if shared := [
        column for column in line_columns if column.lower() in header_columns
    ]:
        raise ValueError(
            f"order headers and lines may share only order_id, but share {shared}"
        )
    # Spark filters null header ids out of the left join. Matching that lets both share a shuffle.
    has_id = F.col("order_id").isNotNull()
    unmatched = find_headers_without_lines(headers.where(has_id), lines).unionByName(
        headers.where(~has_id)
    )
    combined = attach_headers(lines, headers).unionByName(
        unmatched, allowMissingColumns=True
    )
    return combined.select(
        *(f"`{column}`" for column in [*headers.columns, *line_columns])
    )


def fill_missing_salesman(df: DataFrame) -> DataFrame:
    """Replace a null ``salesman_id`` with :data:`NO_SALESMAN`."""
    return df.withColumn("salesman_id", F.coalesce("salesman_id", F.lit(NO_SALESMAN)))


def get_mart_products(tables: Tables) -> DataFrame:
    """Return the id and category of each product with a known category.

    A semi join caps Spark's size estimate at the size of the products table. For an inner join it
    would multiply both input sizes, and then shuffle or broadcast the order lines instead.
    """
    products = tables["products"].select("product_id", "category_id")
    return materialize_for_size_estimate(
        products.join(tables["product_categories"], "category_id", "left_semi")
    )


def filter_to_mart_products(lines: DataFrame, tables: Tables) -> DataFrame:
    """Filter derived order lines to products with a known category."""
    return join_on_keys(
        lines, get_mart_products(tables).select("product_id"), ["product_id"], "inner"
    )


def get_mart_items(tables: Tables, hot: HotGroups | None = None) -> DataFrame:
    """Return the mart lines with their ``category_id``, without header columns."""
    return lookup_join(
        tables["order_items"], get_mart_products(tables), "product_id", "inner", hot
    )


def mart_lines(tables: Tables) -> DataFrame:
    """Return the mart lines with header columns, ``month`` number and ``amount`` (0 if unknown)."""
    hot = HotGroups(tables["order_items"], ["product_id"], ["order_id"])
    lines = attach_headers(get_mart_items(tables, hot), tables["order_headers"], hot)
    return fill_missing_salesman(lines).withColumns(
        {"month": month_number("order_date"), "amount": null_to_zero(line_amount())}
    )


def get_dated_lines(tables: Tables) -> DataFrame:
    """Return the mart lines that have an order date."""
    return mart_lines(tables).where(F.col("order_date").isNotNull())


def get_customer_lines(tables: Tables) -> DataFrame:
    """Return the mart lines that have both an order date and a customer."""
    return get_dated_lines(tables).where(F.col("customer_id").isNotNull())
