"""Apply new product, category and employee extracts to the stored marts.

Each group's amounts depend only on its own order lines, which all have the same product. A
product's rows can therefore be updated, deleted or inserted without affecting any other row.
"""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.marts.lines import attach_headers
from tallymart.marts.monthly import build_monthly_mart
from tallymart.marts.sales import build_sales_mart, categorised_products, salesmen
from tallymart.operators.changes import INSERTED, UNCHANGED, UPDATED, compare_extracts
from tallymart.operators.lookups import lookup_join, rows_with_keys
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.scratch import materialize, materialize_all
from tallymart.sources.tables import Tables

_DIMENSIONS = ("employees", "products", "product_categories")


def refresh_dimensions(
    sales_mart: PartitionedTable, monthly_mart: PartitionedTable, tables: Tables
) -> None:
    """Update both marts with the diff between the dimensions and their ``..._next`` extracts.

    The order tables must be in sync with the marts. Only values exposed in the marts are compared,
    so a new phone number with the same masked value is not a change. The result matches a full
    rebuild, even if the refresh is repeated or retried after an interruption.
    """
    next_tables = ChainMap(
        {name: tables[f"{name}_next"] for name in _DIMENSIONS}, tables
    )
    dimension_views = {"product_id": categorised_products, "salesman_id": salesmen}
    changes = materialize_all(
        {
            key: compare_extracts(build_view(tables), build_view(next_tables), [key])
            .where(F.col("action") != UNCHANGED)
            .select(key, "new.*", "action")
            for key, build_view in dimension_views.items()
        }
    )
    product_changes = changes["product_id"]
    action = F.col("action")
    new_product_ids = product_changes.where(action == INSERTED).select("product_id")
    new_product_lines = materialize(
        rows_with_keys(tables["order_items"], new_product_ids)
    )

    order_rows = materialize(attach_headers(new_product_lines, tables["order_headers"]))
    updated_rows = _apply_dimension_changes(
        sales_mart, product_changes.where(action == UPDATED), "product_id"
    )
    sales_mart.replace_keys(
        product_changes.select("product_id"),
        updated_rows.unionByName(build_sales_mart(order_rows, next_tables)),
    )
    salesman_changes = changes["salesman_id"]
    sales_mart.replace_keys(
        salesman_changes.select("salesman_id"),
        _apply_dimension_changes(sales_mart, salesman_changes, "salesman_id"),
    )
    monthly_mart.replace_keys(
        product_changes.where(action != UPDATED).select("product_id"),
        build_monthly_mart(ChainMap({"order_items": new_product_lines}, next_tables)),
    )


def _apply_dimension_changes(
    mart: PartitionedTable, changes: DataFrame, join_key: str
) -> DataFrame:
    """Return the mart rows for the changed keys, with dimension attributes taken from ``changes``."""
    attributes = changes.drop("action")
    affected_rows = mart.rows_with_keys(attributes.select(join_key)).drop(
        *attributes.drop(join_key).columns
    )
    return lookup_join(materialize(affected_rows), attributes, join_key, "inner")
