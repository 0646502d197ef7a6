"""Apply a new customer extract to the warehouse and the stored mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.changes import DELETED, INSERTED, UNCHANGED, compare_extracts
from tallymart.operators.lookups import selective_lookup_join
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.scratch import materialize_and_count

_MERGE_KEY = ["customer_id"]


def store_customers(target: PartitionedTable, customers: DataFrame) -> None:
    """Initialize the table maintained by :func:`upsert_customers`."""
    partitioning = ByIdRange.sized_for("customer_id", customers.count())
    target.overwrite(
        customers.withColumn("last_action", F.lit(UNCHANGED)), partitioning
    )


def upsert_customers(target: PartitionedTable, extract: DataFrame) -> None:
    """Upsert a full extract, recording each customer's change type in ``last_action``.

    Customers missing from the extract are soft-deleted, so historical sales still join to a name.
    A soft-deleted customer that reappears in a later extract is marked as inserted.
    """
    diff = compare_extracts(target.read(), extract, _MERGE_KEY)
    is_in_extract = F.col("new").isNotNull()
    stored_action = F.col("old.last_action")
    action = F.when(is_in_extract & (stored_action == DELETED), INSERTED).otherwise(
        F.col("action")
    )
    value_columns = [
        F.when(is_in_extract, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in extract.columns
        if name not in _MERGE_KEY
    ]
    changes = diff.where(~action.isin(UNCHANGED, DELETED) | (action != stored_action))
    target.upsert(
        changes.select(*_MERGE_KEY, *value_columns, action.alias("last_action")),
        _MERGE_KEY,
    )


def update_customer_names(mart: PartitionedTable, customers: DataFrame) -> DataFrame:
    """Update the mart's ``customer_name`` from ``customers``, leaving amounts unchanged.

    Returns the customers whose name changed, with ``old_name``, ``new_name`` and their mart row
    count. Change detection reads only two mart columns, and only affected rows are rewritten.
    """
    current_names = customers.select("customer_id", F.col("name").alias("new_name"))
    name_changes, change_count = materialize_and_count(
        mart.read()
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("customer_name").alias("old_name"))
        .agg(F.count("*").alias("rows_updated"))
        .join(current_names, "customer_id", "left")
        .where(~F.col("old_name").eqNullSafe(F.col("new_name")))
        .select("customer_id", "old_name", "new_name", "rows_updated")
    )
    if change_count:
        new_names = name_changes.select(
            "customer_id", F.col("new_name").alias("customer_name")
        )
        updated_rows = selective_lookup_join(
            mart.read().drop("customer_name"), new_names.distinct(), "customer_id"
        )
        mart.replace_keys(name_changes.select(_MERGE_KEY), updated_rows)
    return name_changes
