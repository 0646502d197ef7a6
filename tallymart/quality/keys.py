"""Uniqueness and referential integrity checks for constraints the source does not enforce."""

from collections.abc import Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import (
    as_amount,
    line_amount,
    null_to_zero,
    multiply_amount,
)
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import union_all
from tallymart.operators.lookups import lookup_join
from tallymart.operators.small_groups import sum_groups
from tallymart.sizing import fits_broadcast, estimate_task_count_by_memory
from tallymart.sources.schemas import LINE_KEY
from tallymart.sources.tables import Tables


class UniqueKey(NamedTuple):
    """Columns that should be non-null and uniquely identify a row."""

    table: str
    columns: tuple[str, ...]
    ignore_case: bool = False


class ForeignKey(NamedTuple):
    """A column whose values should all exist in the referenced column of another table."""

    table: str
    column: str
    target_table: str
    target_column: str


UNIQUE_KEYS = (
    UniqueKey("order_headers", ("order_id",)),
    UniqueKey("order_items", LINE_KEY),
    UniqueKey("customers", ("customer_id",)),
    UniqueKey("employees", ("employee_id",)),
    UniqueKey("products", ("product_id",)),
    UniqueKey("product_categories", ("category_id",)),
    UniqueKey("collection_entries", ("uuid",), ignore_case=True),
    UniqueKey("collection_entries", ("name",)),
)

FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("order_headers", "order_id", "order_items", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("order_headers", "salesman_id", "employees", "employee_id"),
    ForeignKey("products", "category_id", "product_categories", "category_id"),
)


def find_key_violations(
    tables: Tables, keys: Iterable[UniqueKey] = UNIQUE_KEYS
) -> DataFrame:
    """Return one row per duplicate key value, plus one summary row per key that contains nulls."""
    return union_all(_find_violations_for_key(tables[key.table], key) for key in keys)


def find_orphans(
    tables: Tables, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key and unmatched non-null ID, with the affected row count."""
    return union_all(
        _find_orphans_for_key(tables, foreign_key) for foreign_key in foreign_keys
    )


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate order lines, adding a ``copies`` count and the excess revenue from duplicates.

    ``variants`` counts the distinct lines with the same order ID and line number. A value above 1
    indicates a key conflict; all variants are kept because the correct one cannot be determined.
    """
    deduped = lines.groupBy(lines.columns).agg(F.count("*").alias("copies"))
    # Referencing ``copies`` gives both uses of ``deduped`` the same plan, so they share a shuffle.
    conflicts = (
        deduped.groupBy(*LINE_KEY)
        .agg(F.count_if(F.col("copies") > 0).alias("variants"))
        .where(F.col("variants") > 1)
    )
    return lookup_join(deduped, conflicts, LINE_KEY, stored=lines).select(
        *deduped.columns,
        F.coalesce("variants", F.lit(1)).alias("variants"),
        as_amount(
            null_to_zero(multiply_amount(line_amount(), F.col("copies") - 1))
        ).alias("excess_amount"),
    )


def _find_violations_for_key(df: DataFrame, key: UniqueKey) -> DataFrame:
    values = [F.lower(name) if key.ignore_case else F.col(name) for name in key.columns]
    all_non_null = reduce(and_, (value.isNotNull() for value in values))
    key_values = df.select(
        *(
            F.when(all_non_null, value).alias(name)
            for name, value in zip(key.columns, values)
        )
    )
    if fits_broadcast(key_values):
        key_counts = key_values.groupBy(*key.columns).count()
    else:
        is_hot = HotGroups(key_values).condition(key.columns)
        num_tasks = estimate_task_count_by_memory(key_values)
        key_counts = sum_groups(
            key_values.withColumn("count", F.lit(1)), key.columns, is_hot, num_tasks
        )
    is_null = F.col(key.columns[0]).isNull()
    return key_counts.where(is_null | (F.col("count") > 1)).select(
        F.lit(key.table).alias("table_name"),
        F.lit(",".join(key.columns)).alias("key_name"),
        F.when(~is_null, F.concat_ws(",", *key.columns)).alias("key_value"),
        F.when(is_null, "null").otherwise("repeated").alias("violation"),
        F.col("count").alias("row_count"),
    )


def _find_orphans_for_key(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Find orphaned IDs with an anti join, reducing both sides to distinct IDs to avoid skew."""
    id_counts = (
        tables[foreign_key.table]
        .where(F.col(foreign_key.column).isNotNull())
        .groupBy(F.col(foreign_key.column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
    )
    target_ids = tables[foreign_key.target_table].select(
        F.col(foreign_key.target_column).alias("missing_id")
    )
    return id_counts.join(target_ids.distinct(), "missing_id", "left_anti").select(
        F.lit(foreign_key.table).alias("table_name"),
        F.lit(foreign_key.column).alias("column_name"),
        "*",
    )
