"""Apply change data capture (CDC) feeds and compare two extracts of a keyed table.

A change feed has the columns ``change_id``, ``change_type`` and ``changed_at``, followed by the
table's columns. ``change_id`` increases in commit order and alone determines the latest change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.lookups import rows_with_keys, rows_without_keys
from tallymart.operators.ordered import Lag, scan_groups
from tallymart.sources.scratch import materialize

INSERT, UPDATE, DELETE = "I", "U", "D"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def is_delete() -> Column:
    """Return a predicate matching deletes. All other change types are treated as upserts."""
    return F.col("change_type") == DELETE


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change with the highest ``change_id`` per key, using map-side aggregation."""
    value_cols = [column for column in changes.columns if column not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "change_id").alias("latest")
    )
    return latest.select(*keys, "latest.*")


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes. Changed keys get at most one row; others keep all their rows."""
    unchanged = rows_without_keys(df, changes.select(*keys).distinct())
    upserts = get_latest_changes(changes, keys).where(~is_delete())
    return unchanged.unionByName(upserts.select(df.columns))


def replay_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the history of each changed key as transitions from ``state_before`` to ``state``.

    A state holds the non-key columns and the key's ``row_count``, or is null while the key is
    absent. Duplicate deliveries of a change produce one row and are counted in ``deliveries``.
    A key that exists in ``df`` starts with an initial row whose ``change_id`` is null.
    """
    value_cols = [column for column in df.columns if column not in keys]
    initial_values = [F.min(name).alias(name) for name in value_cols]
    initial_state = F.struct(*initial_values, F.count("*").alias("row_count"))
    new_state = F.when(
        ~is_delete(), F.struct(*value_cols, F.lit(1).cast("bigint").alias("row_count"))
    )
    initial_rows = (
        rows_with_keys(df, changes.select(*keys).distinct())
        .groupBy(*keys)
        .agg(initial_state.alias("state"))
    )
    history = (
        changes.groupBy(
            *keys, "change_id", "change_type", "changed_at", new_state.alias("state")
        )
        .agg(F.count("*").alias("deliveries"))
        .unionByName(initial_rows, allowMissingColumns=True)
    )
    return scan_groups(
        materialize(history), keys, ["change_id"], {"state_before": Lag("state")}
    )


def compare_extracts(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per unique key, with ``old`` and ``new`` structs and an ``action``.

    Each struct holds the non-key columns, or is null if the key is missing from that extract. Only
    the columns of the new extract are compared. Key and value comparisons are null-safe.
    """
    compare_cols = [column for column in new_df.columns if column not in keys]

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_cols).alias(side)
        )

    action = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("new").isNull(), DELETED)
        .when(
            F.struct(*(f"old.{column}" for column in compare_cols)) == F.col("new"),
            UNCHANGED,
        )
        .otherwise(UPDATED)
    )
    joined = pack_columns(old_df, "old").join(
        pack_columns(new_df, "new"), "key", "full"
    )
    return joined.select("key.*", "old", "new", action.alias("action"))


def count_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of run-log counters for replacing ``old_df`` with ``new_df``."""
    action = F.col("action")
    return compare_extracts(old_df, new_df, keys).agg(
        F.count_if(action != DELETED).alias("ingest_cnt"),
        F.count_if(action == INSERTED).alias("insert_cnt"),
        F.count_if(action == UPDATED).alias("update_cnt"),
        F.count_if(action == DELETED).alias("delete_cnt"),
        F.count_if(action == UNCHANGED).alias("unchanged_cnt"),
    )


def count_column_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count changed values by column and ``edit_kind`` for keys present in both extracts.

    The kinds are ``filled`` (from null), ``emptied`` (to null), ``spacing`` (equal after trimming),
    ``case`` (equal after trimming and ignoring case), and otherwise ``value``.
    """

    def classify_change(column: str) -> Column:
        old_value, new_value = (F.col(side)[column] for side in ("old", "new"))
        old_trimmed, new_trimmed = (
            F.trim(value.cast("string")) for value in (old_value, new_value)
        )
        edit_kind = (
            F.when(old_value.eqNullSafe(new_value), None)
            .when(old_value.isNull(), "filled")
            .when(new_value.isNull(), "emptied")
            .when(old_trimmed == new_trimmed, "spacing")
            .when(F.upper(old_trimmed) == F.upper(new_trimmed), "case")
            .otherwise("value")
        )
        return F.struct(
            F.lit(column).alias("column_name"), edit_kind.alias("edit_kind")
        )

    return (
        compare_extracts(old_df, new_df, keys)
        .where(F.col("action") == UPDATED)
        .select(
            F.inline(
                F.array(
                    [
                        classify_change(column)
                        for column in new_df.columns
                        if column not in keys
                    ]
                )
            )
        )
        .dropna()
        .groupBy("column_name", "edit_kind")
        .agg(F.count("*").alias("row_count"))
    )
