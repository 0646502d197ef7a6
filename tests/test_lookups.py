"""Test that salted lookups match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallymart.marts.lines import attach_headers
from tallymart.marts.sales import build_sales_mart
from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join, rows_with_keys, rows_without_keys
from tallymart.session import session_settings
from tallymart.sizing import fits_broadcast
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import DataFolder
from tests.support.frames import row_multiset

# Force the shuffle joins used for large tables, with adaptive query execution disabled.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Yield skewed rows: a third are identical, and another third are distinct with a null key."""
    bucket, row_id = F.col("id") % 3, F.col("id")
    key = F.when(bucket == 0, 8).when(bucket == 1, row_id % 500)
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        yield spark.range(0, 60_000, numPartitions=24).select(
            key.alias("key"), F.when(bucket > 0, row_id).alias("value")
        )


def largest_partition_share(df):
    partition_sizes = row_multiset(df, F.spark_partition_id())
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("key_type", ["bigint", "int", "decimal(20,0)"])
def test_lookup_join_matches_plain_join(spark, rows, how, key_type):
    lookup_df = spark.range(0, 500, 2).select(
        F.col("id").cast(key_type).alias("key"), "id"
    )
    assert row_multiset(lookup_join(rows, lookup_df, "key", how)) == row_multiset(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key_type", ["bigint", "int", "decimal(20,0)"])
def test_hot_keys_are_spread_across_partitions(spark, rows, key_type):
    lookup_df = spark.range(500).select(F.col("id").cast(key_type).alias("key"), "id")
    assert largest_partition_share(rows.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(rows, lookup_df, "key")) < 1 / 4


def test_temporary_columns_do_not_overwrite_input_columns(spark, rows):
    rows = rows.withColumns({"_salt": F.lit("mine"), "_right_key": F.lit("too")})
    unmatched_df = rows_without_keys(rows, spark.range(-1, 0).toDF("key"))
    assert row_multiset(unmatched_df, "_salt", "_right_key") == {
        ("mine", "too"): 60_000
    }


def test_partition_assignment_is_deterministic_on_task_retry(spark, rows):
    """After an executor is lost, a retried task may receive its rows in a different order."""
    lookup_df = spark.range(500).select(F.col("id").alias("key"), "id")

    def get_partition_assignments(df):
        return row_multiset(
            lookup_join(df, lookup_df, "key", stored=rows), "*", F.spark_partition_id()
        )

    assert get_partition_assignments(rows) == get_partition_assignments(
        rows.sortWithinPartitions(F.desc("value"))
    )


@pytest.mark.parametrize(
    ("pick", "how"), [(rows_with_keys, "left_semi"), (rows_without_keys, "left_anti")]
)
@pytest.mark.parametrize("keys", [[None, 3], [8, 4]])
def test_key_filters_match_semi_and_anti_joins(spark, rows, pick, how, keys):
    keys_df = spark.range(1).select(
        F.explode(F.lit(keys).cast("array<bigint>")).alias("key")
    )
    assert row_multiset(pick(rows, keys_df)) == row_multiset(
        join_on_keys(rows, keys_df, ["key"], how)
    )


def test_fits_broadcast_only_within_threshold(spark):
    large_df = spark.range(10**12)
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(large_df) and not fits_broadcast(
        large_df.join(large_df, "id")
    )


def test_sales_mart_probes_lines_once_for_all_keys(spark, sample_data, monkeypatch):
    tables = DataFolder(spark, sample_data)
    lines_df = materialize(
        attach_headers(tables["order_items"], tables["order_headers"])
    )
    probed_columns = []
    original_probe = HotGroups._probe

    def probe_spy(hot_groups, keys):
        probed_columns.append(hot_groups.rows.columns)
        original_probe(hot_groups, keys)

    monkeypatch.setattr(HotGroups, "_probe", probe_spy)
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        build_sales_mart(lines_df, tables)
    assert sum("amount" in columns for columns in probed_columns) == 1
