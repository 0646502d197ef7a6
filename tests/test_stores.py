"""Tests for Parquet stores, partitioned tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymart.session import map_concurrently, session_settings
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import (
    ByDays,
    ByIdRange,
    ByMonth,
    infer_partitioning,
)
from tallymart.sources.scratch import (
    materialize,
    materialize_all,
    release,
    shared_folder,
    short_lived_scratch,
)
from tallymart.sources.stores import MissingTableError, ParquetStore, extract_tables
from tests.support.frames import row_multiset, list_data_files, make_df

SCHEMA = "id bigint, month string"
ROWS = [(1, "202501"), (2, "202502"), (3, "202503"), (4, None)]


@pytest.fixture
def by_month(spark, tmp_path):
    """Return a month-partitioned table of ``ROWS``, reopened so it must infer its partitioning."""
    PartitionedTable(spark, str(tmp_path)).overwrite(
        make_df(spark, SCHEMA, ROWS), ByMonth("month")
    )
    return PartitionedTable(spark, str(tmp_path))


def test_overwrite_replaces_data_and_schema_and_append_preserves_them(spark, tmp_path):
    store = ParquetStore(
        spark, str(tmp_path), "{table}/data", table_names={"orders": "tb_orders"}
    )
    store.overwrite("orders", spark.range(5))
    assert store.overwrite("orders", make_df(spark, SCHEMA, ROWS)) == 4
    files_before = list_data_files(tmp_path / "tb_orders" / "data")
    store.append("orders", make_df(spark, SCHEMA, ROWS))
    assert row_multiset(store.read("orders")) == dict.fromkeys(ROWS, 2)
    assert files_before < list_data_files(tmp_path / "tb_orders" / "data")


def test_extract_skips_missing_optional_tables_and_raises_for_required(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.overwrite("empty", spark.range(0))
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    names = ["empty", "absent", "unfinished"]
    assert list(extract_tables(store, names, optional=names)) == ["empty"]
    with pytest.raises(
        MissingTableError, match=f"table absent is missing: {tmp_path}/absent"
    ):
        extract_tables(store, names, optional=["unfinished"])


def test_extract_raises_for_corrupt_optional_table(spark, tmp_path):
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "damaged").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="damaged"):
        extract_tables(
            ParquetStore(spark, str(tmp_path)), ["damaged"], optional=["damaged"]
        )


@pytest.mark.parametrize("rows", [ROWS, []])
def test_read_excludes_partition_column(spark, tmp_path, rows):
    store = ParquetStore(spark, str(tmp_path), partitioning={"sales": ByMonth("month")})
    assert store.overwrite("sales", make_df(spark, SCHEMA, rows)) == len(rows)
    stored_df = ParquetStore(spark, str(tmp_path)).read("sales")
    assert (stored_df.columns, set(row_multiset(stored_df))) == (
        ["id", "month"],
        set(rows),
    )


@pytest.mark.parametrize(
    "rule", [ByMonth("a_b"), ByDays("at", 7), ByIdRange("id_2", 1000, 16)]
)
def test_infers_partitioning_from_column_name(rule):
    assert infer_partitioning(["part_month", "id__ranged", rule.name]) == rule


def test_sparse_ids_do_not_exceed_partition_limit(spark):
    ids_df = spark.range(5000).select(F.xxhash64("id").alias("id"))
    assert ids_df.select(ByIdRange("id", 10, 16).label()).distinct().count() == 16


def test_updates_on_different_keys_apply_in_order_without_rewriting_files(
    spark, by_month, tmp_path
):
    files_before = list_data_files(tmp_path)
    months_df = make_df(spark, "month string", [("202502",), ("202503",), (None,)])
    by_month.replace_keys(
        months_df, make_df(spark, SCHEMA, [(5, "202502"), (6, "202504")])
    )
    by_month.upsert(
        make_df(spark, SCHEMA, [(5, None), (6, None)]), ["id"], is_gone=F.col("id") == 6
    )
    by_month.append(make_df(spark, SCHEMA, [(1, "202501")]))
    assert row_multiset(by_month.read()) == {(1, "202501"): 2, (5, None): 1}
    assert row_multiset(by_month.rows_with_keys(months_df)) == {(5, None): 1}
    assert files_before < list_data_files(tmp_path) and by_month.version() == 3


def test_upsert_moves_row_to_new_partition(spark, by_month):
    by_month.upsert(make_df(spark, SCHEMA, [(1, "202503"), (9, None)]), ["id"])
    assert row_multiset(by_month.read()) == dict.fromkeys(
        [(1, "202503"), *ROWS[1:], (9, None)], 1
    )


def test_lookup_by_partial_upsert_key_returns_current_rows(spark, by_month):
    updates_df = make_df(
        spark, SCHEMA, [(1, "202501"), (1, "202502"), (2, "202502"), (4, None)]
    )
    by_month.upsert(updates_df, ["id", "month"], is_gone=F.col("month").isNull())
    matched_df = by_month.rows_with_keys(
        make_df(spark, "id bigint", [(1,), (3,), (4,)])
    )
    assert row_multiset(matched_df) == dict.fromkeys(
        [(1, "202501"), (1, "202502"), (3, "202503")], 1
    )


def test_accumulated_updates_are_compacted(spark, by_month):
    for n in range(8):
        by_month.upsert(make_df(spark, SCHEMA, [(1, f"20260{n + 1}")]), ["id"])
    assert all("/whole=" in file for file in by_month.read().inputFiles())
    compacted_df = spark.read.parquet(by_month.compact())
    assert row_multiset(compacted_df, "id", "month") == dict.fromkeys(
        [(1, "202608"), *ROWS[1:]], 1
    )
    by_month.replace_keys(spark.range(5), make_df(spark, SCHEMA, []))
    by_month.compact()
    assert by_month.read().collect() == [] and by_month.version() == 9


def test_failed_upsert_leaves_table_unchanged(by_month):
    failing_expr = F.when(F.col("id") == 3, F.raise_error("lost on the way")).otherwise(
        F.col("id") + 10
    )
    with pytest.raises(Exception, match="lost on the way"):
        by_month.upsert(by_month.read().withColumn("id", failing_expr), ["month"])
    assert row_multiset(by_month.read()) == dict.fromkeys(ROWS, 1)


def test_interrupted_commit_does_not_lose_rows(spark, by_month, tmp_path):
    def simulate_partial_commit(pattern):
        (folder,) = tmp_path.glob(pattern)
        for path in (folder / "_SUCCESS", next(folder.rglob("*.parquet"))):
            path.unlink()

    updates_df = make_df(spark, SCHEMA, [(1, "202503")])
    by_month.upsert(updates_df, ["id"])
    simulate_partial_commit("update=*")
    assert row_multiset(by_month.read()) == dict.fromkeys(ROWS, 1)
    by_month.upsert(updates_df, ["id"])
    by_month.compact()
    simulate_partial_commit("whole=*")
    assert row_multiset(by_month.read()) == dict.fromkeys([(1, "202503"), *ROWS[1:]], 1)


def test_direct_parquet_read_fails_on_uncompacted_updates(spark, by_month):
    by_month.upsert(make_df(spark, SCHEMA, [(1, "202503")]), ["id"])
    with pytest.raises(Exception, match="CONFLICTING_PARTITION_COLUMN_NAMES"):
        spark.read.parquet(by_month.path)


def test_unpartitioned_table_rejects_upsert(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.overwrite("plain", spark.range(3))
    with pytest.raises(ValueError, match="not partitioned"):
        store.partitioned("plain").upsert(spark.range(1), ["id"])


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_path = Path(shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(shared_path) for file in files
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_dfs = [
            materialize(outer_df),
            *materialize_all({"in a thread": outer_df}).values(),
        ]
        assert all(map(input_files_exist, scoped_dfs))
    assert not any(map(input_files_exist, scoped_dfs))
    assert input_files_exist(outer_df) and input_files_exist(materialize(outer_df))


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    scratch_df.write.parquet(f"{tmp_path}/kept")
    files = scratch_df.inputFiles()
    for df in (scratch_df, spark.read.parquet(f"{tmp_path}/kept")):
        release(df)
    assert list_data_files(tmp_path) and not any(
        Path(f.removeprefix("file:")).exists() for f in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []

    def action(divisor):
        row_counts.append(spark.range(12 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, action, [0, 1, 2])
    assert sorted(row_counts) == [6, 12]
