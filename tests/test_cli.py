"""Test the CLI on the shop dataset."""

from datetime import UTC, datetime

import pytest

from tallymart import catalog
from tallymart.cli import main
from tallymart.cli.load import get_jdbc_options
from tallymart.sources.stores import ParquetStore
from tests.support.frames import row_multiset, make_df, write_data_folder
from tests.support.shop import SHOP, make_change

pytestmark = pytest.mark.usefixtures("spark")

TABLES = SHOP | {
    "order_header_changes": [make_change(1, "D", 5)],
    "order_item_changes": [make_change(1, "D", 3, 1)],
    "customers_next": [(10, "Renamed", 1), (12, "New", 1)],
    "run_events": [(1, "run", "job", "total_end", datetime(2026, 1, 1, tzinfo=UTC))],
    "collection_entries": [
        (1, "00000000-0000-0000-0000-000000000000", "a"),
        (2, None, "b"),
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(tmp_path / "data", TABLES)


@pytest.mark.parametrize(
    ("job", "folder", "row_counts"),
    [
        ("order-headers", "order_headers", {"store": 6, "update": 5}),
        ("order-lines", "order_items", {"store": 10, "update": 9}),
        ("landed-orders", "order_items/SUCCESS", {"store": 11, "update": 10}),
        ("customers", "customers", {"store": 2, "update": 3}),
        ("run-log", "etl_job_log", {"update": 1}),
        ("collections", "collections", {"update": 1}),
    ],
)
def test_store_and_update_write_expected_row_counts(
    spark, data_dir, tmp_path, job, folder, row_counts
):
    for command, row_count in row_counts.items():
        main([command, job, f"--target={tmp_path}", f"--data={data_dir}"])
        assert ParquetStore(spark, str(tmp_path)).count(folder) == row_count


@pytest.mark.parametrize(
    ("job", "arriving", "row_count"),
    [
        ("landed-orders --expected-lines=10", ["order_headers", "order_items"], 11),
        ("order-lines --data={data_dir}", ["order_item_changes"], 10),
        ("sales --data={data_dir}", ["order_items"], 7),
        ("monthly-amounts --data={data_dir}", ["order_items"], 3),
        ("change-counters", ["order_item_changes"], 1),
        ("run-status", ["run_events"], 1),
    ],
)
def test_stream_processes_available_inbox_files(
    spark, data_dir, tmp_path, job, arriving, row_count
):
    for table in arriving:
        make_df(spark, table, TABLES[table]).write.parquet(f"{tmp_path}/inbox/{table}")
    path_args = [
        f"--{option}={tmp_path}/{option}" for option in ("inbox", "table", "checkpoint")
    ]
    command = ["stream", *job.format(data_dir=data_dir).split(), *path_args]
    main(command)
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert ParquetStore(spark, str(tmp_path)).count("table") == row_count
    with pytest.raises(SystemExit, match="its checkpoint does not"):
        main([*command, f"--checkpoint={tmp_path}/another"])


def test_query_parses_typed_parameters_and_writes_output(spark, data_dir, tmp_path):
    command = [
        "query",
        "customer_next_products",
        f"--data={data_dir}",
        f"--output={tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="unknown parameters"):
        main([*command, "--param=colour=red"])
    main([*command, "--param=as_of=2016-12-01"])
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out"), "customer_id", "product_id"
    ) == {(10, 500): 1}


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [entry[0] for entry in entries if len(entry) == 2] == list(
        catalog.get_all_queries()
    )


def test_jdbc_options_use_role_specific_env_vars():
    # Dummy credentials for testing.
    environment = {
        "TALLYMART_MART_USER": "loader",
        "TALLYMART_SOURCE_PASSWORD": "other",
    }
    assert get_jdbc_options("mart", "jdbc:x", environment) == {
        "url": "jdbc:x",
        "user": "loader",
    }
