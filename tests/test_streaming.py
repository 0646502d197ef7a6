"""Tests for streaming jobs. Each micro-batch runs twice to simulate crash recovery."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from tallymart.marts.sales import build_traceable_sales
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.schemas import SCHEMAS
from tallymart.streaming import monitors, orders, sales
from tallymart.streaming.inbox import read_inbox, start_stream
from tests.support.frames import row_multiset, list_data_files, make_df, make_dfs
from tests.support.shop import SHOP

NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def target(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "target"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a batch, simulates a crash before its commit, and replays it."""

    def run_job(job, tables):
        streams = [
            read_inbox(spark, str(tmp_path / table), SCHEMAS[table]) for table in tables
        ]
        start_stream(job(*streams), str(tmp_path / "checkpoint")).awaitTermination()

    def process_and_replay(job, **tables):
        for table, rows in tables.items():
            make_df(spark, table, rows).write.mode("append").parquet(
                str(tmp_path / table)
            )
        commits_dir = tmp_path / "checkpoint" / "commits"
        run_job(job, tables)
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for commit_file in commits_dir.glob(f"*{last_batch_id}*"):
            commit_file.unlink()
        run_job(job, tables)

    return process_and_replay


def test_headers_and_lines_join_regardless_of_arrival_order(deliver, target):
    partitioning = ByIdRange("order_id", 1, 2)
    job = partial(orders.land_order_streams, landed=target, partitioning=partitioning)
    order_date = datetime(2025, 1, 1)
    line = (1, 500, 2, 3)
    nulls = (None, None, None)

    deliver(
        job,
        order_headers=[(1, 10, 7, order_date), (3, *nulls)],
        order_items=[(2, *line)] * 2,
    )
    assert row_multiset(orders.read_landed_rows(target)) == {
        (1, 10, 7, order_date, None, *nulls): 1,
        (2, *nulls, *line): 2,
        (3, *nulls, None, *nulls): 1,
    }
    deliver(
        job,
        order_headers=[(2, 11, None, order_date)],
        order_items=[(1, *line), (2, *line)],
    )
    assert row_multiset(orders.read_landed_rows(target)) == {
        (1, 10, 7, order_date, *line): 1,
        (2, 11, None, order_date, *line): 3,
        (3, *nulls, None, *nulls): 1,
    }


def test_enriched_lines_are_appended_exactly_once(spark, deliver, tmp_path):
    tables = make_dfs(spark, SHOP)
    path = str(tmp_path / "sales")
    job = partial(sales.append_sales, tables=tables, path=path)
    deliver(job, order_items=SHOP["order_items"][:4])
    deliver(job, order_items=SHOP["order_items"][4:])
    expected_df = build_traceable_sales(tables["order_items"], tables)
    assert row_multiset(sales.read_appended_sales(spark, path)) == row_multiset(
        expected_df
    )


def test_monthly_totals_count_each_batch_once(spark, deliver, target, tmp_path):
    job = partial(
        sales.keep_monthly_amounts, tables=make_dfs(spark, SHOP), totals=target
    )
    deliver(job, order_items=[(1, 1, 500, 2, 3), (2, 1, 500, None, 3)])
    files_before = list_data_files(tmp_path / "target")
    deliver(job, order_items=[(1, 1, 500, 2, 3), (3, 1, 501, 1, 1), (6, 1, 500, 1, 1)])
    assert files_before < list_data_files(tmp_path / "target")
    assert row_multiset(target.read()) == {
        (10, 100, 500, "201611", 2, 12): 1,
        (10, 0, 500, "201611", 1, None): 1,
        (99, 77, 501, "201612", 1, 1): 1,
    }


def test_late_duplicate_change_is_counted_once(deliver, target):
    job = partial(monitors.count_changes_per_hour, counters=target)
    next_year = NOON + timedelta(days=365)
    first_change = (1, "I", NOON + timedelta(minutes=59), 1, 1)
    deliver(job, order_item_changes=[first_change, (9, "D", next_year, 1, 1)])
    deliver(
        job,
        order_item_changes=[first_change, (2, "U", NOON, 1, 1), (3, "u", NOON, 1, 1)],
    )
    assert row_multiset(target.read()) == Counter(
        [(NOON, 4, 1, 1, 0), (next_year, 1, 0, 0, 1)]
    )


def test_crash_between_writing_totals_and_seen_ids_does_not_double_count(
    deliver, target
):
    job = partial(monitors.count_changes_per_hour, counters=target)
    insert_change = (1, "I", NOON, 1, 1)
    failing_append = patch.object(
        PartitionedTable, "append", side_effect=OSError("stopped")
    )
    with failing_append, pytest.raises(StreamingQueryException, match="stopped"):
        deliver(job, order_item_changes=[insert_change])
    deliver(job, order_item_changes=[insert_change])
    assert row_multiset(target.read()) == {(NOON, 2, 1, 0, 0): 1}


def test_late_events_update_run_status_without_duplicating_rows(deliver, target):
    job = partial(monitors.track_run_status, statuses=target)
    start_time = NOON - timedelta(weeks=5)
    end_event = (9, "run", "renamed", "total_end", NOON)
    deliver(job, run_events=[end_event, (8, "other", "job", "s3_start", NOON)])
    assert set(
        row_multiset(target.read(), "job_run_id", "run_status", "stage_reached")
    ) == {
        ("run", "SUCCEEDED", None),
        ("other", "RUNNING", "s3"),
    }
    late_events = [
        (1, "run", "job", "dw_start", start_time),
        (2, "run", "job", "dw_error", NOON),
    ]
    deliver(job, run_events=[end_event, *late_events])
    assert row_multiset(monitors.read_run_statuses(target)) == {
        ("run", "job", "FAILED", "dw", start_time, NOON, 3): 1,
        ("other", "job", "RUNNING", "s3", NOON, NOON, 1): 1,
    }
