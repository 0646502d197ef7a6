"""End-to-end tests for the nightly load: mart output, run logging and failure handling."""

import json
import traceback

import pytest
from pyspark.sql import functions as F
from tallymart.plans.run_log import RunRecord
from tallymart.sources.stores import ParquetStore

COUNT_COLUMNS = [
    "ingest_cnt",
    "insert_cnt",
    "delete_cnt",
    "process_insert_cnt",
    "process_total_cnt",
]


class FailingWarehouse(ParquetStore):
    """A store that fails partway through writing ``order_items``."""

    def overwrite(self, table, df):
        if table == "order_items":
            df = df.where(
                F.assert_true(F.col("order_id") < 4, "connection lost").isNull()
            )
        return super().overwrite(table, df)


def test_progress_event_write_failure_does_not_fail_run(spark, tmp_path, caplog):
    (tmp_path / "not-a-folder").touch()
    run = RunRecord(
        "unwatched", progress=ParquetStore(spark, f"{tmp_path}/not-a-folder")
    )
    with run.timed("total"):
        pass
    assert (
        run.log_row(spark).first().total_end_time
        and "lost mark total_end" in caplog.text
    )


def test_counter_overflowing_int32_is_stored_in_job_exec_info(spark):
    run = RunRecord("large")
    run.count({"ingest_cnt": 2**31, "insert_cnt": 2**31 - 1})
    row = run.log_row(spark).first()
    assert (row.ingest_cnt, row.insert_cnt) == (None, 2**31 - 1)
    assert json.loads(row.job_exec_info) == {"ingest_cnt": 2**31}
