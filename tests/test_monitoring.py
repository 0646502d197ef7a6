"""Tests for error grouping, log appends and overdue runs. Messages and hosts are synthetic."""

from datetime import UTC, datetime, timedelta

from tallymart.monitoring.error_causes import assign_causes
from tallymart.monitoring.events import append_ended_runs
from tallymart.monitoring.overdue import find_refresh_gaps, find_stalled_runs
from tallymart.monitoring.queries import error_cause_groups
from tallymart.plans.run_log import RUN_LOG
from tallymart.sources.stores import ParquetStore
from tests.support.frames import row_multiset, list_data_files, make_df
from tests.support.sql import connect

STACK_TRACE = "".join(f"\n\tat loader.Step{n}.run(Step.java:{n})" for n in range(300))
ERROR_MESSAGES_BY_CAUSE = [
    [
        "reading the source failed: no answer from db-3.corp.invalid:5432 after 81741 ms",
        "loading the warehouse failed: no answer from 192.0.2.17 after 2.5 ms"
        + STACK_TRACE,
    ],
    [
        "writing failed: cannot open s3a://example/landing/a.parquet",
        "writing failed: cannot open hdfs://other:8020/b",
    ],
    [
        "mart failed: java.sql.SQLException"
        + STACK_TRACE
        + "\nCaused by: the disk is full"
    ],
    [
        "mart failed: java.sql.SQLException"
        + STACK_TRACE
        + "\nCaused by: access was denied"
    ],
    [
        f"load failed: lock held by user {name} has timed out"
        for name in ("ann", "bo", "cy")
    ],
    [
        "load failed: customers 작업 대기 한도 19초 넘김",
        "mart failed: products 작업 대기 한도 7초 넘김",
    ],
    [
        "load failed: run 0b1c2d3e-aaaa-4bbb-8ccc-123456789012 wrote 'x y' twice",
        "load failed: run abcdefab-1111-4bbb-8ccc-abcdefabcdef wrote 'z' twice",
    ],
    ["load failed: disk full"],
    ["load failed: disk missing"],
    ["load failed: disk slow"],
    ["Permission denied: /data/a", "Permission denied: /data/d"],
    ["No such file or directory: /data/b"],
    ["Disk quota exceeded: /data/c"],
    ["the job was aborted\n  Caused by: a broken pipe"],
    ["the job was aborted\n  Caused by: too many open files"],
    [
        'Traceback (most recent call last):\n  File "a.py", line 3, in f\n    g()\nOops',
        "Oops",
    ],
    *([f"the table is {state}"] for state in ("locked", "missing", "corrupt")),
    *([f"a {fault} ended the copy"] * 4 for fault in ("timeout", "deadlock", "reboot")),
    [f"user {name} locked" for name in ("ann", "bo", "cy")],
    [None, "", " \n"],
]


def test_groups_error_messages_by_root_cause(spark):
    failed_runs = [
        {
            "job_name": str(cause),
            "job_run_id": f"{cause}-{n}",
            "error_id": "E",
            "error_desc": message,
        }
        for cause, messages in enumerate(ERROR_MESSAGES_BY_CAUSE)
        for n, message in enumerate(messages)
    ]
    successful_run = {"job_name": "fine", "job_run_id": "fine"}
    log_df = make_df(spark, RUN_LOG, [*failed_runs, *failed_runs, successful_run])
    assignments = row_multiset(assign_causes(log_df), "job_name", "cause")
    assert assignments.total() == len(failed_runs)
    assert (
        len(assignments)
        == len({cause for _, cause in assignments})
        == len(ERROR_MESSAGES_BY_CAUSE)
    )


def test_small_set_of_causes_covers_all_failed_runs(spark, sample_data):
    causes = error_cause_groups(spark, sample_data).collect()
    failed_runs_sql = (
        "SELECT count(DISTINCT job_run_id) FROM etl_job_log WHERE error_id IS NOT NULL"
    )
    (failed_run_count,) = connect(sample_data).execute(failed_runs_sql).fetchone()
    assert sum(cause.failed_runs for cause in causes) == failed_run_count
    assert 3 <= len(causes) <= 12


def test_run_is_appended_exactly_once_after_it_ends(spark, tmp_path):
    log_store = ParquetStore(spark, str(tmp_path))
    event_time = datetime(2026, 1, 1, tzinfo=UTC)
    events = [
        (1, "a", "job", "total_end", event_time),
        (2, "b", "job", "total_start", event_time),
    ]
    assert append_ended_runs(log_store, make_df(spark, "run_events", events)) == 1
    files_before = list_data_files(tmp_path)

    all_events_df = make_df(
        spark,
        "run_events",
        [*events, (3, "b", "job", "dw_error", event_time, "no space")],
    )
    assert [append_ended_runs(log_store, all_events_df) for _ in range(2)] == [1, 0]
    assert (
        files_before < list_data_files(tmp_path)
        and len(log_store.read(RUN_LOG).columns) == 29
    )
    logged_runs = row_multiset(
        log_store.read(RUN_LOG), "job_run_id", "seq", "error_desc"
    )
    assert logged_runs == {("a", None, None): 1, ("b", 30, "no space"): 1}


def timestamp_at_hour(hour):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_run_log_record(job, end_hour, error_id=None):
    """Build a log record for a one-hour run ending at ``end_hour``."""
    return {
        "job_name": job,
        "job_run_id": f"{job}-{end_hour}",
        "error_id": error_id,
        "total_start_time": timestamp_at_hour(end_hour - 1),
        "error_time" if error_id else "total_end_time": timestamp_at_hour(end_hour),
    }


def test_refresh_gaps_distinguish_failed_runs_from_missing_runs(spark):
    runs = [make_run_log_record("daily", hour) for hour in (0, 24, 24, 96, 120)]
    runs += [make_run_log_record("daily", hour, "ERROR_030") for hour in (-99, 48, 72)]
    runs += [
        make_run_log_record("never worked", hour, "ERROR_010") for hour in (21, 45, 69)
    ]
    log_df = make_df(spark, RUN_LOG, [*runs, make_run_log_record("silent", 10)])
    micros_per_hour = 3600 * 10**6
    assert set(row_multiset(find_refresh_gaps(log_df, timedelta(days=1)))) == {
        ("daily", None, timestamp_at_hour(0), 1, 100 * micros_per_hour),
        (
            "daily",
            timestamp_at_hour(24),
            timestamp_at_hour(96),
            2,
            72 * micros_per_hour,
        ),
        ("silent", timestamp_at_hour(10), None, 0, 110 * micros_per_hour),
        ("never worked", None, None, 3, 100 * micros_per_hour),
    }


def test_run_is_stalled_when_it_exceeds_historical_job_duration(spark):
    events = [
        (1, "stuck", "daily", "total_start", timestamp_at_hour(97)),
        (2, "stuck", "daily", "dw_start", timestamp_at_hour(98)),
        (3, "failed", "daily", "dw_error", timestamp_at_hour(1)),
        (4, "daily-0", "daily", "total_start", timestamp_at_hour(-1)),
        (5, "first ever", "new", "total_start", timestamp_at_hour(90)),
        (6, "just begun", "daily", "total_start", timestamp_at_hour(100)),
    ]
    log_df = make_df(spark, RUN_LOG, [make_run_log_record("daily", 0)])
    stalled_df = find_stalled_runs(make_df(spark, "run_events", events), log_df)
    assert row_multiset(stalled_df, "job_run_id", "last_event_type") == {
        ("stuck", "dw_start"): 1
    }
