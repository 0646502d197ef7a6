"""Test queries on small synthetic datasets against manually calculated expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from tallymart import catalog
from tests.support.frames import row_multiset, write_data_folder
from tests.support.shop import SHOP

MICROSECONDS_PER_MINUTE = 60 * 10**6


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, **table_overrides):
        row_counts = row_multiset(
            catalog.get_all_queries()[query_name](
                spark, write_data_folder(tmp_path, SHOP | table_overrides)
            )
        )
        assert set(row_counts.values()) == {1}
        return set(row_counts)

    return run_query


def at(offset_minutes):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=offset_minutes)


def make_run_log_record(
    run_id, start_minute, end_minute, error_id=None, job="job", **extra_fields
):
    outcome_fields = {
        "error_time" if error_id else "total_end_time": at(end_minute),
        "error_id": error_id,
    }
    return {
        "job_name": job,
        "job_run_id": run_id,
        "total_start_time": at(start_minute),
        **outcome_fields,
        **extra_fields,
    }


def test_header_history_skips_noop_changes_and_resumes_after_delete(answer):
    changes = [
        (1, "U", at(1), 1, 10, None, None),
        (2, "U", at(2), 1, 11, None, None),
        (2, "U", at(2), 1, 11, None, None),
        (3, "D", at(2), 1),
        (4, "I", at(9), 1, 11, None, None),
        (5, "D", at(9), 3),
    ]
    headers = [(1, 10, None, None), (2, 12, 7, None)]
    assert answer(
        "order_header_history", order_headers=headers, order_header_changes=changes
    ) == {
        (1, 1, 10, None, None, None, at(2)),
        (1, 2, 11, None, None, at(2), at(2)),
        (1, 3, 11, None, None, at(9), None),
        (2, 1, 12, 7, None, None, None),
    }


def test_outage_lasts_from_first_failure_to_next_success(answer):
    first_failure = make_run_log_record("b", 10, 11, "ERROR_020")
    log = [
        make_run_log_record("a", 0, 5),
        first_failure,
        first_failure,
        make_run_log_record("c", 10, 12, "ERROR_030"),
        make_run_log_record("d", 20, 25),
    ]
    assert answer(
        "job_outages", etl_job_log=[*log, make_run_log_record("e", 30, 31, "ERROR_010")]
    ) == {
        ("job", "b", "ERROR_020", at(10), 2, "d", at(25)),
        ("job", "e", "ERROR_010", at(30), 1, None, None),
    }


def test_adjacent_runs_do_not_overlap(answer):
    log = [
        make_run_log_record("a", 0, 30),
        make_run_log_record("b", 5, 10),
        make_run_log_record("c", 10, 20, "ERROR_010"),
    ]
    log += [
        make_run_log_record("d", 30, 40),
        make_run_log_record("e", 8, 8),
        make_run_log_record("f", 0, 40, job="other"),
    ]
    assert answer("overlapping_runs", etl_job_log=log) == {
        ("a", "job", at(0), at(30), 2),
        ("b", "job", at(5), at(10), 1),
        ("c", "job", at(10), at(20), 1),
    }


def test_duration_percentiles_are_not_interpolated(answer):
    log = [
        make_run_log_record(str(minutes), 0, minutes)
        for minutes in (-1, 1, 2, 2, 3, 50)
    ]
    log.append(
        make_run_log_record(
            "failed", 0, 9, "ERROR_030", s3_start_time=at(0), s3_end_time=at(7)
        )
    )
    assert answer("stage_duration_percentiles", etl_job_log=log) == {
        (
            "job",
            "total",
            4,
            2 * MICROSECONDS_PER_MINUTE,
            50 * MICROSECONDS_PER_MINUTE,
            50 * MICROSECONDS_PER_MINUTE,
        ),
        (
            "job",
            "s3",
            1,
            7 * MICROSECONDS_PER_MINUTE,
            7 * MICROSECONDS_PER_MINUTE,
            7 * MICROSECONDS_PER_MINUTE,
        ),
    }


def test_prior_year_ytd_total_carries_forward_to_months_without_sales(answer):
    sales = [(2023, 1, 5), (2023, 4, 7), (2024, 3, 2), (2024, 4, None), (2026, 4, 1)]
    headers = [
        (order_id, 10, 7, datetime(year, month, 1))
        for order_id, (year, month, _) in enumerate(sales)
    ]
    line_items = [
        (order_id, 1, 500, 1, price) for order_id, (_, _, price) in enumerate(sales)
    ]
    assert answer(
        "product_year_over_year", order_headers=headers, order_items=line_items
    ) == {
        (500, "202301", 5, 5, 0, 0),
        (500, "202304", 7, 12, 0, 0),
        (500, "202403", 2, 2, 0, 5),
        (500, "202404", 0, 2, 7, 12),
        (500, "202604", 1, 1, 0, 0),
    }


def test_handovers_ignore_orders_without_salesman(answer):
    order_dates = [datetime(2025, 1, day) for day in range(1, 6)]
    headers = [
        (order_id, 10, salesman_id, order_dates[order_id])
        for order_id, salesman_id in enumerate([7, None, 7, 0, 8])
    ]
    assert answer("salesman_handovers", order_headers=headers) == {
        (10, 4, order_dates[4], 8, 7, order_dates[2])
    }


def test_customer_edits_distinguish_formatting_from_value_changes(answer):
    before = [
        (1, "Ann", 1),
        (2, "Bo", None),
        (3, "Cy", 1),
        (4, "Di", 1),
        (5, "Gone", 1),
    ]
    after = [(1, "Ann ", 2), (2, " BO", 1), (3, "Cyd", 1), (4, None, 1), (6, "New", 1)]
    assert answer("customer_edit_kinds", customers=before, customers_next=after) == {
        *(("name", kind, 1) for kind in ("spacing", "case", "value", "emptied")),
        *(("credit_limit", kind, 1) for kind in ("value", "filled")),
    }
