"""Test column expressions against plain Python. Names and phone numbers are synthetic."""

from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymart.functions import months, people
from tallymart.functions.json_text import (
    is_json,
    json_member_types,
    allow_duplicate_json_keys,
)
from tallymart.session import session_settings
from tests.support.frames import make_df
from tests.support.strict_json import is_strict_json

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, dtype, values, column_fn):
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def test_full_name_skips_nulls_but_keeps_empty_names(spark):
    names = [
        ("Ann", "Lee"),
        (None, "Lee"),
        ("Ann", None),
        (None, None),
        ("", "Lee"),
        (" A ", ""),
    ]
    df = make_df(spark, "first string, last string", names)
    full_names = [
        row[0] for row in df.select(people.full_name("first", "last")).collect()
    ]
    assert full_names == ["Ann Lee", "Lee", "Ann", "", " Lee", " A  "]


def test_mask_phone_masks_only_ascii_digits_and_dots(spark):
    phones = ["000.1234.5678", "+99 (0)-1 ext", "٤٣.７1", "", None]
    masked = ["***_****_****", "+** (*)-* ext", "٤٣_７*", "", None]
    assert evaluate(spark, "string", phones, people.mask_phone) == masked
    assert evaluate(spark, "string", masked, people.mask_phone) == masked


def test_all_unicode_decimal_digits_are_detected_and_masked(spark):
    digits = "".join(filter(str.isdecimal, map(chr, range(0x110000))))
    phones = [digits + ".²½五"]
    assert evaluate(spark, "string", phones, people.count_unmasked_digits) == [
        len(digits) - 10
    ]
    masked = evaluate(spark, "string", phones, people.mask_phone_in_any_script)
    assert masked == ["*" * len(digits) + "_²½五"]


@few_examples
@given(st.lists(st.datetimes(), min_size=30))
@example([datetime(1994, 12, 31, 12), datetime(2024, 12, 31, 23, 59, 59, 999999)])
def test_months_round_trip_in_time_zone_with_skipped_day(spark, dates):
    def round_trip(date):
        month_number = months.parse_month_column(
            months.format_month(months.month_number(date))
        )
        return F.array(
            months.month_text_of_date(date), months.format_month(month_number)
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        formatted_months = evaluate(spark, "timestamp_ntz", dates, round_trip)
    assert formatted_months == [
        [f"{date.year:04}{date.month:02}"] * 2 for date in dates
    ]


@pytest.mark.parametrize("text", ["2025", "20251", "202513", "2025-10"])
def test_parse_month_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        months.parse_month(text)


JSON_PIECES = [
    '{"a":',
    "}",
    "[",
    "]",
    ",",
    '"a"',
    ":",
    "1",
    "0",
    "-",
    ".",
    "null",
    " ",
    "{}",
    "\n",
]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_PIECES), max_size=5).map("".join), min_size=300
    )
)
@example(
    [
        "",
        "{} x",
        "1 2",
        "1,2",
        '1,"a":2',
        "{}]",
        "{}}",
        "NaN",
        "'a'",
        "01",
        '"\t"',
        "[1,]",
    ]
)
@example(['{"a":1,"a":2}', " 1 ", "null", "1e999", '"\\u0000"', '{"":{"b":1,"b":[]}}'])
def test_json_validation_is_strict(spark, texts):
    def has_member_types(text):
        return json_member_types(text).isNotNull()

    with allow_duplicate_json_keys(spark):
        results = evaluate(spark, "string", [*texts, None], is_json)
    assert results == [*map(is_strict_json, texts), False]
    assert evaluate(spark, "string", [*texts, None], has_member_types) == results


def test_mistyped_year_is_not_truncated_to_valid_month(spark):
    dates = [F.make_date(F.lit(year), F.lit(3), F.lit(1)) for year in (25, 2025, 20251)]
    formatted_months = (
        spark.range(1).select(*map(months.month_text_of_date, dates)).first()
    )
    assert formatted_months == ("002503", "202503", "2025103")
