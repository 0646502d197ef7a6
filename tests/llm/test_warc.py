"""Tests for WARC round trips, including synthetic payloads that look like WARC records."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from io import BytesIO

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.warc_format import encode_record, find_record_end
from tallymart.llm.warc_reader import read_warc
from tallymart.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html binary"


def resource(payload, gzip_level=None):
    return encode_record({"WARC-Type": "resource"}, payload, gzip_level)


@pytest.mark.parametrize(
    ("gzip_level", "range_bytes"), [(None, 257), (0, 1000), (6, 2**20)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, gzip_level, range_bytes):
    embedded_record = resource(b"inner " * 10, gzip_level)
    # The last embedded record ends exactly where its enclosing record does, so a real record follows it.
    payloads = [
        embedded_record * 30,
        b"x" * 3000,
        b"",
        b"WARC/1.1\r\n" * 50,
        embedded_record + embedded_record[:-4],
        b"end",
    ]
    pages_df = create_local_dataframe(
        spark, PAGES_SCHEMA, [(n, "//a.example", p) for n, p in enumerate(payloads)]
    )
    output_dir = str(tmp_path / "two words")
    (file_stats,) = write_warc(
        pages_df.coalesce(1), output_dir, gzip_level=gzip_level
    ).collect()
    records = read_warc(spark, output_dir, range_bytes).orderBy("offset").collect()
    assert sorted((int(r.fields["page-id"]), r.payload) for r in records) == [
        *enumerate(payloads)
    ]
    end_offsets = [record.offset + record.length for record in records]
    assert [0, *end_offsets] == [
        *(record.offset for record in records),
        file_stats.bytes,
    ]


def test_handles_revisits_edge_case_rows_and_column_name_collisions(
    large_table_session, tmp_path
):
    duplicate_html = "é" * 50
    small_html = "é" * 49
    large_html = "long " * 4_000_000
    rows = [
        (3, "u", duplicate_html),
        (2, "u", duplicate_html),
        (2, "u", duplicate_html),
        (None, "u", duplicate_html),
    ]
    rows += [
        (4, None, small_html),
        (5, "a b\r\nWARC-Type: x", small_html),
        (6, "u", None),
        (7, "u", large_html),
    ]
    schema = "page_id long, url string, html string, digest int, original timestamp"
    fetched_at = datetime(2025, 10, 26, 1, 30, tzinfo=UTC)
    pages_df = create_local_dataframe(
        large_table_session, schema, [(*row, 1, fetched_at) for row in rows]
    )
    large_table_session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    write_warc(pages_df, str(tmp_path / "out"), F.col("original"))
    records = read_warc(large_table_session, str(tmp_path / "out")).collect()
    assert Counter(
        (r.fields.get("page-id"), r.payload.decode()) for r in records
    ) == Counter(
        (page_id and str(page_id), "" if page_id == 3 else html or "")
        for page_id, _, html in rows
    )
    headers_by_page = {
        record.fields.get("page-id"): record.fields for record in records
    }
    assert [
        page_id
        for page_id, headers in headers_by_page.items()
        if headers["warc-type"] == "revisit"
    ] == ["3"]
    assert (
        headers_by_page["3"]["warc-refers-to"] == headers_by_page["2"]["warc-record-id"]
    )
    assert headers_by_page["4"]["warc-target-uri"] == "about:blank"
    assert headers_by_page["5"]["warc-target-uri"] == "a%20b%0D%0AWARC-Type:%20x"
    assert headers_by_page["5"]["warc-date"] == "2025-10-26T01:30:00Z"
    contents = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    ]
    assert sum(content.count(b"WARC/1.1\r\n") for content in contents) == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_truncated_record_raises_unless_recovery_is_enabled(spark, tmp_path):
    # Deliberately truncate the last record.
    (tmp_path / "cut.warc").write_bytes(
        resource(b"one") + resource(resource(b"two") * 3)[:-30]
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    with pytest.raises(PythonException, match="no whole WARC record at offset"):
        read_warc(spark, str(tmp_path)).collect()
    assert [
        r.payload for r in read_warc(spark, str(tmp_path), 150, True).collect()
    ] == [b"one"]


@pytest.mark.parametrize(("records", "is_record"), [(0, False), (1, True), (2, False)])
def test_gzip_member_must_contain_exactly_one_record(records, is_record):
    member = gzip.compress(resource(b"payload") * records)
    end_offset = find_record_end(BytesIO(member * 2), 0, 2 * len(member), is_gzip=True)
    assert end_offset == (len(member) if is_record else None)


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_warc(
            create_local_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
