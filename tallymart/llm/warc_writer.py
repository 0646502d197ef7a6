"""Write web pages to WARC archives with payload deduplication."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.storage import resolve_filesystem
from tallymart.llm.warc_format import encode_record
from tallymart.operators.lookups import lookup_join
from tallymart.sources.files import make_new_folder
from tallymart.sources.scratch import materialize

PAGE_ID_FIELD = "Page-ID"

_FILES_SCHEMA = "file string, records long, bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_ROWS = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new ``folder``.

    The payload is ``html``, as UTF-8 text or bytes of any length; null is treated as empty. Among
    pages with an identical payload of at least ``min_revisit_bytes`` bytes, the one with the lowest
    id is written as a response record and the rest as revisit records that refer to it. Rows that
    duplicate that id, and rows with a null id, are also responses. A null URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. A missing
    timestamp defaults to the Unix epoch. Other columns are ignored.

    Each task writes one file, with one gzip member per record unless ``gzip_level`` is None, and
    renames it to its final name only once it is complete. A retried task overwrites its own file.
    Returns each ``file`` with its ``records`` and ``bytes``. Empty input produces no files.
    """
    seconds = F.coalesce(F.unix_seconds(F.lit(fetched_at).cast("timestamp")), F.lit(0))
    utc_time = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    records = pages.select(
        "page_id",
        "url",
        F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = materialize(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(F.col("original") < F.col("last"))
        .drop("last")
    )
    write = partial(
        _write_file, make_new_folder(pages.sparkSession, folder), gzip_level
    )
    return materialize(
        lookup_join(records, originals, "digest").mapInArrow(write, _FILES_SCHEMA)
    )


def _write_file(
    folder: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for page in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
    file_system, path = resolve_filesystem(folder)
    # Readers ignore files whose names start with an underscore.
    temp_path = f"{path}/_{uuid4().hex}"
    count = 0
    size = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for page in chain([first_page], pages):
            size += file.write(_encode_page_record(page, gzip_level))
            count += 1
    file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{name}"], "records": [count], "bytes": [size]}
    )


def _encode_page_record(page: dict, gzip_level: int | None) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    digest = page["digest"].hex()
    is_revisit = original_id is not None and page_id not in (None, original_id)

    def make_record_id(page_key: object) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_key}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["url"] if page_id is None else page_id),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADERS % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    return encode_record(fields, block, gzip_level)
