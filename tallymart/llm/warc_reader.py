"""Parallel WARC reader that splits files into byte ranges and verifies record boundaries.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as
a nested archive. It therefore only emits candidates: each possible record offset, with the offset
of its successor. The real records are those reachable from the start of the file through the
successor chain. Pointer jumping finds them at two levels, each in a logarithmic number of steps:
within a range using NumPy, and across ranges using joins. Only reachable records are read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.llm.storage import open_for_reading
from tallymart.llm.warc_format import (
    GZIP_MAGIC,
    MAGIC_BYTES,
    PLAIN_MAGIC,
    read_record,
    find_record_end,
)
from tallymart.sizing import parallelism
from tallymart.sources.scratch import materialize

# Candidate records per range. An exit is the offset where a chain leaves the range or breaks in it.
_CANDIDATES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_gzip": pa.bool_(),
        "offsets": pa.list_(pa.int64()),
        "successors": pa.list_(pa.int64()),
        "exits": pa.list_(pa.int64()),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 2**23


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 2**22, salvage: bool = False
) -> DataFrame:
    """Read the uncompressed or per-record gzipped archives at ``path``, one row per record.

    Each row has the record's ``file``, ``offset`` and ``length``, its header ``fields`` keyed by
    lowercase name, its ``http_headers`` (empty for non-HTTP records) and its raw ``payload``. A
    record may span multiple ranges. Empty files and directories produce no rows. A corrupt or
    truncated record raises an error, unless ``salvage`` is set to return the records before it.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    files = materialize(files.toDF("file", "size").where(F.col("size") > 0))
    range_counts = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = files.agg(
        F.sum(range_counts), F.max(range_counts)
    ).first()
    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    )
    partition_count = min(total_ranges or 1, parallelism(spark))
    candidates = materialize(
        files.withColumn("start", range_starts)
        .repartition(partition_count)
        .mapInArrow(
            partial(_find_candidate_records, range_bytes),
            from_arrow_schema(_CANDIDATES_SCHEMA),
        )
    )
    entry_offsets = _find_entry_offsets(files, candidates, max_ranges or 1)
    entry_range_start = F.col("offset") - F.col("offset") % range_bytes
    return (
        candidates.drop("exits")
        .join(entry_offsets.withColumn("start", entry_range_start), ["file", "start"])
        .repartition(partition_count)
        .mapInArrow(
            partial(_read_reachable, salvage), from_arrow_schema(_RECORDS_SCHEMA)
        )
    )


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the ``offset`` at which the chain from the start of each ``file`` enters each range.

    After n iterations, each jump spans 2 ** n ranges and the first 2 ** n entry offsets are known.
    """
    keys = ["file", "offset"]
    reachable = files.select("file", F.lit(0).cast("long").alias("offset"))
    jumps = candidates.select("file", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        *keys, "exit"
    )
    jump_targets = jumps.select("file", "exit").toDF(*keys).union(reachable).distinct()
    jumps = jumps.join(jump_targets, keys, "left_semi")
    for _ in range((max_ranges - 1).bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(jumps.join(reachable, keys).select("file", "exit"))
        )
        next_jumps = jumps.toDF("file", "exit", "next_exit")
        jumps = jumps.join(next_jumps, ["file", "exit"]).select(
            *keys, F.col("next_exit").alias("exit")
        )
    return reachable


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables for 1, 2, 4, ... steps. The last candidate in a chain points to itself."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jumps = np.where(offsets[next_idx] == successors, next_idx, np.arange(len(offsets)))
    for _ in range(len(offsets).bit_length() + 1):
        yield jumps
        jumps = jumps[jumps]


def _iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _find_candidate_records(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in _iter_ranges(batches):
        start, end = byte_range["start"], min(
            byte_range["start"] + range_bytes, byte_range["size"]
        )
        with open_for_reading(byte_range["file"]) as file:
            is_gzip = bool(GZIP_MAGIC.match(file.raw.read_at(MAGIC_BYTES, 0)))
            file.seek(start)
            magic_matches = (GZIP_MAGIC if is_gzip else PLAIN_MAGIC).finditer(
                file.read(end - start + MAGIC_BYTES)
            )
            spans = [
                (offset, successor)
                for magic_match in magic_matches
                if (offset := start + magic_match.start()) < end
                and (
                    successor := find_record_end(
                        file, offset, byte_range["size"], is_gzip
                    )
                )
            ]
        offsets, successors = np.array(spans, dtype=np.int64).reshape(-1, 2).T
        *_, last_in_range = _iter_jump_tables(offsets, successors)
        chains = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[last_in_range],
        }
        row = {**byte_range, "end": end, "is_gzip": is_gzip, **chains}
        yield pa.RecordBatch.from_pylist([row], _CANDIDATES_SCHEMA)


def _read_reachable(
    salvage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range in _iter_ranges(batches):
        offsets, successors = np.array(
            [byte_range["offsets"], byte_range["successors"]], dtype=np.int64
        )
        is_reachable = offsets == byte_range["offset"]
        for jumps in _iter_jump_tables(offsets, successors):
            is_reachable[jumps[is_reachable]] = True
        chain_end = successors[is_reachable].max(initial=byte_range["offset"])
        if chain_end < byte_range["end"] and not salvage:
            raise ValueError(
                f"{byte_range['file']} has no whole WARC record at offset {chain_end}"
            )
        spans = zip(offsets[is_reachable].tolist(), successors[is_reachable].tolist())
        yield from _read_records(byte_range["file"], byte_range["is_gzip"], spans)


def _read_records(
    uri: str, is_gzip: bool, spans: Iterator[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    with open_for_reading(uri) as file:
        for offset, end in spans:
            fields, http_headers, payload = read_record(file, offset, is_gzip)
            values = (
                uri,
                offset,
                end - offset,
                fields,
                http_headers.decode("latin-1"),
                payload,
            )
            records.append(dict(zip(_RECORDS_SCHEMA.names, values)))
            buffered_bytes += len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
