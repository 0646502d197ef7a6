"""Exact TF-IDF vectors of word shingles, with corpus-wide document frequencies.

Nearly all shingles occur once, so a table with one row per shingle would be many times larger than
the corpus. Instead, texts are partitioned into blocks and shingles into hash ranges. Each block
emits one array of shingles and partial counts per range. These are aggregated by range, and the
totals of shingles that occur in multiple texts are joined back to the blocks. A shingle that occurs
in every text costs one entry per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import HashLookup, Ragged
from tallymart.llm.words import hash_shingles, hash_words, iter_text_chunks

_COUNTS_SCHEMA = "block long, shingles array<long>, counts array<long>"
_VECTORS_SCHEMA = (
    "id long, shingles array<long>, weights array<double>, own_weight double"
)

# Relative tolerance for floating-point differences caused by summation order.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TfIdfWeighting:
    """TF-IDF weighting for shingles of ``width`` words: tf * (1 + ln(N / n)) ** ``idf_power``.

    N is ``text_count``, the number of distinct texts, and n is the number of those that contain
    the shingle, so exact duplicates do not affect the weights.
    """

    width: int
    idf_power: float
    text_count: int

    def weights(self, term_freqs: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute shingle weights from term frequencies and document frequencies."""
        return term_freqs * (1 + np.log(self.text_count / doc_freqs)) ** self.idf_power


def build_shared_shingle_vectors(
    texts: DataFrame, weighting: TfIdfWeighting, least_shared: float, block_count: int
) -> DataFrame:
    """Build vectors for distinct texts whose shared weight fraction is at least ``least_shared``.

    ``texts`` must have non-null ``id``, ``text`` and ``digest`` columns. Each vector lists the
    ``shingles`` that also occur in another text, with their ``weights``; the remaining weights are
    summed into ``own_weight``. Its ``id`` is the minimum among the text's exact duplicates.
    """
    blocks = (
        texts.select("id", "digest", "text")
        .mapInArrow(_hash_distinct_texts, "id long, digest binary, words array<int>")
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(block_count)))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.min("id").alias("id"), F.first("words").alias("words"))
        .drop("digest")
        .groupBy("block")
    )
    count_shingles = partial(_count_block_shingles, weighting.width, block_count)
    doc_freqs = (
        blocks.applyInArrow(
            lambda block: count_shingles(block), f"hash_range long, {_COUNTS_SCHEMA}"
        )
        .groupBy("hash_range")
        .applyInArrow(_aggregate_shingle_counts, _COUNTS_SCHEMA)
    )
    compute_weights = partial(_compute_block_weights, weighting, least_shared)
    return blocks.cogroup(doc_freqs.groupBy("block")).applyInArrow(
        lambda block, answers: compute_weights(block, answers), _VECTORS_SCHEMA
    )


def _hash_distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the words of each text, deduplicating within each batch before the shuffle."""
    for batch in batches:
        indexed = pa.table(batch.drop_columns("text")).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        distinct = indexed.group_by("digest", use_threads=False).aggregate(
            [("id", "min"), ("row", "min")]
        )
        chunks = iter_text_chunks(
            batch["text"].take(distinct["row_min"].combine_chunks())
        )
        words = pa.chunked_array([hash_words(chunk).to_arrow() for chunk in chunks])
        columns = {
            "id": distinct["id_min"],
            "digest": distinct["digest"],
            "words": words,
        }
        yield from pa.table(columns).to_batches()


def _count_block_shingles(width: int, range_count: int, block: pa.Table) -> pa.Table:
    by_text, _ = hash_shingles(Ragged.from_arrow(block["words"]), width).counted()
    shingles, counts = np.unique(by_text.values, return_counts=True)
    range_ids = (shingles >> np.uint64(32)) * np.uint64(range_count) >> np.uint64(32)
    ranges, sizes = np.unique(range_ids.astype(np.int64), return_counts=True)
    by_range = Ragged.of_lengths(shingles, sizes)
    return pa.table(
        {
            "hash_range": ranges,
            "block": pa.repeat(block["block"][0], len(ranges)),
            "shingles": by_range.to_arrow(),
            "counts": by_range.with_values(counts).to_arrow(),
        }
    )


def _aggregate_shingle_counts(reports: pa.Table) -> pa.Table:
    by_block = Ragged.from_arrow(reports["shingles"])
    _, shingle_idx = np.unique(by_block.values, return_inverse=True)
    totals = np.bincount(
        shingle_idx, Ragged.from_arrow(reports["counts"]).values
    ).astype(np.int64)
    doc_freqs = by_block.with_values(totals[shingle_idx])
    is_shared = doc_freqs.values > 1
    shared = by_block.where(is_shared)
    columns = {
        "block": reports["block"],
        "shingles": shared.to_arrow(),
        "counts": doc_freqs.where(is_shared).to_arrow(),
    }
    return pa.table(columns).filter(shared.lengths() > 0)


def _compute_block_weights(
    weighting: TfIdfWeighting, least_shared: float, block: pa.Table, answers: pa.Table
) -> pa.Table:
    shingles, term_freqs = hash_shingles(
        Ragged.from_arrow(block["words"]), weighting.width
    ).counted()
    shared_lookup = HashLookup(
        Ragged.from_arrow(answers["shingles"]).values.view(np.uint64)
    )
    positions, lookup_idx = shared_lookup.find(shingles.values)
    doc_freqs = np.ones(len(term_freqs))
    doc_freqs[positions] = Ragged.from_arrow(answers["counts"]).values[lookup_idx]
    weights = shingles.with_values(weighting.weights(term_freqs, doc_freqs))
    is_shared = doc_freqs > 1
    shared = weights.where(is_shared)
    own_weight = weights.where(~is_shared).sums()
    meets_threshold = (
        shared.sums() >= (least_shared - ROUNDING_TOLERANCE) * weights.sums()
    )
    selected_rows = np.flatnonzero(meets_threshold & (shared.lengths() > 0))
    return pa.table(
        {
            "id": block["id"].take(selected_rows),
            "shingles": shingles.where(is_shared).take(selected_rows).to_arrow(),
            "weights": shared.take(selected_rows).to_arrow(),
            "own_weight": own_weight[selected_rows],
        }
    )
