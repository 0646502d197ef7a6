"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain
MinHash misses it. Instead, items are partitioned by shingle count into power-of-two ranges, and for
each partition, documents are split into windows the size of its upper bound. If a document contains
a fraction t of an item's q shingles, contiguous or not, a given MinHash of the item matches that of
some window of w <= 2q shingles with probability at least t * q / (q + w) >= t / 3, regardless of
document length. This bound determines the signature length. Every candidate is then verified by
exact shingle containment against the full document.

Items are sent to the tasks one size-bounded block at a time to avoid shuffling the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import HashLookup, Ragged, generate_salts
from tallymart.llm.words import hash_shingles, hash_words, iter_text_chunks
from tallymart.operators.joins import union_all
from tallymart.operators.lookups import lookup_join_null_safe, rows_without_keys
from tallymart.operators.ordered import RunningSum, scan_large_groups
from tallymart.sources.scratch import materialize

_MATCHES_SCHEMA = "doc_id long, item_id long, item_words long, containment double"
# Approximate index overhead of an item's signature, in equivalent bytes of text.
_SIGNATURE_BYTES = 512


@dataclass(frozen=True)
class ContainmentSettings:
    """Match criteria and benchmark block size for containment search.

    A document matches an item if it contains at least a ``threshold`` fraction of the item's
    distinct shingles. The false negative probability is below ``miss_rate``. Benchmarks larger than
    ``block_bytes`` are split into blocks of that size, each requiring one scan of the documents.
    A block's index is sent to the tasks and is about five times the size of the block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0
    block_bytes: int = 2**24

    def permutations(self) -> np.ndarray:
        """Return one odd 32-bit multiplier per MinHash permutation."""
        num_permutations = ceil(log(self.miss_rate) / log(1 - self.threshold / 3))
        return generate_salts(num_permutations, self.seed).astype(np.uint32)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Find ``benchmark`` items (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``item_words`` and the exact ``containment`` for each match.
    Matching ignores case and punctuation, and texts are never truncated. An item shorter than a
    shingle is matched as a single phrase. Texts that are null or have no words never match, and
    null ids are preserved. Items are deduplicated, but documents are not. Extra columns are
    ignored. The result is empty if either input is empty.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    items_df = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    indexes = (
        _ItemIndex(block, settings)
        for block in _iter_item_blocks(items_df, settings.block_bytes)
    )
    return union_all(
        materialize(texts_df.mapInArrow(partial(_search_index, index), _MATCHES_SCHEMA))
        for index in indexes
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return a ``contaminated`` flag and the number of matching items for each row of ``docs``.

    ``item_id`` and ``containment`` describe the best match, with ties broken by smallest id, and
    are null for clean documents. Rows that share an id, including null, are evaluated together.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("rank"), "item_id"))
    match_summary_df = (
        find_benchmark_items(docs, benchmark, settings)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return lookup_join_null_safe(
        docs.select("doc_id"), materialize(match_summary_df), ["doc_id"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, preserving all columns.

    Items shorter than a shingle are ignored because such short phrases occur by chance.
    """
    matches_df = find_benchmark_items(docs, benchmark, settings)
    contaminated_df = matches_df.where(
        F.col("item_words") >= settings.shingle_words
    ).select("doc_id")
    return rows_without_keys(docs, materialize(contaminated_df.distinct()))


def _iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks that exceed ``block_bytes`` by less than one item."""
    item_bytes = F.octet_length("text").cast("long") + _SIGNATURE_BYTES
    items_df = materialize(items_df.distinct().withColumn("size", item_bytes))
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    offsets_df = scan_large_groups(
        items_df, [], ["item_id", "text"], {"end": RunningSum("size")}
    )
    start_offset = F.col("end") - F.col("size")
    offsets_df = materialize(
        offsets_df.withColumn("block", F.floor(start_offset / block_bytes))
    )
    for block_id in range(ceil(total_bytes / block_bytes)):
        yield offsets_df.where(F.col("block") == block_id).toArrow()


def _compute_minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, permutations: np.ndarray
) -> np.ndarray:
    """Return salted MinHash keys for segments beginning at ``starts``, one row per permutation."""
    hashes32 = shingles.astype(np.uint32)
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in permutations
        ]
    )
    return (minhashes + np.uint64(1)) * generate_salts(len(permutations))[:, None]


class _SizePartition:
    """MinHash index of items whose shingle count is in ``(window_size / 2, window_size]``."""

    def __init__(
        self,
        window_size: int,
        item_indices: np.ndarray,
        shingles: Ragged,
        permutations: np.ndarray,
    ):
        self._window = window_size
        self._permutations = permutations
        keys = _compute_minhash_signatures(
            shingles.values, shingles.offsets[:-1], permutations
        ).ravel()
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = HashLookup(unique_keys)
        self._items_of_key = Ragged.of_lengths(
            item_indices[np.argsort(keys) % len(item_indices)], counts
        )

    def candidates(self, shingles: Ragged) -> np.ndarray:
        """Return (document, item) index pairs where the item shares a MinHash with any window."""
        starts = np.flatnonzero(shingles.places() & (self._window - 1) == 0)
        keys = _compute_minhash_signatures(shingles.values, starts, self._permutations)
        hit_indices, key_indices = self._keys.find(keys.ravel())
        doc_indices = (
            np.searchsorted(
                shingles.offsets, starts[hit_indices % len(starts)], side="right"
            )
            - 1
        )
        doc_indices, key_indices = np.unique([doc_indices, key_indices], axis=1)
        postings = self._items_of_key.take(key_indices)
        return np.unique(
            np.column_stack([doc_indices[postings.owners()], postings.values]), axis=0
        )


class _ItemIndex:
    """Index of one block of items, storing their shingles and size partitions per shingle width."""

    def __init__(self, items: pa.Table, settings: ContainmentSettings):
        chunks = [
            hash_words(chunk).to_arrow() for chunk in iter_text_chunks(items["text"])
        ]
        word_hashes = Ragged.from_arrow(pa.chunked_array(chunks))
        self.ids = items["item_id"].combine_chunks()
        self.word_counts = word_hashes.lengths()
        self._threshold = settings.threshold
        self._shingles, _ = hash_shingles(word_hashes, settings.shingle_words).counted()
        widths = np.minimum(self.word_counts, settings.shingle_words)
        window_sizes = 2 ** np.ceil(
            np.log2(np.maximum(self._shingles.lengths(), 1))
        ).astype(int)
        self._partitions: dict[int, list[_SizePartition]] = {}
        for width, window_size in np.unique([widths, window_sizes], axis=1).T.tolist():
            if width:
                item_indices = np.flatnonzero(
                    (widths == width) & (window_sizes == window_size)
                )
                shingles = self._shingles.take(item_indices)
                partition = _SizePartition(
                    window_size, item_indices, shingles, settings.permutations()
                )
                self._partitions.setdefault(width, []).append(partition)

    def matches(self, word_hashes: Ragged) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, item index, exact containment) for each verified match."""
        for width, partitions in self._partitions.items():
            shingles = hash_shingles(word_hashes, width)
            candidates = np.vstack(
                [partition.candidates(shingles) for partition in partitions]
            )
            for doc_index in np.unique(candidates[:, 0]).tolist():
                item_indices = candidates[candidates[:, 0] == doc_index, 1]
                item_shingles = self._shingles.take(item_indices)
                hit_indices, _ = HashLookup(np.unique(shingles[doc_index])).find(
                    item_shingles.values
                )
                containments = (
                    np.diff(np.searchsorted(hit_indices, item_shingles.offsets))
                    / item_shingles.lengths()
                )
                for match_index in np.flatnonzero(containments >= self._threshold):
                    yield doc_index, item_indices[match_index], containments[
                        match_index
                    ]


def _search_index(
    index: _ItemIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for chunk in iter_text_chunks(batch["text"]):
            if matches := list(index.matches(hash_words(chunk))):
                doc_indices, item_indices, containments = map(np.array, zip(*matches))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                        "item_id": index.ids.take(item_indices),
                        "item_words": index.word_counts[item_indices],
                        "containment": containments,
                    }
                )
            row_offset += len(chunk)
