"""Near-duplicate text detection using weighted MinHash over TF-IDF shingles.

1. Collapse exact duplicates into a single text.
2. Convert each text to a TF-IDF vector of word shingles, which downweights boilerplate. Prune texts
   whose overlap with the rest of the corpus is below the threshold, since they cannot match.
3. Hash similar texts into the same LSH buckets, using bands of consistent weighted samples.
4. Verify candidates with exact weighted Jaccard similarity. Each bucket member is first compared
   with the bucket's centre, its most representative text. Members that match are already connected;
   the rest are compared with the whole bucket, in tiles, unless their weights alone rule out a
   match. This avoids both capping bucket sizes and exploding buckets into pairs.
5. Build clusters from the connected components of the verified links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name
from tallymart.llm.arrays import Ragged, generate_salts, splitmix64
from tallymart.llm.shingle_weights import (
    ROUNDING_TOLERANCE,
    TfIdfWeighting,
    build_shared_shingle_vectors,
)
from tallymart.llm.tiles import TILE_COLUMNS, split_into_tiles, find_spanning_forest
from tallymart.llm.weighted_minhash import compute_band_keys
from tallymart.operators.components import connected_components
from tallymart.operators.lookups import lookup_join
from tallymart.session import session_settings
from tallymart.sources.scratch import materialize

_MEMBERS_SCHEMA = "id long, load long, weight double, reach double, bucket long"
# Counting shingles is the largest shuffle; clean up its files once the result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    The inverse document frequency is raised to ``idf_power``. With the standard value of 1, a
    heavily duplicated text has so little weight relative to any edit that the largest clusters
    split up. The square root still downweights boilerplate, but keeps those clusters intact.

    A pair with similarity s shares no bucket with probability (1 - s ** band_samples) ** bands: by
    default 1 in 20,000 at the threshold, and 1 in 5 billion at 0.9. Weights are computed for
    ``block_bytes`` of text at a time, using about 30 times that much memory; larger blocks reduce
    shuffle size. Each side of a tile holds about ``tile_shingles`` shingles, or ``tile_texts``
    texts if they are short. These three settings do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_power: float = 0.5
    bands: int = 25
    band_samples: int = 5
    seed: int = 0
    block_bytes: int = 2**22
    tile_shingles: int = 2**16
    tile_texts: int = 128


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``); return ``doc_id``, ``class_id`` and ``kept`` per row.

    ``class_id`` is the smallest id transitively linked by exact or near duplicates, and that
    document is marked ``kept``. Texts are never truncated. A text shorter than the shingle size has
    a single shingle; a text without words, such as the empty string, matches only exact duplicates.
    A null text matches nothing. A row with a null id has a null ``class_id`` and is kept. Rows with
    the same id are treated as one document and get the same result. Other columns are ignored, and
    empty input produces an empty result.
    """
    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256)))
    hashed_docs = docs.select(
        F.col("doc_id").cast("long").alias("id"), "text", digest.alias("digest")
    )
    doc_digests = materialize(
        hashed_docs.select("id", "digest", F.octet_length("text").alias("bytes"))
    )
    has_text = F.col("digest").isNotNull()
    distinct_texts = materialize(
        doc_digests.where(has_text)
        .groupBy("digest", "bytes")
        .agg(F.min("id").alias("first_copy"))
    )
    text_count, text_bytes = distinct_texts.agg(F.count("*"), F.sum("bytes")).first()
    vectors = build_shared_shingle_vectors(
        hashed_docs.where(F.col("id").isNotNull() & F.col("text").isNotNull()),
        TfIdfWeighting(settings.shingle_words, settings.idf_power, text_count),
        settings.threshold,
        block_count=ceil((text_bytes or 1) / settings.block_bytes),
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        vectors = materialize(vectors)
    exact_matches = lookup_join(
        doc_digests.where(has_text), distinct_texts.drop("bytes"), "digest", "inner"
    )
    links = exact_matches.select("first_copy", "id").union(
        _find_verified_links(vectors, settings)
    )
    cluster_id = F.coalesce("component", "id")
    return lookup_join(
        doc_digests.select("id"), connected_components(links), "id"
    ).select(
        F.col("id").alias("doc_id"),
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    ids_to_deduplicate = materialize(
        cluster_near_duplicates(docs, settings)
        .groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
        .drop("count")
    )
    repeated_ids = materialize(ids_to_deduplicate.where("kept").select("doc_id"))
    row_number_col = get_unique_column_name(docs, "place")
    id_window = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    deduplicated_docs = (
        lookup_join(docs, repeated_ids, "doc_id", "left_semi")
        .withColumn(row_number_col, F.row_number().over(id_window))
        .where(F.col(row_number_col) == 1)
    )
    unaffected_docs = lookup_join(
        docs, ids_to_deduplicate.select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected_docs.to(docs.schema).union(deduplicated_docs.to(docs.schema))


def _find_verified_links(vectors: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return links that transitively connect all pairs sharing a bucket and meeting the threshold."""
    members = materialize(
        vectors.mapInArrow(partial(_assign_buckets, settings), _MEMBERS_SCHEMA)
    )
    # A lower weight per shared shingle means that a text's shingles are more representative.
    centre = F.min_by("id", F.struct(F.col("weight") / F.col("load"), "id")).alias(
        "centre"
    )
    centres = materialize(
        members.groupBy("bucket")
        .agg(centre, F.min("weight").alias("lightest"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
        .drop("size")
    )
    candidates = materialize(
        lookup_join(members, centres, "bucket", "inner")
        .where((F.col("id") != F.col("centre")) & (F.col("reach") >= F.col("lightest")))
        .select("bucket", "centre", "id", "load")
    )
    centre_links = _find_links_in_buckets(
        _build_star_buckets(candidates), vectors, settings
    ).toDF("centre", "id")
    centre_matches = centre_links.withColumn("clique", F.lit(0))
    tagged_candidates = candidates.join(centre_matches, ["centre", "id"], "left")
    return centre_links.union(
        _find_links_in_buckets(tagged_candidates, vectors, settings)
    )


def _build_star_buckets(candidates: DataFrame) -> DataFrame:
    """Build one bucket per centre, so it is compared with each candidate once across all bands."""
    bucket = F.col("centre").alias("bucket")
    leaves = candidates.select(bucket, "id", "load", F.lit(0).alias("clique"))
    return leaves.union(
        candidates.select(bucket, "centre", F.lit(1), F.lit(None))
    ).distinct()


def _find_links_in_buckets(
    members: DataFrame, vectors: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    load = F.greatest(
        "load", F.lit(settings.tile_shingles // settings.tile_texts)
    ).alias("load")
    members = materialize(members.select("bucket", "id", load, "clique"))
    tiles = materialize(split_into_tiles(members, ["bucket"], settings.tile_shingles))
    return materialize(
        lookup_join(tiles.drop("load", "clique"), vectors, "id", "inner")
        .groupBy("bucket", *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _verify_tile_pairs(tile, settings.threshold),
            "one long, other long",
        )
    )


def _assign_buckets(
    settings: NearDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and LSH bucket, with the text's total ``weight`` and its ``reach``.

    A text's similarity to another is at most its shared weight divided by the sum of its unshared
    weight and the other's total weight. ``reach`` is the resulting upper bound on a match's weight.
    """
    band_salts = generate_salts(settings.bands * settings.band_samples, settings.seed)
    band_salts = band_salts.reshape(settings.bands, settings.band_samples)
    for batch in batches:
        ids, unshared_weights = batch["id"].to_numpy(), batch["own_weight"].to_numpy()
        shingles, weights = (
            Ragged.from_arrow(batch[name]) for name in ("shingles", "weights")
        )
        hashes = shingles.with_values(shingles.values.view(np.uint64))
        band_keys = [
            compute_band_keys(
                hashes[row], weights[row], id_hash, unshared_weights[row], band_salts
            )
            for row, id_hash in enumerate(splitmix64(ids))
        ]
        row_indices = np.repeat(np.arange(len(ids)), [len(keys) for keys in band_keys])
        text_stats = {
            "id": ids,
            "load": shingles.lengths(),
            "weight": weights.sums() + unshared_weights,
            "reach": weights.sums() / (settings.threshold - 2 * ROUNDING_TOLERANCE)
            - unshared_weights,
        }
        yield pa.record_batch(text_stats).take(row_indices).append_column(
            "bucket", np.concatenate(band_keys)
        )


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Link the texts in a tile whose weighted Jaccard similarity meets ``threshold``."""
    tile = tile.sort_by("id")
    shingles = Ragged.from_arrow(tile["shingles"])
    weights = Ragged.from_arrow(tile["weights"])
    total_weights = weights.sums() + tile["own_weight"].to_numpy()
    vocabulary, feature_indices = np.unique(shingles.values, return_inverse=True)
    features = shingles.with_values(feature_indices)
    is_right = tile["is_right"].to_numpy()

    def find_matches(left: int, is_unconnected: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(is_unconnected & is_right)
        if not len(candidates):
            return candidates
        dense_weights = np.zeros(len(vocabulary))
        dense_weights[features[left]] = weights[left]
        overlap = weights.with_values(
            np.minimum(weights.values, dense_weights[feature_indices])
        ).sums()[candidates]
        return candidates[
            overlap
            >= (threshold - ROUNDING_TOLERANCE)
            * (total_weights[left] + total_weights[candidates] - overlap)
        ]

    src_indices, dst_indices = find_spanning_forest(
        len(tile), np.flatnonzero(tile["is_left"]), find_matches
    )
    return pa.table(
        {"one": tile["id"].take(src_indices), "other": tile["id"].take(dst_indices)}
    )
