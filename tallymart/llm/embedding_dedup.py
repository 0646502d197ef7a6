"""Detect near-duplicate vectors using learned binary codes and multi-index Hamming search.

1. Deduplicate identical vectors, keeping a count of each.
2. Encode each vector with iterative quantisation and index it in one hash table per code substring.
3. Within each bucket, select candidate pairs whose full codes have a small Hamming distance. Assign
   each pair to the first table it collides in, so it is counted once. This step shuffles only
   codes, not vectors.
4. Join the candidates back to their vectors and verify them by exact cosine similarity.

Large buckets are split into tiles. Each tile returns per-vector link counts and a spanning forest
instead of every matching pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import Ragged
from tallymart.llm.embedding_index import (
    CODES_SCHEMA,
    EmbeddingSettings,
    encode,
    fit_indexes,
)
from tallymart.llm.quantisation import rescale_vectors
from tallymart.llm.tiles import TILE_COLUMNS, split_into_tiles, find_spanning_forest
from tallymart.operators.components import connected_components
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize, materialize_and_count

_BUCKET_COLUMNS = ("dimensions", "table", "key")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Cluster near-duplicate numeric ``embedding`` arrays, returning one row per ``vec_id``.

    ``n_links`` counts the other vectors found with a double-precision cosine similarity at or above
    the threshold. ``component_id`` is the smallest id in the connected component, and the vector
    with that id is marked ``kept``.

    Invalid vectors (null, empty, all zero, or with a null or non-finite element) never match, nor
    do vectors of different dimensions. Rows with the same id are deduplicated to the greatest valid
    vector, and rows with a null id are dropped. Extra columns are ignored. Empty input gives an
    empty result.
    """
    records_df = materialize(_select_vector_per_id(embeddings))
    by_vector = records_df.where(F.col("digest").isNotNull()).groupBy(
        "digest", "vector"
    )
    distinct_df, num_vectors = materialize_and_count(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    vectors_df = distinct_df.drop("digest")
    encoder = partial(
        encode, fit_indexes(vectors_df, num_vectors, settings), settings.threshold
    )
    codes_df = materialize(vectors_df.mapInArrow(encoder, CODES_SCHEMA))
    links_df = materialize(
        _search_hash_tables(codes_df, vectors_df.drop("copies"), settings).union(
            _count_clique_links(codes_df)
        )
    )
    exact_links_df = distinct_df.select("id", (F.col("copies") - 1).alias("links"))
    link_counts_df = (
        exact_links_df.union(links_df.select("id", "links")).groupBy("id").sum("links")
    )
    components_df = materialize(
        distinct_df.select("id", "digest")
        .join(link_counts_df.toDF("id", "links"), "id")
        .join(connected_components(links_df.select("id", "partner")), "id", "left")
        .select("digest", "links", F.coalesce("component", "id").alias("component"))
    )
    component_id = F.coalesce("component", "id")
    return lookup_join(records_df.drop("vector"), components_df, "digest").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _select_vector_per_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` and its ``digest`` per ``id``, both null if it has no valid vector."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = [F.xxhash64(F.lit(salt), "vector") for salt in range(2)]
    return (
        embeddings.where(F.col("vec_id").isNotNull())
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.when(is_valid, F.col("embedding")),
        )
        .toDF("id", "vector")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("digest", F.when(F.col("vector").isNotNull(), F.array(*hashes)))
    )


def _count_clique_links(codes_df: DataFrame) -> DataFrame:
    members_df = codes_df.where(F.col("clique").isNotNull()).select(
        "id", "copies", "clique"
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("first")
    )
    return members_df.join(F.broadcast(cliques_df), "clique").select(
        "id", F.col("all") - F.col("copies"), "first"
    )


def _search_hash_tables(
    codes_df: DataFrame, vectors_df: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return rows with an ``id`` and either a partial ``links`` count or a linked ``partner``."""
    buckets_df = codes_df.select(
        "*", F.posexplode("code").alias("table", "key"), F.lit(1).alias("load")
    )
    tiles_df = split_into_tiles(buckets_df, _BUCKET_COLUMNS, settings.tile_rows).drop(
        "load"
    )
    candidates_df = materialize(
        tiles_df.groupBy(*_BUCKET_COLUMNS, *TILE_COLUMNS).applyInArrow(
            _filter_candidates, tiles_df.schema
        )
    )
    return (
        lookup_join(candidates_df, vectors_df, "id", "inner")
        .groupBy(*_BUCKET_COLUMNS, *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _rerank(tile, settings.threshold),
            "id long, links long, partner long",
        )
    )


def _column_to_matrix(tile: pa.Table, column: str) -> np.ndarray:
    return Ragged.from_arrow(tile[column]).values.reshape(len(tile), -1)


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and a mask of candidate pairs.

    Candidates are within the Hamming radius, first collide in this table and do not share a clique.
    """
    left = np.flatnonzero(tile["is_left"])
    right = np.flatnonzero(tile["is_right"])
    cliques = tile["clique"].fill_null(-1).to_numpy()
    current_table = tile["table"][0].as_py()
    in_same_clique = (cliques[left, None] == cliques[right]) & (cliques[right] >= 0)
    is_new_pair = (left[:, None] != right) & ~in_same_clique
    distances = np.zeros(is_new_pair.shape, dtype=np.uint16)
    for table, keys in enumerate(_column_to_matrix(tile, "code").view(np.uint32).T):
        key_distances = np.bitwise_count(keys[left, None] ^ keys[right])
        distances += key_distances
        if table < current_table:
            is_new_pair &= key_distances > 0
    return left, right, is_new_pair & (distances <= tile["radius"][0].as_py())


def _filter_candidates(tile: pa.Table) -> pa.Table:
    left, right, is_candidate = _find_candidate_pairs(tile)
    return tile.take(
        np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    )


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("id")
    left, right, is_candidate = _find_candidate_pairs(tile)
    vectors = rescale_vectors(_column_to_matrix(tile, "vector"))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    )
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    adjacency[np.ix_(left, right)] = is_candidate & (similarities >= threshold)
    adjacency |= adjacency.T
    ids = tile["id"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    linked_rows = np.flatnonzero(link_counts)
    src, dst = find_spanning_forest(
        len(tile),
        linked_rows,
        lambda row, is_unconnected: np.flatnonzero(adjacency[row] & is_unconnected),
    )
    counts = {
        "id": ids[linked_rows],
        "links": link_counts[linked_rows],
        "partner": ids[linked_rows],
    }
    forest_edges = {
        "id": ids[dst],
        "links": np.zeros_like(ids[dst]),
        "partner": ids[src],
    }
    return pa.concat_tables([pa.table(counts), pa.table(forest_edges)])
