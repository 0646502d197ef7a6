"""Fit an index on a bounded sample of vectors and use it to encode the full dataset."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import Ragged
from tallymart.llm.quantisation import Quantiser, fit_quantiser, l2_normalise

CODES_SCHEMA = (
    "id long, copies long, dimensions int, code array<int>, radius int, clique long"
)

_FEWEST_KEY_BITS, _MOST_KEY_BITS = 8, 30
# Minimum number of sampled vectors a near-duplicate cluster needs to be assigned a centroid.
_MIN_SAMPLED_CLUSTER_SIZE = 8


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and index sizing for near-duplicate search.

    The index achieves about ``recall`` for pairs with a cosine similarity of exactly ``threshold``,
    and higher recall for more similar pairs. It is fitted on at most ``sample_rows`` distinct
    vectors. Key length grows with the dataset to target ``bucket_rows`` rows per bucket, subject to
    ``max_tables``. Larger buckets are compared in tiles of about ``tile_rows`` rows per side.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_rows: int = 2_048
    bucket_rows: int = 256
    max_tables: int = 128
    tile_rows: int = 512
    seed: int = 0


@dataclass(frozen=True)
class Index:
    """Quantiser and centroids of the largest clusters, for vectors of a given dimension."""

    quantiser: Quantiser
    centres: np.ndarray


def fit_indexes(
    vectors_df: DataFrame, num_vectors: int, settings: EmbeddingSettings
) -> dict[int, Index]:
    """Fit one index per vector dimension that occurs at least twice in a sample.

    ``vectors_df`` must contain ``num_vectors`` distinct vectors.
    """
    sample_hash = F.xxhash64(F.lit(settings.seed), "id")
    is_sampled = sample_hash / 2.0**64 + 0.5 <= 2 * settings.sample_rows / max(
        num_vectors, 1
    )
    sample = (
        vectors_df.where(is_sampled)
        .orderBy(sample_hash)
        .limit(settings.sample_rows)
        .toArrow()
    )
    sample_weight = num_vectors / max(sample.num_rows, 1)
    return {
        unit_vectors.shape[1]: _fit_index(unit_vectors, sample_weight, settings)
        for _, unit_vectors in _group_unit_vectors_by_dimension(sample["vector"])
        if len(unit_vectors) > 1
    }


def encode(
    indexes: Mapping[int, Index], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode vectors as ``CODES_SCHEMA`` batches.

    Vectors of a dimension too rare to have an index share a single bucket. Vectors within half the
    threshold angle of the same centroid form a ``clique``: by the triangle inequality they all
    match each other, so no pairwise comparison is needed.
    """
    for batch in batches:
        for row_indices, unit_vectors in _group_unit_vectors_by_dimension(
            batch["vector"]
        ):
            num_rows, dimensions = unit_vectors.shape
            keys = np.zeros((num_rows, 1), dtype=np.int32)
            radius = 0
            cliques = pa.nulls(num_rows, pa.int64())
            if index := indexes.get(dimensions):
                keys = index.quantiser.keys(unit_vectors)
                radius = index.quantiser.radius
                if len(index.centres):
                    is_close = unit_vectors @ index.centres.T >= _half_angle_cosine(
                        threshold
                    )
                    clique_ids = dimensions << 32 | is_close.argmax(axis=1)
                    cliques = pa.array(clique_ids, mask=~is_close.any(axis=1))
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "copies": batch["copies"].take(row_indices),
                    "dimensions": np.full(num_rows, dimensions, dtype=np.int32),
                    "code": Ragged(
                        keys.ravel(), np.arange(num_rows + 1) * keys.shape[1]
                    ).to_arrow(),
                    "radius": np.full(num_rows, radius, dtype=np.int32),
                    "clique": cliques,
                }
            )


def _fit_index(
    unit_vectors: np.ndarray, sample_weight: float, settings: EmbeddingSettings
) -> Index:
    similarities = unit_vectors @ unit_vectors.T
    is_close = similarities >= _half_angle_cosine(settings.threshold)
    # Keep only the first vector of each cluster so that clusters do not bias the mean or rotations.
    representatives = unit_vectors[~np.tril(is_close, -1).any(axis=1)]
    target_bits = ceil(log2(len(unit_vectors) * sample_weight / settings.bucket_rows))
    quantiser = fit_quantiser(
        representatives if len(representatives) > 1 else unit_vectors,
        settings.threshold,
        settings.recall,
        min(max(target_bits, _FEWEST_KEY_BITS), _MOST_KEY_BITS),
        settings.max_tables,
        settings.seed,
    )
    min_cluster_size = max(
        settings.tile_rows / sample_weight, _MIN_SAMPLED_CLUSTER_SIZE
    )
    centroids = []
    while (cluster_sizes := is_close.sum(axis=1)).max() >= min_cluster_size:
        cluster_mask = is_close[cluster_sizes.argmax()].copy()
        centroids.append(unit_vectors[cluster_mask].mean(axis=0))
        is_close[:, cluster_mask] = False
    return Index(
        quantiser, l2_normalise(np.reshape(centroids, (-1, unit_vectors.shape[1])))
    )


def _half_angle_cosine(cosine: float) -> float:
    """Return the half-angle cosine plus a small epsilon.

    The epsilon stops rounding errors from admitting a pair below ``cosine`` into a clique.
    """
    return np.sqrt((1 + cosine) / 2) + 1e-9


def _group_unit_vectors_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector dimension."""
    vectors = Ragged.from_arrow(column)
    for dimensions in np.unique(vectors.lengths()):
        row_indices = np.flatnonzero(vectors.lengths() == dimensions)
        yield row_indices, l2_normalise(
            vectors.take(row_indices).values.reshape(len(row_indices), dimensions)
        )
