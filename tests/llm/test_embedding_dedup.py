"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tallymart.llm.embedding_dedup import find_near_duplicate_vectors
from tallymart.llm.embedding_index import EmbeddingSettings
from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.quantisation import fit_quantiser, fit_rotation, l2_normalise
from tests.llm.corpus import reference_connected_components
from tests.support.frames import row_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(unit_vectors, cosine, directions):
    directions = l2_normalise(
        directions
        - (directions * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions


def test_fitted_rotation_has_lower_quantisation_error_than_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 16)) * np.linspace(0.1, 3, 16)
    rotation = fit_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum() > 1.03 * np.abs(points @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    ("dimensions", "offset", "key_bits"), [(64, 0, 12), (200, 0.6, 16)]
)
def test_codes_are_balanced_with_high_recall_at_threshold(dimensions, offset, key_bits):
    rng = np.random.default_rng(0)
    std_devs = np.linspace(0.2, 1.5, dimensions)
    train_vectors, test_vectors, directions = (
        rng.normal(size=(3, 2000, dimensions)) * std_devs + offset
    )
    quantiser = fit_quantiser(
        l2_normalise(train_vectors), 0.9, 0.99, key_bits, 64, seed=0
    )
    test_vectors = l2_normalise(test_vectors)
    keys = quantiser.keys(test_vectors)
    neighbour_keys = quantiser.keys(
        rotate_vectors(test_vectors, 0.9, directions - offset)
    )
    is_within_radius = (
        np.bitwise_count(keys ^ neighbour_keys).sum(axis=1) <= quantiser.radius
    )
    assert ((keys == neighbour_keys).any(axis=1) & is_within_radius).mean() > 0.97
    assert np.abs((keys & 1).mean(axis=0) - 0.5).max() < 0.12


def test_links_match_brute_force_with_dense_cluster(large_table_session):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(600, 32)))
    repeated_centre = np.repeat(base_vectors[:1], 600, axis=0)
    cluster_cosines = np.where(np.arange(600) < 520, 0.99, 0.93)[:, None]
    vector_groups = [
        base_vectors,
        base_vectors[:50],
        rotate_vectors(base_vectors[:200], 0.905, rng.normal(size=(200, 32))),
        rotate_vectors(base_vectors[200:400], 0.895, rng.normal(size=(200, 32))),
        rotate_vectors(repeated_centre, cluster_cosines, rng.normal(size=(600, 32))),
    ]
    vectors = np.vstack(vector_groups).astype(np.float32)
    embeddings_df = create_local_dataframe(
        large_table_session, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, EmbeddingSettings(tile_rows=50)
    )
    result_pdf = result_df.orderBy("vec_id").toPandas()
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    expected_degrees = adjacency.sum(axis=1)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (result_pdf.n_links <= expected_degrees).all()
    assert result_pdf.n_links.sum() > 0.99 * expected_degrees.sum()
    assert result_pdf.n_links[650:850].sum() > 0.95 * expected_degrees[650:850].sum()
    assert result_pdf.component_id.map(components).equals(
        result_pdf.vec_id.map(components)
    )
    assert (result_pdf.component_id == result_pdf.vec_id.map(components)).mean() > 0.99


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1e300, 1e299]),
        (4, [1e-300, -0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (7, [2.0]),
        (8, [3.0]),
        (None, [1.0, 0.0]),
    ]
    schema = "vec_id long, embedding array<double>, id int, vector int, n_links int"
    embeddings_df = create_local_dataframe(
        spark, schema, [(*row, 0, 0, 0) for row in rows]
    )
    linked_rows = [(1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 3, 1), (7, 1, 7), (8, 1, 7)]
    singleton_rows = [(n, 0, n) for n in (5, 6, *range(100, 112))]
    assert row_multiset(find_near_duplicate_vectors(embeddings_df)) == Counter(
        (*row, row[0] == row[2]) for row in linked_rows + singleton_rows
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_dataframe(spark, EMBEDDINGS_SCHEMA, [])
        ).collect()
        == []
    )
