"""Tests for weighted MinHash deduplication, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log, sqrt

import numpy as np
import pytest

from tallymart.llm.arrays import generate_salts, splitmix64
from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallymart.llm.weighted_minhash import compute_band_keys, sample_weighted_minhash
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_words,
    shingles_of,
    reference_connected_components,
)
from tests.support.frames import row_multiset


def brute_force_clusters(texts):
    shingle_counts = {text: shingles_of(text) for text in texts}
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf_weights = {
        shingle: sqrt(1 + log(len(shingle_counts) / n))
        for shingle, n in doc_frequency.items()
    }
    vectors = {
        text: Counter(
            {shingle: n * idf_weights[shingle] for shingle, n in counts.items()}
        )
        for text, counts in shingle_counts.items()
    }

    def is_near_duplicate(left, right):
        intersection = vectors[left] & vectors[right]
        union = vectors[left] | vectors[right]
        return left == right or (
            intersection and intersection.total() >= 0.8 * union.total()
        )

    doc_ids = range(len(texts))
    return reference_connected_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if is_near_duplicate(texts[a], texts[b])
        ],
    )


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = splitmix64(np.arange(80))
    left_weights = rng.uniform(0.1, 20, 80)
    right_weights = left_weights * rng.uniform(0.3, 2, 80)
    samples = [
        np.array(sample_weighted_minhash(features, weights, generate_salts(20_000)))
        for weights in (left_weights, right_weights)
    ]
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (samples[0] == samples[1]).all(axis=0).mean() == pytest.approx(
        similarity, abs=0.015
    )


def test_unique_feature_weight_lowers_band_collision_rate():
    shingles = splitmix64(np.arange(40))
    weights = np.full(40, 2.0)
    band_salts = generate_salts(20_000)
    left_keys, right_keys = (
        compute_band_keys(
            shingles,
            weights,
            np.uint64(unique_feature),
            10.0,
            band_salts.reshape(-1, 2),
        )
        for unique_feature in (1, 2)
    )
    assert len(np.intersect1d(left_keys, right_keys)) / 10_000 == pytest.approx(
        0.8**2, abs=0.02
    )


def test_clusters_match_brute_force_across_blocks_and_tiles(large_table_session):
    base_words = random_words("base", 200)
    mutated_words = random_words("drift", 150)
    boilerplate = random_words("footer", 60)
    word_lists = [
        replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(70)
    ]
    for seed in range(25):
        word_lists.append(
            mutated_words := replace_random_words(mutated_words, 100 + seed, 2)
        )
    for seed in range(25):
        body_words = random_words(seed, 40 + 5 * seed)
        word_lists += [
            body_words + boilerplate,
            replace_random_words(body_words, 200 + seed, seed % 5) + boilerplate,
        ]
    word_lists += [base_words] * 20 + [["la"] * 50, ["la"] * 54, ["la"] * 200]
    texts = [" ".join(words) for words in word_lists]
    settings = NearDedupSettings(block_bytes=20_000, tile_shingles=1_000)
    result_df = cluster_near_duplicates(documents(large_table_session, texts), settings)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected.values())) < 110
    assert row_multiset(result_df) == Counter(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_finds_large_cluster_without_matching_on_boilerplate(spark):
    base_words = random_words("base", 200)
    footer = random_words("footer", 100)
    word_lists = [replace_random_words(base_words, seed, 1) for seed in range(2500)]
    # Every pair of these documents has over 80% shingle overlap, but only on high-frequency shingles.
    word_lists += [footer + random_words(seed, 6 + seed % 6) for seed in range(5000)]
    result_df = cluster_near_duplicates(
        documents(spark, [" ".join(words) for words in word_lists])
    )
    assert row_multiset(result_df, "class_id") == Counter(
        [(0,)] * 2500 + [(n,) for n in range(2500, 7500)]
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_doc_words = random_words("long", 120_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?!"),
        (6, "Good morning"),
        (6, "Good morning"),
        (7, "good, MORNING!"),
        (8, "good morning all"),
        (None, "Good morning"),
        (None, "Good morning"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(replace_random_words(long_doc_words, 0, 500))),
        (11, " ".join(long_doc_words[:60_000] + random_words("other end", 60_000))),
    ]
    schema = "doc_id long, text string, place int, id string, kept string, `a.b` int"
    docs_df = create_local_dataframe(
        spark, schema, [(*row, 5, "x", "y", 1) for row in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "place", "kept") == Counter(
        (n, 5, "y") for n in (1, 2, 3, 5, 6, 8, None, None, 9, 11)
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
