"""Tests for word hashing, sampling and tiling."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.arrays import HashLookup, splitmix64
from tallymart.llm.frames import create_local_dataframe, sample_per_label
from tallymart.llm.tiles import split_into_tiles
from tallymart.llm.words import hash_shingles, hash_words, iter_text_chunks
from tests.llm.corpus import shingles_of
from tests.support.frames import row_multiset


@settings(deadline=None)
@given(
    st.lists(st.text("abÉé7中 \n.—😀", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashes_map_one_to_one_to_shingles(texts, width):
    hashes = hash_shingles(hash_words(texts), width)
    pairs = set()
    for row, text in enumerate(texts):
        expected = shingles_of(text, width)
        actual = Counter(hashes[row].tolist())
        assert list(actual.values()) == list(expected.values())
        pairs.update(zip(expected, actual))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=30)))
def test_chunking_preserves_all_texts_without_splitting(texts):
    chunks = iter_text_chunks(pa.array(texts, pa.string()), 16)
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


@settings(deadline=None)
@given(st.sets(st.integers(0, 300)), st.lists(st.integers(0, 300)))
def test_hash_lookup_finds_only_known_hashes(keys, queries):
    keys = list(keys)
    positions, matches = HashLookup(splitmix64(np.array(keys))).find(
        splitmix64(np.array(queries))
    )
    expected = [
        (index, keys.index(query))
        for index, query in enumerate(queries)
        if query in keys
    ]
    assert list(zip(positions, matches)) == expected


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = [("many", n) for n in range(3000)] + [("copies", 1)] * 3000 + [(None, 1)]
    df = create_local_dataframe(spark, "label string, value long", rows)
    sample = row_multiset(sample_per_label(df, 20, 2, seed=0))
    assert Counter(label for label, _ in sample.elements()) == {"many": 20, "copies": 1}
    assert row_multiset(sample_per_label(df.repartition(3), 20, 2, seed=0)) == sample
    with pytest.raises(ValueError, match="labels"):
        sample_per_label(df, 20, 1, seed=0)


def test_tiles_cover_each_pair_once_except_within_largest_clique(spark):
    cliques = {
        0: [7] * 60 + [8] * 3 + [None] * 25,
        1: [7] * 30,
        2: [None],
        3: [None, 7, 7],
    }
    rows = [
        (b, n, 1, clique)
        for b, labels in cliques.items()
        for n, clique in enumerate(labels)
    ]
    members_df = create_local_dataframe(
        spark, "bucket int, id long, load long, clique long", rows
    )
    tiles = defaultdict(list)
    for row in split_into_tiles(members_df, ["bucket"], 10).orderBy("id").collect():
        tiles[row.bucket, row.left_part, row.right_part].append(row)
    pair_counts = Counter(
        (first.bucket, first.id, second.id)
        for tile in tiles.values()
        for first, second in combinations(tile, 2)
        if (first.is_left and second.is_right) or (first.is_right and second.is_left)
    )
    assert pair_counts == Counter(
        (bucket, first, second)
        for bucket, labels in cliques.items()
        for first, second in combinations(range(len(labels)), 2)
        if not labels[first] == labels[second] == 7
    )
    assert max(map(len, tiles.values())) < 35
