"""Tests for benchmark decontamination, checked against a brute-force containment search."""

from collections import Counter

import pytest

from tallymart.llm.decontamination import (
    ContainmentSettings,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tallymart.llm.frames import create_local_dataframe
from tests.llm.corpus import documents, replace_random_words, random_words, shingles_of
from tests.support.frames import row_multiset

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("block_bytes", [2**24, 15_000])
def test_containment_search_matches_brute_force(spark, block_bytes):
    items = [random_words(f"item{n}", 5 + n * n // 3) for n in range(30)]
    word_lists = []
    for n, item in enumerate(items):
        filler = random_words(n, 30 * n)
        middle = len(item) // 2
        word_lists += [
            filler + item + filler,
            filler + replace_random_words(item, n, 1 + n % 4),
            item[:middle] + filler + item[middle:],
            filler + item[:middle],
        ]
    word_lists.append(random_words("long", 150_000) + items[0])
    texts, items = (
        [" ".join(words) for words in corpus] for corpus in (word_lists, items)
    )
    benchmark_shingles = [shingles_of(item).keys() for item in items]
    expected = Counter(
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingles_of, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if (
            containment := len(item_shingles & doc_shingles.keys()) / len(item_shingles)
        )
        >= 0.8
    )
    matches_df = find_benchmark_items(
        documents(spark, texts),
        create_local_dataframe(spark, ITEMS_SCHEMA, list(enumerate(items))),
        ContainmentSettings(block_bytes=block_bytes),
    )
    assert 55 < len(expected) < 90
    assert row_multiset(matches_df, "doc_id", "item_id", "containment") == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    question = "Which river runs through the old town?"
    items = [
        (9, question),
        (9, question),
        (8, question),
        (7, None),
        (6, "..."),
        (None, "old town"),
    ]
    benchmark_df = create_local_dataframe(spark, ITEMS_SCHEMA, items)
    contaminated_text = f"Quiz: {question.upper()} The answer follows."
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (2, None),
        (3, ""),
        (4, "An old town."),
        (None, contaminated_text),
    ]
    schema = "doc_id long, text string, item_id int, containment string"
    docs_df = create_local_dataframe(spark, schema, [(*row, 0, "x") for row in rows])
    assert row_multiset(build_contamination_report(docs_df, benchmark_df)) == {
        (1, True, 3, None, 1.0): 2,
        (2, False, 0, None, None): 1,
        (3, False, 0, None, None): 1,
        (4, True, 1, None, 1.0): 1,
        (None, True, 3, None, 1.0): 1,
    }
    assert row_multiset(drop_contaminated(docs_df, benchmark_df)) == Counter(
        (*row, 0, "x") for row in rows[2:5]
    )


def test_handles_empty_input(spark):
    benchmark_df = create_local_dataframe(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    empty_benchmark_df = create_local_dataframe(spark, ITEMS_SCHEMA, [])
    assert build_contamination_report(documents(spark, []), benchmark_df).count() == 0
    assert drop_contaminated(documents(spark, [None, ""]), benchmark_df).count() == 2
    assert (
        drop_contaminated(documents(spark, ["a b c d e"]), empty_benchmark_df).count()
        == 1
    )
