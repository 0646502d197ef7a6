"""Tests for language identification on synthetic text, with a brute-force check of cross-parsing."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.language_id import identify_languages, train_language_references
from tallymart.llm.suffix_automaton import SuffixAutomaton

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten"
KOREAN = "날씨가 좋아서 아이들이 친구들과 정원에서 놀고 있습니다"


def code_points(text):
    return np.array([ord(char) for char in text])


@settings(deadline=None)
@given(
    st.text("abc中", min_size=1, max_size=60),
    st.text("abcd中😀", min_size=1, max_size=60),
)
def test_parse_uses_greedy_longest_match(reference, text):
    phrase_count, start = 0, 0
    while start < len(text):
        match_ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference
        ]
        phrase_count, start = phrase_count + 1, max(match_ends, default=start + 1)
    parse_result = SuffixAutomaton.of_text(code_points(reference)).parse(
        code_points(text)[:, None]
    )
    assert [counts[0] for counts in parse_result] == [
        phrase_count,
        sum(char not in reference for char in text),
    ]


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    examples = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (ENGLISH, "zz"),
        (GERMAN, "de"),
        (KOREAN, "ko"),
    ]
    examples += [(None, "fr"), ("123", "es"), (GERMAN, None)]
    references = train_language_references(
        create_local_dataframe(spark, LABELLED_SCHEMA, examples)
    )
    assert [reference.lang for reference in references] == ["de", "en", "ko", "zz"]
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("THEIR GARDEN IS FINE", "en"),
        ("친구들과 놀고", "ko"),
        ("친구들과 놀고", "ko"),
        (f"{ENGLISH} " * 2_000 + f"{GERMAN} " * 10_000, "de"),
    ]
    schema = "text string, expected string, score string, record int"
    docs_df = create_local_dataframe(spark, schema, [(*case, "x", 1) for case in cases])
    rows = identify_languages(docs_df, references).drop("text").collect()
    assert [(row.lang_pred, row.record) for row in rows] == [
        (lang, 1) for _, lang in cases
    ]
    assert [round(row.score, 1) for row in rows] == [0, 0, 0, 0.5, 1, 1, 1]


def test_reference_is_bounded_and_sampled_from_entire_text(spark):
    text = "a" * 50_000 + "b" * 50_000
    (reference,) = train_language_references(
        create_local_dataframe(spark, LABELLED_SCHEMA, [(text, "x")]), 1, 10_000
    )
    assert 10_000 <= reference.length < 10_600
    assert {ord("a"), ord("b")} <= set(reference.automaton.alphabet)


def test_handles_empty_input(spark):
    empty_df = create_local_dataframe(spark, LABELLED_SCHEMA, [])
    assert train_language_references(empty_df) == []
    assert identify_languages(empty_df, []).collect() == []
    unlabelled_df = create_local_dataframe(spark, LABELLED_SCHEMA, [(ENGLISH, None)])
    assert identify_languages(unlabelled_df, []).first().lang_pred == "und"
