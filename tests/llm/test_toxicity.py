"""Tests for the subword toxicity classifier, using synthetic text with injected insults."""

import numpy as np
import pytest

from tallymart.llm.arrays import HashLookup
from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.subwords import (
    hash_subwords,
    build_subword_bags,
    iter_subword_frequencies,
)
from tallymart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_containing(seed, *words):
    return " ".join([*random_words(seed, 30), *words, *random_words(f"{seed}+", 30)])


@pytest.fixture(scope="module")
def training_tables(spark):
    insults = ("worthless", "disgusting", "pathetic")
    rows = [
        (n, make_text_containing(n, *[insults[n % 3]] * (n % 4 == 0)))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    rows += [rows[0], (None, "kind"), (300, None), (301, ""), (302, "kind")]
    labels += [labels[0], (None, 1), (300, 1), (301, 0), (302, None), (999, 1)]
    return create_local_dataframe(
        spark, DOCUMENTS_SCHEMA, rows
    ), create_local_dataframe(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training_tables):
    return train_toxicity_model(*training_tables, rows_per_label=100)


def test_subwords_do_not_cross_word_boundaries():
    counts = [
        hashes.lengths().tolist() for hashes in hash_subwords(["Abcd, e", "", "e"])
    ]
    assert counts == [[5, 0, 1], [3, 0, 0], [2, 0, 0], [1, 0, 0]]


def test_subword_weight_saturates_with_repetition():
    vocabulary = HashLookup(next(hash_subwords(["xyz"])).values)
    texts = [
        " ".join(["xyz"] * count + random_words(0, 500 - count))
        for count in (1, 2, 100, 500)
    ]
    bags, weights = build_subword_bags(texts, vocabulary)
    weight_1x, weight_2x, weight_100x, weight_500x = bags.with_values(weights).sums()
    assert weight_2x > 1.8 * weight_1x and weight_100x < weight_500x < 1.2 * weight_100x


def test_feature_selection_and_scoring_use_same_subword_weights():
    texts = ["", "ab ab abc", " ".join(random_words(0, 50))]
    subwords, selection_weights = map(
        np.concatenate, zip(*iter_subword_frequencies(texts))
    )
    vocabulary = np.unique(subwords)
    bags, scoring_weights = build_subword_bags(texts, HashLookup(vocabulary))
    assert sorted(zip(subwords, selection_weights)) == sorted(
        zip(vocabulary[bags.values], scoring_weights)
    )


def test_detects_unseen_misspellings(spark, model):
    # Deliberately misspelt for the test.
    injected_words = [
        ("worthles", "disgustting"),
        ("PATHETICC",),
        ("pathetik", "w0rthless"),
        ("kind",),
        (),
    ]
    texts = [
        make_text_containing(f"new{n}", *words)
        for n, words in enumerate(injected_words)
    ]
    scores = [
        row.score for row in score_toxicity(documents(spark, texts), model).collect()
    ]
    assert [score >= 0.3 for score in scores] == [True, True, True, False, False]


def test_training_does_not_depend_on_partitioning(training_tables, model):
    docs_df, labels_df = (df.repartition(3) for df in training_tables)
    retrained_model = train_toxicity_model(docs_df, labels_df, rows_per_label=100)
    assert (retrained_model.network.embeddings == model.network.embeddings).all()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    clean_text = " ".join(random_words("long", 100_000))
    texts = [
        None,
        "",
        "😀",
        clean_text,
        clean_text + " worthless" * 5_000,
        "pathetic",
        "pathetic",
    ]
    docs_df = create_local_dataframe(
        spark, f"{DOCUMENTS_SCHEMA}, score int", [(None, text, 7) for text in texts]
    )
    scores = [
        row.score for row in score_toxicity(docs_df, model).select("score").collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert drop_toxic(docs_df, model, 0.3).collect() == docs_df.collect()[:4]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), create_local_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert drop_toxic(documents(spark, ["pathetic"]), empty_model, 0.3).count() == 1
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
