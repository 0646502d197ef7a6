"""Tests for the five pipeline stages, using synthetic documents with a test case for each stage."""

import pytest

import corpus_pipeline
from tallymart.llm.frames import create_local_dataframe
from tallymart.sources.scratch import materialize
from tests.llm.corpus import replace_random_words, random_words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score int",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_tables(**rows_by_table):
        for table_name, schema in SCHEMAS.items():
            df = create_local_dataframe(
                spark, schema, rows_by_table.get(table_name, [])
            )
            df.write.parquet(f"{tmp_path}/{table_name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_affects_only_expected_documents(spark, data_folder):
    benchmark_words = random_words("item", 20)
    words_by_id = {
        n: random_words(n, 100) + ["worthless", "idiot"] * (n < 20) for n in range(80)
    }
    words_by_id |= {
        100: [*random_words(100, 100), "worthless", "idiot"],
        101: words_by_id[30],
        102: replace_random_words(words_by_id[31], 0, 1),
        103: random_words(103, 100) + benchmark_words,
        104: [*random_words(104, 100), "ann@example.org"],
        105: random_words(105, 60_000),
    }
    texts = {n: " ".join(words) for n, words in words_by_id.items()}
    rows = [(n, text, "en", f"s{n % 3}", len(text), 7) for n, text in texts.items()]
    rows += [rows[40], (106, None, None, None, None, 7), (None, "", None, "s0", 0, 7)]
    data_dir = data_folder(
        documents=rows,
        labels=[(n, int(n < 20)) for n in range(80)],
        benchmark=[(1, " ".join(benchmark_words))],
    )
    docs_df, stage_outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = [tuple(row) for row in docs_df.collect()]

    def get_dropped_or_changed_ids(before, after):
        return {row[0] for row in set(before) - set(after)}

    assert get_dropped_or_changed_ids(rows, stage_outputs["toxicity"]) == {
        *range(20),
        100,
    }
    assert get_dropped_or_changed_ids(
        stage_outputs["toxicity"], stage_outputs["near_dedup"]
    ) == {101, 102}
    assert stage_outputs["near_dedup"].count(rows[40]) == 1
    assert get_dropped_or_changed_ids(
        stage_outputs["near_dedup"], stage_outputs["decontamination"]
    ) == {103}
    assert get_dropped_or_changed_ids(
        stage_outputs["decontamination"], stage_outputs["pii"]
    ) == {104}
    masked_text = texts[104].replace("ann@example.org", "[EMAIL]")
    assert (104, masked_text, "en", "s2", len(masked_text), 7) in stage_outputs["pii"]
    assert {row[:6] for row in stage_outputs["mixing"]} <= set(stage_outputs["pii"])
    assert {row[6] for row in stage_outputs["mixing"]} == {0, 1}


def test_handles_empty_input(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder()).collect() == []
