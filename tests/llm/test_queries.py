"""Tests for queries on the sample data, checked against reference SQL, plain Python and held-out labels."""

import re
from collections import Counter
from hashlib import sha256
from importlib.resources import files
from zlib import crc32

import duckdb
import pandas as pd
import pytest

from tallymart.llm import queries
from tallymart.llm.__main__ import main
from tests.llm.corpus import shingles_of
from tests.llm.test_pii import reference_base_spans
from tests.support.frames import row_multiset


@pytest.fixture(scope="module")
def docs(sample_data):
    return pd.read_parquet(f"{sample_data}/documents.parquet")


@pytest.mark.parametrize(
    ("name", "table", "more_rows"),
    [
        (
            "warc_round_trip",
            "pages",
            "SELECT -page_id - 1, url, if(page_id > 9, html, NULL)",
        ),
        (
            "maximal_conversations",
            "conversations",
            "SELECT -conv_id - 1, turn, role, text",
        ),
    ],
)
def test_query_matches_reference_sql_with_added_duplicates(
    spark, sample_data, tmp_path, name, table, more_rows
):
    source_path = f"'{sample_data}/{table}.parquet'"
    target_path = f"'{tmp_path}/{table}.parquet'"
    predicate = "turn < 3" if table == "conversations" else "page_id < 60"
    conn = duckdb.connect()
    conn.execute(
        f"COPY (FROM {source_path} UNION ALL {more_rows} FROM {source_path} WHERE {predicate}) TO {target_path};"
        f"CREATE VIEW {table} AS FROM {target_path}"
    )
    expected = conn.sql(files("tallymart.llm").joinpath(f"{name}.sql").read_text())
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert result_df.columns == expected.columns
    assert row_multiset(result_df) == Counter(expected.fetchall())


def test_source_mix_is_within_half_a_document_of_each_target(spark, sample_data, docs):
    mix_pdf = queries.source_mix(spark, sample_data).toPandas().merge(docs)
    assert mix_pdf["size"].tolist() == [
        len(re.findall(r"[^ \t-\r]+", text)) for text in mix_pdf.text
    ]
    assert len(mix_pdf) == len(docs) and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source")
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2 + 1
    ).all()
    target_per_weight = targets / ([3, 1, 2] * len(targets))[: len(targets)]
    is_capped = targets == 2 * by_source["size"].sum()
    assert target_per_weight[~is_capped].min() == pytest.approx(target_per_weight.max())


def test_pii_spans_and_digests_match_reference(spark, sample_data, docs):
    for row in (
        queries.personal_data_spans(spark, sample_data)
        .toPandas()
        .merge(docs)
        .itertuples()
    ):
        spans = reference_base_spans(row.text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert row.spans.startswith(serialised_spans)


def test_contamination_report_matches_brute_force(spark, sample_data, docs):
    benchmark_pdf = pd.read_parquet(f"{sample_data}/benchmark.parquet")
    benchmark_shingles = [shingles_of(text).keys() for text in benchmark_pdf.text]
    report_pdf = (
        queries.benchmark_contamination(spark, sample_data).toPandas().merge(docs)
    )
    assert report_pdf.contaminated.any()
    assert report_pdf.n_items.tolist() == [
        sum(
            len(item_shingles & doc_shingles.keys()) >= 0.8 * len(item_shingles)
            for item_shingles in benchmark_shingles
        )
        for doc_shingles in map(shingles_of, report_pdf.text)
    ]


def test_language_id_accuracy_on_held_out_documents(spark, sample_data, docs):
    result_pdf = queries.document_languages(spark, sample_data).toPandas().merge(docs)
    assert result_pdf.held_out.tolist() == [
        crc32(b"%d" % n) % 5 == 0 for n in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97


def test_toxicity_f1_on_held_out_documents(spark, sample_data):
    labels_pdf = pd.read_parquet(f"{sample_data}/labels.parquet")
    result_pdf = (
        queries.document_toxicity(spark, sample_data).toPandas().merge(labels_pdf)
    )
    assert result_pdf.held_out.tolist() == [
        crc32(b"%d" % n) % 4 == 2 for n in result_pdf.doc_id
    ]
    held_out_pdf = result_pdf[result_pdf.held_out]
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        > 0.8
    )


def test_cli_writes_query_result(spark, sample_data, docs, tmp_path):
    main(["personal_data_spans", f"--data={sample_data}", f"--output={tmp_path}/spans"])
    assert spark.read.parquet(f"{tmp_path}/spans").count() == len(docs)
