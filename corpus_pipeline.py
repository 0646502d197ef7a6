"""Five-stage pipeline that builds a training data mix from raw documents.

    spark-submit --py-files tallymart.zip corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor requires recomputing at most part of one stage.

All stages process the full text, pass extra columns through, and accept empty input. Null text is
never treated as a duplicate or as contaminated, but contributes no words to the mix. Deduplication
keeps one empty text and one row per repeated ID. Rows with a null ID are never treated as
duplicates, and a null source counts as a separate source. The last stage adds or overwrites the
``copy`` and ``taken_for`` columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.decontamination import drop_contaminated
from tallymart.llm.mixing import word_count
from tallymart.llm.near_dedup import drop_near_duplicates
from tallymart.llm.pii import mask_pii
from tallymart.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_with_holdout,
    plan_source_mix,
    read_table,
)
from tallymart.llm.toxicity import drop_toxic
from tallymart.session import build_session
from tallymart.sources.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(
        docs, train_toxicity_with_holdout(spark, sf_dir), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and adjust ``n_chars`` by the change in text length. No documents are dropped."""
    n_chars = F.col("n_chars")
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked = mask_pii(docs.withColumn("n_chars", n_chars - text_length))
    return masked.withColumn("n_chars", n_chars + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix plan."""
    return plan_source_mix(docs, word_count()).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
