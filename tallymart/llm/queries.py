"""Run the corpus operators on the full tables in a data directory, with production settings."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.chat import format_conversations
from tallymart.llm.decontamination import build_contamination_report
from tallymart.llm.embedding_dedup import find_near_duplicate_vectors
from tallymart.llm.language_id import identify_languages, train_language_references
from tallymart.llm.mixing import MixPlan, Weights, plan_mix, word_count
from tallymart.llm.near_dedup import cluster_near_duplicates
from tallymart.llm.pii import detect_pii
from tallymart.llm.pii_rules import RULES
from tallymart.llm.quota_flow import Source
from tallymart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallymart.llm.warc_reader import read_warc
from tallymart.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    Revisit records have no payload, so their size and digest come from the referenced response.
    """
    archive_dir = scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    fields = F.col("fields")
    records = materialize(
        read_warc(spark, archive_dir).select(
            fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(is_revisit).select("page_id", "record_type", "response")
    resolved_revisits = lookup_join(revisits, response_lookup, "response")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def plan_source_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan a mix of 150% of the corpus in at most two passes, cycling source weights 3, 1, 2."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle((3, 1, 2))))

    return plan_mix(
        docs, F.array("source"), size, assign_weights, total_share=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, alongside its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_source_mix(doc_sizes, F.col("size"))
    sampled_words = (F.col("size") * F.size("taken_for")).alias("taken")
    # Safe to broadcast: planning has already enforced a limit on the number of sources.
    docs_with_targets = join_on_keys(
        plan.assign(doc_sizes), F.broadcast(plan.summary), ["source"], "left"
    )
    return docs_with_targets.select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are earlier snapshots of another."""
    rendered = format_conversations(read_table(spark, data_dir, "conversations"))
    return rendered.withColumn(
        "trained_spans", _format_spans(F.col("trained_spans"), "start", "end")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity of at least 0.9 and keep one per connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the base-rule spans."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES if rule.base),
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = identify_languages(
        docs, train_language_references(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out 25%."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out_for_toxicity())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs.select("doc_id", "text"), train_toxicity_with_holdout(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out_for_toxicity().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_held_out_for_toxicity() -> Column:
    return _assign_fold(4) == 2


def _format_spans(spans: Column, *fields: str) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(span_strings, ",")
