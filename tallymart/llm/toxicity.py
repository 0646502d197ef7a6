"""Toxicity scoring with a bag of subword embeddings.

A text is represented by the mean of its character n-gram embeddings, which a linear softmax maps to
a probability. An unseen misspelling shares most n-grams, and so most embeddings, with the intended
word. Spark counts the subwords and builds the bags; only the small bags of a bounded sample are
collected to the driver for training.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name
from tallymart.llm.arrays import HashLookup, Ragged
from tallymart.llm.bag_softmax import BagSoftmax, train_bag_softmax
from tallymart.llm.frames import sample_per_label
from tallymart.llm.subwords import build_subword_bags, iter_subword_frequencies
from tallymart.llm.words import iter_text_chunks
from tallymart.sources.scratch import materialize

_BAGS_SCHEMA = "label int, text_hash long, entries array<long>, shares array<double>"
# Frequencies are summed as integer multiples of this unit, so summation order does not matter.
_FREQUENCY_UNIT = 2.0**-30


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of subword hashes and the network that embeds and classifies them."""

    vocabulary: np.ndarray
    network: BagSoftmax


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5_000,
    vocabulary_size: int = 4_096,
    dimensions: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``rows_per_label`` untruncated texts are sampled per label, and the bias is corrected
    for that sampling. The ``vocabulary_size`` most discriminative subwords get embeddings; all
    others count as zero vectors. Rows with a null id or text, or without a label of 0 or 1, are
    ignored. A duplicate id counts once, as toxic if any of its labels is toxic. With no training
    examples, the model classifies nothing as toxic.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    valid_labels = materialize(
        labels.where(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        sample_per_label(valid_labels, rows_per_label, 2, seed)
    )
    sample = materialize(
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("label", "text")
        .distinct()
        .withColumn("text_hash", F.xxhash64("text"))
    )
    vocabulary, g_scores = _select_discriminative_subwords(sample, vocabulary_size)
    examples = sample.mapInArrow(
        partial(_build_labelled_bags, vocabulary), _BAGS_SCHEMA
    ).toArrow()
    examples = examples.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    bags = Ragged.from_arrow(examples["entries"])
    freqs = Ragged.from_arrow(examples["shares"])
    classes = examples["label"].to_numpy()
    # Scale so that one occurrence of the top-ranked subword in a typical text has a weight near 1.
    median_freq = np.median(freqs.values) if len(freqs.values) else 1
    scales = g_scores / g_scores.max(initial=1e-9) / median_freq
    network = train_bag_softmax(
        bags, freqs.values, classes, scales, dimensions, steps, seed
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    # Pseudocounts give a 10:1 clean-to-toxic prior when there is no labelled data.
    log_prior = np.log([label_counts.get(0, 0) + 1, label_counts.get(1, 0) + 0.1])
    sample_log_prior = np.log(np.bincount(classes, minlength=2) + 0.5)
    return ToxicityModel(
        vocabulary, replace(network, bias=network.bias + log_prior - sample_log_prior)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each ``text`` is toxic, without truncation or a shuffle.

    Null and empty texts score the same as a text with no vocabulary subwords. All rows and columns
    are preserved, including duplicates; an existing column named ``output_col`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        vocabulary = HashLookup(model.vocabulary)
        bags = (
            build_subword_bags(chunk, vocabulary) for chunk in iter_text_chunks(texts)
        )
        return pa.array(
            np.concatenate([model.network.probabilities(*batch) for batch in bags])
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return docs.withColumn(output_col, score.asNondeterministic()("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with only their original columns."""
    score_col = get_unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _select_discriminative_subwords(
    sample: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the subwords whose frequencies differ most between the labels, by the G statistic.

    Document frequency would be dominated by long texts, which contain nearly every subword.
    """
    counts = materialize(
        sample.mapInArrow(
            _sum_subword_frequencies, "subword long, clean long, toxic long"
        )
        .groupBy("subword")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    totals = [
        total or 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    ]
    clean, toxic = F.col("clean"), F.col("toxic")
    g_score = sum(
        F.when(
            count > 0, count * F.log(count / (clean + toxic) * sum(totals) / total)
        ).otherwise(0)
        for count, total in zip((clean, toxic), totals)
    )
    scored = counts.select("subword", g_score.alias("evidence"))
    top_subwords = scored.orderBy(F.desc("evidence"), "subword").limit(top_k).toArrow()
    return (
        top_subwords["subword"].to_numpy().view(np.uint64),
        top_subwords["evidence"].to_numpy(),
    )


def _sum_subword_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of subword frequencies by label, one chunk of texts at a time."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for chunk in iter_text_chunks(texts, 2**20):
                for subwords, freqs in iter_subword_frequencies(chunk):
                    hashes, hash_idx = np.unique(subwords, return_inverse=True)
                    sums = np.bincount(
                        hash_idx, np.ceil(freqs / _FREQUENCY_UNIT)
                    ).astype(np.int64)
                    yield pa.record_batch(
                        [hashes.view(np.int64), sums * (1 - label), sums * label],
                        names=["subword", "clean", "toxic"],
                    )


def _build_labelled_bags(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lookup = HashLookup(vocabulary)
    for batch in batches:
        features = [
            build_subword_bags(chunk, lookup)
            for chunk in iter_text_chunks(batch["text"])
        ]
        columns = {
            "label": batch["label"],
            "text_hash": batch["text_hash"],
            "entries": pa.chunked_array([bags.to_arrow() for bags, _ in features]),
            "shares": pa.chunked_array(
                [bags.with_values(freqs).to_arrow() for bags, freqs in features]
            ),
        }
        yield from pa.table(columns).to_batches()
