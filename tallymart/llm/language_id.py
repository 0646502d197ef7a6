"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference: labelled text indexed in a suffix automaton. A document is split into
the longest phrases that occur in the reference. Encoding a phrase costs about log2(reference
length) bits, which normalises phrase counts across references of different lengths. The language
with the shortest code length is predicted. Only lowercased letters and word boundaries are used.
"""

from dataclasses import asdict, dataclass, fields
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import Ragged
from tallymart.llm.frames import sample_per_label, with_struct_fields
from tallymart.llm.suffix_automaton import SuffixAutomaton
from tallymart.llm.words import normalise, iter_text_chunks
from tallymart.sizing import parallelism

UNDETERMINED = "und"

_REFERENCES_SCHEMA = """
    lang string, length long, alphabet array<int>, symbols array<int>, targets array<int>
"""
_LETTERS_AND_MARKS = "LM"
_PASSAGE_CHARACTERS = 500
# Texts are parsed in parallel segments of this length. Phrases cannot cross segment boundaries.
_SEGMENT_LENGTH = 512
# Pads a text's last segment. It is not a letter, so it never occurs in a reference.
_PADDING = 1
# Bit costs of encoding a phrase length and a literal character missing from the reference.
_LENGTH_BITS = 3
_CHARACTER_BITS = 21


@dataclass(frozen=True)
class LanguageReference:
    """Reference model for one language, trained on ``length`` characters."""

    lang: str
    length: int
    automaton: SuffixAutomaton


def train_language_references(
    docs: DataFrame,
    sample_rows: int = 500,
    reference_characters: int = 150_000,
    max_languages: int = 256,
    seed: int = 0,
) -> list[LanguageReference]:
    """Build one reference per ``lang`` on the executors from the ``text`` of labelled documents.

    Each language is trained on at most ``sample_rows`` distinct texts. If these exceed
    ``reference_characters``, passages are sampled from across them. A reference uses about 25 bytes
    per character, and exceeding ``max_languages`` raises an error, which bounds the model size.
    Rows with no language or no letters are ignored. Returns an empty list if no rows remain.
    """
    labelled_df = docs.select(F.col("lang").cast("string").alias("label"), "text")
    sample_df = sample_per_label(
        labelled_df.where(F.col("text").rlike(r"\p{L}")),
        sample_rows,
        max_languages,
        seed,
    )
    reference_table = (
        sample_df.repartition(
            min(parallelism(docs.sparkSession), max_languages), "label"
        )
        .groupBy("label")
        .applyInArrow(
            lambda group: _build_reference(group, reference_characters, seed),
            _REFERENCES_SCHEMA,
        )
        .toArrow()
        .sort_by("lang")
    )
    arrays = [
        Ragged.from_arrow(reference_table[field.name])
        for field in fields(SuffixAutomaton)
    ]
    return [
        LanguageReference(
            **metadata, automaton=SuffixAutomaton(*(array[row] for array in arrays))
        )
        for row, metadata in enumerate(
            reference_table.select(["lang", "length"]).to_pylist()
        )
    ]


def identify_languages(
    docs: DataFrame, references: list[LanguageReference]
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns from the untruncated ``text``, without a shuffle.

    The score is the predicted language's normalised likelihood, from 0 to 1. Phrases are not
    independent, so likelihoods are tempered by the square root of the text length. Ties go to the
    first reference. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if ``references`` is empty. All rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _identify_batch(chunk, references)
                for chunk in iter_text_chunks(texts, 2**21)
            ]
        )

    return with_struct_fields(docs, predict_language("text"), ["lang_pred", "score"])


def _build_reference(group: pa.Table, reference_characters: int, seed: int) -> pa.Table:
    """Build a reference, sampling passages round-robin so that long texts do not dominate."""
    rng, passages = Random(seed), []
    for text in sorted(group["text"].to_pylist()):
        starts = list(range(0, len(text), _PASSAGE_CHARACTERS))
        rng.shuffle(starts)
        passages += [
            (round_index, rng.random(), text, start)
            for round_index, start in enumerate(starts)
        ]
    selected_passages = []
    remaining_chars = reference_characters
    for _, _, text, start in sorted(passages):
        if remaining_chars > 0:
            selected_passages.append(text[start : start + _PASSAGE_CHARACTERS])
            remaining_chars -= len(selected_passages[-1]) + 1
    code_points = normalise([" ".join(selected_passages)], _LETTERS_AND_MARKS).values
    arrays = {
        name: [values]
        for name, values in asdict(SuffixAutomaton.of_text(code_points)).items()
    }
    return pa.table(
        {"lang": group["label"][:1], "length": [len(code_points)], **arrays}
    )


def _identify_batch(
    texts: list[str], references: list[LanguageReference]
) -> pa.StructArray:
    langs = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    rows_with_letters = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if references and rows_with_letters:
        code_points = normalise(
            [texts[row] for row in rows_with_letters], _LETTERS_AND_MARKS
        )
        code_lengths = _compute_code_lengths(code_points, references)
        scaled_excess_bits = (code_lengths - code_lengths.min(axis=0)) / np.sqrt(
            code_points.lengths()
        )
        langs[rows_with_letters] = [
            references[best_index].lang for best_index in code_lengths.argmin(axis=0)
        ]
        scores[rows_with_letters] = 1 / np.exp2(-scaled_excess_bits).sum(axis=0)
    columns = {"lang_pred": pa.array(langs, pa.string()), "score": scores}
    return pa.record_batch(columns).to_struct_array()


def _compute_code_lengths(
    texts: Ragged, references: list[LanguageReference]
) -> np.ndarray:
    """Return code lengths in bits, with one row per reference and one column per text."""
    pad_lengths = -texts.lengths() % _SEGMENT_LENGTH
    padded = np.insert(
        texts.values, np.repeat(texts.offsets[1:], pad_lengths), _PADDING
    )
    segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_LENGTH).T)
    segments_per_text = (texts.lengths() + pad_lengths) // _SEGMENT_LENGTH
    code_lengths = []
    for reference in references:
        phrase_counts, unknown_counts = (
            Ragged.of_lengths(counts_per_segment, segments_per_text).sums()
            - pad_lengths
            for counts_per_segment in reference.automaton.parse(segments)
        )
        phrase_bits = np.log2(reference.length) + _LENGTH_BITS
        code_lengths.append(
            (phrase_counts - unknown_counts) * phrase_bits
            + unknown_counts * _CHARACTER_BITS
        )
    return np.array(code_lengths)
