"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context keywords adjust their score; see :mod:`tallymart.llm.pii_rules`. Each text is
processed within its input partition, without a shuffle.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.pii_rules import (
    NON_PII_KEYWORDS,
    RULES,
    PII_PREFILTER_PATTERN,
    PiiRule,
)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double, is_base: boolean>>"
_WORD = re.compile(r"\w+")
_CONTEXT_CHARACTERS = 48
# Added to the score for a rule's context keyword, and subtracted for a non-PII keyword.
_CONTEXT_WEIGHT = 0.35


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


def detect_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``spans``, the :class:`Span` records found in the full ``text``, by kind and then start.

    Validated emails, IPv4 addresses, card numbers of 16 to 19 digits and international phone
    numbers are always reported; other kinds must score at least ``min_score``. Null and empty texts
    have no spans. All rows (including duplicates) and columns are preserved, except that an
    existing ``spans`` column is replaced.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        field_types = pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()
        spans_per_text = [
            find_pii_spans(text.as_py() or "", min_score) for text in texts
        ]
        return pa.array(
            spans_per_text, pa.list_(pa.struct(zip(Span._fields, field_types)))
        )

    return docs.withColumn("spans", detect_spans("text"))


def mask_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace the spans :func:`detect_pii` finds in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts and all other data are unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        def mask_or_none(text: str) -> str | None:
            spans = find_pii_spans(text, min_score)
            return _mask_spans(text, spans) if spans else None

        return pa.array(
            [mask_or_none(text.as_py() or "") for text in texts], pa.string()
        )

    return docs.withColumn("text", F.coalesce(mask_texts("text"), "text"))


def find_pii_spans(text: str, min_score: float) -> list[Span]:
    """Return the PII spans in a text, skipping non-base spans fully covered by earlier spans."""
    if not PII_PREFILTER_PATTERN.search(text):
        return []
    spans, is_covered = [], bytearray(len(text))
    for rule in RULES:
        for start, end in rule.propose(text):
            if rule.confirm(text[start:end]):
                score = _score_span(rule, text, start, end)
                if rule.base or (score >= min_score and not all(is_covered[start:end])):
                    spans.append(Span(rule.kind, start, end, score, rule.base))
                    is_covered[start:end] = b"\1" * (end - start)
    return spans


def _score_span(rule: PiiRule, text: str, start: int, end: int) -> float:
    words_before = _WORD.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    words_after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    score = rule.score
    if rule.context.intersection(words_before[-5:] + words_after[:3]):
        score += _CONTEXT_WEIGHT
    if NON_PII_KEYWORDS.intersection(words_before[-2:]):
        score -= _CONTEXT_WEIGHT
    return round(min(max(score, 0.0), 1.0), 2)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
