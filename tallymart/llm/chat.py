"""Render chat logs as training text, dropping earlier snapshots of each conversation.

A chat service logs the full history with each request, so a conversation appears many times, each
log a prefix of the next. Every turn gets a rolling 128-bit prefix hash. A conversation is an
earlier snapshot if its final hash matches a non-final hash of another, and an anti-join removes it.
Prefix hashing uses only digests, so the text is shuffled once, for rendering. Everything runs as
native Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.lookups import lookup_join_null_safe
from tallymart.operators.ordered import GroupSum, Measure, RunningSum, scan_groups
from tallymart.sources.scratch import materialize

_DIGEST_BYTES = 16
_TURN_ORDER = ("turn", "role", "digest")
_PREFIX_HASH_COLUMNS = ("prefix_high", "prefix_low")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and message. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_message: str = "\n"
    after_message: str = "<|im_end|>\n"
    unknown_role: str = "unknown"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1_000,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. The spans are
    end-exclusive code point offsets of the trained role's messages, including their closing
    delimiters. Conversations longer than ``turns_per_row`` continue in parts 1, 2 and so on, which
    bounds the number of turns per row and task. No turn or text is truncated.

    Conversations are compared by role and text, not turn number, and the smallest id is kept among
    duplicates. Duplicate rows count once. Turns are ordered by number (nulls first), with ties
    broken by role and the text's SHA-256. A null role is rendered as unknown and a null text as
    empty. Rows with a null ``conv_id`` are dropped and extra columns are ignored. Empty input
    gives an empty result.
    """
    turns_df = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns_df = turns_df.withColumn(
        "digest", F.unhex(F.sha2("text", 256)).substr(1, _DIGEST_BYTES)
    )
    prefixes_df = _compute_prefix_hashes(turns_df.drop("text"))
    part = F.floor((F.col("position") - 1) / turns_per_row).alias("part")
    overflow_df = materialize(
        prefixes_df.select("conv_id", *_TURN_ORDER, part).where(F.col("part") > 0)
    )
    grouped_df = (
        lookup_join_null_safe(turns_df, overflow_df, ["conv_id", *_TURN_ORDER])
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text"))).alias("turns"))
    )
    maximal_parts_df = _find_maximal_conversations(prefixes_df).select(
        "conv_id", F.explode(F.sequence(F.lit(0), part)).alias("part")
    )
    return _render_conversations(
        grouped_df.join(maximal_parts_df, ["conv_id", "part"], "left_semi"), template
    )


class _RunningXor(Measure):
    """Cumulative bitwise XOR up to and including the current row."""

    def over(self, window):
        return F.bit_xor(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, position):
        return F.bit_xor(self.column)

    def carried(self, summary, slice_window):
        return F.bit_xor(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, local_value, carry):
        return local_value.bitwiseXOR(F.coalesce(carry, F.lit(0)))


def _compute_prefix_hashes(digests_df: DataFrame) -> DataFrame:
    """Deduplicate turns and add a 1-based ``position``, conversation ``length`` and prefix hash.

    Each turn is hashed with its position, so the prefix hash is order-sensitive even though turn
    hashes are combined with XOR. Using XOR lets very long conversations be scanned in slices.
    """
    distinct_df = materialize(digests_df.distinct()).withColumn("one", F.lit(1))
    count_measures = {"position": RunningSum("one"), "length": GroupSum("one")}
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "role", "digest")
        for name in _PREFIX_HASH_COLUMNS
    }
    numbered_df = materialize(
        scan_groups(distinct_df, ["conv_id"], _TURN_ORDER, count_measures)
        .withColumns(
            {f"{name}_term": turn_hash for name, turn_hash in turn_hashes.items()}
        )
        .drop("one")
    )
    xor_measures = {name: _RunningXor(f"{name}_term") for name in _PREFIX_HASH_COLUMNS}
    return scan_groups(numbered_df, ["conv_id"], ["position"], xor_measures)


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the id and last ``position`` of each distinct conversation that no other extends."""
    is_last = F.col("position") == F.col("length")
    by_final_hash = prefixes_df.where(is_last).groupBy(*_PREFIX_HASH_COLUMNS)
    distinct_df = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), F.max("position").alias("position")
    )
    proper_prefixes_df = (
        prefixes_df.where(~is_last).select(*_PREFIX_HASH_COLUMNS).distinct()
    )
    return distinct_df.join(proper_prefixes_df, list(_PREFIX_HASH_COLUMNS), "left_anti")


def _render_conversations(
    conversations_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.before_message)
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(
            render_header(turn), turn["text"], F.lit(template.after_message)
        )

    def append_span(spans: Column, turn: Column) -> Column:
        previous_end = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0))
        start = previous_end + F.length(render_header(turn))
        end = start + F.length(turn["text"]) + len(template.after_message)
        span = F.struct(
            start.alias("start"), end.alias("end"), turn["role"].alias("role")
        )
        return F.concat(spans, F.array(span))

    empty_spans = F.array().cast("array<struct<start: long, end: long, role: string>>")
    spans = F.aggregate("turns", empty_spans, append_span)
    trained_spans = F.filter(spans, lambda span: span["role"] == template.trained_role)
    return conversations_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.transform(trained_spans, lambda span: span.dropFields("role")).alias(
            "trained_spans"
        ),
    )
