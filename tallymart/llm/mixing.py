"""Mix sources according to target weights, where a document may belong to multiple sources.

Documents are aggregated by membership pattern, and a min-cost flow allocates each pattern's tokens
to its sources; see :mod:`tallymart.llm.quota_flow`. A pattern's documents are then ordered by a
seeded hash, repeated once per pass, and split into one contiguous range per source. Only the range
boundaries are broadcast to the documents, so no text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name
from tallymart.llm.frames import create_local_dataframe
from tallymart.llm.quota_flow import (
    MembershipPattern,
    Source,
    allocate_capped_targets,
    route_tokens,
)
from tallymart.operators.ordered import RunningSum, scan_large_groups
from tallymart.sources.scratch import materialize

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``summary`` has one row per ``source`` with its ``source_size``, ``target`` and ``routed`` token
    count. ``routed`` is below the target only when overlapping sources exhaust their documents.
    """

    summary: DataFrame
    stretches: DataFrame
    sources: Column
    seed: int

    def assign(self, docs: DataFrame, output_col: str = "taken_for") -> DataFrame:
        """Add or replace ``output_col``, an array holding the source of each sampled copy."""
        pattern_col = get_unique_column_name(docs, "pattern")
        boundaries_col = get_unique_column_name(docs, "ends")
        doc_hash = _sampling_hash(self.seed)

        def find_source_range(pass_index: Column) -> Column:
            def is_within_boundary(boundary: Column) -> Column:
                return (pass_index < boundary["lap"]) | (
                    (pass_index == boundary["lap"])
                    & (doc_hash <= boundary["last_draw"])
                )

            return F.get(F.filter(boundaries_col, is_within_boundary), 0)

        pass_indices = F.sequence(F.lit(0), F.array_max(F.col(boundaries_col)["lap"]))
        assigned_sources = F.array_compact(
            F.transform(pass_indices, find_source_range)
        )["source"]
        source_ranges = F.broadcast(self.stretches.toDF(pattern_col, boundaries_col))
        return (
            docs.join(
                source_ranges,
                _membership_pattern(self.sources) == F.col(pattern_col),
                "left",
            )
            .withColumn(output_col, F.coalesce(assigned_sources, F.array()))
            .drop(pattern_col, boundaries_col)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with a zero-based ``copy`` index and ``taken_for``."""
        temp_cols = get_unique_column_name(docs, "sources"), get_unique_column_name(
            docs, "position"
        )
        assigned_sources, copy_index = map(F.col, temp_cols)
        return (
            self.assign(docs, temp_cols[0])
            .withColumn(
                temp_cols[1],
                F.explode(F.transform(assigned_sources, lambda _, index: index)),
            )
            .withColumns(
                {"copy": copy_index, "taken_for": F.get(assigned_sources, copy_index)}
            )
            .drop(*temp_cols)
        )


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def plan_mix(
    docs: DataFrame,
    sources: Column,
    token_count: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    max_memberships: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the total size of ``docs``, which must have a ``doc_id``.

    ``sources`` is a document's array of source names and ``token_count`` is its size in tokens.
    ``weights`` maps sources to weights, or is a callable that builds the mapping from the source
    names (sorted by code point, nulls last). Each document is sampled at most ``max_passes`` times,
    and each target is capped at ``max_passes`` times its source's size. Documents are never split,
    so each range boundary is off by at most half a document. The mix is deterministic for a given
    seed, regardless of partitioning. To bound the flow network and the broadcast, a ``ValueError``
    is raised if the patterns contain more than ``max_memberships`` source entries in total.

    A null source name is treated as a regular source. Sources without a weight and documents
    without a source are not sampled. A null or negative token count is treated as 0. Rows with the
    same id (including null) and the same sources are all counted and are sampled together. Empty
    input produces an empty mix.
    """
    doc_size = F.greatest(token_count.cast("long"), F.lit(0)).alias("size")
    sampling_units = materialize(
        docs.select(
            _membership_pattern(sources).alias("pattern"),
            _sampling_hash(seed).alias("draw"),
            doc_size,
        )
        .groupBy("pattern", "draw")
        .agg(F.sum("size").alias("size"))
    )
    pattern_sizes = _collect_pattern_sizes(sampling_units, max_memberships)
    source_sizes = Counter()
    for pattern, pattern_size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_size))
    source_names = sorted(source_sizes, key=_source_sort_key)
    targets = allocate_capped_targets(
        Fraction(total_share) * sum(pattern_sizes.values()),
        weights(source_names) if callable(weights) else weights,
        {name: source_sizes[name] * max_passes for name in source_names},
    )
    flows = route_tokens(
        pattern_sizes, {name: round(targets[name]) for name in source_names}, max_passes
    )
    routed_tokens = Counter()
    for flow in flows.values():
        routed_tokens.update(flow)
    summary = create_local_dataframe(
        docs.sparkSession,
        "source string, source_size long, target double, routed long",
        [
            (name, source_sizes[name], float(targets[name]), routed_tokens[name])
            for name in source_names
        ],
    )
    return MixPlan(
        summary,
        materialize(_build_source_ranges(sampling_units, pattern_sizes, flows)),
        sources,
        seed,
    )


def _membership_pattern(sources: Column) -> Column:
    return F.sort_array(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_sizes(
    sampling_units: DataFrame, max_memberships: int
) -> dict[MembershipPattern, int]:
    pattern_rows = (
        sampling_units.groupBy("pattern")
        .agg(F.sum("size"))
        .limit(max_memberships + 2)
        .collect()
    )
    if sum(len(pattern) for pattern, _ in pattern_rows) > max_memberships:
        raise ValueError(
            f"the membership patterns name more than {max_memberships} sources in all"
        )
    pattern_rows.sort(
        key=lambda row: [_source_sort_key(source) for source in row.pattern]
    )
    return {tuple(pattern): size for pattern, size in pattern_rows}


def _build_source_ranges(
    sampling_units: DataFrame,
    pattern_sizes: Mapping[MembershipPattern, int],
    flows: Mapping[MembershipPattern, Counter],
) -> DataFrame:
    """Return each pattern's ordered source ranges, with the pass and hash at which each ends.

    A document is assigned to the range that contains its midpoint.
    """
    rows = [
        (pattern, range_index, source, *divmod(end_offset, pattern_sizes[pattern]))
        for pattern, flow in flows.items()
        for range_index, (source, end_offset) in enumerate(
            zip(flow, accumulate(flow.values()))
        )
    ]
    schema = "pattern array<string>, turn int, source string, lap int, offset long"
    boundaries = create_local_dataframe(sampling_units.sparkSession, schema, rows)
    boundary_hashes = (
        scan_large_groups(
            sampling_units, ["pattern"], ["draw"], {"reached": RunningSum("size")}
        )
        .join(F.broadcast(boundaries), "pattern")
        .where(2 * F.col("reached") - F.col("size") < 2 * F.col("offset"))
        .groupBy("pattern", "turn")
        .agg(F.max("draw").alias("last_draw"))
    )
    boundary = F.struct("turn", "source", "lap", "last_draw")
    return (
        boundaries.join(F.broadcast(boundary_hashes), ["pattern", "turn"], "left")
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list(boundary)).alias("ends"))
    )
