"""Point-in-time classification of captured URLs against blocklists and allowlists.

Dated entries are converted to validity intervals. Captures and intervals for the same rule are then
sorted together by time, and each capture takes the latest preceding interval. This as-of join costs
the sum of the two input sizes rather than their product. A skewed host, such as one with a third of
all captures, is scanned in slices. Only native Spark expressions are used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name
from tallymart.llm.urls import enclosing_scopes, host_labels, path_segments, scope_key
from tallymart.operators.lookups import lookup_join
from tallymart.operators.ordered import Lead, Measure, scan_groups, scan_large_groups
from tallymart.sources.scratch import materialize

# In ascending order of precedence, to break ties between entries with the same rule and timestamp.
_ACTIONS = ("remove", "allow", "block")
_RULE_KEY = ("scope", "list_name")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``entries`` (``list_name``, ``pattern``, ``action``, ``listed_at``) to intervals.

    A pattern is a domain, which also matches its subdomains, with an optional path, which also
    matches its subpaths. The action is ``block``, ``allow`` or ``remove``. An entry is valid from
    ``valid_from`` until ``valid_to`` (exclusive): the time of the next entry for the same pattern
    and list, or null if there is none. An undated entry has no lower bound. On tied timestamps,
    block overrides allow and allow overrides remove. A null list name is treated as its own list.
    Entries without a host or a known action are ignored, and duplicates count once.
    """
    labels = host_labels(F.col("pattern"))
    segments = path_segments(F.col("pattern"))
    actions = F.lit(list(_ACTIONS))
    changes = materialize(
        entries.select(
            scope_key(labels, segments).alias("scope"),
            F.col("list_name").cast("string"),
            F.size(labels).alias("host_depth"),
            F.size(segments).alias("path_depth"),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
            F.array_position(actions, F.lower(F.trim("action")))
            .cast("int")
            .alias("strength"),
        )
        .where((F.col("host_depth") > 0) & (F.col("strength") > 0))
        .groupBy(*_RULE_KEY, "host_depth", "path_depth", "valid_from")
        .agg(F.element_at(actions, F.max("strength")).alias("action"))
    )
    intervals = scan_groups(
        changes, _RULE_KEY, ["valid_from"], {"valid_to": Lead("valid_from")}
    )
    return intervals.where(F.col("action") != "remove")


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a verdict to each row of ``captures`` (``url``, ``fetched_at``).

    Matching entries valid at fetch time are ranked by longest domain, then longest path, then block
    before allow, then list name. ``verdict`` is the top entry's action, and ``list_name`` and
    ``listed_at`` identify that entry. If none matches, those two are null and the verdict is
    ``bad_url`` for a null, empty or hostless URL, ``undated`` for a null timestamp, and otherwise
    ``unlisted``. URLs may be of any length. All rows and columns are preserved, including
    duplicates, even if ``entries`` is empty; existing columns with those three names are replaced.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    # Truncate URLs to the deepest pattern, since no rule can distinguish them beyond that depth.
    visit = F.struct(
        F.slice(host_labels(F.col("url")), 1, max_host_depth or 1).alias("labels"),
        path_segments(F.col("url"), max_path_depth or 0).alias("segments"),
        F.col("fetched_at").cast("timestamp").alias("time"),
    )
    visits = materialize(captures.select(visit.alias("visit")).distinct())
    join_key = get_unique_column_name(captures, "visit")
    rule_col = get_unique_column_name(captures, "rule")
    matches = materialize(_match_most_specific_rules(visits, intervals)).toDF(
        join_key, rule_col
    )
    verdict = (
        F.when(F.size(F.col(join_key)["labels"]) == 0, "bad_url")
        .when(F.col(join_key)["time"].isNull(), "undated")
        .otherwise(F.coalesce(F.col(rule_col)["action"], F.lit("unlisted")))
    )
    entry = {
        "list_name": F.col(rule_col)["list_name"],
        "listed_at": F.col(rule_col)["valid_from"],
    }
    joined = lookup_join(captures.withColumn(join_key, visit), matches, join_key)
    return joined.withColumns({"verdict": verdict, **entry}).drop(join_key, rule_col)


class _LastNonNull(Measure):
    """Forward fill: the last non-null value up to and including the current row."""

    def over(self, window):
        return F.last(self.column, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, position):
        return F.max_by(self.column, F.when(F.col(self.column).isNotNull(), position))

    def carried(self, summary, slice_window):
        return F.last(summary, True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, local_value, carried_value):
        return F.coalesce(local_value, carried_value)


def _match_most_specific_rules(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the most specific entry valid at each visit's time, omitting unmatched visits."""
    labels, segments, time = (
        F.col(f"visit.{name}") for name in ("labels", "segments", "time")
    )
    scopes = visits.where((F.size(labels) > 0) & time.isNotNull()).select(
        "visit", F.explode(enclosing_scopes(labels, segments)).alias("scope")
    )
    rules = materialize(intervals.select(*_RULE_KEY).distinct())
    visit_events = lookup_join(scopes, rules, "scope", "inner").select(
        *_RULE_KEY, time, F.lit(True).alias("is_visit"), "visit"
    )
    interval_starts = intervals.select(
        *_RULE_KEY,
        F.col("valid_from").alias("time"),
        F.lit(False).alias("is_visit"),
        F.struct("host_depth", "path_depth", "action", "valid_from", "valid_to").alias(
            "opened"
        ),
    )
    timeline = materialize(
        visit_events.unionByName(interval_starts, allowMissingColumns=True)
    )
    active_rules = (
        scan_large_groups(
            timeline,
            _RULE_KEY,
            ["time", "is_visit"],
            {"interval": _LastNonNull("opened")},
        )
        .where(F.col("is_visit") & F.col("interval").isNotNull())
        .select("visit", "list_name", "interval.*")
        .where(F.col("valid_to").isNull() | (time < F.col("valid_to")))
    )
    precedence = F.struct(
        (-F.col("host_depth")).alias("host_rank"),
        (-F.col("path_depth")).alias("path_rank"),
        (F.col("action") != "block").alias("is_lenient"),
        "list_name",
        "action",
        "valid_from",
    )
    return active_rules.groupBy("visit").agg(F.min(precedence).alias("rule"))
