"""Group the free-text error messages of failed runs into recurring causes.

A cause is a message template. Regular expressions first mask values known to vary between runs.
The rest is inferred from the log: which prefixes only name the failed step, and which tokens are
variable, meaning that messages differ only in that token and its values rarely repeat.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.marts.sales import SALES_MART
from tallymart.monitoring.runs import deduplicate_runs, error_counts_per_step
from tallymart.operators.joins import join_on_keys
from tallymart.operators.lookups import lookup_join
from tallymart.plans.run_log import STEPS
from tallymart.sources.schemas import SOURCE_TABLES
from tallymart.sources.scratch import materialize

NO_MESSAGE = "(no message)"
_WILDCARD_TOKEN = "<*>"
# The first and last tokens often identify the cause ("... is locked", "... is missing"), so they
# need this many times as many distinct values as an interior token to count as variable.
_EDGE_TOKEN_PENALTY = 3

# Patterns and their replacements, applied in this order to the whole text.
_MASKS = (
    # Python tracebacks, including the indented source lines that follow each frame.
    (r"Traceback \(most recent call last\):", " "),
    (r"\n([ \t]++)File \"[^\"\n]*+\", line \d[^\n]*+(?:\n\1[ \t][^\n]*+)*+", " "),
    # Other stack frames: a code location with its file or line number.
    (r"\n[ \t]++(?:at|in|from) [\w$.<>/]++(?:\([^\n]*+|, line \d++|:\d++)", " "),
    (r"\n[ \t]++\.\.\. \d++ (?:more|common frames omitted)", " "),
    (r"(?<![\w+.-])[a-zA-Z][\w+.:-]*+//\S++", "<url>"),
    (r"(?<!\w)'[^'\n]*+'|\"[^\"\n]*+\"|`[^`\n]*+`", "<name>"),
    (r"(?<![\w/])(?:[a-z]++:)?/[\w.=/-]++", "<path>"),
    (r"(?<![\w.-])[a-z][a-z0-9-]*+\.[a-z0-9][a-z0-9.-]*+(?!\w)(?::\d++)?", "<host>"),
    (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?::\d++)?", "<host>"),
    # Numbers, and IDs that contain a digit.
    (r"(?<![\w-])(?=[a-zA-Z_-]*+\d)[\w-]++(?:[.,:]\d++)*+", "<n>"),
    (rf"\b(?:{'|'.join([*SOURCE_TABLES, SALES_MART])})\b", "<table>"),
    (r"\s++", " "),
)


def assign_causes(run_log: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return deduplicated failed runs with the ``cause`` assigned to each error message.

    A token counts as variable if at least ``min_variants`` messages differ only in that token, and
    its number of distinct values exceeds the average number of runs per value.
    """
    failed = run_log.where(F.col("error_id").isNotNull())
    template = _mask_error_text(F.col("error_desc")).alias("template")
    runs = materialize(
        deduplicate_runs(failed, "total_start_time", "error_id", template)
    )
    messages = materialize(
        _strip_step_labels(runs.groupBy("template", "error_id").count())
    )
    message_counts = messages.groupBy("message").agg(F.sum("runs").alias("runs"))
    causes = messages.join(
        _cluster_messages(message_counts, min_variants), "message"
    ).drop("message", "runs")
    return lookup_join(runs, causes, "template").drop("template")


def summarise_causes(run_log: DataFrame) -> DataFrame:
    """Summarise each cause: run, job and per-step counts, first and last seen, and latest run."""
    latest = F.max(F.struct("total_start_time", "job_run_id"))
    return (
        assign_causes(run_log)
        .groupBy("cause")
        .agg(
            F.count("*").alias("failed_runs"),
            F.count_distinct("job_name").alias("job_count"),
            *error_counts_per_step(),
            F.min("total_start_time").alias("first_seen"),
            latest["total_start_time"].alias("last_seen"),
            latest["job_run_id"].alias("latest_run_id"),
        )
    )


def _mask_error_text(text: Column) -> Column:
    for pattern, replacement in _MASKS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit(NO_MESSAGE))


def _strip_step_labels(template_counts: DataFrame) -> DataFrame:
    """Return each ``template`` with its ``runs`` count and its ``message`` without the step label.

    A prefix before a colon is a label if this load emits it, or if it precedes different multi-word
    messages within one step. ``Permission denied: <path>`` has no such message, so it stays intact.
    """
    prefix, body = (F.get(F.split("template", ": ", 2), index) for index in (0, 1))
    multiword_body = F.when(F.regexp_count(body, F.lit(r"(?<!\S)\p{L}")) >= 2, body)
    labels = (
        template_counts.groupBy(prefix.alias("opening"), "error_id")
        .agg((F.min(multiword_body) < F.max(multiword_body)).alias("is_label"))
        .where("is_label")
        .select("opening", "is_label")
        .distinct()
    )
    is_label = F.col("is_label") | prefix.isin(
        [f"{step.activity} failed" for step in STEPS]
    )
    templates = template_counts.groupBy("template").agg(F.sum("count").alias("runs"))
    templates = templates.withColumn("opening", prefix)
    return join_on_keys(templates, labels, ["opening"], "left").select(
        "template",
        "runs",
        F.coalesce(F.when(is_label, body), "template").alias("message"),
    )


def _cluster_messages(messages: DataFrame, min_variants: int) -> DataFrame:
    """Map each ``message`` to its ``cause`` without pairwise comparisons.

    A message's hash is the XOR of its (token, position) hashes. XORing one token back out gives a
    context hash shared by exactly the messages whose other tokens all match.
    """
    tokenised = messages.withColumns(
        {"id": F.xxhash64("message"), "words": F.split("message", " ")}
    )
    token_hashes = F.transform("words", lambda token, pos: F.xxhash64(token, pos))
    message_hash = F.aggregate(
        token_hashes, F.size("words").cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    is_edge_token = F.col("place").isin(0, F.col("last"))
    tokens = (
        tokenised.withColumns(
            {"whole": message_hash, "hashes": token_hashes, "last": F.size("words") - 1}
        )
        .select(
            "id", "runs", "whole", "last", F.posexplode("hashes").alias("place", "word")
        )
        .withColumn("context", F.col("whole").bitwiseXOR(F.col("word")))
        .withColumn(
            "needed",
            min_variants * F.when(is_edge_token, _EDGE_TOKEN_PENALTY).otherwise(1),
        )
    )
    variant_count = F.count("*")
    variable_contexts = (
        tokens.groupBy("place", "context")
        .agg(
            (
                (variant_count >= F.max("needed")) & (variant_count > F.avg("runs"))
            ).alias("is_variable")
        )
        .where("is_variable")
    )
    variable_positions = (
        join_on_keys(tokens, variable_contexts, ["place", "context"], "left_semi")
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )

    def mask_variable_token(token: Column, pos: Column) -> Column:
        return F.when(F.array_contains("places", pos), _WILDCARD_TOKEN).otherwise(token)

    return tokenised.join(variable_positions, "id", "left").select(
        "message",
        F.array_join(F.transform("words", mask_variable_token), " ").alias("cause"),
    )
