"""Order header history (SCD Type 2), preserving the versions that the nightly overwrite discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.changes import replay_changes
from tallymart.operators.ordered import Lead, RunningSum, scan_groups
from tallymart.sources.schemas import HEADER_KEY
from tallymart.sources.scratch import materialize

HEADER_HISTORY = "order_header_history"


def build_header_history(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per validity interval in which an order exists with the same values.

    ``valid_from`` is null for the initial snapshot and ``valid_to`` is null for the current version.
    No-op changes, including duplicate events, do not create a version. Orders without changes
    skip the ordered scans entirely.
    """
    transitions = materialize(
        replay_changes(headers, changes, HEADER_KEY)
        .where(~F.col("state").eqNullSafe(F.col("state_before")))
        .select("order_id", "change_id", "changed_at", "state")
        .withColumn("begins_version", F.col("state").isNotNull().cast("int"))
    )
    measures = {
        "version_no": RunningSum("begins_version"),
        "valid_to": Lead("changed_at"),
    }
    versions = (
        scan_groups(transitions, HEADER_KEY, ["change_id"], measures)
        .where(F.col("state").isNotNull())
        .select(
            "order_id",
            F.col("version_no").cast("int"),
            "state.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
        .drop("row_count")
    )
    unchanged_headers = headers.join(
        changes.select("order_id").distinct(), "order_id", "left_anti"
    )
    unchanged_versions = unchanged_headers.withColumn("version_no", F.lit(1))
    return versions.unionByName(unchanged_versions, allowMissingColumns=True)
