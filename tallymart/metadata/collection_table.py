"""Load the collection-metadata table, enforcing constraints that Parquet does not support.

``uuid`` is the primary key, ``name`` is unique and not null, and ``cmetadata`` is JSON, stored as
a variant. JSON that exceeds the depth or size limits of Spark's parser is stored as a raw string
in an object with the single field ``unparsed_json``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.json_text import (
    is_json,
    json_member_types,
    may_be_oversized_json,
    allow_duplicate_json_keys,
)
from tallymart.operators.admission import deduplicate_in_order
from tallymart.operators.lookups import lookup_join, rows_without_keys
from tallymart.sources.empty import empty_table
from tallymart.sources.scratch import materialize, materialize_and_count
from tallymart.sources.stores import ParquetStore

COLLECTION_TABLE = "collections"
COLLECTION_SCHEMA = "uuid string, name string, cmetadata variant"
STORED = "stored"
UNPARSED_JSON = "unparsed_json"

_UNIQUE_COLUMNS = ("uuid", "name")
_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def load_collections(store: ParquetStore, entries: DataFrame) -> DataFrame:
    """Try to insert the entries in ascending ``entry_id`` order and return each ``outcome``.

    The table is created if it does not exist; existing rows take precedence in key conflicts. The
    outcome is the first match among ``bad_uuid``, ``null_name``, ``bad_json``, ``uuid_taken``,
    ``name_taken`` and ``stored``. UUIDs are case-insensitive; names are case-sensitive.
    """
    if store.find(COLLECTION_TABLE) is None:
        store.append(COLLECTION_TABLE, empty_table(store.spark, COLLECTION_SCHEMA))
    with allow_duplicate_json_keys(store.spark):
        validated = _validate_entries(entries)
        outcomes = materialize(
            _resolve_outcomes(validated, store.read(COLLECTION_TABLE))
        )
        accepted = validated.join(
            outcomes.where(F.col("outcome") == STORED), "entry_id", "left_semi"
        )
        text = F.col("cmetadata")
        wrapped = F.when(
            text.isNotNull(), F.to_variant_object(F.struct(text.alias(UNPARSED_JSON)))
        )
        metadata = F.coalesce(F.try_parse_json(text), wrapped).alias("cmetadata")
        store.append(COLLECTION_TABLE, accepted.select("uuid", "name", metadata))
    return outcomes


def _validate_entries(entries: DataFrame) -> DataFrame:
    """Lower-case each ``uuid`` and record any row-level validation error in ``defect``."""
    metadata = F.col("cmetadata")
    error = (
        F.when(F.col("uuid").isNull() | ~F.col("uuid").rlike(_UUID_PATTERN), "bad_uuid")
        .when(F.col("name").isNull(), "null_name")
        .when(metadata.isNotNull() & ~is_json(metadata), "bad_json")
    )
    needs_recheck = F.col("defect").eqNullSafe("bad_json") & may_be_oversized_json(
        metadata
    )
    validated, recheck_count = materialize_and_count(
        entries.withColumns({"uuid": F.lower("uuid"), "defect": error}), needs_recheck
    )
    if not recheck_count:
        return validated
    recheck_error = F.when(json_member_types(metadata).isNull(), "bad_json")
    rechecked = materialize(
        validated.where(needs_recheck).withColumn("defect", recheck_error)
    )
    return validated.where(~needs_recheck).union(rechecked)


def _resolve_outcomes(validated: DataFrame, existing: DataFrame) -> DataFrame:
    candidates = validated.where(F.col("defect").isNull())
    for key in _UNIQUE_COLUMNS:
        candidates = rows_without_keys(candidates, existing.select(key))
    accepted = deduplicate_in_order(candidates, "entry_id", _UNIQUE_COLUMNS)

    # Each uuid belongs to at most one row: an accepted entry or an existing row.
    uuid_owners = accepted.select(
        "uuid", F.col("entry_id").alias("holder_id")
    ).unionByName(
        existing.select("uuid", F.lit(True).alias("was_stored")),
        allowMissingColumns=True,
    )
    outcome = (
        F.when(F.col("defect").isNotNull(), F.col("defect"))
        .when(F.col("holder_id") == F.col("entry_id"), STORED)
        .when(
            F.col("was_stored") | (F.col("holder_id") < F.col("entry_id")), "uuid_taken"
        )
        .otherwise("name_taken")
    )
    return lookup_join(validated, uuid_owners, "uuid").select(
        "entry_id", "uuid", "name", outcome.alias("outcome")
    )
