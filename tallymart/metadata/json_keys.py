"""Schema discovery for free-form JSON metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.json_text import (
    is_json,
    json_member_types,
    may_be_oversized_json,
    allow_duplicate_json_keys,
)
from tallymart.sources.scratch import materialize


def count_json_keys(df: DataFrame, column: str) -> DataFrame:
    """Count rows by top-level JSON key and value type.

    Objects of any size and depth are supported. Strings that are not exactly one JSON object are
    ignored. For duplicate keys, the last value is used.
    """
    text = F.col(column)
    members = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    variant_type = F.schema_of_variant("value")
    value_type = (
        F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )
    oversized = df.where(may_be_oversized_json(text)).select(
        F.explode(json_member_types(text))
    )
    with allow_duplicate_json_keys(df.sparkSession):
        return materialize(
            df.where(is_json(text))
            .select(F.explode(members).alias("json_key", "value"))
            .select("json_key", value_type.alias("value_type"))
            .union(oversized)
            .groupBy("json_key", "value_type")
            .agg(F.count("*").alias("entry_count"))
        )
