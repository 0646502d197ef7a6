"""Strict JSON parsing, including for input that exceeds the size limits of Spark's parser."""

import json
import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymart.session import session_settings

# Spark's parser is limited to 1,000 nesting levels, 1,000 digits, and 50,000 characters per key.
# Input below these thresholds cannot hit any of those limits.
_SAFE_BRACKETS = 990
_SAFE_DIGITS = 330
_SAFE_BYTES = 49_000

_JSON_TOKEN = (
    r'[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<boolean>true|false)|(?P<null>null)|(?P<array>\[)|(?P<object>\{)"
    r"|(?P<array_end>\])|(?P<object_end>\})|(?P<comma>,)|(?P<colon>:)|(?P<end>\Z)|(?P<stray>.))"
)
_VALUE_TYPES = frozenset({"string", "number", "boolean", "null", "array", "object"})


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate object keys, as JSON permits; the last value is used.

    Spark reads the setting at execution time, so the action must also run inside the ``with`` block.
    """
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def is_json(text: Column) -> Column:
    """Check whether Spark can parse the text as exactly one JSON value; false for null and ``""``.

    Spark's parser stops after the first value and ignores trailing content. To reject such input,
    the text must parse both as the content of an array and as the value of an object member.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"member":'), text, F.lit("}")))
    return as_element.isNotNull() & as_member.isNotNull()


def may_be_oversized_json(text: Column) -> Column:
    """Check whether :func:`is_json` may have rejected the text for its size rather than its syntax."""
    is_large = (
        (F.octet_length(text) > _SAFE_BYTES)
        | (F.regexp_count(text, F.lit(r"[\[{]")) > _SAFE_BRACKETS)
        | text.rlike(f"(?<![0-9])[0-9]{{{_SAFE_DIGITS}}}")
    )
    return F.when(
        F.octet_length(text) > _SAFE_BRACKETS, is_large & ~is_json(text)
    ).otherwise(False)


def json_member_types(text: Column) -> Column:
    """Return a map of top-level keys to their value types, for JSON of any size.

    The result is empty for non-object values, and null if the text is not exactly one JSON value.
    This is a Python UDF, intended for the few rows flagged by :func:`may_be_oversized_json`.
    """

    @F.udf("map<string,string>", useArrow=True)
    def parse_member_types(text: str) -> dict[str, str] | None:
        member_types = {}
        stack = []
        expected_types = _VALUE_TYPES
        key = None
        for token in re.finditer(_JSON_TOKEN, text or ""):
            token_type = (
                "key"
                if token.lastgroup == "string" and "key" in expected_types
                else token.lastgroup
            )
            if token_type not in expected_types:
                return None
            if token_type in _VALUE_TYPES and stack == ["object"]:
                member_types[json.loads(key).encode(errors="replace").decode()] = (
                    token_type
                )
            if token_type == "end":
                return member_types
            if token_type == "key":
                key, expected_types = token["string"], {"colon"}
            elif token_type in ("array", "object"):
                stack.append(token_type)
                expected_types = (
                    {"key", "object_end"}
                    if token_type == "object"
                    else _VALUE_TYPES | {"array_end"}
                )
            elif token_type in ("comma", "colon"):
                expected_types = (
                    {"key"}
                    if (token_type, stack[-1]) == ("comma", "object")
                    else _VALUE_TYPES
                )
            else:
                if token_type not in _VALUE_TYPES:
                    stack.pop()
                expected_types = {"comma", f"{stack[-1]}_end"} if stack else {"end"}

    return parse_member_types(text)
