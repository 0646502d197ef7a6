"""Test the collection table load against a row-by-row reference implementation."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymart.metadata.collection_table import (
    COLLECTION_TABLE,
    UNPARSED_JSON,
    load_collections,
)
from tallymart.metadata.json_keys import count_json_keys
from tallymart.metadata.queries import collection_table_load
from tallymart.sources.stores import ParquetStore
from tallymart.sources.tables import DataFolder
from tests.support.frames import row_multiset, make_df
from tests.support.strict_json import is_strict_json


def reference_outcomes(entries):
    stored_uuids, stored_names = set(), set()
    for entry_id, uuid, name, metadata in sorted(entries):
        uuid = uuid and uuid.lower()
        if not re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", uuid or ""):
            outcome = "bad_uuid"
        elif name is None:
            outcome = "null_name"
        elif metadata is not None and not is_strict_json(metadata):
            outcome = "bad_json"
        elif uuid in stored_uuids:
            outcome = "uuid_taken"
        elif name in stored_names:
            outcome = "name_taken"
        else:
            outcome = "stored"
            stored_uuids.add(uuid)
            stored_names.add(name)
        yield entry_id, uuid, name, outcome


def test_load_preserves_existing_rows_and_rejects_duplicate_keys(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    uuid_a, uuid_b, uuid_c = (
        f"{letter * 8}-0000-0000-0000-000000000000" for letter in "abc"
    )

    def load(*entries):
        outcomes_df = load_collections(
            store, make_df(spark, "collection_entries", entries)
        )
        return [row.outcome for row in outcomes_df.orderBy("entry_id").collect()]

    first_outcomes = load(
        (5, uuid_a, "first", '{"n": 1, "n": [2]}'), (6, uuid_b, "first", None)
    )
    assert first_outcomes == ["stored", "name_taken"]
    second_outcomes = load(
        (1, uuid_a.upper(), "other", None),
        (2, uuid_c, "first", None),
        (3, uuid_b, "other", None),
    )
    assert second_outcomes == ["uuid_taken", "name_taken", "stored"]

    stored_df = store.read(COLLECTION_TABLE)
    assert stored_df.dtypes == [
        ("uuid", "string"),
        ("name", "string"),
        ("cmetadata", "variant"),
    ]
    stored_rows = row_multiset(stored_df, "uuid", "name", F.to_json("cmetadata"))
    assert stored_rows == Counter(
        [(uuid_a, "first", '{"n":[2]}'), (uuid_b, "other", None)]
    )


def test_json_exceeding_spark_parser_limits_is_stored_and_counted(spark, tmp_path):
    long_key = "k" * 50_001
    valid_texts = [
        '{"deep": ' + "[" * 5000 + "]" * 5000 + "}",
        '{"n": true, "n": ' + "7" * 1001 + "}",
        f'{{"{long_key}": null, "\\u006e": 1}}',
    ]
    texts = [*valid_texts, *(text[:-1] for text in valid_texts)]
    rows = [
        (n, f"{n:08}-0000-0000-0000-{n:012}", str(n), text)
        for n, text in enumerate(texts)
    ]
    store = ParquetStore(spark, str(tmp_path))
    entries_df = make_df(spark, "collection_entries", rows)
    outcomes = load_collections(store, entries_df).orderBy("entry_id").collect()
    assert [row.outcome for row in outcomes] == ["stored"] * 3 + ["bad_json"] * 3
    raw_json = F.variant_get("cmetadata", f"$.{UNPARSED_JSON}", "string")
    assert row_multiset(store.read(COLLECTION_TABLE), raw_json) == Counter(
        zip(valid_texts)
    )
    assert set(row_multiset(count_json_keys(entries_df, "cmetadata"))) == {
        ("deep", "array", 1),
        ("n", "number", 2),
        (long_key, "null", 1),
    }
