"""Helpers for comparing a result with reference SQL run by DuckDB on the same files."""

import math
from collections import Counter

import duckdb

from tallymart.sources.schemas import SCHEMAS

MART_LINES_SQL = """
    SELECT * FROM order_items
    JOIN products USING (product_id)
    JOIN product_categories USING (category_id)
    LEFT JOIN order_headers USING (order_id)
"""


def connect(data_dir, **dfs):
    """Connect to DuckDB with views for the input tables, ``mart_lines`` and given DataFrames."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    conn.execute(f"CREATE VIEW mart_lines AS {MART_LINES_SQL}")
    for name, df in dfs.items():
        conn.register(name, df.toArrow())
    return conn


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    conn = connect(data_dir, actual=result_df)
    conn.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table):
        return [row[:2] for row in conn.execute(f"DESCRIBE {table}").fetchall()]

    assert get_schema("actual") == get_schema("expected")
    exact_columns = ", ".join(
        name for name, dtype in get_schema("actual") if dtype != "DOUBLE"
    )

    def fetch(columns, table):
        return conn.execute(
            f"SELECT {columns} FROM {table} ORDER BY {exact_columns}"
        ).fetchall()

    actual = Counter(fetch(exact_columns, "actual"))
    expected = Counter(fetch(exact_columns, "expected"))
    assert (list(expected - actual)[:5], list(actual - expected)[:5]) == ([], [])
    for name in (name for name, dtype in get_schema("actual") if dtype == "DOUBLE"):
        pairs = zip(fetch(name, "actual"), fetch(name, "expected"))
        assert [
            (left, right) for (left,), (right,) in pairs if not _is_close(left, right)
        ] == []


def _is_close(actual, expected):
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
