"""Helpers for converting between Python rows and small test tables."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or input table name."""
    tokens = SCHEMAS.get(schema, schema).split()
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype.rstrip(",")])
        for name, dtype in zip(tokens[::2], tokens[1::2])
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]

    def build_column(field):
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_dfs(spark, tables):
    """Build a DataFrame for each input table, keyed by table name."""
    return {name: make_df(spark, name, rows) for name, rows in tables.items()}


def write_data_folder(data_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, selecting ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def list_data_files(directory):
    """List the Parquet files under a directory. Spark gives each new file a unique name."""
    return {path.relative_to(directory) for path in directory.rglob("*.parquet")}
