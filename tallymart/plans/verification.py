"""Post-load verification that stored tables exactly match the rows expected from the source.

Tables are compared using order-independent checksums, so each stored table is scanned once and
never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import null_to_zero
from tallymart.marts.sales import SALES_MART, build_sales_mart
from tallymart.operators.joins import union_all
from tallymart.operators.row_changes import row_hash, shaped_like
from tallymart.plans.nightly import Locations
from tallymart.plans.stages import warehouse_tables
from tallymart.sources.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from tallymart.sources.scratch import materialize
from tallymart.sources.stores import extract_tables


def verify_load(locations: Locations) -> DataFrame:
    """Return expected and stored row counts per layer and table, and whether the contents match.

    The landing zone and warehouse are compared on all source columns, and the mart on all 18 of
    its columns. A missing table is treated as empty and a missing column as null.
    """
    source = extract_tables(locations.source, SOURCE_TABLES)
    expected = dict(warehouse_tables(source))
    expected["order_items"] = materialize(expected["order_items"])
    expected[SALES_MART] = build_sales_mart(expected["order_items"], source)
    layers = {
        "landing": WAREHOUSE_TABLES,
        "warehouse": WAREHOUSE_TABLES,
        "mart": [SALES_MART],
    }

    def compute_stored_stats(layer: str, table: str) -> DataFrame:
        stored_df = getattr(locations, layer).find(table)
        expected_df = expected[table]
        df = (
            expected_df.limit(0)
            if stored_df is None
            else shaped_like(expected_df, stored_df)
        )
        return _compute_count_and_checksum(table, df, "stored").withColumn(
            "layer", F.lit(layer)
        )

    stored_stats = union_all(
        compute_stored_stats(layer, table)
        for layer in layers
        for table in layers[layer]
    )
    expected_stats = union_all(
        _compute_count_and_checksum(table, df, "expected")
        for table, df in expected.items()
    )
    return stored_stats.join(expected_stats, "table_name").select(
        "layer",
        "table_name",
        F.col("expected.rows").alias("expected_rows"),
        F.col("stored.rows").alias("stored_rows"),
        (F.col("stored") == F.col("expected")).alias("is_equal"),
    )


def _compute_count_and_checksum(
    table: str, df: DataFrame, output_col: str
) -> DataFrame:
    """Compute the row count and the sum of row hashes, including duplicate rows."""
    checksum = null_to_zero(F.sum(row_hash(df).cast("decimal(28,0)")))
    stats = F.struct(F.count("*").alias("rows"), checksum.alias("checksum"))
    return df.agg(F.lit(table).alias("table_name"), stats.alias(output_col))
