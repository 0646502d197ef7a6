"""Column profiling for sizing warehouse columns and detecting broken extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallymart.operators.joins import union_all
from tallymart.sources.tables import Tables


def profile_columns(tables: Tables) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get blank counts and maximum lengths. Each table is scanned once,
    regardless of its number of columns.
    """
    return union_all(
        df.agg(
            F.array([_column_statistics(field) for field in df.schema]).alias("columns")
        ).select(F.lit(name.lower()).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    )


def _column_statistics(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        blank_count = F.count_if(F.trim(column) == "")
        max_chars = F.max(F.length(column))
        max_bytes = F.max(F.octet_length(column))
    else:
        blank_count = max_chars = max_bytes = F.lit(None)
    return F.struct(
        F.lit(field.name.lower()).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        F.count_distinct(column).alias("distinct_count"),
        blank_count.cast("bigint").alias("blank_count"),
        max_chars.cast("int").alias("max_chars"),
        max_bytes.cast("int").alias("max_bytes"),
    )
