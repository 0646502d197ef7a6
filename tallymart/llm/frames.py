"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.functions.names import get_unique_column_name


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame with a DDL schema, using Arrow so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_name = get_unique_column_name(df, "record")
    columns = {field: F.col(temp_name)[field] for field in fields}
    return df.withColumn(temp_name, struct_col).withColumns(columns).drop(temp_name)


def sample_per_label(
    df: DataFrame, sample_size: int, max_labels: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null ``label``, taking the lowest hashes.

    The sample is independent of row order and partitioning. A map-side filter keeps only a small
    multiple of ``sample_size`` rows per label, so frequent labels do not cause a large shuffle.
    Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    sample_hash = F.xxhash64(F.lit(seed), *df.columns)
    labelled_df = df.where(F.col("label").isNotNull())
    counts_df = labelled_df.groupBy("label").agg(
        F.approx_count_distinct(sample_hash).alias("label_size")
    )
    label_counts = counts_df.limit(max_labels + 1).toArrow()
    if label_counts.num_rows > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")
    is_sampled = sample_hash / 2.0**64 + 0.5 <= (2 * sample_size + 50) / F.col(
        "label_size"
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(sample_hash))
    return (
        labelled_df.join(
            F.broadcast(df.sparkSession.createDataFrame(label_counts)), "label"
        )
        .where(is_sampled)
        .select(df.columns)
        .distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= sample_size)
        .drop("place")
    )
