"""Empty DataFrame creation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame from a schema or DDL string.

    Unlike ``createDataFrame``, this does not need a Python worker.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
