"""Read input tables from a data folder that stores each one as ``NAME.parquet``."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.schemas import SCHEMAS
from tallymart.sources.stores import ParquetStore

# Job input: a mapping of table name to DataFrame. A plain dict also works.
Tables = Mapping[str, DataFrame]

DATA_FOLDER_LAYOUT = "{table}.parquet"


def data_folder_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    """Return the folder as a store, for jobs that copy or inspect tables using stored schemas."""
    return ParquetStore(spark, data_dir, DATA_FOLDER_LAYOUT)


class DataFolder(Tables):
    """A mapping of the folder's tables, loaded lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._store = data_folder_store(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            reader = self._store.spark.read.schema(SCHEMAS[table])
            self._opened[table] = reader.parquet(self._store.location(table))
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
