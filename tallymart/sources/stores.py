"""Storage backends for named tables. The load can use any backend as its source or target."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymart.session import map_concurrently
from tallymart.sources.files import compressed_parquet_writer, read_parquet_if_exists
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import Partitioning, infer_partitioning
from tallymart.sources.scratch import scratch_folder


class MissingTableError(LookupError):
    """Raised when a required table does not exist in its store."""


class TableStore(ABC):
    """Base class for table stores. ``table_names`` maps logical table names to physical ones."""

    def __init__(
        self, spark: SparkSession, table_names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._table_names = dict(table_names or {})

    def stored_name(self, table: str) -> str:
        """Return the physical name of ``table`` in this store."""
        return self._table_names.get(table, table)

    @abstractmethod
    def location(self, table: str) -> str:
        """Return the location of ``table`` in a form that is safe to log."""

    @abstractmethod
    def find(self, table: str) -> DataFrame | None:
        """Return the table with its stored schema, or None if missing. Other errors propagate."""

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without modifying existing ones, creating the table if it is missing."""

    def read(self, table: str) -> DataFrame:
        """Read the table with its stored schema."""
        df = self.find(table)
        if df is None:
            raise MissingTableError(f"table {table} is missing: {self.location(table)}")
        return df

    def snapshot(self, table: str) -> DataFrame:
        """Return a snapshot that is cheap to rescan and yields the same rows on every scan."""
        return self.read(table)

    def count(self, table: str) -> int:
        """Return the table's row count, or 0 if it is missing."""
        df = self.find(table)
        return 0 if df is None else df.count()

    def redact(self, text: str) -> str:
        """Redact this store's credentials from ``text``."""
        return text


class ParquetStore(TableStore):
    """A store with one Parquet dataset per table, at ``root``/``layout``.

    Tables listed in ``partitioning`` are partitioned so that incremental jobs can partially
    overwrite them later. Readers see the same columns either way.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "{table}",
        table_names: Mapping[str, str] | None = None,
        partitioning: Mapping[str, Partitioning] | None = None,
    ):
        super().__init__(spark, table_names)
        self._root = root.rstrip("/")
        self._layout = layout
        self._partitioning = dict(partitioning or {})

    def location(self, table: str) -> str:
        return f"{self._root}/{self._layout.format(table=self.stored_name(table))}"

    def find(self, table: str) -> DataFrame | None:
        if (partitioned_table := self.partitioned(table)).version():
            return partitioned_table.read()
        df = read_parquet_if_exists(self.spark, self.location(table))
        if df is None:
            return None
        partitioning = infer_partitioning(df.columns)
        return df.drop(partitioning.name) if partitioning else df

    def overwrite(self, table: str, df: DataFrame) -> int:
        if table in self._partitioning:
            return self.partitioned(table).overwrite(df, self._partitioning[table])
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        compressed_parquet_writer(observed_df).mode("overwrite").parquet(
            self.location(table)
        )
        return observation.get["rows"]

    def append(self, table: str, df: DataFrame) -> None:
        compressed_parquet_writer(df).mode("append").parquet(self.location(table))

    def partitioned(self, table: str) -> PartitionedTable:
        """Return the table as a target for incremental or streaming jobs."""
        return PartitionedTable(self.spark, self.location(table))


def extract_tables(
    store: TableStore, tables: Iterable[str], optional: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Take a snapshot of each named table.

    A missing table is skipped if listed in ``optional``; otherwise an error naming it is raised.
    A table that exists but cannot be read always fails the extract.
    """

    def extract(table: str) -> DataFrame | None:
        try:
            return store.snapshot(table)
        except MissingTableError:
            if table in optional:
                return None
            raise

    snapshots = map_concurrently(store.spark, extract, tables)
    return {table: df for table, df in snapshots.items() if df is not None}


def store_in_scratch(table: str, df: DataFrame) -> DataFrame:
    """Write a job's result to a scratch table retained until application exit, and read it back."""
    store = ParquetStore(df.sparkSession, scratch_folder(df.sparkSession, "results"))
    store.overwrite(table, df)
    return store.read(table)
