"""A partitioned, merge-on-read Parquet table whose updates only append files.

    TABLE/order_date__month=202501/     a partition of the initial snapshot
    TABLE/update=0000000001-order_id/   one update's deleted keys (tombstones) and inserted rows
    TABLE/whole=0000000001/             a compacted snapshot as of that update

A folder becomes visible once Spark commits it, so a job can be interrupted at any point without
data loss. The cost of an update is proportional to its own size. Reads apply the updates made
since the latest snapshot.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.joins import union_all
from tallymart.operators.lookups import lookup_join_null_safe, rows_with_keys
from tallymart.operators.sifting import split_by_bloom_filter
from tallymart.sizing import fits_broadcast
from tallymart.sources.empty import empty_table
from tallymart.sources.files import (
    compressed_parquet_writer,
    list_committed_folders,
    folder_bytes,
    list_folder,
    path_exists,
)
from tallymart.sources.partitioning import Partitioning, infer_partitioning
from tallymart.sources.scratch import scratch_folder, materialize_for_size_estimate

# Every _FEW_UPDATES updates, compact if the pending updates are at least as large as the snapshot,
# so compaction costs no more than writing them did. At _MOST_UPDATES, compact regardless of size.
_FEW_UPDATES, _MOST_UPDATES = 8, 256


class PartitionedTable:
    """A partitioned table at ``path``. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def partitioning(self) -> Partitioning:
        """The partitioning scheme, inferred from the table's folder names."""
        scheme = infer_partitioning(
            name.split("=")[0] for name in list_folder(self.spark, self.path)
        )
        if scheme is None:
            raise ValueError(
                f"{self.path} is not partitioned, so it can only be rewritten whole"
            )
        return scheme

    @cached_property
    def _schema(self) -> StructType:
        prefix = self.partitioning.name
        names = list_folder(self.spark, self.path)
        partition = next(name for name in names if name.startswith(prefix))
        return self.spark.read.parquet(f"{self.path}/{partition}").schema

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        has_success_marker = path_exists(self.spark, f"{self.path}/_SUCCESS")
        return has_success_marker or bool(
            list_committed_folders(self.spark, self.path, "")
        )

    def version(self) -> int:
        """Return the number of updates since the table was created or overwritten."""
        names = list_committed_folders(self.spark, self.path, "{update,whole}=")
        return max(map(_parse_folder_version, names), default=0)

    def read(
        self, partition_filter: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Read all rows, or only those whose partition value satisfies ``partition_filter``."""
        return self._current(partition_filter, None)

    def rows_with_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match the materialized DataFrame ``keys`` on all its columns.

        Rows are filtered before updates are applied, and partitions are pruned where possible.
        """
        if self.partitioning.column not in keys.columns:
            return self._current(None, keys)
        partition_values = keys.agg(F.collect_set(self.partitioning.label())).first()[0]
        return self._current(
            lambda partition_col: partition_col.isin(partition_values), keys
        )

    def overwrite(self, rows: DataFrame, partitioning: Partitioning) -> int:
        """Replace the whole table and its updates, and return the number of rows written.

        If ``rows`` already has the partition column, it is written without a shuffle.
        """
        self.partitioning, self._schema = (
            partitioning,
            rows.drop(partitioning.name).schema,
        )
        return self._write_whole(rows, self.path)

    def create_if_absent(self, schema: StructType, partitioning: Partitioning) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            self.partitioning, self._schema = partitioning, schema
            self._write_schema()

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows that match ``keys`` on all its columns, and insert ``rows``."""
        deletes = keys.withColumns({"_removes": F.lit(True), "_adds": F.lit(False)})
        inserts = rows.withColumns({"_removes": F.lit(False), "_adds": F.lit(True)})
        self._update(
            inserts.unionByName(deletes, allowMissingColumns=True), keys.columns
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], is_gone: Column | None = None
    ) -> None:
        """Upsert ``rows`` by ``key``. Rows matching ``is_gone`` are treated as deletes."""
        should_insert = F.lit(True) if is_gone is None else ~is_gone
        self._update(
            rows.withColumns({"_removes": F.lit(True), "_adds": should_insert}), key
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without deleting existing ones."""
        self._update(
            rows.withColumns({"_removes": F.lit(False), "_adds": F.lit(True)}), ()
        )

    def compact(self) -> str:
        """Merge any pending updates into a plain Parquet snapshot and return its path."""
        snapshot_path, updates = self._live_folders()
        if updates:
            snapshot_path = (
                f"{self.path}/whole={_parse_folder_version(updates[-1]):010}"
            )
            self._write_whole(self.read(), snapshot_path)
        return snapshot_path

    def _live_folders(self) -> tuple[str, list[str]]:
        """Return the latest snapshot's path and the folder names of subsequent updates."""
        snapshots = list_committed_folders(self.spark, self.path, "whole=")[-1:]
        snapshot_version = max(map(_parse_folder_version, snapshots), default=0)
        updates = list_committed_folders(self.spark, self.path, "update=")
        return "/".join([self.path, *snapshots]), [
            u for u in updates if _parse_folder_version(u) > snapshot_version
        ]

    def _current(
        self,
        partition_filter: Callable[[Column], Column] | None,
        keys: DataFrame | None,
    ) -> DataFrame:
        snapshot_path, updates = self._live_folders()
        partition_col = self.partitioning.name
        predicate = (
            partition_filter(F.col(partition_col)) if partition_filter else F.lit(True)
        )
        names = [
            name
            for name in list_folder(self.spark, snapshot_path)
            if name.startswith(partition_col)
        ]
        snapshot = self._open(snapshot_path, names, f"{partition_col} int").withColumn(
            "_version", F.lit(0)
        )
        hot_groups = HotGroups(snapshot.where(predicate))

        def apply_filters(df: DataFrame) -> DataFrame:
            rows = df.where(predicate).select(*self._schema.names, "_version")
            return rows if keys is None else rows_with_keys(rows, keys)

        rows, removals = apply_filters(snapshot), []
        for key, key_updates in groupby(
            sorted(updates, key=_parse_folder_key), key=_parse_folder_key
        ):
            metadata_ddl = (
                f"{partition_col} int, _version int, _removes boolean, _adds boolean"
            )
            changes = self._open(self.path, list(key_updates), metadata_ddl)
            rows = rows.union(apply_filters(changes.where("_adds")))
            if key:
                tombstones = changes.where("_removes").select(*key, "_version")
                if keys is not None and set(keys.columns) <= set(key):
                    tombstones = rows_with_keys(tombstones, keys)
                latest_tombstones = tombstones.groupBy(key).agg(
                    F.max("_version").alias("_at")
                )
                # Otherwise Spark estimates the keys' size from the full rows stored with them.
                removals.append(materialize_for_size_estimate(latest_tombstones))
        apply_tombstones = (
            _apply_tombstones_with_prefilter if keys is None else _apply_tombstones
        )
        return apply_tombstones(rows, removals, hot_groups).drop("_version")

    def _open(self, parent: str, names: Sequence[str], metadata_ddl: str) -> DataFrame:
        schema = StructType([*self._schema, *StructType.fromDDL(metadata_ddl)])
        if not names:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", parent)
        return reader.parquet(*(f"{parent}/{name}" for name in names))

    def _labelled(self, rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
        partition_col = self.partitioning.label().alias(self.partitioning.name)
        return rows.select(
            *(F.col(f.name).cast(f.dataType) for f in self._schema),
            partition_col,
            *extra_cols,
        )

    def _update(self, flagged_rows: DataFrame, key: Sequence[str]) -> None:
        version = self.version() + 1
        changes = self._labelled(
            flagged_rows, F.lit(version).alias("_version"), "_removes", "_adds"
        )
        _overwrite_writer(changes).parquet(
            "-".join([f"{self.path}/update={version:010}", *key])
        )
        snapshot_path, updates = self._live_folders()
        if len(updates) % _FEW_UPDATES == 0:
            update_bytes = sum(
                folder_bytes(self.spark, f"{self.path}/{name}") for name in updates
            )
            snapshot_bytes = folder_bytes(self.spark, snapshot_path) - (
                update_bytes if snapshot_path == self.path else 0
            )
            if update_bytes >= snapshot_bytes or len(updates) >= _MOST_UPDATES:
                self.compact()

    def _write_whole(self, rows: DataFrame, folder: str) -> int:
        """Write a full snapshot and return its row count.

        Rebalancing keeps the file count per partition low while splitting large ones across tasks.
        """
        partition_col = self.partitioning.name
        observation = Observation()
        partitioned = (
            rows
            if partition_col in rows.columns
            else self._labelled(rows).hint("rebalance", partition_col)
        )
        observed = partitioned.observe(observation, F.count("*").alias("rows"))
        _overwrite_writer(observed).partitionBy(partition_col).parquet(folder)
        if folder == self.path and not observation.get["rows"]:
            self._write_schema()
        return observation.get["rows"]

    def _write_schema(self) -> None:
        """Write a zero-row Parquet file to preserve an empty table's schema."""
        empty_df = empty_table(self.spark, self._schema)
        _overwrite_writer(empty_df).parquet(f"{self.path}/{self.partitioning.name}=0")


def scratch_table(spark: SparkSession, name: str) -> PartitionedTable:
    """Return an unwritten temporary table that is deleted when the application exits."""
    return PartitionedTable(spark, scratch_folder(spark, name))


def _parse_folder_version(folder_name: str) -> int:
    return int(folder_name.split("=")[1].split("-")[0])


def _parse_folder_key(folder_name: str) -> list[str]:
    return folder_name.split("-")[1:]


def _apply_tombstones(
    rows: DataFrame, removals: Sequence[DataFrame], hot: HotGroups
) -> DataFrame:
    """Drop rows whose key has a tombstone version (``_at``) later than the row's ``_version``."""
    for tombstones in removals:
        joined = lookup_join_null_safe(
            rows, tombstones, tombstones.drop("_at").columns, stored=hot
        )
        rows = joined.where(F.col("_version") >= F.coalesce("_at", F.lit(0))).drop(
            "_at"
        )
    return rows


def _apply_tombstones_with_prefilter(
    rows: DataFrame, removals: Sequence[DataFrame], hot: HotGroups
) -> DataFrame:
    """Like :func:`_apply_tombstones`, but use Bloom filters to shuffle only possible matches."""
    large_tombstones = [
        tombstones for tombstones in removals if not fits_broadcast(tombstones)
    ]
    remaining = _apply_tombstones(
        rows, [tombstones for tombstones in removals if fits_broadcast(tombstones)], hot
    )
    candidates = []
    for tombstones in large_tombstones:
        possible_matches, remaining = split_by_bloom_filter(
            remaining, tombstones.drop("_at")
        )
        candidates.append(possible_matches)
    return (
        _apply_tombstones(union_all(candidates), large_tombstones, hot).union(remaining)
        if large_tombstones
        else remaining
    )


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites partial output and writes a ``_SUCCESS`` marker.

    Both apply regardless of the session's settings.
    """
    writer = (
        compressed_parquet_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
