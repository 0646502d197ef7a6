"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that produced it, cuts the lineage of iterative jobs and
tells the optimizer its true size. Each application works in a folder of its own, which goes away
when the application ends.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymart.session import map_concurrently
from tallymart.sizing import get_broadcast_threshold, fits_broadcast
from tallymart.sources.files import (
    compressed_parquet_writer,
    make_temporary_folder,
    remove_temporary_folder,
    temporary_folder,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path; ``prefix`` only makes it easier to identify."""
    return f"{_block_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context on exit."""
    with temporary_folder(spark, _application_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    parent = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = make_temporary_folder(spark, parent)
    return _application_folders[cache_key]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    compressed_parquet_writer(df).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` only if needed to determine whether it is small enough to broadcast.

    Spark overestimates selective filters and narrow projections because it uses total file size.
    """
    skip_materialize = (
        fits_broadcast(df) or get_broadcast_threshold(df.sparkSession) <= 0
    )
    return df if skip_materialize else materialize(df)


def release(df: DataFrame) -> None:
    """Delete the files behind a :func:`materialize` result; a no-op for other DataFrames."""
    if path := _table_folders.pop(df, None):
        remove_temporary_folder(df.sparkSession, path)


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``where``, in a single pass."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if where is None else where)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, lambda name: materialize(tables[name]), tables)
