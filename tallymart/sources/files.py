"""File system operations missing from the DataFrame API, for any storage Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the Parquet dataset at ``path``, or return None if absent. Raise if it is corrupt."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # An interrupted write leaves a folder without data files.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using the session's compression codec, defaulting to Zstandard."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and folders directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def list_committed_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """List the sorted names of folders starting with ``prefix`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{parent}/{prefix}*/_SUCCESS"
    )
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that must not exist yet, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tallymart-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder in ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        remove_temporary_folder(spark, path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary folder created by this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
