"""Partition and broadcast sizing based on session settings and Spark's table size estimates."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallymart.session import session_settings

_MIN_TASKS = 8
# Minimum stored size that justifies an extra task once all cores are busy.
_MIN_TASK_BYTES = 2**20
# Estimated size of a narrow row in a sort or hash table, including headroom.
_IN_MEMORY_ROW_BYTES = 256
# Estimated size of a narrow row in compressed shuffle files.
_SHUFFLED_ROW_BYTES = 16


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks this session uses for a large table."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _min_task_count(spark)
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a stage that adaptive execution cannot or should not size."""
    spark = df.sparkSession
    tasks_by_size = max(_estimated_bytes(df) // _MIN_TASK_BYTES, _min_task_count(spark))
    return min(tasks_by_size, parallelism(spark))


def estimate_task_count_by_memory(stored_df: DataFrame) -> int:
    """Estimate the task count at which each partition's in-memory size is about one file split.

    Adaptive execution sizes tasks by compressed bytes, which yields far too few for narrow rows.
    """
    spark = stored_df.sparkSession
    task_count = (
        stored_df.count()
        * _IN_MEMORY_ROW_BYTES
        // spark._jconf.filesMaxPartitionBytes()
        + 1
    )
    return max(task_count, _min_task_count(spark))


def memory_sized_partitions(stored_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size a large table's scans and shuffles by :func:`estimate_task_count_by_memory`.

    A file split or coalesced shuffle partition can hold millions of narrow rows, which spill to
    disk when sorted for a join or the next shuffle. The settings are session-wide, so these
    contexts should not run concurrently. They do not affect results.
    """
    spark = stored_df.sparkSession
    task_count = estimate_task_count_by_memory(stored_df)
    if task_count <= _min_task_count(spark):
        return nullcontext()
    shuffled_bytes = (
        spark._jconf.filesMaxPartitionBytes()
        * _SHUFFLED_ROW_BYTES
        // _IN_MEMORY_ROW_BYTES
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.shuffle.partitions": str(max(task_count, parallelism(spark))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffled_bytes),
    }
    return session_settings(spark, settings)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast join threshold."""
    return _estimated_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def _min_task_count(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, _MIN_TASKS)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")`` without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
