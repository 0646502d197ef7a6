"""Helpers to stream incoming Parquet files, start streaming jobs and run backfills.

Jobs in this package take a streaming DataFrame from any source and return an unstarted writer.
A job's target table and checkpoint must stay in sync: never reset one without also resetting the
other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymart.sources.files import compressed_parquet_writer
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.scratch import scratch_folder, short_lived_scratch

DEFAULT_BATCH_BYTES = 64 * 2**30


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``folder`` in micro-batches of at most ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` per batch, then deletes its scratch tables."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(write_and_clean_up)


def idempotent_batch_writer(
    stream_df: DataFrame,
    table: PartitionedTable,
    merge_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that merges each micro-batch into ``table`` and skips replayed batches.

    Replays are detected by table version, so ``merge_batch`` must commit exactly once per batch.
    """

    def merge_once(batch_df: DataFrame, batch_id: int) -> None:
        if (version := table.version()) == batch_id:
            merge_batch(batch_df)
        elif version != batch_id + 1:
            raise RuntimeError(
                f"{table.path} holds {version} batches, the checkpoint {batch_id}"
            )

    return foreach_batch_writer(stream_df, merge_once)


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query, at an interval such as ``"5 minutes"`` or with ``availableNow``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def backfill(
    job: Callable[..., DataStreamWriter], *tables: DataFrame, deliveries: int = 3
) -> None:
    """Replay Parquet tables through a job that takes one stream per table.

    Rows arrive unchanged, but out of order and split across several deliveries. The job stops
    after each delivery and resumes from its checkpoint for the next, as it does under a scheduler.
    """
    spark = tables[0].sparkSession
    folder = scratch_folder(spark, "backfill")
    inboxes = {f"{folder}/inbox-{index}": df for index, df in enumerate(tables)}
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    for delivery in range(deliveries):
        in_delivery = F.pmod(position_hash, F.lit(deliveries)) == delivery
        for inbox, df in inboxes.items():
            compressed_parquet_writer(df.where(in_delivery)).mode("append").parquet(
                inbox
            )
        streams = [read_inbox(spark, inbox, df.schema) for inbox, df in inboxes.items()]
        start_stream(job(*streams), f"{folder}/checkpoint").awaitTermination()
