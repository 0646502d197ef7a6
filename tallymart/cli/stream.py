"""The ``stream`` command, which runs a streaming job on files arriving in an inbox directory."""

from argparse import Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymart.cli.arguments import DATA_HELP, add_command, add_command_group
from tallymart.incremental.tracked import store_tracked
from tallymart.session import build_session
from tallymart.sources.files import path_exists
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.partitioning import ByIdRange
from tallymart.sources.schemas import SCHEMAS
from tallymart.sources.tables import DataFolder
from tallymart.streaming import monitors, orders, sales
from tallymart.streaming.inbox import read_inbox, start_stream


def add_commands(subparsers) -> None:
    """Register the ``stream`` command and its subcommands."""
    stream = add_command_group(
        subparsers, "stream", "Keep a table current from arriving files."
    )
    landing_parser = add_command(stream, "landed-orders", _stream_landed_orders)
    landing_parser.add_argument(
        "--expected-lines",
        type=int,
        required=True,
        help="sizes the partitions of a new table",
    )
    static_data_parsers = [
        add_command(stream, "order-lines", _stream_order_lines),
        add_command(stream, "sales", _stream_sales),
        add_command(stream, "monthly-amounts", _stream_monthly_amounts),
    ]
    for parser in static_data_parsers:
        parser.add_argument("--data", required=True, help=DATA_HELP)
    counters_parser = add_command(stream, "change-counters", _stream_change_counts)
    status_parser = add_command(stream, "run-status", _stream_run_status)
    for parser in (
        landing_parser,
        *static_data_parsers,
        counters_parser,
        status_parser,
    ):
        parser.add_argument(
            "--inbox", required=True, help="Parquet files arrive in INBOX/TABLE"
        )
        parser.add_argument(
            "--table", required=True, help="the folder of the table to keep"
        )
        parser.add_argument(
            "--checkpoint", required=True, help="the folder for the job's progress"
        )
        parser.add_argument(
            "--every", help="an interval such as '5 minutes'; else catch up and stop"
        )


def _make_streaming_command(
    job: Callable[[Namespace], DataStreamWriter],
) -> Callable[[Namespace], None]:
    """Wrap a streaming job as a CLI command.

    The command exits if the target table exists without a checkpoint, to avoid reprocessing data.
    """

    @wraps(job)
    def wrapper(arguments: Namespace) -> None:
        spark = build_session()
        if path_exists(spark, arguments.table) and not path_exists(
            spark, arguments.checkpoint
        ):
            raise SystemExit(
                "the table exists but its checkpoint does not; start both afresh"
            )
        start_stream(
            job(arguments), arguments.checkpoint, arguments.every
        ).awaitTermination()

    return wrapper


@_make_streaming_command
def _stream_landed_orders(arguments: Namespace) -> DataStreamWriter:
    """Join the order_headers and order_items streams into the landed orders table."""
    headers = _read_input_stream(arguments, "order_headers")
    lines = _read_input_stream(arguments, "order_items")
    partitioning = ByIdRange.sized_for("order_id", arguments.expected_lines)
    return orders.land_order_streams(
        headers, lines, _get_target_table(arguments), partitioning
    )


@_make_streaming_command
def _stream_order_lines(arguments: Namespace) -> DataStreamWriter:
    """Merge the order_item_changes stream into a table initialized from order_items in --data."""
    changes = _read_input_stream(arguments, "order_item_changes")
    table = _get_target_table(arguments)
    if not table.exists():
        store_tracked(table, _get_data_folder(arguments)["order_items"])
    return orders.merge_line_change_stream(changes, table)


@_make_streaming_command
def _stream_sales(arguments: Namespace) -> DataStreamWriter:
    """Enrich the order_items stream and append it to a sales table."""
    lines = _read_input_stream(arguments, "order_items")
    return sales.append_sales(lines, _get_data_folder(arguments), arguments.table)


@_make_streaming_command
def _stream_monthly_amounts(arguments: Namespace) -> DataStreamWriter:
    """Aggregate the order_items stream into monthly amounts per customer, salesman and product."""
    lines = _read_input_stream(arguments, "order_items")
    return sales.keep_monthly_amounts(
        lines, _get_data_folder(arguments), _get_target_table(arguments)
    )


@_make_streaming_command
def _stream_change_counts(arguments: Namespace) -> DataStreamWriter:
    """Count events in the order_item_changes stream by hour and change type."""
    changes = _read_input_stream(arguments, "order_item_changes")
    return monitors.count_changes_per_hour(changes, _get_target_table(arguments))


@_make_streaming_command
def _stream_run_status(arguments: Namespace) -> DataStreamWriter:
    """Track the status of each run from the run_events stream."""
    return monitors.track_run_status(
        _read_input_stream(arguments, "run_events"), _get_target_table(arguments)
    )


def _read_input_stream(arguments: Namespace, table: str) -> DataFrame:
    return read_inbox(build_session(), f"{arguments.inbox}/{table}", SCHEMAS[table])


def _get_data_folder(arguments: Namespace) -> DataFolder:
    return DataFolder(build_session(), arguments.data)


def _get_target_table(arguments: Namespace) -> PartitionedTable:
    return PartitionedTable(build_session(), arguments.table)
