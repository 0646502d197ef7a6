"""The ``store``, ``update`` and ``compact`` commands, which create and maintain partitioned tables."""

from argparse import Namespace

from tallymart.cli.arguments import DATA_HELP, add_command, add_command_group
from tallymart.incremental import (
    customers,
    dimensions,
    monthly_mart,
    nights,
    orders,
    sales_mart,
)
from tallymart.marts.monthly import MONTHLY_MART
from tallymart.marts.sales import SALES_MART
from tallymart.metadata.collection_table import load_collections
from tallymart.monitoring.events import append_ended_runs
from tallymart.plans.stages import landing_zone
from tallymart.session import build_session
from tallymart.sources.partitioned import PartitionedTable
from tallymart.sources.schemas import HEADER_KEY, LINE_KEY
from tallymart.sources.stores import ParquetStore
from tallymart.sources.tables import DataFolder


def add_commands(subparsers) -> None:
    """Register the table maintenance commands and their subcommands."""
    store = add_command_group(
        subparsers, "store", "Write a whole table in a form that can be updated."
    )
    update = add_command_group(
        subparsers, "update", "Bring a stored table up to date without a reload."
    )
    job_parsers = [
        add_command(store, "night", _init_nightly_tables),
        add_command(store, "order-headers", _store_order_headers),
        add_command(store, "order-lines", _store_order_lines),
        add_command(store, "landed-orders", _store_landed_orders),
        add_command(store, "customers", _store_customers),
        add_command(store, "sales-mart", _store_sales_mart),
        add_command(store, "monthly-mart", _store_monthly_mart),
        add_command(update, "night", _apply_nightly_changes),
        add_command(update, "order-headers", _merge_order_headers),
        add_command(update, "order-lines", _merge_order_lines),
        add_command(update, "landed-orders", _repair_landed_orders),
        add_command(update, "customers", _upsert_customers),
        add_command(update, "sales-mart", _refresh_sales_mart),
        add_command(update, "monthly-mart", _refresh_monthly_mart),
        add_command(update, "customer-names", _update_customer_names),
        add_command(update, "dimensions", _refresh_dimensions),
        open_months_parser := add_command(update, "open-months", _reload_open_months),
        add_command(update, "run-log", _append_to_run_log),
        add_command(update, "collections", _load_collections),
    ]
    open_months_parser.add_argument(
        "--first-month", required=True, help="the first open month, as yyyyMM"
    )
    for parser in job_parsers:
        parser.add_argument("--data", required=True, help=DATA_HELP)
        parser.add_argument(
            "--target", required=True, help="the folder above the table's own"
        )
    add_command(subparsers, "compact", _compact).add_argument(
        "table", help="the table's folder"
    )


def _compact(arguments: Namespace) -> None:
    """Compact a table and its updates into plain Parquet, and print the output path."""
    print(PartitionedTable(build_session(), arguments.table).compact())


def _init_nightly_tables(arguments: Namespace) -> None:
    """Initialize order headers, order lines and both marts for nightly incremental loads."""
    nights.load_first_night(_get_target_store(arguments), _get_data_folder(arguments))


def _apply_nightly_changes(arguments: Namespace) -> None:
    """Apply both order change feeds to the stored order tables and marts, and log the run."""
    nights.apply_night(_get_target_store(arguments), _get_data_folder(arguments))


def _store_order_headers(arguments: Namespace) -> None:
    """Write order_headers, range-partitioned by order ID."""
    orders.store_order_table(
        _get_target_table(arguments, "order_headers"),
        _get_data_folder(arguments)["order_headers"],
    )


def _merge_order_headers(arguments: Namespace) -> None:
    """Merge order_header_changes into the stored order headers."""
    changes = _get_data_folder(arguments)["order_header_changes"]
    orders.merge_changes(
        _get_target_table(arguments, "order_headers"), changes, HEADER_KEY
    )


def _store_order_lines(arguments: Namespace) -> None:
    """Write order_items, range-partitioned by order ID."""
    orders.store_order_table(
        _get_target_table(arguments, "order_items"),
        _get_data_folder(arguments)["order_items"],
    )


def _merge_order_lines(arguments: Namespace) -> None:
    """Merge order_item_changes into the stored order lines."""
    changes = _get_data_folder(arguments)["order_item_changes"]
    orders.merge_changes(_get_target_table(arguments, "order_items"), changes, LINE_KEY)


def _store_landed_orders(arguments: Namespace) -> None:
    """Write the joined order headers and lines to a landing zone, range-partitioned by order ID."""
    tables = _get_data_folder(arguments)
    orders.store_landed_orders(
        _get_landed_orders_table(arguments),
        tables["order_headers"],
        tables["order_items"],
    )


def _repair_landed_orders(arguments: Namespace) -> None:
    """Apply order_header_changes to the landed order rows."""
    orders.repair_landed_headers(
        _get_landed_orders_table(arguments),
        _get_data_folder(arguments)["order_header_changes"],
    )


def _store_customers(arguments: Namespace) -> None:
    """Write customers, range-partitioned by customer ID."""
    customers.store_customers(
        _get_target_table(arguments, "customers"),
        _get_data_folder(arguments)["customers"],
    )


def _upsert_customers(arguments: Namespace) -> None:
    """Upsert customers_next into the customers table, soft-deleting missing customers."""
    customers.upsert_customers(
        _get_target_table(arguments, "customers"),
        _get_data_folder(arguments)["customers_next"],
    )


def _store_sales_mart(arguments: Namespace) -> None:
    """Build the line-level sales mart and write it partitioned by month."""
    sales_mart.store_sales_mart(
        _get_target_table(arguments, SALES_MART), _get_data_folder(arguments)
    )


def _refresh_sales_mart(arguments: Namespace) -> None:
    """Apply both order change feeds to the stored sales mart."""
    sales_mart.refresh_sales_mart(
        _get_target_table(arguments, SALES_MART), _get_data_folder(arguments)
    )


def _reload_open_months(arguments: Namespace) -> None:
    """Reload the open months of the stored sales mart from the current source tables."""
    mart = _get_target_table(arguments, SALES_MART)
    sales_mart.reload_open_months(
        mart, _get_data_folder(arguments), arguments.first_month
    )


def _update_customer_names(arguments: Namespace) -> None:
    """Update customer names in the stored sales mart from customers_next."""
    extract = _get_data_folder(arguments)["customers_next"]
    name_changes = customers.update_customer_names(
        _get_target_table(arguments, SALES_MART), extract
    )
    print(f"{name_changes.count()} customers renamed")


def _refresh_dimensions(arguments: Namespace) -> None:
    """Apply the next product, category and employee extracts to both stored marts."""
    marts = _get_target_table(arguments, SALES_MART), _get_target_table(
        arguments, MONTHLY_MART
    )
    dimensions.refresh_dimensions(*marts, _get_data_folder(arguments))


def _store_monthly_mart(arguments: Namespace) -> None:
    """Build the monthly mart and write it partitioned by month."""
    monthly_mart.store_monthly_mart(
        _get_target_table(arguments, MONTHLY_MART), _get_data_folder(arguments)
    )


def _refresh_monthly_mart(arguments: Namespace) -> None:
    """Apply both order change feeds to the stored monthly mart."""
    monthly_mart.refresh_monthly_mart(
        _get_target_table(arguments, MONTHLY_MART), _get_data_folder(arguments)
    )


def _append_to_run_log(arguments: Namespace) -> None:
    """Append finished runs from run_events to the run log."""
    print(
        f"{append_ended_runs(_get_target_store(arguments), _get_data_folder(arguments)['run_events'])} runs appended"
    )


def _load_collections(arguments: Namespace) -> None:
    """Load collection_entries into the collection table, and show row counts by outcome."""
    outcomes = load_collections(
        _get_target_store(arguments), _get_data_folder(arguments)["collection_entries"]
    )
    outcomes.groupBy("outcome").count().show()


def _get_data_folder(arguments: Namespace) -> DataFolder:
    return DataFolder(build_session(), arguments.data)


def _get_target_store(arguments: Namespace) -> ParquetStore:
    return ParquetStore(build_session(), arguments.target)


def _get_target_table(arguments: Namespace, name: str) -> PartitionedTable:
    return _get_target_store(arguments).partitioned(name)


def _get_landed_orders_table(arguments: Namespace) -> PartitionedTable:
    return landing_zone(build_session(), arguments.target).partitioned("order_items")
