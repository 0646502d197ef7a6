"""The ``load`` and ``verify`` commands."""

import os
from argparse import Namespace
from collections.abc import Mapping

from tallymart.cli.arguments import add_command, add_key_value_option
from tallymart.marts.sales import SALES_MART, SALES_MART_PARTITIONING
from tallymart.plans.nightly import DEFAULT_JOB_NAME, Locations, run_nightly_load
from tallymart.plans.run_log import LOAD_STAGES
from tallymart.plans.stages import landing_zone
from tallymart.plans.verification import verify_load
from tallymart.session import build_session
from tallymart.sources.jdbc import TIMESTAMPS_AS_INSTANTS, JdbcStore
from tallymart.sources.redaction import call_redacted
from tallymart.sources.stores import ParquetStore, TableStore
from tallymart.sources.tables import DATA_FOLDER_LAYOUT

_LOCATION_HELP = (
    "a folder, or a JDBC URL whose credentials are in TALLYMART_{}_USER and _PASSWORD"
)


def add_commands(subparsers) -> None:
    """Register the ``load`` and ``verify`` commands, which share their location options."""
    load_parser = add_command(subparsers, "load", _load)
    verify_parser = add_command(subparsers, "verify", _verify)
    for parser in (load_parser, verify_parser):
        parser.add_argument(
            "--landing", required=True, help="the root folder of the landing zone"
        )
        for role in ("source", "warehouse", "mart"):
            help_text = _LOCATION_HELP.format(role.upper())
            parser.add_argument(f"--{role}", required=True, help=help_text)
        parser.add_argument(
            "--slices", type=int, default=8, help="database connections per table"
        )
        add_key_value_option(
            parser,
            "--source-table",
            "the source's name for a table: order_headers=orders",
        )
    load_parser.add_argument(
        "--log", help=f"{_LOCATION_HELP.format('LOG')}; by default the warehouse"
    )
    load_parser.add_argument(
        "--job-name", default=DEFAULT_JOB_NAME, help="the name in the run log"
    )
    load_parser.add_argument(
        "--mart-by-month",
        action="store_true",
        help="partition a Parquet mart for later updates",
    )
    load_parser.add_argument(
        "--stages",
        nargs="+",
        choices=LOAD_STAGES,
        default=LOAD_STAGES,
        help="fill only the landing zone (s3), the warehouse (dw) or the mart (dm)",
    )
    load_parser.add_argument(
        "--progress", help="a folder that receives progress marks, as run_events"
    )
    verify_parser.set_defaults(log=None, mart_by_month=False)


def get_jdbc_options(
    role: str, url: str, environment: Mapping[str, str]
) -> dict[str, str]:
    """Build a store's JDBC options from the ``TALLYMART_<ROLE>_<OPTION>`` environment variables."""
    prefix = f"TALLYMART_{role.upper()}_"
    env_vars = [name for name in environment if name.startswith(prefix)]
    return {
        name.removeprefix(prefix).lower(): environment[name] for name in env_vars
    } | {"url": url}


def _load(arguments: Namespace) -> None:
    """Run the nightly load from the source to the sales mart, and print the run ID."""
    progress_store = (
        ParquetStore(build_session(), arguments.progress)
        if arguments.progress
        else None
    )
    print(
        run_nightly_load(
            _build_locations(arguments),
            arguments.job_name,
            arguments.stages,
            progress_store,
        )
    )


def _verify(arguments: Namespace) -> None:
    """Compare the stored tables with the source, and fail if any of them differs."""
    locations = _build_locations(arguments)
    results = sorted(
        call_redacted(locations.redact, lambda: verify_load(locations).collect())
    )
    for layer, table, expected_rows, stored_rows, is_equal in results:
        status = "equal" if is_equal else "DIFFERENT"
        print(
            f"{layer:10}{table:20}{status:10}{stored_rows} rows stored of {expected_rows}"
        )
    if not all(result.is_equal for result in results):
        raise SystemExit("the stored tables do not match the source")


def _build_locations(arguments: Namespace) -> Locations:
    spark = build_session()

    def build_store(
        role: str, table_names=None, extra_options=None, **parquet_settings
    ) -> TableStore:
        location = getattr(arguments, role)
        if not location.startswith("jdbc:"):
            return ParquetStore(
                spark, location, table_names=table_names, **parquet_settings
            )
        options = (extra_options or {}) | get_jdbc_options(role, location, os.environ)
        return JdbcStore(spark, options, arguments.slices, table_names=table_names)

    mart_partitioning = (
        {SALES_MART: SALES_MART_PARTITIONING} if arguments.mart_by_month else None
    )
    log_role = "log" if arguments.log else "warehouse"
    return Locations(
        source=build_store(
            "source", dict(arguments.source_table), layout=DATA_FOLDER_LAYOUT
        ),
        landing=landing_zone(spark, arguments.landing),
        warehouse=build_store("warehouse"),
        mart=build_store("mart", partitioning=mart_partitioning),
        log=build_store(log_role, extra_options=TIMESTAMPS_AS_INSTANTS),
    )
