"""The ``query`` and ``list`` commands."""

import inspect
from argparse import Namespace
from collections.abc import Mapping
from datetime import date

from tallymart import catalog
from tallymart.cli.arguments import DATA_HELP, add_command, add_key_value_option
from tallymart.session import build_session


def add_commands(subparsers) -> None:
    """Register the ``query`` and ``list`` commands."""
    query_parser = add_command(subparsers, "query", _run_query)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help=DATA_HELP)
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    add_key_value_option(
        query_parser, "--param", "a parameter of the query, such as min_orders=5"
    )
    add_command(subparsers, "list", _list_queries)


def _run_query(arguments: Namespace) -> None:
    """Run a named query on a data directory."""
    query = catalog.get_all_queries()[arguments.name]
    parameters = _parse_parameters(query, dict(arguments.param))
    result = query(build_session(), arguments.data, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _parse_parameters(
    query: catalog.Query, raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Convert parameter strings to the types annotated in the query's signature."""
    _spark, _data_dir, *declared_params = inspect.signature(query).parameters.values()
    parsers = {
        param.name: date.fromisoformat if param.annotation is date else param.annotation
        for param in declared_params
    }
    if unknown_params := raw_params.keys() - parsers.keys():
        raise SystemExit(
            f"unknown parameters {sorted(unknown_params)}; the query has {list(parsers)}"
        )
    return {name: parsers[name](value) for name, value in raw_params.items()}


def _list_queries(_arguments: Namespace) -> None:
    """List the named queries."""
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")
