"""Shared argparse helpers for the CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

DATA_HELP = "a folder that holds the input tables as NAME.parquet"


def add_command(
    subparsers, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register a command that calls ``handler`` and uses its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_command_group(subparsers, name: str, help_text: str):
    """Register a command group and return its subparsers object."""
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    return parser.add_subparsers(required=True, metavar="JOB")


def add_key_value_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    """Add a repeatable ``NAME=VALUE`` option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        option,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
