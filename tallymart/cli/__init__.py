"""Run the nightly load, keep stored tables up to date, or run a named query."""

import argparse
from collections.abc import Sequence

from tallymart.cli import load, maintain, query, stream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (load, maintain, stream, query):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)
    arguments.run(arguments)
