"""Run one corpus query over a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallymart.cli.arguments import DATA_HELP, add_command
from tallymart.llm import queries
from tallymart.session import build_session

_QUERIES = (
    queries.warc_round_trip,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.document_languages,
    queries.document_toxicity,
    queries.maximal_conversations,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tallymart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = add_command(subparsers, query.__name__, query)
        subparser.add_argument("--data", required=True, help=DATA_HELP)
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
    args = parser.parse_args(argv)
    args.run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
