"""Command-line interface. See `python -m hireloom.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from hireloom.llm import queries
from hireloom.session import build_session

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(member).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus query named in `argv` and save its result."""
    parser = argparse.ArgumentParser(
        prog="hireloom.llm", description="Prepare training data."
    )
    commands = parser.add_subparsers(dest="query", required=True)
    for name, query in QUERIES.items():
        command = commands.add_parser(name, help=query.__doc__)
        command.add_argument(
            "input", help="a folder of Parquet tables, or catalog:<namespace>"
        )
        command.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"hireloom {args.query}")
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
