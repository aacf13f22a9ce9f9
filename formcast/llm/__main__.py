"""Run one corpus query and store its result: ``python -m formcast.llm QUERY --data --output``."""

import argparse
from collections.abc import Sequence

from formcast.llm import queries
from formcast.queries.catalog import discover_queries
from formcast.session import create_session
from formcast.sources.outputs import write_table


def main(argv: Sequence[str] | None = None) -> None:
    registry = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="formcast.llm", description=__doc__)
    parser.add_argument("query", choices=registry)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    write_table(registry[args.query](create_session(), args.data), args.output).show()


if __name__ == "__main__":
    main()
