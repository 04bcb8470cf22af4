"""Apply one corpus operator to a directory of input tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from daypart import llm
from daypart.catalog import discover_queries
from daypart.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries([llm])
    parser = argparse.ArgumentParser(prog="python -m daypart.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, pages.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.query](start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
