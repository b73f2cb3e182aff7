"""Command-line interface: ``python -m scorebook.llm QUERY INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorebook.llm import queries
from scorebook.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="scorebook.llm", description="Store one result for a corpus as Parquet."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("input", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
