"""Command-line interface: ``scorebook <command> --input FOLDER --output FOLDER [options]``.

Each job is exposed as a subcommand whose options are its keyword-only parameters. The ``query``
subcommand writes the result of any query. The exit code is 1 if an input is missing or a check fails.
"""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from scorebook.catalog import JOBS, QUERIES
from scorebook.errors import ScorebookError
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import build_session
from scorebook.sources.tables import Places

MAX_DISPLAY_ROWS = 20
MAX_DISPLAY_WIDTH = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    search_paths = Places((args.input,), dict(args.table), splittable=args.splittable)
    workspace = Workspace(spark, search_paths, args.output)
    try:
        result = _run_job(workspace, args)
        _save_and_show_result(workspace, args.command, result)
        error_messages = result.refusals
    except ScorebookError as error:
        error_messages = [str(error)]
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(
            ("UNRESOLVED_COLUMN", "UNRESOLVED_USING_COLUMN")
        ):
            raise
        error_messages = [
            f"an input lacks a column that the job uses: {str(error).splitlines()[0]}"
        ]
    for message in error_messages:
        print(f"{args.command}: {message}", file=sys.stderr)
    return 1 if error_messages else 0


def _run_job(workspace: Workspace, args: argparse.Namespace) -> JobResult:
    if args.command == "query":
        result_df = QUERIES[args.name](workspace.spark, workspace.inputs.places)
        return JobResult(workspace.store.write(args.name, result_df, args.format))
    job = JOBS[args.command]
    return job(
        workspace,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )


def _save_and_show_result(
    workspace: Workspace, command: str, result: JobResult
) -> None:
    """Write each report in full as CSV, and print a preview of the result and of each report."""
    result.rows.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_WIDTH)
    for title, build_report in result.reports.items():
        report_df = workspace.store.write(
            f"reports/{command}/{title}", build_report(), "csv"
        )
        print(title.replace("_", " "))
        report_df.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorebook", description="Ball-by-ball cricket analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="where the input tables are",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where to store the results",
        )
        subparser.add_argument(
            "--table",
            action="append",
            type=_parse_table_path,
            metavar="NAME=PATH",
            help="an input that lies elsewhere",
        )
        subparser.add_argument(
            "--splittable",
            action="append",
            metavar="NAME",
            help="a CSV input that has no line breaks inside values",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(table=[], splittable=[])
        return subparser

    query_parser = add_command("query", "Store the result of one query.")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for name, job in JOBS.items():
        job_parser = add_command(name, inspect.getdoc(job).replace("``", ""))
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            job_parser.add_argument(
                flag, default=option.default, **_get_argparse_kwargs(option.annotation)
            )
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argparse_kwargs(annotation) -> dict:
    """Map a type annotation to keyword arguments for ``add_argument``."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (types.UnionType, typing.Union):
        return _get_argparse_kwargs(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is list:
        return {"nargs": "+", "type": type_args[0]}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path
