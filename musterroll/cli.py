"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from musterroll.catalog import JOBS, Job, get_job_description
from musterroll.operators.settings import RuleSettings
from musterroll.scale.staging import temporary_staging
from musterroll.session import build_session
from musterroll.sources.csv_files import write_csv
from musterroll.sources.extract import EXTRACT_DATE
from musterroll.sources.synthetic import generate_worker_tables
from musterroll.sources.warehouse import Warehouse

GENERATE_COMMAND = "generate_worker_files"
LIST_SUPERSEDED_COMMAND = "list_superseded"

# Parser for each option type. Lists and mappings are passed as JSON.
_TYPE_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
_EXCLUDED_PARAMS = ("spark", "input_dir", "output_dir", "persons")


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in _EXCLUDED_PARAMS
    ]


def _settings(text: str) -> RuleSettings:
    return RuleSettings(**json.loads(text))


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is RuleSettings:
        return {"type": _settings, "metavar": "JSON"}
    for arg_type, type_parser in _TYPE_PARSERS.items():
        if annotation in (arg_type, arg_type | None):
            return {"type": type_parser, "metavar": arg_type.__name__.upper()}
    return {"type": json.loads, "metavar": "JSON"}


def add_job_commands(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]):
    """Add a subcommand for each job and return the subparsers object."""
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", metavar="DIR", help="the folder to publish tables in"
        )
        subparser.add_argument(
            "--csv", metavar="DIR", help="a new folder to write the result to as CSV"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = _get_argument_kwargs(option.annotation)
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="musterroll", description="HR data quality and workforce analytics."
    )
    subparsers = add_job_commands(parser, JOBS)

    subparser = subparsers.add_parser(
        LIST_SUPERSEDED_COMMAND,
        help="Print the folders of published tables that may be deleted.",
    )
    subparser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the folder that tables were published in",
    )

    subparser = subparsers.add_parser(
        GENERATE_COMMAND,
        help="Write invented worker files for demonstrations and load tests.",
    )
    subparser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the folder to write the CSV files in",
    )
    subparser.add_argument("--workers", type=int, default=100)
    subparser.add_argument(
        "--as-of", default=EXTRACT_DATE, **_get_argument_kwargs(date)
    )
    subparser.add_argument("--seed", type=int, default=0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("musterroll").setLevel(logging.INFO)
    spark = build_session()
    if args.command == GENERATE_COMMAND:
        for table, df in generate_worker_tables(
            spark, args.workers, args.as_of, args.seed
        ).items():
            write_csv(df, f"{args.output}/{table}.csv", upper_case_header=True)
    elif args.command == LIST_SUPERSEDED_COMMAND:
        for folder in Warehouse(spark, args.output).superseded():
            print(folder)
    else:
        with temporary_staging(spark):
            run_job(spark, JOBS[args.command], args)


def run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.input, output_dir=args.output, **options)
    else:
        result_df = job(spark, args.input, **options)
        if args.output:
            result_df = Warehouse(spark, args.output).replace(args.command, result_df)
    if args.csv:
        write_csv(result_df, args.csv)
    if args.show:
        result_df.show(args.show, truncate=False)
