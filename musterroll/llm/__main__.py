"""Command-line entry point for the corpus jobs."""

import argparse
from collections.abc import Sequence

from musterroll.catalog import discover_jobs
from musterroll.cli import add_job_commands, run_job
from musterroll.llm import jobs
from musterroll.scale.staging import temporary_staging
from musterroll.session import build_session

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="musterroll.llm", description="Prepare text for language models."
    )
    add_job_commands(parser, JOBS)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_staging(spark):
        run_job(spark, JOBS[args.command], args)


if __name__ == "__main__":
    main()
