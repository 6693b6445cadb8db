"""Combine independent jobs or run them concurrently, so that the cluster does not idle between them."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import partial, reduce
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constants. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(*columns)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run jobs concurrently and return their results by name.

    On the first failure, pending jobs are skipped, running Spark jobs are cancelled and the error is re-raised.
    """
    tag = f"musterroll-{uuid.uuid4().hex}"
    failed = Event()

    def run_job(name: str) -> Result | None:
        if failed.is_set():
            return None
        spark.sparkContext.addJobTag(tag)
        try:
            return jobs[name]()
        except Exception as error:
            failed.set()
            error.add_note(f"Failed job: {name}")
            raise

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in jobs
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        except BaseException:
            failed.set()
            spark.sparkContext.cancelJobsWithTag(tag)
            raise
    return {name: future.result() for name, future in futures.items()}
