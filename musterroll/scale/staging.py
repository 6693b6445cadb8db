"""Stage intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from musterroll.session import is_local_mode
from musterroll.sources import files

# Staging folders created by this process, each with a unique random name.
_written: list[str] = []
_LOCAL_SCRATCH_LOCK = Lock()


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the checkpoint folder. It is deleted with its contents on process exit."""
    return tempfile.TemporaryDirectory(prefix="musterroll-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a single-process session may leave that setting unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        with _LOCAL_SCRATCH_LOCK:
            base_dir = _get_local_scratch_dir().name
    return f"{base_dir.rstrip('/')}/musterroll/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path and register it for cleanup by ``temporary_staging``."""
    path = scratch_folder(spark, purpose)
    _written.append(path)
    return path


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to Parquet and read them back. This truncates the lineage and gives Spark their actual size."""
    path = temporary_folder(rows.sparkSession, purpose)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged_and_measured(
    rows: DataFrame, purpose: str, measure: Column
) -> tuple[DataFrame, Any]:
    """Stage the rows and compute one aggregate over them in the same pass."""
    observation = Observation()
    result = staged(rows.observe(observation, measure.alias("measure")), purpose)
    return result, observation.get["measure"]


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this process staged during the block, as they may contain personal data.

    Unpublished results must be consumed inside the block.
    """
    initial_count = len(_written)
    try:
        yield
    finally:
        while len(_written) > initial_count:
            files.remove_folder(spark, _written.pop())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as it ends, instead of waiting for garbage collection.

    Intended for a series of large staged steps: once a step is written, its shuffle files are never read again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if spark.conf.get(setting) == "true":
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting)
