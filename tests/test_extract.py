"""Tests for loading and validating input tables with different storage layouts."""

import pytest

from musterroll.sources.extract import Extract, MissingInputError
from musterroll.sources.schemas import JOBS, WORKER_TABLES
from tests.support import collect_sorted_rows


def test_validating_complete_tables_triggers_no_spark_job(spark, small_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "opening-tables")
    try:
        Extract(spark, small_dir).require(WORKER_TABLES)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("opening-tables")


@pytest.mark.parametrize(
    ("title", "partitions"),
    [("job_title", []), ("JOB_TITLE", []), ("job_title", ["job_title"])],
)
def test_reads_uppercase_and_partition_columns(spark, tmp_path, title, partitions):
    input_dir = tmp_path / "100% of March+April"
    spark.sql(f"SELECT 1L job_id, 'Clerk' {title}").write.partitionBy(
        *partitions
    ).parquet(f"{input_dir}/{JOBS}.parquet")
    assert collect_sorted_rows(Extract(spark, input_dir)[JOBS]) == [(1, "Clerk")]


def test_missing_column_is_named_in_error(spark, tmp_path):
    spark.sql("SELECT 1L job_id").write.parquet(f"{tmp_path}/{JOBS}.parquet")
    with pytest.raises(MissingInputError, match=f"{JOBS}.job_title"):
        Extract(spark, tmp_path).require([JOBS])
