"""Check that streaming jobs produce the same tables regardless of batch order, batch size and restarts."""

import random

import pytest

from musterroll.definitions import load_sql
from musterroll.sources.schemas import EMAILS, JOB_HISTORY, PEOPLE, PERSON_ADDRESSES
from musterroll.sources.warehouse import Warehouse
from musterroll.streaming import jobs
from musterroll.streaming.sinks import UpsertTable
from tests.support import (
    assert_matches_sql,
    failing_writes,
    read_rows,
    collect_sorted_rows,
    write_rows,
)

STREAMS = {
    jobs.stream_person_validation: PEOPLE,
    jobs.stream_shared_emails: EMAILS,
    jobs.stream_address_alerts: PERSON_ADDRESSES,
    jobs.stream_assignment_upsert: JOB_HISTORY,
}


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Return a function that shuffles a table's rows into four parts and writes the selected parts as source files."""

    def write_source_files(table, file_indices):
        rows = read_rows(awkward_dir, table)
        random.Random(6).shuffle(rows)
        for index in file_indices:
            write_rows(
                tmp_path / f"{table}.parquet" / f"{index}.parquet",
                table,
                rows[index::4],
            )
        return str(tmp_path)

    return write_source_files


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_sql_with_small_batches_and_restarts(
    spark, awkward_dir, output_dir, deliver, job
):
    for file_indices in ([0], [1, 2, 3], []):
        result_df = job(
            spark, deliver(STREAMS[job], file_indices), output_dir, files_per_batch=2
        )
    assert_matches_sql(result_df, load_sql(job.__name__), awkward_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_shared_emails, "shared_emails"),
        (jobs.stream_assignment_upsert, "newest_assignments"),
    ],
)
def test_failed_batch_leaves_table_unchanged_and_is_retried(
    spark, awkward_dir, output_dir, deliver, job, table
):
    rows_before = collect_sorted_rows(
        job(spark, deliver(STREAMS[job], [0, 1]), output_dir)
    )
    input_dir = deliver(STREAMS[job], [2, 3])
    with failing_writes(table):
        job(spark, input_dir, output_dir)
    assert collect_sorted_rows(Warehouse(spark, output_dir).read(table)) == rows_before
    assert_matches_sql(
        job(spark, input_dir, output_dir), load_sql(job.__name__), awkward_dir
    )


def test_invalid_person_records_are_routed_to_review_partition(
    spark, small_dir, output_dir
):
    routed_df = jobs.stream_person_validation(spark, small_dir, output_dir)
    review_df = spark.read.parquet(f"{output_dir}/routed_people/route=REVIEW")
    assert (
        collect_sorted_rows(review_df)
        == collect_sorted_rows(routed_df.filter("route = 'REVIEW'").drop("route"))
        != []
    )


def test_upsert_applies_new_rows_and_ignores_stale_versions(spark, output_dir):
    batches = [
        "(1, 5, 'first'), (2, 5, 'kept')",
        "(1, 6, NULL), (2, 4, 'late')",
        "(3, NULL, 'new')",
        "(1, 5, 'first')",
    ]
    select_exprs = ["col1 AS id", "int(col2) AS version", "string(col3) AS text"]
    batch_dfs = [
        spark.sql(f"VALUES {batch}").selectExpr(*select_exprs) for batch in batches
    ]
    table = UpsertTable(
        Warehouse(spark, output_dir), "table", batch_dfs[0].schema, ["id"], ["version"]
    )
    assert table.read().isEmpty()
    for batch_id, batch_df in enumerate(batch_dfs):
        table.merge(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [
        (1, 6, None),
        (2, 5, "kept"),
        (3, None, "new"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/table"), "id", "version", "text"
    ) == collect_sorted_rows(table.read())


def test_upsert_rewrites_only_affected_buckets(spark, output_dir):
    def merge_batch(num_keys, version, buckets):
        table = UpsertTable(
            Warehouse(spark, output_dir),
            "table",
            "id long, version int",
            ["id"],
            ["version"],
            buckets,
        )
        table.merge(
            spark.range(num_keys).selectExpr("id", f"{version} AS version"), version
        )
        return table.read()

    files_before = merge_batch(100, 0, buckets=5).inputFiles()
    merge_batch(0, 1, buckets=5)
    merged_df = merge_batch(1, 2, buckets=7)
    assert collect_sorted_rows(merged_df) == [
        (0, 2),
        *((key, 0) for key in range(1, 100)),
    ]
    assert (
        len(files_before) == 5
        and len(set(files_before) & set(merged_df.inputFiles())) == 4
    )
