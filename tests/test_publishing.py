"""Tests for job outputs, including failure recovery and idempotent reruns."""

import logging
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from musterroll.definitions import load_sql
from musterroll.operators import names
from musterroll.plans import (
    audit,
    checks,
    kpis,
    master,
    profiling,
    review,
    validation,
    workforce,
)
from musterroll.plans.run import CELL_LOG, CREATION_LOG, RUN_STAMP, STEP_LOG
from musterroll.sources import files
from musterroll.sources.extract import EXTRACT_DATE, Extract, MissingInputError
from musterroll.sources.schemas import (
    DEPARTMENTS,
    EMAILS,
    EMPLOYEES,
    JOBS,
    PEOPLE,
    WORKERS,
)
from musterroll.sources.warehouse import PARTITION_COLUMN, Warehouse
from musterroll.streaming.jobs import stream_person_validation
from tests.support import (
    assert_matches_sql,
    failing_writes,
    read_rows,
    collect_sorted_rows,
    write_extract,
    write_rows,
)

AUDIT_COLUMNS = (
    RUN_STAMP,
    "log_id",
    "operation_date",
    "created_date",
    "created_by",
    "modified_date",
    "street_address",
)


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


def assert_table_matches_definition(warehouse, table, input_dir):
    assert_matches_sql(
        warehouse.read(table).drop(*AUDIT_COLUMNS), load_sql(table), input_dir
    )


def test_replace_and_append(spark, warehouse):
    assert "table" not in warehouse
    warehouse.append("table", spark.range(2), "first")
    warehouse.append("table", spark.range(50), "first")
    warehouse.append("table", spark.range(2, 4), "second")
    assert collect_sorted_rows(warehouse.read("table")) == [(0,), (1,), (2,), (3,)]
    warehouse.replace("table", spark.range(0), label="second")
    assert collect_sorted_rows(warehouse.read("table")) == [(0,), (1,)]
    warehouse.replace("table", spark.range(9, 10))
    assert collect_sorted_rows(Warehouse(spark, warehouse.folder).read("table")) == [
        (9,)
    ]


def test_rejects_path_traversal_in_partition_label(spark, warehouse):
    with pytest.raises(ValueError, match="may hold only"):
        warehouse.append("table", spark.range(1), "../other")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("table", spark.range(1))
    failing_df = spark.range(0, 8, 1, 8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(Exception, match="is not true"):
        warehouse.replace("table", failing_df)
    assert collect_sorted_rows(warehouse.read("table")) == [(0,)]
    assert collect_sorted_rows(warehouse.replace("table", spark.range(5, 6))) == [(5,)]


def test_fails_fast_listing_all_missing_tables(spark, tmp_path, output_dir):
    write_rows(tmp_path / f"{PEOPLE}.parquet", PEOPLE, [])
    with pytest.raises(
        MissingInputError, match=f"{EMAILS}, .*{EMPLOYEES}, {JOBS}, {DEPARTMENTS}$"
    ):
        master.dq_master_run(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()


def test_missing_columns_raise_instead_of_reading_as_null(spark, small_dir, tmp_path):
    Extract(spark, small_dir)[PEOPLE].drop("suffix", "sex").write.parquet(
        str(tmp_path / f"{PEOPLE}.parquet")
    )
    with pytest.raises(MissingInputError, match=f"{PEOPLE}.suffix, {PEOPLE}.sex"):
        validation.people_cleanse(spark, str(tmp_path))


@pytest.mark.parametrize("job", [kpis.kpi_quality_score, stream_person_validation])
def test_report_and_streaming_jobs_raise_on_missing_column(
    spark, small_dir, tmp_path, job
):
    input_dir = write_extract(tmp_path, {})
    incomplete_df = Extract(spark, small_dir)[PEOPLE].drop("known_as")
    incomplete_df.write.mode("overwrite").parquet(f"{input_dir}/{PEOPLE}.parquet")
    with pytest.raises(MissingInputError, match=f"{PEOPLE}.known_as"):
        job(spark, input_dir)


@pytest.mark.parametrize("label", ["", "monday"])
def test_external_readers_see_only_current_rows_after_overwrite(
    spark, output_dir, label
):
    for row_count in (5, 2):
        Warehouse(spark, output_dir).replace("table", spark.range(row_count), label)
    table_path = f"{output_dir}/table"
    assert collect_sorted_rows(spark.read.parquet(table_path), "id") == [(0,), (1,)]
    assert duckdb.sql(
        f"SELECT id FROM '{table_path}/**/*.parquet' ORDER BY id"
    ).fetchall() == [(0,), (1,)]
    assert sorted(pq.read_table(table_path)["id"].to_pylist()) == [0, 1]


def test_catalog_table_reads_current_rows_after_overwrite(spark, warehouse):
    warehouse.replace("table", spark.range(5))
    assert spark.catalog.createTable("published", warehouse.path("table")).count() == 5
    Warehouse(spark, warehouse.folder).replace("table", spark.range(1))
    spark.catalog.refreshTable("published")
    assert collect_sorted_rows(spark.table("published")) == [(0,)]


def test_run_deletes_only_its_own_superseded_versions(spark, warehouse):
    Warehouse(spark, warehouse.folder).replace("table", spark.range(7, 8))
    for row_count in range(3):
        warehouse.replace("table", spark.range(row_count))
    assert [
        collect_sorted_rows(spark.read.parquet(path)) for path in warehouse.superseded()
    ] == [[(7,)]]


@pytest.mark.parametrize("failure", [OSError, KeyboardInterrupt])
def test_restores_previous_version_after_failure_between_renames(
    spark, warehouse, monkeypatch, failure
):
    warehouse.replace("table", spark.range(1))
    original_rename = files.rename

    def fail_incoming_rename(spark, source, target):
        if "_incoming" in source:
            raise failure
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", fail_incoming_rename)
    with pytest.raises(failure):
        warehouse.replace("table", spark.range(5))
    restarted = Warehouse(spark, warehouse.folder)
    assert "table" in restarted and collect_sorted_rows(restarted.read("table")) == [
        (0,)
    ]


def test_multi_partition_overwrite_rolls_back_on_failure(spark, warehouse, monkeypatch):
    def make_partitioned_df(start):
        return spark.range(start, start + 3).withColumn(
            PARTITION_COLUMN, (col("id") % 3).cast("string")
        )

    def fail_last_partition_rename(spark, source, target, original_rename=files.rename):
        if "_incoming" in source and source.endswith("=2"):
            raise OSError
        original_rename(spark, source, target)

    warehouse.replace_parts("table", make_partitioned_df(0))
    monkeypatch.setattr(files, "rename", fail_last_partition_rename)
    with pytest.raises(OSError):
        warehouse.replace_parts("table", make_partitioned_df(3))
    assert collect_sorted_rows(warehouse.read("table")) == [(0,), (1,), (2,)]


def test_cleansing_job_overwrites_table_and_appends_to_log(spark, small_dir, warehouse):
    first_rows, second_rows = (
        collect_sorted_rows(
            validation.people_cleanse(spark, small_dir, warehouse.folder)
        )
        for _ in range(2)
    )
    cleansed_df = warehouse.read("people_cleanse")
    log_df = warehouse.read(STEP_LOG)
    assert first_rows == second_rows == collect_sorted_rows(cleansed_df.drop(RUN_STAMP))
    assert log_df.count() == log_df.select("log_id").distinct().count() == 8
    assert collect_sorted_rows(
        cleansed_df.select(RUN_STAMP).distinct()
    ) == collect_sorted_rows(log_df.select(F.max("operation_date")))


def test_job_fails_if_numeric_suffix_remains_after_cleansing(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(names, "cleanse_people", names.trim_names)
    with pytest.raises(Exception, match="suffix still holds a digit"):
        validation.people_cleanse(spark, awkward_dir, warehouse.folder)
    assert "people_cleanse" not in warehouse


def test_failed_master_run_resumes_and_publishes_all_tables(
    spark, awkward_dir, output_dir
):
    with failing_writes(STEP_LOG, "email_validation"):
        master.dq_master_run(spark, awkward_dir, output_dir)
    (first_run_dir,) = Path(output_dir).iterdir()
    warehouse = Warehouse(spark, str(first_run_dir))
    assert "dq_review" not in warehouse

    with failing_writes("consolidated_issues"):
        master.dq_master_run(spark, awkward_dir, output_dir)
    assert "consolidated_issues" not in warehouse
    with pytest.raises(FileNotFoundError, match="No finished run"):
        master.get_latest_run(spark, output_dir)
    review_version = warehouse.version("dq_review")

    report = collect_sorted_rows(master.dq_master_run(spark, awkward_dir, output_dir))
    assert warehouse.version("dq_review") == review_version
    for table in (*dict(report), "standard_job_titles"):
        assert_table_matches_definition(warehouse, table, awkward_dir)
    assert set(
        collect_sorted_rows(warehouse.read(CREATION_LOG), "table_name", "row_count")
    ) < set(report)

    assert (
        collect_sorted_rows(master.dq_master_run(spark, awkward_dir, output_dir))
        == report
    )
    assert len(report) == 14
    (second_run_dir,) = set(Path(output_dir).iterdir()) - {first_run_dir}
    assert master.get_latest_run(spark, output_dir).folder.endswith(second_run_dir.name)


def test_detects_new_input_files(spark, tmp_path):
    extract = Extract(spark, write_extract(tmp_path, {}))
    initial_state = extract.state([JOBS])
    assert extract.state([JOBS]) == initial_state
    write_rows(tmp_path / f"{JOBS}.parquet" / "more.parquet", JOBS, [{"job_id": 1}])
    assert extract.state([JOBS]) != initial_state


def test_work_addresses_are_inserted_and_logged_exactly_once(
    spark, awkward_dir, tmp_path, warehouse
):
    tables = {
        DEPARTMENTS: read_rows(awkward_dir, DEPARTMENTS),
        EMPLOYEES: read_rows(awkward_dir, EMPLOYEES)[:40],
    }
    with failing_writes(CELL_LOG):
        validation.work_address_build(
            spark, write_extract(tmp_path / "some", tables), warehouse.folder
        )
    initial_rows = collect_sorted_rows(warehouse.read("work_address_build"))
    for _ in range(2):
        validation.work_address_build(spark, awkward_dir, warehouse.folder)

    assert (
        set()
        < set(initial_rows)
        < set(collect_sorted_rows(warehouse.read("work_address_build")))
    )
    assert_table_matches_definition(warehouse, "work_address_build", awkward_dir)
    expected_sql = (
        f"FROM ({load_sql('audit_cell_log')}) WHERE record_type = 'EMPLOYEE_ADDRESS'"
    )
    assert_matches_sql(
        warehouse.read(CELL_LOG).drop(*AUDIT_COLUMNS), expected_sql, awkward_dir
    )


def test_corrections_are_merged_and_logged_exactly_once(spark, awkward_dir, warehouse):
    with failing_writes(validation.CORRECTION_LOG):
        validation.corrections_merge(spark, awkward_dir, warehouse.folder)
    merged_rows = collect_sorted_rows(warehouse.read(validation.CORRECTED_PEOPLE))
    with failing_writes(validation.CORRECTED_PEOPLE):
        validation.corrections_merge(spark, awkward_dir, warehouse.folder)
    assert (
        collect_sorted_rows(warehouse.read(validation.CORRECTED_PEOPLE)) == merged_rows
    )
    for _ in range(2):
        target_df = validation.corrections_merge(spark, awkward_dir, warehouse.folder)
    assert (
        collect_sorted_rows(warehouse.read(validation.CORRECTED_PEOPLE)) == merged_rows
    )

    log_rows = collect_sorted_rows(
        warehouse.read(validation.CORRECTION_LOG),
        "field_name",
        "old_value",
        "new_value",
    )
    assert len(log_rows) == sum(
        map(sum, collect_sorted_rows(target_df, "nino_corrected", "dob_corrected"))
    )
    assert ("national_identifier", "AB12O4S6C", "AB 120456C") in log_rows
    assert ("date_of_birth", "1904-02-29", "2004-02-29") in log_rows


def test_backfill_resumes_and_rerun_overwrites_only_its_date_partition(
    spark, small_dir, warehouse
):
    with failing_writes(review.HISTORY, "2024-11-15"):
        review.dq_review_history(spark, small_dir, warehouse.folder)
    review.dq_review_history(spark, small_dir, warehouse.folder, missing_only=True)
    initial_files = warehouse.read(review.HISTORY).inputFiles()
    review.dq_review_history(
        spark, small_dir, warehouse.folder, as_of=date(2024, 10, 15), months=1
    )
    changed_files = set(initial_files) ^ set(
        warehouse.read(review.HISTORY).inputFiles()
    )
    assert {Path(file).parent.name for file in changed_files} == {
        f"{PARTITION_COLUMN}=2024-10-15"
    }
    assert_table_matches_definition(warehouse, review.HISTORY, small_dir)


def test_history_snapshot_is_independent_of_other_dates_in_batch(spark, awkward_dir):
    two_pass_history_df = review.history_of(
        Extract(spark, awkward_dir), review.monthly_dates(EXTRACT_DATE, 15)
    )
    assert_matches_sql(
        two_pass_history_df.filter("creation_date >= '2024-08-15'"),
        load_sql(review.HISTORY),
        awkward_dir,
    )


def test_monthly_dates_clamp_to_month_end():
    assert review.monthly_dates(date(2024, 3, 31), 4) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]


@pytest.mark.parametrize(
    ("job", "log"), [(audit.audit_step_log, STEP_LOG), (audit.audit_cell_log, CELL_LOG)]
)
def test_audit_logging_is_idempotent_per_run_id(spark, small_dir, warehouse, job, log):
    entry_counts = [
        job(spark, small_dir, warehouse.folder, run_id=run_id).count()
        for run_id in ("one", "one", "two")
    ]
    assert (
        warehouse.read(log).select("log_id").distinct().count()
        == warehouse.read(log).count()
        == 2 * entry_counts[0]
    )


def test_integrity_audit_publishes_check_tables(spark, awkward_dir, warehouse):
    checks.worker_integrity_audit(spark, awkward_dir, warehouse.folder)
    for table in (
        "check_duplicate_keys",
        "check_missing_children",
        "check_primary_contacts",
    ):
        assert_table_matches_definition(warehouse, table, awkward_dir)


@pytest.mark.usefixtures("as_if_large")
def test_workforce_reports_are_complete_and_listings_are_sorted(
    spark, awkward_dir, warehouse
):
    reports = collect_sorted_rows(
        workforce.workforce_report_run(spark, awkward_dir, warehouse.folder),
        "report_name",
    )
    for (report,) in reports:
        assert_table_matches_definition(warehouse, report, awkward_dir)
    listings = [
        report for (report,) in reports if "last_name" in warehouse.read(report).columns
    ]
    assert len(listings) == 5
    for listing in listings:
        table_path = warehouse.path(listing)
        rows = [
            row
            for file in sorted(Path(table_path).glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        sort_keys = [
            [
                (row[column] is None, row[column] or "")
                for column in ("last_name", "first_name")
            ]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_profiling_warns_and_skips_unreadable_table(
    spark, tmp_path, output_dir, caplog
):
    input_dir = write_extract(tmp_path / "input", {JOBS: [{"job_id": 1}]})
    with caplog.at_level(logging.WARNING, "musterroll"):
        profile_df = profiling.profile_report(
            spark, input_dir, output_dir, tables=[JOBS, "absent", WORKERS]
        )
    assert collect_sorted_rows(profile_df.select("table_name").distinct()) == [
        (JOBS,),
        (WORKERS,),
    ]
    assert len(list(Path(output_dir).glob("profile_*_20*"))) == 2
    expected = {
        "Could not profile absent",
        f"{WORKERS} is empty",
        f"{JOBS} has missing values in job_title",
    }
    assert set(caplog.messages) == expected
    with pytest.raises(ExceptionGroup, match="No table"):
        profiling.profile_report(spark, input_dir, output_dir, tables=["absent"])
