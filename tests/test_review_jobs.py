"""Tests for the data quality review: custom rule settings, refreshes and reports built from a stored review."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from musterroll.catalog import JOBS
from musterroll.definitions import load_sql
from musterroll.operators import impact, names
from musterroll.operators.review import validate_people
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans import kpis, master, review
from musterroll.plans.run import CREATION_LOG
from musterroll.scale.together import run_concurrently
from musterroll.sources.extract import EXTRACT_DATE, Extract, MissingInputError
from musterroll.sources.schemas import EMAILS, PEOPLE, PERSON_TYPES
from musterroll.sources.warehouse import Warehouse
from tests.small_company import dated, person, person_type
from tests.support import (
    assert_matches_sql,
    failing_writes,
    make_table_df,
    collect_sorted_rows,
    write_extract,
)


def test_name_with_lossy_case_round_trip_is_not_flagged(spark, tmp_path):
    tables = {
        PEOPLE: [person(1, "ışıl", "Kaya", known_as="Işıl")],
        PERSON_TYPES: [person_type(1, "EMPLOYEE")],
    }
    input_dir = write_extract(tmp_path, tables)
    issue_filters = {
        "dq_review": "has_name_issues = 'Y'",
        "dq_review_history": "has_name_issues = 'Y'",
        "consolidated_issues": "true",
        "exception_worklists": "true",
        "status_distribution": "status <> 'VALID'",
        "stream_person_validation": "route <> 'PASS'",
    }
    count_jobs = {
        name: lambda name=name: JOBS[name](spark, input_dir)
        .filter(issue_filters[name])
        .count()
        for name in issue_filters
    }
    assert run_concurrently(spark, count_jobs) == dict.fromkeys(issue_filters, 0)


def test_leading_digraph_in_name_is_uppercased(spark):
    cleaned_df = names.validate_names(
        make_table_df(spark, PEOPLE, [person(1, "ǆemal", "x")])
    )
    assert collect_sorted_rows(cleaned_df, "first_name") == [("Ǆemal",)]


def test_standalone_review_matches_master_run_with_same_settings(
    spark, company_dir, output_dir
):
    master.dq_master_run(
        spark, company_dir, output_dir, settings=master.EXAMPLE_SETTINGS
    )
    run = master.get_latest_run(spark, output_dir)
    standalone_df = review.dq_review(
        spark, company_dir, settings=master.EXAMPLE_SETTINGS
    )
    assert collect_sorted_rows(standalone_df) == collect_sorted_rows(
        run.read("dq_review")
    )
    assert ("Mackford", "N") in collect_sorted_rows(
        run.read("name_validation"), "last_name", "has_name_inconsistency"
    )
    assert {(4, "SENIOR"), (7, "NULL")} < set(
        collect_sorted_rows(
            run.read("dob_validation"), "person_id", "dob_validation_status"
        )
    )
    assert (3, "TEMPORARY") in collect_sorted_rows(
        run.read("nino_validation"), "person_id", "nino_validation_status"
    )
    assert ("West Yorkshire",) in collect_sorted_rows(
        run.read("uk_address_cleanse"), "region_1"
    )
    assert ("Data Analyst",) in collect_sorted_rows(
        run.read("job_history_validation"), "standard_title"
    )


def test_history_applies_custom_settings(spark, company_dir):
    history_df = review.history_of(
        Extract(spark, company_dir), [EXTRACT_DATE], master.EXAMPLE_SETTINGS
    )
    assert {(3, "N", "N"), (7, "N", "Y")} < set(
        collect_sorted_rows(
            history_df, "person_id", "has_name_issues", "has_dob_issues"
        )
    )


@pytest.mark.parametrize(
    ("settings", "statuses"),
    [
        (DEFAULT_SETTINGS, ["VALID", "SENIOR"]),
        (
            RuleSettings(working_age=18, plausible_age=100, early_leap_birthdays=False),
            ["CROSS_WARNING", "IMPLAUSIBLE"],
        ),
        (RuleSettings(working_age=18), ["VALID", "SENIOR"]),
    ],
)
def test_age_limits_and_leap_birthdays(spark, settings, statuses):
    leap_day_person = person(
        1, "A", "B", date_of_birth=date(2000, 2, 29), **dated(date(2018, 2, 28))
    )
    people_df = make_table_df(
        spark,
        PEOPLE,
        [leap_day_person, person(2, "C", "D", date_of_birth=date(1920, 1, 1))],
    )
    validated_df = validate_people(people_df, EXTRACT_DATE, settings)
    assert collect_sorted_rows(
        validated_df, "person_id", "dob_validation_status"
    ) == list(enumerate(statuses, 1))


def test_default_settings_have_no_impact(spark, awkward_dir):
    assert impact.measure_people_impact(
        Extract(spark, awkward_dir)[PEOPLE], EXTRACT_DATE, RuleSettings()
    ).isEmpty()


def test_refresh_recovers_from_failure_and_logs_each_change_once(
    spark, tmp_path, output_dir
):
    after_cutoff = datetime(2024, 12, 16)
    tables = {
        PEOPLE: [
            person(1, "Ann", "Lee", last_update_date=datetime(2024, 12, 15, 23, 59)),
            person(2, "Bob", "Ray", last_update_date=after_cutoff),
            person(3, "Cy", "Orr", **dated(end=date(2024, 12, 31))),
            person(4, "Di", "Fay"),
        ],
        PERSON_TYPES: [person_type(person_id, "EMPLOYEE") for person_id in range(1, 5)],
        EMAILS: [
            {"email_address_id": 1, "person_id": 1, "email_address": "a@staff.example"},
            {
                "email_address_id": 2,
                "person_id": 2,
                "email_address": "a@staff.example",
                "last_update_date": after_cutoff,
            },
        ],
    }
    input_dir = write_extract(tmp_path / "input", tables)
    warehouse = Warehouse(spark, output_dir)
    with failing_writes(review.CHANGE_LOG):
        review.dq_review_refresh(spark, input_dir, output_dir)
    with failing_writes("dq_review"):
        review.dq_review_refresh(spark, input_dir, output_dir)
    assert collect_sorted_rows(warehouse.read("dq_review"), "person_id") == [
        (1,),
        (3,),
        (4,),
    ]

    changes_df = review.dq_review_refresh(spark, input_dir, output_dir)
    assert collect_sorted_rows(changes_df) == [
        (1, "CHANGED", "has_email_issues,validation_comments", 0, 1),
        (2, "ADDED", None, None, 1),
        (3, "REMOVED", None, 0, None),
    ]
    refreshed_version = warehouse.version("dq_review")
    assert review.dq_review_refresh(spark, input_dir, output_dir).isEmpty()
    assert (
        warehouse.version("dq_review") == refreshed_version
        and warehouse.read(CREATION_LOG).count() == 2
    )
    assert collect_sorted_rows(
        warehouse.read(review.CHANGE_LOG), *changes_df.columns
    ) == collect_sorted_rows(changes_df)
    assert_matches_sql(warehouse.read("dq_review"), load_sql("dq_review"), input_dir)


def test_dashboard_reads_stored_review_instead_of_extract(
    spark, company_dir, tmp_path, output_dir
):
    history_dir = str(tmp_path / "stored")
    edited_review_path = str(tmp_path / "edited")
    review.dq_review_history(spark, company_dir, history_dir)
    review.dq_review(spark, company_dir).withColumn(
        "has_dob_issues", lit("Y")
    ).write.parquet(edited_review_path)
    totals_df = kpis.kpi_dashboard_run(
        spark,
        company_dir,
        output_dir,
        review=edited_review_path,
        history=f"{history_dir}/{review.HISTORY}",
    )
    assert {("dq_summary", 1, 7), ("kpi_quality_trend", 6, 22)} < set(
        collect_sorted_rows(totals_df)
    )
    trend_df = Warehouse(spark, output_dir).read("kpi_department_trend")
    assert_matches_sql(trend_df, load_sql("kpi_department_trend"), company_dir)
    assert len(Warehouse(spark, output_dir).tables()) == 12
    assert collect_sorted_rows(
        kpis.kpi_quality_score(spark, "no extract is read", review=edited_review_path)
    ) == [(0.0, "Red", 0, 7)]


def test_missing_or_incomplete_stored_review_raises(spark, company_dir, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        kpis.kpi_issue_heatmap(spark, company_dir, review=str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match=f"{PEOPLE}.parquet.creation_date"):
        kpis.kpi_quality_trend(
            spark, company_dir, history=f"{company_dir}/{PEOPLE}.parquet"
        )
