"""Tests that incremental and interval-based reviews match a full rebuild for the same date."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, lit

from musterroll.definitions import load_sql
from musterroll.functions.births import (
    AgeLimits,
    accepted_date_range,
    birth_date_status,
    is_birth_date_issue,
)
from musterroll.operators.kpis import quality_trend
from musterroll.operators.review_periods import (
    Period,
    compute_daily_trend,
    build_review_intervals,
)
from musterroll.plans import kpis, review
from musterroll.plans.findings import REVIEW_INPUTS
from musterroll.plans.master import EXAMPLE_SETTINGS
from musterroll.scale.intervals import sum_overlapping_intervals
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import EMAILS, PEOPLE, PERSON_ADDRESSES, PERSON_TYPES
from musterroll.sources.warehouse import Warehouse
from tests.small_company import dated, person, person_type
from tests.support import assert_matches_sql, collect_sorted_rows, write_extract


def email(email_id, person_id, address, **dates):
    return {
        "email_address_id": email_id,
        "person_id": person_id,
        "email_address": address,
        **dates,
    }


def test_sums_overlaps_and_merges_adjacent_intervals_with_equal_totals(spark):
    intervals_sql = "('a', 1, 5, 1), ('a', 5, 9, 1), ('a', 3, 4, 2), ('a', 12, 13, 1), ('a', 8, 2, 7), ('b', 1, 3, NULL)"
    summed_df = sum_overlapping_intervals(
        spark.sql(f"VALUES {intervals_sql}").toDF("key", "start", "stop", "amount"),
        ["key"],
    )
    assert collect_sorted_rows(summed_df) == [
        ("a", 1, 3, 1),
        ("a", 3, 4, 3),
        ("a", 4, 9, 1),
        ("a", 12, 13, 1),
    ]


@pytest.mark.parametrize(
    "limits",
    [AgeLimits(1, 2, 3, 4), AgeLimits(1, 3, 6, 5, False), AgeLimits(2, 1, 4, 4, False)],
)
def test_accepted_date_range_is_consistent_with_birth_date_status(spark, limits):
    cases_df = spark.sql("""
        SELECT born, date_add(born, hired_after) AS hired, explode(sequence(born - 400, born + 2300)) AS day
        FROM VALUES (DATE '1899-12-31'), (DATE '2000-02-28'), (DATE '2000-02-29'), (DATE '2003-02-28') AS births (born)
        LATERAL VIEW explode(array(NULL, -1, 364, 365, 366, 731)) AS hired_after""")
    birth_date, hire_date, as_of = map(col, cases_df.columns)
    start, end_exclusive = accepted_date_range(birth_date, hire_date, limits)
    is_accepted = coalesce((start <= as_of) & (as_of < end_exclusive), lit(False))
    assert cases_df.filter(
        is_accepted
        == is_birth_date_issue(birth_date_status(birth_date, hire_date, as_of, limits))
    ).isEmpty()


def test_daily_trend_matches_hand_computed_values(spark, tmp_path, output_dir):
    dates = {day: date(2024, 3, day) for day in range(1, 8)}
    tables = {
        PEOPLE: [
            person(1, "Ann", "Lee", **dated(dates[2])),
            person(
                2,
                "Bob",
                "Ray",
                date_of_birth=date(1914, 3, 5),
                **dated(dates[2], dates[6]),
            ),
        ],
        PERSON_TYPES: [person_type(1, "EMPLOYEE"), person_type(2, "EMPLOYEE")],
        EMAILS: [
            email(1, 1, "a@staff.example"),
            email(2, 9, "A@staff.example", date_from=dates[4], date_to=dates[4]),
        ],
        PERSON_ADDRESSES: [
            {
                "address_id": 1,
                "person_id": 1,
                "address_line1": "Mill",
                "date_to": dates[3],
            }
        ],
    }
    input_dir = write_extract(tmp_path / "input", tables)
    kpis.kpi_daily_trend(spark, input_dir, output_dir)
    kpis.kpi_daily_trend(spark, input_dir, output_dir, dates[1], dates[7])
    assert sorted(
        tuple(row.values())
        for row in pq.read_table(Path(output_dir, "kpi_daily_trend")).to_pylist()
    ) == [
        (dates[2], 2, 1, 50.0, 0, 0, 0, 0, 1),
        (dates[3], 2, 0, 100.0, 0, 0, 0, 0, 0),
        (dates[4], 2, 1, 50.0, 0, 1, 0, 0, 0),
        (dates[5], 2, 0, 100.0, 0, 0, 0, 0, 0),
        (dates[6], 2, 1, 50.0, 0, 0, 1, 0, 0),
        (dates[7], 1, 0, 100.0, 0, 0, 0, 0, 0),
    ]


def test_leap_day_birthday_falls_on_feb_28_in_non_leap_year(spark, tmp_path):
    leap_day_person = person(1, "Ann", "Lee", date_of_birth=date(1916, 2, 29))
    input_dir = write_extract(
        tmp_path,
        {PEOPLE: [leap_day_person], PERSON_TYPES: [person_type(1, "EMPLOYEE")]},
    )
    trend_df = kpis.kpi_daily_trend(
        spark, input_dir, None, date(2026, 2, 28), date(2026, 3, 1)
    )
    assert collect_sorted_rows(trend_df, "report_date", "dob_issues") == [
        (date(2026, 2, 28), 0),
        (date(2026, 3, 1), 1),
    ]


def test_multi_year_daily_trend_matches_sampled_history_with_custom_settings(
    spark, awkward_dir
):
    settings = replace(EXAMPLE_SETTINGS, early_leap_birthdays=False)
    sample_dates = [
        date(2006, 5, 4),
        date(2018, 2, 28),
        date(2018, 3, 1),
        date(2020, 2, 29),
        date(2025, 1, 16),
    ]
    trend_df = kpis.kpi_daily_trend(
        spark, awkward_dir, None, sample_dates[0], sample_dates[-1], settings
    )
    expected_df = quality_trend(
        review.history_of(Extract(spark, awkward_dir), sample_dates, settings)
    ).drop("cumulative_issues")
    assert (
        collect_sorted_rows(trend_df.filter(col("report_date").isin(sample_dates)))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_daily_trend_has_constant_scan_count_and_no_joins_for_any_period(
    spark, awkward_dir, capsys
):
    tables = Extract(spark, awkward_dir).tables(REVIEW_INPUTS).values()
    scan_counts = set()
    for days in (0, 3650):
        compute_daily_trend(
            build_review_intervals(
                *tables, Period(EXTRACT_DATE - timedelta(days), EXTRACT_DATE)
            )
        ).explain()
        plan = capsys.readouterr().out
        assert "Join" not in plan
        scan_counts.add(plan.count("FileScan"))
    assert scan_counts == {6}
    with pytest.raises(ValueError, match="before it begins"):
        Period(EXTRACT_DATE, date(2020, 1, 1))


@pytest.mark.usefixtures("as_if_large")
def test_incremental_refresh_matches_full_rebuild_on_each_date(
    spark, awkward_dir, output_dir
):
    for as_of in (EXTRACT_DATE, date(2025, 1, 16), date(2021, 6, 10)):
        review.dq_review_refresh(spark, awkward_dir, output_dir, as_of)
        rebuild_sql = load_sql("dq_review").replace(str(EXTRACT_DATE), str(as_of))
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/dq_review"), rebuild_sql, awkward_dir
        )


def test_refresh_revalidates_only_affected_people(spark, tmp_path, output_dir):
    people = {person_id: person(person_id, "Ann", "Lee") for person_id in range(1, 10)}
    people[5]["date_of_birth"] = date(1915, 1, 20)
    people[6] |= dated(end=date(2025, 2, 15))
    person_types = [person_type(person_id, "EMPLOYEE") for person_id in people]
    team_emails = [
        email(person_id, person_id, "team@staff.example") for person_id in (8, 9)
    ]
    emails = [
        *team_emails,
        email(1, 1, "one@staff.example"),
        email(3, 3, "pair@staff.example"),
    ]
    tables_before = {
        PEOPLE: list(people.values()),
        PERSON_TYPES: person_types,
        EMAILS: [*emails, email(4, 4, "pair@staff.example")],
    }
    new_emails = [email(20, 2, "ONE@staff.example"), email(21, 2, "team@staff.example")]
    tables_after = {
        PEOPLE: [row | {"sex": "X"} for row in people.values()],
        PERSON_TYPES: person_types,
        EMAILS: emails + new_emails,
    }
    warehouse = Warehouse(spark, output_dir)
    input_dir = write_extract(tmp_path / "after", tables_after)

    def refresh_and_collect_ids(as_of, **options):
        changes_df = review.dq_review_refresh(
            spark, input_dir, output_dir, as_of, **options
        )
        revalidated_df = warehouse.read(review.BASELINE_TABLE).filter(
            col("judged_on") == as_of
        )
        assert collect_sorted_rows(warehouse.read("dq_review")) == collect_sorted_rows(
            review.dq_review(spark, input_dir, None, as_of, **options)
        )
        return [
            [person_id for (person_id,) in collect_sorted_rows(df, "person_id")]
            for df in (revalidated_df, changes_df)
        ]

    review.dq_review_refresh(
        spark, write_extract(tmp_path / "before", tables_before), output_dir
    )
    assert refresh_and_collect_ids(date(2025, 2, 15)) == [
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 5],
    ]
    warehouse.replace("dq_review", warehouse.read("dq_review").filter("person_id != 7"))
    assert refresh_and_collect_ids(date(2025, 2, 16)) == [[6, 7], [6, 7]]
    assert refresh_and_collect_ids(date(2025, 2, 17), settings=EXAMPLE_SETTINGS) == [
        list(people),
        [],
    ]
