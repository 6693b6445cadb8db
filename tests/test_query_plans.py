"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from musterroll.catalog import JOBS
from musterroll.operators.review import summarize_review
from musterroll.plans.findings import ExtractFindings
from musterroll.plans.review import history_of, monthly_dates
from musterroll.sources.extract import EXTRACT_DATE, Extract

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "exception_worklists",
        "kpi_department_trend",
        "monthly_headcount",
        "employee_summary",
        "contract_key_rules",
    ],
)
def test_large_table_plans_avoid_single_partition_broadcast_cartesian_and_python(
    plan_of, name
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|InPandas|InArrow", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("mask_personal_data", 1, 0),
        ("address_components", 1, 0),
        ("contract_column_rules", 4, 0),
        ("assignment_statistics", 1, 2),
        ("explore_join_related", 3, 3),
        ("employment_gaps", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (scans, shuffles)


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("active_workers_as_of")
    for pushed_filter in (
        "EqualTo(current_employee_flag,Y)",
        "GreaterThanOrEqual(effective_end_date,2025-01-15)",
    ):
        assert pushed_filter in plan
    assert "supervisor_id" not in plan
    assert "middle_names" not in plan


@pytest.mark.parametrize("name", ["profile_top_values", "explore_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_people_table_is_validated_in_one_scan(spark, awkward_dir, plan_of, capsys):
    def count_people_scans(plan):
        return len(
            re.findall(
                "^ReadSchema: .*(first_name|date_of_birth|current_employee_flag)",
                plan,
                re.MULTILINE,
            )
        )

    findings = ExtractFindings(Extract(spark, awkward_dir), EXTRACT_DATE)
    history_df = history_of(findings.extract, monthly_dates(EXTRACT_DATE))
    for df, expected_scans in [
        (findings.review, 1),
        (history_df, 1),
        (summarize_review(findings.verdicts), 0),
    ]:
        df.explain("formatted")
        assert count_people_scans(capsys.readouterr().out) == expected_scans
    assert count_people_scans(plan_of("audit_field_totals")) == 1
    assert not re.search(
        "date_of_birth|current_employee_flag|_shared", plan_of("exception_worklists")
    )
