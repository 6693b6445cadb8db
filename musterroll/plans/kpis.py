"""Data quality KPIs. A record fails review if any of its five issue flags is set.

Most jobs accept the path of a stored ``review`` or ``history``. If omitted, that table is computed from the extract.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from musterroll.operators import causes, kpis, organisation
from musterroll.operators.issues import count_statuses
from musterroll.operators.review import RESULT_COLUMNS, summarize_review
from musterroll.operators.review_periods import (
    Period,
    compute_daily_trend,
    build_review_intervals,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans.audit import all_steps
from musterroll.plans.findings import REVIEW_INPUTS, ExtractFindings
from musterroll.plans.review import (
    DEFAULT_START_DATE,
    HISTORY_MONTHS,
    dq_review,
    dq_review_history,
    history_of,
    monthly_dates,
)
from musterroll.plans.run import Run
from musterroll.scale.staging import staged
from musterroll.scale.together import run_concurrently, union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import DEPARTMENTS, EMAILS, JOB_HISTORY, JOBS, PEOPLE
from musterroll.sources.warehouse import read_parquet_table

HISTORY_COLUMNS = ("creation_date", *RESULT_COLUMNS)


def _read_or_build_review(
    extract: Extract, as_of: date, stored: str | None
) -> DataFrame:
    if stored:
        return read_parquet_table(extract.spark, stored, RESULT_COLUMNS).select(
            *RESULT_COLUMNS
        )
    return ExtractFindings(extract.tables(REVIEW_INPUTS), as_of).review


def _read_or_build_history(
    extract: Extract, as_of: date, months: int, stored: str | None
) -> DataFrame:
    if stored:
        return read_parquet_table(extract.spark, stored, HISTORY_COLUMNS).select(
            *HISTORY_COLUMNS
        )
    return history_of(extract, monthly_dates(as_of, months))


def _get_department_members(extract: Extract, as_of: date) -> DataFrame:
    return organisation.get_department_memberships(
        extract[JOB_HISTORY], extract[DEPARTMENTS], as_of
    )


def kpi_quality_score(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Compute the overall quality score (the percentage of issue-free records) and its traffic-light status."""
    return kpis.compute_overall_score(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_dimension_scores(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    words: Sequence[str] = kpis.INCONSISTENCY_WORDS,
    review: str | None = None,
) -> DataFrame:
    """Score the reviewed records for completeness, accuracy and consistency."""
    extract = Extract(spark, input_dir)
    return kpis.dimension_scores(
        _read_or_build_review(extract, as_of, review),
        extract[PEOPLE],
        extract[EMAILS],
        as_of,
        words,
    )


def kpi_issues_by_person_type(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Compute issue counts, issue rates and the share of all failing records for each person type."""
    return kpis.issues_by_person_type(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_priority_records(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Rank all failing records by the number of failed domains to prioritise remediation."""
    return kpis.priority_records(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_issue_heatmap(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Count failing records by person type and primary issue."""
    return kpis.issue_heatmap(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_business_impact(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Report the frequency of each primary issue and the number of employees and contractors affected."""
    return kpis.business_impact(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_issue_cooccurrence(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Count co-occurrences of name, email, birth date and NINO issues to support root cause analysis."""
    return kpis.issue_cooccurrence(
        _read_or_build_review(Extract(spark, input_dir), as_of, review)
    )


def kpi_quality_trend(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    months: int = HISTORY_MONTHS,
    history: str | None = None,
) -> DataFrame:
    """Track the quality score and issue counts across monthly reviews."""
    return kpis.quality_trend(
        _read_or_build_history(Extract(spark, input_dir), as_of, months, history)
    )


def kpi_daily_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily reviewed record counts, quality scores and per-domain issue counts for a date range.

    Each day is reconstructed from the rows effective on that date, including late-arriving records.
    """
    run = Run.start(spark, input_dir, output_dir, REVIEW_INPUTS)
    intervals_df = build_review_intervals(
        *run.extract.tables(REVIEW_INPUTS).values(),
        Period(first_day, last_day),
        settings,
    )
    return run.warehouse.replace("kpi_daily_trend", compute_daily_trend(intervals_df))


def kpi_resolution_rate(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    months: int = HISTORY_MONTHS,
    history: str | None = None,
) -> DataFrame:
    """Measure how many of each monthly review's failing records were resolved by the next review."""
    return kpis.resolution_rate(
        _read_or_build_history(Extract(spark, input_dir), as_of, months, history)
    )


def kpi_department_quality(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Return the quality score for each department's direct members, along with its parent department."""
    extract = Extract(spark, input_dir)
    review_df = _read_or_build_review(extract, as_of, review)
    return organisation.department_quality(
        review_df, _get_department_members(extract, as_of), extract[DEPARTMENTS]
    )


def kpi_department_trend(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    months: int = HISTORY_MONTHS,
    history: str | None = None,
) -> DataFrame:
    """Track the quality score for each department's current members across monthly reviews."""
    extract = Extract(spark, input_dir)
    history_df = _read_or_build_history(extract, as_of, months, history)
    return organisation.department_trend(
        history_df, _get_department_members(extract, as_of), extract[DEPARTMENTS]
    )


def department_quality_rollup(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
) -> DataFrame:
    """Roll up the quality score for each department and all its descendants in the organisation hierarchy."""
    extract = Extract(spark, input_dir)
    return organisation.quality_rollup(
        _read_or_build_review(extract, as_of, review),
        _get_department_members(extract, as_of),
        extract[DEPARTMENTS],
    )


def kpi_time_to_resolution(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    months: int = HISTORY_MONTHS,
    history: str | None = None,
) -> DataFrame:
    """Track each issue's first occurrence, resolution status and time to resolution across monthly reviews."""
    return kpis.compute_issue_lifetimes(
        _read_or_build_history(Extract(spark, input_dir), as_of, months, history), as_of
    )


def kpi_dashboard_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    review: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """Publish all twelve KPI tables from a stored review and history, and return a control total for each.

    If ``review`` or ``history`` is omitted, it is built and published first. Beyond that, the extract is only used
    for department and completeness data.
    """
    run = Run.start(
        spark, input_dir, output_dir, [PEOPLE, EMAILS, JOB_HISTORY, DEPARTMENTS], as_of
    )
    extract = run.extract
    departments_df = run.extract[DEPARTMENTS]
    loaders = {
        "review": partial(dq_review, spark, input_dir, run.warehouse.folder, as_of),
        "history": partial(
            dq_review_history, spark, input_dir, run.warehouse.folder, as_of
        ),
        "members": lambda: staged(_get_department_members(extract, as_of), "members"),
    }
    if review:
        loaders["review"] = partial(_read_or_build_review, extract, as_of, review)
    if history:
        loaders["history"] = partial(
            _read_or_build_history, extract, as_of, HISTORY_MONTHS, history
        )
    review_df, history_df, members_df = run_concurrently(spark, loaders).values()

    # Maps each report name to (column summed for the control total, report builder).
    report_specs = {
        "dq_summary": ("records_with_issues", partial(summarize_review, review_df)),
        "kpi_dimension_scores": (
            "total_records",
            partial(
                kpis.dimension_scores,
                review_df,
                extract[PEOPLE],
                extract[EMAILS],
                as_of,
            ),
        ),
        "kpi_issues_by_person_type": (
            "total_issues",
            partial(kpis.issues_by_person_type, review_df),
        ),
        "kpi_priority_records": (
            "total_issues",
            partial(kpis.priority_records, review_df),
        ),
        "kpi_issue_heatmap": ("issue_count", partial(kpis.issue_heatmap, review_df)),
        "kpi_business_impact": (
            "issue_count",
            partial(kpis.business_impact, review_df),
        ),
        "kpi_issue_cooccurrence": (
            "record_count",
            partial(kpis.issue_cooccurrence, review_df),
        ),
        "kpi_quality_trend": (
            "records_with_issues",
            partial(kpis.quality_trend, history_df),
        ),
        "kpi_resolution_rate": (
            "resolved_issues",
            partial(kpis.resolution_rate, history_df),
        ),
        "kpi_department_quality": (
            "total_records",
            partial(
                organisation.department_quality, review_df, members_df, departments_df
            ),
        ),
        "kpi_department_trend": (
            "total_records",
            partial(
                organisation.department_trend, history_df, members_df, departments_df
            ),
        ),
        "department_quality_rollup": (
            "records_with_issues",
            partial(organisation.quality_rollup, review_df, members_df, departments_df),
        ),
    }
    published = run.publish_together(
        {name: builder for name, (_, builder) in report_specs.items()}
    )
    return union_all(
        published[name].agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(control_column), lit(0)).alias("control_total"),
        )
        for name, (control_column, _) in report_specs.items()
    )


def findings_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Publish the assessment report and return root cause counts for address, email, name and NINO issues.

    The report also includes the summary, status distribution, cleansing step log and department scores. All tables
    are built from the same input snapshot and written to the ``findings_report`` directory.
    """
    report_dir = output_dir and f"{output_dir}/findings_report"
    run = Run.start(
        spark,
        input_dir,
        report_dir,
        [*REVIEW_INPUTS, JOB_HISTORY, JOBS, DEPARTMENTS],
        as_of,
    )
    findings = ExtractFindings(run.extract, as_of)
    departments_df = run.extract[DEPARTMENTS]
    review_df = findings.verdicts
    members_df = staged(_get_department_members(run.extract, as_of), "members")
    report_builders = {
        "findings": partial(causes.count_causes, findings, review_df, members_df),
        "dq_summary": partial(summarize_review, review_df),
        "status_distribution": partial(count_statuses, findings),
        "audit_step_log": partial(all_steps, findings),
        "kpi_department_quality": partial(
            organisation.department_quality, review_df, members_df, departments_df
        ),
    }
    return run.publish_together(report_builders)["findings"]
