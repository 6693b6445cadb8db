"""Jobs for the masked data quality review, its summary and history, and the derived issue reports."""

import calendar
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from musterroll.operators import emails, issues, review_upkeep
from musterroll.operators.point_in_time import filter_recorded_by
from musterroll.operators.review import diff_reviews, summarize_review
from musterroll.operators.review_history import build_review_history
from musterroll.operators.review_periods import (
    Period,
    merge_review_intervals,
    build_review_intervals,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans.findings import DOMAIN_ALIASES, REVIEW_INPUTS, ExtractFindings
from musterroll.plans.publishing import PUBLISHED_COLUMNS, publish_review
from musterroll.plans.run import Run
from musterroll.scale.sieve import BloomFilter
from musterroll.scale.staging import staged, staged_and_measured
from musterroll.scale.together import run_concurrently
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import EMAILS

logger = logging.getLogger(__name__)

HISTORY = "dq_review_history"
HISTORY_MONTHS = 6
CHANGE_LOG = "dq_review_changes"
BASELINE_TABLE = "dq_review_basis"
# By default, daily reports cover the 365 days ending on the extract date.
DEFAULT_START_DATE = EXTRACT_DATE - timedelta(days=364)


def monthly_dates(as_of: date, months: int = HISTORY_MONTHS) -> list[date]:
    """Return the same day of the last ``months`` months, ending with ``as_of`` and clamped to each month's end."""
    end_index = as_of.year * 12 + as_of.month - 1
    year_months = [
        (index // 12, index % 12 + 1)
        for index in range(end_index - months + 1, end_index + 1)
    ]
    return [
        date(year, month, min(as_of.day, calendar.monthrange(year, month)[1]))
        for year, month in year_months
    ]


def history_of(
    extract: Extract,
    dates: Sequence[date],
    settings: RuleSettings = DEFAULT_SETTINGS,
    *,
    reused: bool = False,
) -> DataFrame:
    return build_review_history(
        *extract.tables(REVIEW_INPUTS).values(), dates, settings, reused=reused
    )


def dq_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish one row per current employee, with masked names, person types and an issue flag for each domain."""
    run = Run.start(spark, input_dir, output_dir, REVIEW_INPUTS, as_of)
    return publish_review(
        run, ExtractFindings(run.extract, as_of, settings=settings).review
    )


def dq_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a single-row review summary: issue counts, quality score, issues by person type and sample records."""
    run = Run.start(spark, input_dir, output_dir, REVIEW_INPUTS, as_of)
    results_df = ExtractFindings(run.extract, as_of, settings=settings).verdicts
    return run.publish_logged("dq_summary", summarize_review(results_df))


def dq_review_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    previous: date | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the review in ``output_dir`` to ``as_of`` and return the added, removed and changed rows.

    If no review exists, one is first built as of ``previous`` (default: one month earlier) from the rows recorded by
    that date. Only persons whose results may have changed are revalidated; they are identified using the
    ``dq_review_basis`` table. Changes are logged under the review version they were compared against, so retries do
    not create duplicate log entries.
    """
    run = Run.start(
        spark, input_dir, output_dir, REVIEW_INPUTS, as_of, settings=settings
    )
    tables = run.extract.tables(REVIEW_INPUTS)
    if "dq_review" not in run.warehouse:
        previous = previous or monthly_dates(as_of, 2)[0]
        _refresh(
            replace(run, as_of=previous),
            {table: filter_recorded_by(df, previous) for table, df in tables.items()},
        )
        run = replace(run, run_id=f"{run.run_id}_refresh")
    return _refresh(run, tables)


def _refresh(run: Run, tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Revalidate affected persons and update the review and baseline. Return the diff, or None on the initial load."""
    warehouse = run.warehouse
    as_of = run.as_of
    settings = run.settings
    existing_df, baseline_df = (
        warehouse.read(table) if table in warehouse else None
        for table in ("dq_review", BASELINE_TABLE)
    )
    email_holders_df = staged(
        emails.build_email_holder_index(tables[EMAILS]), "email-holders"
    )
    affected_df = review_upkeep.find_persons_to_revalidate(
        tables, email_holders_df, existing_df, baseline_df, as_of, settings
    )
    affected_df, affected_count = staged_and_measured(affected_df, "due", count("*"))
    logger.info("Judging %d persons as of %s", affected_count, as_of)

    person_filter = BloomFilter(affected_df.select("person_id"))
    filtered_tables = review_upkeep.filter_tables_by_persons(tables, person_filter)
    validated_emails_df = emails.validate_emails(
        filtered_tables[EMAILS], holders=email_holders_df
    )
    updates_df = ExtractFindings(
        filtered_tables, as_of, settings=settings, emails=validated_emails_df
    ).review
    updates_df = staged(
        updates_df.select(*PUBLISHED_COLUMNS["dq_review"].split()), "review"
    )
    changes_df, is_stale = None, True
    if existing_df is not None:
        changes_df = diff_reviews(person_filter.matching(existing_df), updates_df)
        changes_df, change_count = staged_and_measured(
            changes_df, "review-changes", count("*")
        )
        if change_count:
            entries_df = changes_df.withColumns(
                {"review_date": lit(as_of), "created_date": run.time}
            )
            warehouse.replace(
                CHANGE_LOG, entries_df, label=f"from-{warehouse.version('dq_review')}"
            )
        is_stale = (
            change_count
            or not existing_df.filter(col("creation_date") != as_of).isEmpty()
        )
    if affected_count:
        baseline_updates_df = review_upkeep.build_review_basis(
            affected_df, filtered_tables, updates_df, as_of, settings
        )
        warehouse.replace(
            BASELINE_TABLE,
            review_upkeep.replace_person_rows(
                baseline_df, person_filter, baseline_updates_df
            ),
        )
    if is_stale:
        review_df = review_upkeep.replace_person_rows(
            existing_df, person_filter, updates_df
        )
        publish_review(run, review_df.withColumn("creation_date", lit(as_of)))
    return changes_df


def dq_review_periods(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish each person's daily issue flags over a date range, with one row per interval of unchanged flags."""
    run = Run.start(spark, input_dir, output_dir, REVIEW_INPUTS)
    intervals_df = build_review_intervals(
        *run.extract.tables(REVIEW_INPUTS).values(),
        Period(first_day, last_day),
        settings,
    )
    return run.warehouse.replace(
        "dq_review_periods", merge_review_intervals(intervals_df)
    )


def dq_review_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    months: int = HISTORY_MONTHS,
    missing_only: bool = False,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a review snapshot for each of the last ``months`` months to the history table and return the full table.

    Each snapshot uses only the rows effective on its date and overwrites only that date. With ``missing_only``,
    existing dates are skipped, which is the quick way to resume a backfill.
    """
    run = Run.start(spark, input_dir, output_dir, REVIEW_INPUTS, as_of)
    existing_parts = run.warehouse.parts(HISTORY) if missing_only else {}
    if dates := [
        day for day in monthly_dates(as_of, months) if str(day) not in existing_parts
    ]:
        history_df = history_of(run.extract, dates, settings, reused=True)

        def publish_snapshot(day: date) -> None:
            run.warehouse.replace(
                HISTORY, history_df.filter(col("creation_date") == day), label=str(day)
            )

        run_concurrently(
            spark, {str(day): partial(publish_snapshot, day) for day in dates}
        )
    return run.warehouse.read(HISTORY)


def consolidated_issues(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    mask_suggestions: bool = False,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List every name, email, address, birth date and NINO issue for the reviewed employees, with names masked."""
    findings = ExtractFindings(
        Extract(spark, input_dir), as_of, domain_aliases, settings
    )
    return issues.consolidate_issues(
        issues.describe_issues(findings, mask_suggestions=mask_suggestions),
        findings.reviewed,
    )


def issues_per_employee(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count issues per reviewed employee to identify the records that need the most cleanup."""
    findings = ExtractFindings(
        Extract(spark, input_dir), as_of, domain_aliases, settings
    )
    return issues.count_per_person(issues.describe_issues(findings), findings.reviewed)


def issues_by_type(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the reviewed employees' issues in each of the five validation domains."""
    findings = ExtractFindings(
        Extract(spark, input_dir), as_of, domain_aliases, settings
    )
    return issues.count_by_type(issues.describe_issues(findings), findings.reviewed)


def status_distribution(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the name, email, NINO, birth date and postcode validation results by status."""
    return issues.count_statuses(
        ExtractFindings(Extract(spark, input_dir), as_of, domain_aliases, settings)
    )


def exception_worklists(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the sixteen worklists of records that failed validation, for data stewards to resolve."""
    findings = ExtractFindings(
        Extract(spark, input_dir), as_of, domain_aliases, settings
    ).failures()
    return issues.build_worklists(findings, findings.review)
