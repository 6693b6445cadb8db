"""Data quality KPIs for a single review or a history of reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    when,
)

from musterroll.functions.columns import (
    all_of,
    any_of,
    explode_structs,
    make_struct,
    sum_of,
)
from musterroll.functions.ratios import percentage, percent_of_total
from musterroll.functions.text import is_not_blank
from musterroll.operators.point_in_time import (
    filter_current_employees,
    get_latest_versions,
)
from musterroll.operators.review import (
    DOMAIN_COUNTERS,
    DOMAINS,
    has_issue,
    issue_count_exprs,
    issue_domain_count,
    quality_band,
    quality_score,
)
from musterroll.scale.ordering import add_global_row_number

# Keywords in a review comment that lower the consistency score.
INCONSISTENCY_WORDS = ("inconsistent", "mismatch", "conflict")


def compute_overall_score(review: DataFrame) -> DataFrame:
    """Return one row with the percentage of issue-free records, its quality band and the underlying counts."""
    scored = review.agg(*issue_count_exprs()).withColumn(
        "quality_score", quality_score()
    )
    return scored.select(
        "quality_score",
        quality_band().alias("quality_band"),
        (col("total_records") - col("records_with_issues")).alias("valid_records"),
        "records_with_issues",
    )


def dimension_scores(
    review: DataFrame,
    people: DataFrame,
    emails: DataFrame,
    as_of: date,
    words: Sequence[str] = INCONSISTENCY_WORDS,
) -> DataFrame:
    """Return one row with the completeness, accuracy and consistency percentages for reviewed people.

    A complete record has both names, a birth date, a NINO and at least one email address.
    """
    not_blank_checks = [
        is_not_blank(col(name))
        for name in ("first_name", "last_name", "national_identifier")
    ]
    is_complete = all_of([*not_blank_checks, col("date_of_birth").isNotNull()]).alias(
        "complete"
    )
    people_with_email = (
        emails.filter(is_not_blank(col("email_address"))).select("person_id").distinct()
    )
    records = get_latest_versions(
        filter_current_employees(people, as_of), is_complete
    ).join(people_with_email, "person_id")

    total = count("*")
    inconsistent_count = count_if(
        any_of(col("validation_comments").contains(word) for word in words)
    )
    return review.join(records, "person_id", "left").agg(
        total.alias("total_records"),
        percentage(count_if("complete"), total).alias("completeness_score"),
        percentage(count_if(~has_issue()), total).alias("accuracy_score"),
        percentage(total - inconsistent_count, total).alias("consistency_score"),
    )


def issues_by_person_type(review: DataFrame) -> DataFrame:
    """Return issue counts, issue rates and the share of all failing records for each combination of person types."""
    counts = review.groupBy("person_types").agg(*issue_count_exprs())
    return counts.select(
        "person_types",
        "total_records",
        col("records_with_issues").alias("issue_count"),
        percent_of_total("records_with_issues").alias("issue_share"),
        *DOMAIN_COUNTERS,
        sum_of(map(col, DOMAIN_COUNTERS)).alias("total_issues"),
        percentage(col("name_issues"), col("total_records")).alias("name_issue_rate"),
        percentage(col("email_issues"), col("total_records")).alias("email_issue_rate"),
    )


def priority_records(review: DataFrame) -> DataFrame:
    """Rank all failing records by number of failing domains (descending), then by person ID."""
    failing_records = review.filter(has_issue()).select(
        "person_id",
        "person_types",
        issue_domain_count().alias("total_issues"),
        "validation_comments",
    )
    ranked = add_global_row_number(
        failing_records, [desc("total_issues"), "person_id"], "priority_rank"
    )
    return ranked.select(
        "person_id",
        "priority_rank",
        "person_types",
        "total_issues",
        "validation_comments",
    )


def issue_heatmap(review: DataFrame) -> DataFrame:
    """Count failing records by person types and primary issue."""
    grouped = review.filter(has_issue()).groupBy("person_types", "validation_comments")
    return grouped.agg(count("*").alias("issue_count"))


def business_impact(review: DataFrame) -> DataFrame:
    """Return each primary issue's share of failing records and the number of employees and contractors affected."""
    person_types = col("person_types")
    counts = (
        review.filter(has_issue())
        .groupBy("validation_comments")
        .agg(
            count("*").alias("issue_count"),
            count_if(person_types.contains("EMPLOYEE")).alias("employee_impact"),
            count_if(person_types.contains("CONTRACTOR")).alias("contractor_impact"),
        )
    )
    share = percent_of_total("issue_count").alias("percentage")
    return counts.select(
        "validation_comments",
        "issue_count",
        share,
        "employee_impact",
        "contractor_impact",
    )


def issue_cooccurrence(
    review: DataFrame, domains: Sequence[str] = ("name", "email", "dob", "nino")
) -> DataFrame:
    """Count the records with each combination of issues in the given domains."""
    issue_flags = [
        has_issue(domain).cast("int").alias(f"{domain}_issue") for domain in domains
    ]
    return review.groupBy(*issue_flags).agg(count("*").alias("record_count"))


def quality_trend(history: DataFrame) -> DataFrame:
    """Return the quality score, issue counts and running total of failing records for each review date."""
    by_date = history.groupBy(col("creation_date").alias("validation_date")).agg(
        *issue_count_exprs()
    )
    return by_date.select(
        "validation_date",
        "total_records",
        "records_with_issues",
        quality_score().alias("overall_quality_score"),
        *DOMAIN_COUNTERS,
        F.sum("records_with_issues")
        .over(Window.orderBy("validation_date"))
        .alias("cumulative_issues"),
    )


def resolution_rate(history: DataFrame) -> DataFrame:
    """Return, per review date, the count and percentage of failing records that passed the person's next review."""
    next_total = lead("total_issues").over(
        Window.partitionBy("person_id").orderBy("creation_date")
    )
    return (
        history.withColumn("total_issues", issue_domain_count())
        .withColumn("resolved", next_total == 0)
        .filter(col("total_issues") > 0)
        .groupBy(col("creation_date").alias("issue_date"))
        .agg(
            count("*").alias("total_issues"),
            count_if("resolved").alias("resolved_issues"),
        )
        .withColumn(
            "resolution_rate", percentage(col("resolved_issues"), col("total_issues"))
        )
    )


def compute_issue_lifetimes(history: DataFrame, last_review_date: date) -> DataFrame:
    """Return one row per run of a person's consecutive reviews with an issue in a domain, up to ``last_review_date``.

    The issue is RESOLVED by the person's next review, still OPEN at the last, or LAPSED if they are no longer reviewed.
    """
    review_date = col("creation_date")
    person_window = Window.partitionBy("person_id").orderBy("creation_date")
    run_start_flags = {
        domain: has_issue(domain)
        & ~lag(has_issue(domain), 1, False).over(person_window)
        for domain in DOMAINS
    }

    def get_start_date_at_run_end(domain: str) -> Column:
        is_run_end = has_issue(domain) & ~lead(has_issue(domain), 1, False).over(
            person_window
        )
        return when(
            is_run_end, F.max(when(col(domain), review_date)).over(person_window)
        )

    resolved_on = col("resolved_on")
    status = (
        when(resolved_on.isNotNull(), "RESOLVED")
        .when(review_date == last_review_date, "OPEN")
        .otherwise("LAPSED")
    )
    return (
        history.filter(review_date <= last_review_date)
        .withColumns(run_start_flags)
        .withColumns({domain: get_start_date_at_run_end(domain) for domain in DOMAINS})
        .withColumn("resolved_on", lead(review_date).over(person_window))
        .select(
            "*",
            explode_structs(
                make_struct(domain_name=domain, opened_on=col(domain))
                for domain in DOMAINS
            ),
        )
        .filter(col("opened_on").isNotNull())
        .select(
            "person_id",
            "domain_name",
            "opened_on",
            review_date.alias("last_seen_on"),
            resolved_on,
            status.alias("status"),
            datediff(coalesce(resolved_on, review_date), "opened_on").alias(
                "days_open"
            ),
        )
    )
