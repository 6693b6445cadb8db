"""The masked review: one row for each current employee, with an issue flag for each validated domain."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from musterroll.functions.births import is_birth_date_issue
from musterroll.functions.columns import (
    any_of,
    case_when,
    flag,
    is_set,
    make_struct,
    sum_of,
)
from musterroll.functions.dates import is_effective_on
from musterroll.functions.ratios import percentage
from musterroll.functions.text import mask_text, null_if_empty
from musterroll.operators.addresses import failed_house_number, has_invalid_postcode
from musterroll.operators.births import classify_births
from musterroll.operators.names import MASKED_NAMES, mask_names, validate_names
from musterroll.operators.ninos import classify_ninos
from musterroll.operators.point_in_time import (
    VERSION_ORDER,
    filter_current_employees,
    is_current_employee,
    get_latest_versions,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.together import union_all

# Review flags in order of precedence, mapped to the domain label used in the validation comment.
FLAGS = {
    "has_name_issues": "Name",
    "has_missing_name": "Name",
    "has_email_issues": "Email",
    "has_dob_issues": "DOB",
    "has_nino_issues": "NINO",
    "has_address_issues": "Address",
}
# Domains whose ``has_<domain>_issues`` flag marks a record as having issues. A missing name alone does not count.
DOMAINS = ("name", "email", "dob", "nino", "address")
DOMAIN_COUNTERS = tuple(f"{domain}_issues" for domain in DOMAINS)
COUNTERS = ("total_records", "records_with_issues", *DOMAIN_COUNTERS)
# Review columns that hold validation results rather than personal details.
RESULT_COLUMNS = (
    "person_id",
    "person_types",
    *(f"has_{domain}_issues" for domain in DOMAINS),
    "validation_comments",
)
# Minimum quality scores for the green and yellow bands; anything lower is red.
GREEN_SCORE, YELLOW_SCORE = 90, 70

# A DataFrame with a person_id column, paired with a row-level expression for each flag it contributes to.
IssueSource = tuple[DataFrame, Mapping[str, Column]]


class Findings(Protocol):
    """Row-level validation results, each with ``person_id``, either newly computed or loaded from a previous run."""

    # All versions of each person, as returned by ``validate_people``.
    people: DataFrame
    names: DataFrame
    emails: DataFrame
    births: DataFrame
    ninos: DataFrame
    uk_addresses: DataFrame
    assignments: DataFrame
    # Validated active addresses of current employees.
    employee_addresses: DataFrame
    # As above, but may include other people's addresses. Avoids a join when only reviewed persons are kept anyway.
    live_addresses: DataFrame


def has_issue(domain: str | None = None) -> Column:
    """Return whether a review row has an issue in ``domain``, or in any domain if none is given."""
    return is_set(f"has_{domain}_issues") if domain else any_of(map(has_issue, DOMAINS))


def issue_domain_count() -> Column:
    """Count the domains in which a review row has an issue."""
    return sum_of(has_issue(domain).cast("int") for domain in DOMAINS)


def issue_count_exprs() -> list[Column]:
    """Return count aggregates over review rows, aliased with the names in ``COUNTERS``."""
    counts = [
        F.count("*"),
        count_if(has_issue()),
        *(count_if(has_issue(domain)) for domain in DOMAINS),
    ]
    return [count.alias(name) for name, count in zip(COUNTERS, counts, strict=True)]


def quality_score() -> Column:
    """Compute the percentage of records without issues from the ``issue_count_exprs`` columns."""
    return percentage(
        col("total_records") - col("records_with_issues"), col("total_records")
    )


def collect_type_names(type_name: Column) -> Column:
    """Aggregate a person's distinct type names into a sorted array, bounded by the number of types in the system."""
    return sort_array(collect_set(type_name))


def _aggregate_person_types(person_types: DataFrame, as_of: date) -> DataFrame:
    type_names = collect_type_names(col("user_person_type"))
    return (
        person_types.filter(
            is_effective_on(as_of) & col("user_person_type").isNotNull()
        )
        .groupBy("person_id")
        .agg(
            size(type_names).cast("bigint").alias("person_type_count"),
            array_join(type_names, ", ").alias("person_types"),
        )
    )


def select_people_for_review(
    people: DataFrame, person_types: DataFrame, as_of: date
) -> DataFrame:
    """Return current employees who have a current person type, with their masked names and types."""
    identities = get_latest_versions(
        filter_current_employees(people, as_of), "employee_number", *MASKED_NAMES
    )
    return mask_names(identities).join(
        _aggregate_person_types(person_types, as_of), "person_id"
    )


def validate_people(
    people: DataFrame, as_of: date, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the names, NINO and birth date of every version in one projection. Supports streaming DataFrames.

    Current employee versions also get an ``identity`` struct: version sort keys, employee number and masked names.
    """
    masked_names = [
        mask_text(col(name)).alias(alias) for name, alias in MASKED_NAMES.items()
    ]
    identity = when(
        is_current_employee(as_of),
        struct(*VERSION_ORDER, "employee_number", *masked_names),
    )
    return (
        people.withColumn("identity", identity)
        .transform(validate_names, settings.plain_surnames, settings.check_known_as)
        .transform(classify_ninos, settings.nino_refusals)
        .transform(
            classify_births,
            as_of,
            settings.age_limits,
            report_missing=settings.report_missing_births,
        )
    )


def person_issue_conditions() -> dict[str, Column]:
    """Map each flag derived from the people table to its condition on the output of ``validate_people``."""
    return {
        "has_name_issues": is_set("has_name_inconsistency"),
        "has_missing_name": is_set("has_missing_required"),
        "has_dob_issues": is_birth_date_issue(col("dob_validation_status")),
        "has_nino_issues": col("nino_validation_status") != "VALID",
    }


def build_review(findings: Findings, person_types: DataFrame, as_of: date) -> DataFrame:
    """Flag each reviewed person in every domain where any of their rows, across all versions, fails validation."""
    email_conditions = {
        "has_email_issues": col("email_validation_status").isin("INVALID", "DUPLICATE")
    }
    address_conditions = {
        "has_address_issues": has_invalid_postcode() | failed_house_number()
    }
    person_issue_aggs = [
        bit_or(condition.cast("int")).alias(name)
        for name, condition in person_issue_conditions().items()
    ]
    review = (
        filter_without_pushdown(
            findings.people,
            col("identity").isNotNull() | any_of(person_issue_conditions().values()),
        )
        .groupBy("person_id")
        .agg(F.max("identity").alias("identity"), *person_issue_aggs)
        .filter(col("identity").isNotNull())
        .select("person_id", "identity.*", *person_issue_conditions())
        .drop(*VERSION_ORDER)
        .join(_aggregate_person_types(person_types, as_of), "person_id")
    )
    issues = aggregate_issues_by_person(
        [
            (findings.emails, email_conditions),
            (findings.live_addresses, address_conditions),
        ]
    )
    review = with_review_result(
        review.join(issues, "person_id", "left"), lambda bitmask: bitmask != 0
    )
    return review.withColumn("creation_date", lit(as_of))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, which would recompute expensive columns for every reference to them."""
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def aggregate_issues_by_person(sources: Sequence[IssueSource]) -> DataFrame:
    """Return one row per person with issues, where each flag is the bitwise OR of their rows' booleans or bitmasks.

    Only failing rows are shuffled, and they are partially aggregated within each task first.
    """

    def select_failing_rows(
        df: DataFrame, issue_exprs: Mapping[str, Column]
    ) -> DataFrame:
        bitmasks = df.select(
            "person_id",
            *(expr.cast("int").alias(name) for name, expr in issue_exprs.items()),
        )
        return filter_without_pushdown(
            bitmasks, any_of(col(name) != 0 for name in issue_exprs)
        )

    all_issues = union_all(
        (select_failing_rows(df, issue_exprs) for df, issue_exprs in sources),
        fill_missing=True,
    )
    return all_issues.groupBy("person_id").agg(
        *(bit_or(name).alias(name) for name in all_issues.columns[1:])
    )


def with_review_result(
    df: DataFrame, is_issue: Callable[[Column], Column]
) -> DataFrame:
    """Convert ``aggregate_issues_by_person`` columns to Y/N flags and add a comment naming the first failing domain."""
    comment = case_when(
        (is_set(name), f"{domain} issues detected") for name, domain in FLAGS.items()
    )
    flags = {name: flag(is_issue(col(name))) for name in FLAGS}
    return df.withColumns(flags).withColumn("validation_comments", comment)


def quality_band() -> Column:
    """Map the ``quality_score`` column to Green, Yellow or Red."""
    score = col("quality_score")
    return (
        when(score >= GREEN_SCORE, "Green")
        .when(score >= YELLOW_SCORE, "Yellow")
        .when(score >= 0, "Red")
    )


def summarize_review(review: DataFrame, samples: int = 5) -> DataFrame:
    """Return one row with issue counts, quality score and band, issues by person type, and sample records with issues.

    The review is scanned twice, so pass a materialized DataFrame.
    """

    def concat_lines(name: str) -> Column:
        return null_if_empty(
            array_join(sort_array(collect_list(name))["line"], "\n")
        ).alias(name)

    records_with_issues = col("records_with_issues")
    type_line = make_struct(
        order=col("person_types"),
        line=format_string("%s: %d", "person_types", records_with_issues),
    )
    counts_by_type = review.groupBy("person_types").agg(*issue_count_exprs())
    counts_by_type = counts_by_type.select(
        *COUNTERS,
        when(records_with_issues > 0, type_line).alias("issues_by_person_type"),
    )

    sample_columns = ("person_id", "person_types", "validation_comments")
    sample_line = format_string(
        "Person ID: %d | Type: %s | Issues: %s", *sample_columns
    )
    sample_records = review.filter(has_issue()).orderBy("person_id").limit(samples)
    sample_records = sample_records.select(
        make_struct(order=col("person_id"), line=sample_line).alias("sample_records")
    )

    totals = counts_by_type.unionByName(sample_records, allowMissingColumns=True).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTERS),
        concat_lines("issues_by_person_type"),
        concat_lines("sample_records"),
    )
    return totals.withColumn("quality_score", quality_score()).select(
        "total_records",
        "records_with_issues",
        percentage(records_with_issues, col("total_records")).alias(
            "percentage_with_issues"
        ),
        "quality_score",
        quality_band().alias("quality_band"),
        *DOMAIN_COUNTERS,
        "issues_by_person_type",
        "sample_records",
    )


def diff_reviews(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per person whose review was ADDED, REMOVED or CHANGED, ignoring ``creation_date``."""
    compare_columns = [
        name for name in after.columns if name not in ("person_id", "creation_date")
    ]

    def pack_review(review: DataFrame, alias: str) -> DataFrame:
        return review.select(
            "person_id",
            struct(*compare_columns).alias(alias),
            issue_domain_count().alias(f"issues_{alias}"),
        )

    old, new = col("before"), col("after")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns)
    )
    return (
        pack_review(before, "before")
        .join(pack_review(after, "after"), "person_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "person_id",
            when(old.isNull(), "ADDED")
            .when(new.isNull(), "REMOVED")
            .otherwise("CHANGED")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            "issues_before",
            "issues_after",
        )
    )
