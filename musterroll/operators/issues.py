"""Issue-level reports, counts and remediation worklists for data stewards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    when,
)

from musterroll.functions.births import is_birth_date_issue
from musterroll.functions.columns import any_of, is_set
from musterroll.functions.ratios import percent_of_total
from musterroll.functions.text import mask_text
from musterroll.operators.addresses import (
    REQUIRED_ADDRESS_COLUMNS,
    failed_house_number,
    has_invalid_postcode,
)
from musterroll.operators.review import Findings, has_issue
from musterroll.scale.skew import lookup
from musterroll.scale.together import union_all

_IDENTITY_COLUMNS = (
    "person_id",
    "employee_number",
    "masked_first_name",
    "masked_last_name",
)


def describe_issues(findings: Findings, *, mask_suggestions: bool = False) -> DataFrame:
    """Return ``person_id``, ``issue_type`` and ``issue_description`` for every row that fails validation."""

    def select_issues(
        df: DataFrame, domain: str, is_invalid: Column, detail: Column
    ) -> DataFrame:
        issue_type = lit(f"{domain} issue:")
        description = concat_ws(" ", issue_type, detail)
        return df.filter(is_invalid).select(
            "person_id",
            issue_type.alias("issue_type"),
            description.alias("issue_description"),
        )

    name_missing = is_set("has_missing_required")
    name_detail = when(name_missing, "Missing required fields.").otherwise(
        "Inconsistent name fields."
    )

    email_status = col("email_validation_status")

    missing_fields = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in REQUIRED_ADDRESS_COLUMNS)
    )
    incomplete_message = concat(lit("Incomplete address ("), missing_fields, lit(")."))
    address_detail = when(missing_fields != "", incomplete_message).otherwise(
        "Invalid UK postcode."
    )

    has_dob_issue = is_birth_date_issue(col("dob_validation_status"))

    suggestion = (
        mask_text(col("suggested_nino")) if mask_suggestions else col("suggested_nino")
    )
    nino_detail = concat_ws(" Suggested: ", "nino_validation_message", suggestion)

    return union_all(
        [
            select_issues(
                findings.names,
                "Name",
                name_missing | is_set("has_name_inconsistency"),
                name_detail,
            ),
            select_issues(
                findings.emails, "Email", email_status != "VALID", email_status
            ),
            select_issues(
                findings.uk_addresses, "Address", ~is_set("is_complete"), address_detail
            ),
            select_issues(
                findings.births, "DOB", has_dob_issue, col("dob_validation_message")
            ),
            select_issues(
                findings.ninos,
                "NINO",
                col("nino_validation_status") != "VALID",
                nino_detail,
            ),
        ]
    )


def consolidate_issues(issues: DataFrame, reviewed_people: DataFrame) -> DataFrame:
    """Return the issues of reviewed people, enriched with employee number and masked name."""
    enriched = lookup(
        issues.drop("issue_type"),
        reviewed_people.select(*_IDENTITY_COLUMNS),
        "person_id",
        "inner",
        costly=True,
    )
    return enriched.select(*_IDENTITY_COLUMNS, "issue_description")


def count_per_person(issues: DataFrame, reviewed_people: DataFrame) -> DataFrame:
    """Count issues per reviewed person, omitting people with none."""
    counts = issues.groupBy("person_id").agg(count("*").alias("issue_count"))
    return reviewed_people.select(*_IDENTITY_COLUMNS).join(counts, "person_id")


def count_by_type(issues: DataFrame, reviewed_people: DataFrame) -> DataFrame:
    """Return the count and percentage of issues by type for reviewed people."""
    return (
        issues.groupBy("person_id", "issue_type")
        .count()
        .join(reviewed_people.select("person_id"), "person_id")
        .groupBy("issue_type")
        .agg(F.sum("count").alias("issue_count"))
        .withColumn("percentage", percent_of_total("issue_count"))
    )


def count_statuses(findings: Findings) -> DataFrame:
    """Return the count and percentage of rows by status within each validation domain."""
    name_status = (
        when(is_set("has_missing_required"), "MISSING")
        .when(is_set("has_name_inconsistency"), "INCONSISTENT")
        .otherwise("VALID")
    )
    domains = {
        "name": (findings.names, name_status),
        "email": (findings.emails, col("email_validation_status")),
        "nino": (findings.ninos, col("nino_validation_status")),
        "dob": (findings.births, col("dob_validation_status")),
        "postcode": (findings.employee_addresses, col("postal_code_status")),
    }
    statuses = union_all(
        df.select(lit(domain).alias("domain_name"), status.alias("status"))
        for domain, (df, status) in domains.items()
    )
    counts = statuses.groupBy("domain_name", "status").agg(
        count("*").alias("record_count")
    )
    return counts.withColumn(
        "percentage", percent_of_total("record_count", "domain_name")
    )


def assign_to_worklists(
    df: DataFrame, id_col: str, detail_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record and matching worklist. ``conditions`` maps worklist names to predicates."""
    worklist = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return (
        df.filter(any_of(conditions.values()))
        .select(
            worklist.alias("worklist"),
            col(id_col).alias("record_id"),
            "person_id",
            col(detail_col).cast("string").alias("detail"),
        )
        .filter(col("worklist").isNotNull())
    )


def build_worklists(findings: Findings, review: DataFrame) -> DataFrame:
    """Combine all standard worklists into one table. A record may appear in several worklists."""
    email_status, nino_status, dob_status = (
        col(f"{domain}_validation_status") for domain in ("email", "nino", "dob")
    )
    name_rules = {
        "missing_name": is_set("has_missing_required"),
        "inconsistent_name": is_set("has_name_inconsistency"),
    }
    email_rules = {
        "invalid_email": email_status == "INVALID",
        "duplicate_email": email_status == "DUPLICATE",
        "non_standard_domain": email_status == "NON_STANDARD_DOMAIN",
    }
    nino_rules = {
        "invalid_nino": nino_status == "INVALID",
        "administrative_nino": nino_status.isin("ADMINISTRATIVE", "TEMPORARY"),
    }
    dob_rules = {"hire_date_conflict": dob_status.isin("CROSS_ERROR", "CROSS_WARNING")}
    uk_address_rules = {
        "incomplete_uk_address": ~is_set("is_complete"),
        "invalid_uk_postcode": ~is_set("is_valid_uk_postcode"),
    }
    employee_address_rules = {
        "missing_house_number": failed_house_number(),
        "invalid_postcode": has_invalid_postcode(),
    }
    assignment_rules = {
        "invalid_assignment_dates": ~is_set("has_valid_dates"),
        "incomplete_assignment": ~is_set("is_complete"),
        "overlapping_assignment": is_set("has_overlap"),
    }
    return union_all(
        [
            assign_to_worklists(
                findings.names, "person_id", "employee_number", name_rules
            ),
            assign_to_worklists(
                findings.emails, "email_address_id", "email_address", email_rules
            ),
            assign_to_worklists(
                findings.ninos, "person_id", "national_identifier", nino_rules
            ),
            assign_to_worklists(
                findings.births, "person_id", "dob_validation_message", dob_rules
            ),
            assign_to_worklists(
                findings.uk_addresses, "address_id", "postal_code", uk_address_rules
            ),
            assign_to_worklists(
                findings.employee_addresses,
                "address_id",
                "full_address",
                employee_address_rules,
            ),
            assign_to_worklists(
                findings.assignments,
                "assignment_id",
                "effective_start_date",
                assignment_rules,
            ),
            assign_to_worklists(
                review,
                "person_id",
                "validation_comments",
                {"flagged_review": has_issue()},
            ),
        ]
    )
