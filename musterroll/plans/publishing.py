"""Steps that build and publish each data quality table, either standalone or as part of the master run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from musterroll.functions.columns import is_set
from musterroll.operators import addresses, audit, emails, job_history, names
from musterroll.plans.findings import DOMAIN_ALIASES, ExtractFindings
from musterroll.plans.run import CELL_LOG, Run
from musterroll.sources.schemas import (
    DEPARTMENTS,
    EMAILS,
    EMPLOYEES,
    PEOPLE,
    PERSON_ADDRESSES,
)

WORK_ADDRESSES = "work_address_build"

# Output columns of each published table, excluding the run timestamp.
PUBLISHED_COLUMNS = {
    "people_cleanse": """
        person_id effective_start_date employee_number first_name middle_names last_name known_as
        date_of_birth national_identifier suffix""",
    "name_validation": """
        person_id effective_start_date employee_number first_name middle_names last_name known_as
        has_name_inconsistency has_missing_required""",
    "email_validation": """
        email_address_id person_id email_address email_type primary_flag date_from date_to
        is_valid_format is_duplicate email_domain standard_company_domain email_validation_status""",
    "nino_validation": """
        person_id effective_start_date employee_number national_identifier
        nino_validation_status nino_validation_message suggested_nino""",
    "dob_validation": """
        person_id effective_start_date employee_number date_of_birth
        dob_validation_status dob_validation_message adjusted_date_of_birth age_years age_group""",
    "uk_address_cleanse": """
        address_id person_id address_line1 address_line2 address_line3 town_or_city region_1 region_2 postal_code
        primary_flag is_valid_uk_postcode is_complete""",
    "address_assessment": """
        address_id person_id row_number full_address town_or_city postal_code house_number missing_house_number
        postal_code_status address_status date_from date_to""",
    "job_history_validation": """
        assignment_id person_id effective_start_date effective_end_date job_id original_title standard_title
        has_valid_dates has_overlap is_complete""",
    "dq_review": """
        person_id employee_number masked_first_name masked_middle_name masked_last_name masked_known_as
        person_type_count person_types has_name_issues has_missing_name has_email_issues has_dob_issues
        has_nino_issues has_address_issues validation_comments creation_date""",
}


def _select_published_columns(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        *PUBLISHED_COLUMNS[table].split(), *audit.get_step_flag_columns(df)
    )


def _publish(run: Run, job: str, df: DataFrame, **extra_tables: DataFrame) -> DataFrame:
    return run.publish_cleaned(job, _select_published_columns(job, df), **extra_tables)


def _build_findings(run: Run) -> ExtractFindings:
    return ExtractFindings(run.extract, run.as_of, settings=run.settings)


def publish_people(run: Run) -> DataFrame:
    suffix = col("suffix")
    validated = when(
        suffix.rlike("[0-9]"), raise_error("A cleaned suffix still holds a digit")
    ).otherwise(suffix)
    return _publish(
        run,
        "people_cleanse",
        names.cleanse_people(run.extract[PEOPLE]).withColumn("suffix", validated),
    )


def publish_names(run: Run) -> DataFrame:
    return _publish(run, "name_validation", _build_findings(run).names)


def publish_emails(
    run: Run, domain_aliases: Mapping[str, str] = DOMAIN_ALIASES
) -> DataFrame:
    return _publish(
        run,
        "email_validation",
        emails.validate_emails(run.extract[EMAILS], domain_aliases),
    )


def publish_ninos(run: Run) -> DataFrame:
    return _publish(run, "nino_validation", _build_findings(run).ninos)


def publish_births(run: Run) -> DataFrame:
    return _publish(run, "dob_validation", _build_findings(run).births)


def publish_uk_addresses(run: Run) -> DataFrame:
    return _publish(run, "uk_address_cleanse", _build_findings(run).uk_addresses)


def publish_job_history(run: Run) -> DataFrame:
    findings = _build_findings(run)
    validated_df = job_history.with_titles(findings.assignments, findings.titles)
    return _publish(
        run, "job_history_validation", validated_df, standard_job_titles=findings.titles
    )


def publish_assessment(run: Run) -> DataFrame:
    table = "address_assessment"
    active_df = addresses.employee_addresses(
        run.extract[PERSON_ADDRESSES], run.extract[PEOPLE], run.as_of
    )
    ranked_df = addresses.add_recency_row_number(
        active_df.drop("address_type", "region_1", "region_2", "country")
    )
    written_df = run.warehouse.replace(
        table, _select_published_columns(table, addresses.assess_addresses(ranked_df))
    )
    run.log_cells(audit.build_postcode_log(written_df), run.label(table))
    return written_df


def publish_work_addresses(run: Run) -> DataFrame:
    """Append addresses for employees not yet in the table as one part, then log any parts missing from the cell log.

    If a run fails between the two writes, the next run backfills the missing log entries.
    """
    warehouse = run.warehouse
    employees_df = run.extract[EMPLOYEES]
    if WORK_ADDRESSES in warehouse:
        existing_ids_df = warehouse.read(WORK_ADDRESSES).select(
            col("person_id").alias("employee_id")
        )
        employees_df = employees_df.join(existing_ids_df, "employee_id", "left_anti")
    new_addresses_df = addresses.build_work_addresses(
        employees_df, run.extract[DEPARTMENTS]
    )
    timestamped_df = new_addresses_df.withColumns(
        {"created_date": run.time, "modified_date": run.time}
    )
    warehouse.append(WORK_ADDRESSES, timestamped_df, run.label(WORK_ADDRESSES))

    for label in set(warehouse.parts(WORK_ADDRESSES)) - set(warehouse.parts(CELL_LOG)):
        run.log_cells(
            audit.build_work_address_log(warehouse.read(WORK_ADDRESSES, label)), label
        )
    active_df = warehouse.read(WORK_ADDRESSES).filter(is_set("is_active"))
    return active_df.drop("street_address", "created_date", "modified_date")


def publish_review(run: Run, review_df: DataFrame) -> DataFrame:
    return run.publish_logged(
        "dq_review", _select_published_columns("dq_review", review_df)
    )
