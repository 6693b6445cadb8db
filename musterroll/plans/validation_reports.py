"""Read-only reports on individual validation domains of the person tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterroll.operators import (
    addresses,
    births,
    emails,
    job_history,
    names,
    ninos,
    point_in_time,
)
from musterroll.plans.findings import ExtractFindings
from musterroll.scale.together import union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    EMAILS,
    JOB_HISTORY,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
    WORKERS,
)

_PERSON_VERSION_COLUMNS = ("person_id", "effective_start_date", "employee_number")


def name_optional_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often the middle name and known-as name are populated in the people table."""
    return names.compute_optional_name_coverage(Extract(spark, input_dir)[PEOPLE])


def mask_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mask all names in the people table so it can be shared with users who are not authorized to see them."""
    return names.mask_names(Extract(spark, input_dir)[PEOPLE]).select(
        *_PERSON_VERSION_COLUMNS, *names.MASKED_NAMES.values()
    )


def email_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List email addresses shared by multiple people, with their occurrence counts."""
    return emails.shared_emails(Extract(spark, input_dir)[EMAILS])


def nino_typo_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List National Insurance numbers that have letters in place of digits, with suggested corrections."""
    typos_df = ninos.find_nino_typos(Extract(spark, input_dir)[PEOPLE])
    return typos_df.select(
        *_PERSON_VERSION_COLUMNS, "original_nino", "suggested_nino", "hints"
    )


def nino_shared_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List valid National Insurance numbers shared by multiple people."""
    return ninos.find_shared_ninos(Extract(spark, input_dir)[PEOPLE])


def dob_transposition(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List workers with unparseable birth dates, with a corrected date where the day and month are transposed."""
    unparseable_df = births.find_unparseable_birth_dates(
        Extract(spark, input_dir)[WORKERS], as_of
    )
    return unparseable_df.select(
        "unique_id",
        "employee_number",
        "birth_date",
        "dob_validation_status",
        "adjusted_date_of_birth",
    )


def dob_band_distribution(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the age band distribution of records with a valid birth date."""
    return births.compute_age_band_distribution(
        births.validate_birth_dates(Extract(spark, input_dir)[PEOPLE], as_of)
    )


def dob_correction_report(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List birth dates that appear a century too early, with the suggested date and the original and corrected ages."""
    return births.get_century_corrections(
        births.validate_birth_dates(Extract(spark, input_dir)[PEOPLE], as_of), as_of
    )


def address_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the first line of each address into building number, flat or unit, and street."""
    lines_df = Extract(spark, input_dir)[PERSON_ADDRESSES].select(
        "address_id", "address_line1"
    )
    return addresses.split_address_line(lines_df, "address_line1").drop("address_line1")


def address_town_stats(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count employee addresses with an invalid postcode or a missing house number, by town."""
    return addresses.compute_town_statistics(
        ExtractFindings(Extract(spark, input_dir), as_of).employee_addresses
    )


def job_title_change_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List job titles changed by standardization, with the number of assignment rows each change affects."""
    extract = Extract(spark, input_dir)
    return job_history.count_title_changes(
        extract[JOB_HISTORY], job_history.standardize_titles(extract[JOBS])
    )


def employment_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List date ranges in each person's job history that are not covered by a primary assignment."""
    return job_history.find_gaps(Extract(spark, input_dir)[JOB_HISTORY])


def person_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every change to a person's last name, National Insurance number or birth date."""
    tracked_columns = ["last_name", "national_identifier", "date_of_birth"]
    return point_in_time.find_field_changes(
        Extract(spark, input_dir)[PEOPLE], tracked_columns
    )


def version_continuity(spark: SparkSession, input_dir: str) -> DataFrame:
    """List gaps and overlaps in person and assignment versions, which drop or duplicate rows in as-of reports."""
    extract = Extract(spark, input_dir)
    return union_all(
        point_in_time.find_gaps_and_overlaps(extract[table], key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in {PEOPLE: "person_id", JOB_HISTORY: "assignment_id"}.items()
    )
