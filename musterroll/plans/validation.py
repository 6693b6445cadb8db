"""Cleansing and validation jobs. Each publishes a table and writes audit logs without modifying its source."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterroll.operators import corrections
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans import publishing
from musterroll.plans.findings import DOMAIN_ALIASES
from musterroll.plans.run import CELL_LOG, Run
from musterroll.scale.staging import staged
from musterroll.scale.together import run_concurrently
from musterroll.sources.extract import EXTRACT_DATE
from musterroll.sources.schemas import (
    DEPARTMENTS,
    EMAILS,
    EMPLOYEES,
    JOB_HISTORY,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
)

logger = logging.getLogger(__name__)

CORRECTED_PEOPLE = "corrected_people"
CORRECTION_LOG = "correction_log"


def people_cleanse(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a working copy of the people table with names trimmed and numeric suffixes removed.

    The job fails without publishing if a cleaned suffix still contains a digit.
    """
    return publishing.publish_people(Run.start(spark, input_dir, output_dir, [PEOPLE]))


def name_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Standardize the case and spelling of every name, and flag missing names and inconsistent known-as names."""
    return publishing.publish_names(
        Run.start(spark, input_dir, output_dir, [PEOPLE], settings=settings)
    )


def email_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
) -> DataFrame:
    """Lowercase every email address and classify it as INVALID, DUPLICATE, NON_STANDARD_DOMAIN or VALID."""
    return publishing.publish_emails(
        Run.start(spark, input_dir, output_dir, [EMAILS]), domain_aliases
    )


def nino_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Standardize National Insurance numbers, validate them against the issuing rules and suggest fixes for typos."""
    return publishing.publish_ninos(
        Run.start(spark, input_dir, output_dir, [PEOPLE], settings=settings)
    )


def dob_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate birth dates against plausibility, age and hire date rules; suggest century fixes and add age bands."""
    return publishing.publish_births(
        Run.start(spark, input_dir, output_dir, [PEOPLE], as_of, settings=settings)
    )


def uk_address_cleanse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Standardize counties, repair postcodes and normalize whitespace in UK addresses, and flag incomplete ones."""
    run = Run.start(spark, input_dir, output_dir, [PERSON_ADDRESSES], settings=settings)
    return publishing.publish_uk_addresses(run)


def address_assessment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Rank current employees' active addresses by recency and check each for a house number and a valid UK postcode.

    Each invalid postcode is recorded in the cell log.
    """
    return publishing.publish_assessment(
        Run.start(spark, input_dir, output_dir, [PERSON_ADDRESSES, PEOPLE], as_of)
    )


def job_history_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag assignments with reversed dates, missing fields or overlaps, and add standardized job titles.

    The standardized titles are also published as a separate table with one row per job.
    """
    run = Run.start(
        spark, input_dir, output_dir, [JOB_HISTORY, JOBS], settings=settings
    )
    return publishing.publish_job_history(run)


def work_address_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a standardized work address for each employee without one, and return all active work addresses.

    The table is append-only, and only new rows are recorded in the cell log.
    """
    run = Run.start(spark, input_dir, output_dir, [EMPLOYEES, DEPARTMENTS])
    active_df = publishing.publish_work_addresses(run)
    target_df = run.warehouse.read(publishing.WORK_ADDRESSES)
    log_df = run.warehouse.read(CELL_LOG)
    counts = run_concurrently(
        spark,
        {"target": target_df.count, "log": log_df.count, "active": active_df.count},
    )
    logger.info(
        "%(target)d work addresses, %(active)d of them active; %(log)d entries in the cell log",
        counts,
    )
    return active_df


def corrections_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Merge the suggested NINO and birth date fixes into a corrected copy of the people table.

    The target table is created on the first run. Each fix is logged once with its old and new values, and only after
    it has been applied to the target.
    """
    run = Run.start(spark, input_dir, output_dir, [PEOPLE], as_of)
    people_df = run.extract[PEOPLE]
    warehouse = run.warehouse
    target_df = (
        warehouse.read(CORRECTED_PEOPLE)
        if CORRECTED_PEOPLE in warehouse
        else corrections.init_correction_target(people_df)
    )
    fixes_df = staged(corrections.find_fixes(people_df, as_of), "fixes")
    merged_df = warehouse.replace(
        CORRECTED_PEOPLE, corrections.merge_fixes(target_df, fixes_df)
    )

    log_df = warehouse.read(CORRECTION_LOG) if CORRECTION_LOG in warehouse else None
    entries_df = corrections.find_unlogged_fixes(
        merged_df, fixes_df, log_df
    ).withColumn("created_date", run.time)
    warehouse.append(CORRECTION_LOG, entries_df, run.run_id)
    flags_by_column = corrections.CORRECTED_FLAGS
    return merged_df.select(
        *corrections.VERSION_KEY, *flags_by_column, *flags_by_column.values()
    )
