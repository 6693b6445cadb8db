"""Build the audit logs for a full validation run without publishing the cleansed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterroll.operators import addresses, audit, births, names, ninos
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.plans.findings import ExtractFindings
from musterroll.plans.run import CELL_LOG, STEP_LOG, Run
from musterroll.scale.together import union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    DEPARTMENTS,
    EMAILS,
    EMPLOYEES,
    JOB_HISTORY,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
)


def all_steps(findings: ExtractFindings) -> DataFrame:
    """Build the step log for all cleansing jobs. The four jobs on the people table share a single scan."""
    settings = findings.settings
    as_of = findings.as_of
    people_jobs = {
        "people_cleanse": names.cleanse_people,
        "name_validation": lambda df: names.validate_names(
            df, settings.plain_surnames, settings.check_known_as
        ),
        "nino_validation": lambda df: ninos.validate_ninos(
            df, settings.nino_refusals, keep_missing=True
        ),
        "dob_validation": lambda df: births.validate_birth_dates(
            df, as_of, settings.age_limits, report_missing=True
        ),
    }
    job_results = [
        ("email_validation", findings.emails),
        ("uk_address_cleanse", findings.uk_addresses),
        ("job_history_validation", findings.assignments),
        ("job_history_validation", findings.titles),
    ]
    people_log_df = audit.build_combined_step_log(findings.extract[PEOPLE], people_jobs)
    return union_all(
        [people_log_df, *(audit.build_step_log(df, job) for job, df in job_results)]
    )


def audit_step_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    run_id: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Log how many rows each cleansing step changes or flags, with totals per field, and return those entries."""
    required_tables = [PEOPLE, EMAILS, PERSON_ADDRESSES, JOB_HISTORY, JOBS]
    run = Run.start(spark, input_dir, output_dir, required_tables, as_of, run_id)
    log_df = all_steps(ExtractFindings(run.extract, as_of, settings=settings))
    run.log_steps(log_df, run.label("all"))
    return run.warehouse.read(STEP_LOG, run.label("all")).select(*log_df.columns)


def audit_field_totals(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum the changes and flags of all cleansing steps by field, to show which fields have the most issues."""
    return audit.sum_counts_by_field(
        all_steps(ExtractFindings(Extract(spark, input_dir), as_of, settings=settings))
    )


def audit_cell_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Log the before and after values of every work address and invalid postcode, and return those entries."""
    run = Run.start(
        spark,
        input_dir,
        output_dir,
        [EMPLOYEES, DEPARTMENTS, PERSON_ADDRESSES, PEOPLE],
        as_of,
        run_id,
    )
    address_log_df = audit.build_work_address_log(
        addresses.build_work_addresses(run.extract[EMPLOYEES], run.extract[DEPARTMENTS])
    )
    postcode_log_df = audit.build_postcode_log(
        ExtractFindings(run.extract, as_of).employee_addresses
    )
    run.log_cells(address_log_df.unionByName(postcode_log_df), run.label("all"))
    return run.warehouse.read(CELL_LOG, run.label("all")).select(
        *address_log_df.columns
    )
