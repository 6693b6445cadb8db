"""Workforce reports built from the worker files and the effective-dated person tables."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from musterroll.functions.columns import sum_of
from musterroll.operators import point_in_time, workforce
from musterroll.plans.checks import publish_integrity_audit
from musterroll.plans.run import Run
from musterroll.plans.transfer import worker_files_load
from musterroll.scale.together import run_concurrently, union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COLUMNS,
    COMMUNICATIONS,
    EMAILS,
    JOB_HISTORY,
    PEOPLE,
    PERSON_ADDRESSES,
    WORKER_TABLES,
    WORKERS,
)
from musterroll.sources.warehouse import read_parquet_table


def workforce_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Publish all twelve workforce reports from the same input snapshot and return their row counts."""
    run = Run.start(spark, input_dir, output_dir, WORKER_TABLES, as_of)
    return run.row_counts(
        _publish_reports(run, run.extract.tables(WORKER_TABLES)), "report_name"
    )


def worker_load_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    already_loaded: bool = False,
) -> DataFrame:
    """Load the four worker exports, then publish the integrity audit and all twelve reports from the loaded tables.

    With ``already_loaded``, ``input_dir`` must be the output of a previous load, and no CSV files are read. Returns the
    row count and null count for each report.
    """
    run = Run.start(spark, input_dir, output_dir, as_of=as_of)
    if not already_loaded:
        worker_files_load(spark, input_dir, run.warehouse.folder)
    tables_dir = input_dir if already_loaded else run.warehouse.folder

    def read_as_strings(table: str) -> DataFrame:
        df = read_parquet_table(spark, f"{tables_dir}/{table}", COLUMNS[table])
        return df.select(*(col(name).cast("string") for name in COLUMNS[table]))

    tables = run_concurrently(
        spark, {table: partial(read_as_strings, table) for table in WORKER_TABLES}
    )
    tasks = {
        "reports": partial(_publish_reports, run, tables),
        "audit": partial(publish_integrity_audit, run, tables),
    }
    reports, audit_df = run_concurrently(spark, tasks).values()
    return union_all(
        report_df.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            sum_of(
                count_if(col(column).isNull()) for column in report_df.columns
            ).alias("null_cells"),
        )
        for name, report_df in (reports | {"worker_integrity_audit": audit_df}).items()
    )


def _publish_reports(run: Run, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    (workers_df, addresses_df, assignments_df, contacts_df), as_of = (
        map(tables.get, WORKER_TABLES),
        run.as_of,
    )
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "worker_directory": lambda: workforce.build_worker_directory(
            workers_df
        ).orderBy("row_position"),
        "worker_complete_profile": lambda: workforce.build_complete_profiles(
            workers_df, addresses_df, contacts_df, assignments_df, as_of
        ),
        "worker_contacts": lambda: workforce.list_contacts(workers_df, contacts_df),
        "worker_addresses": lambda: workforce.list_addresses(workers_df, addresses_df),
        "worker_assignments": lambda: workforce.list_assignments(
            workers_df, assignments_df
        ),
        "worker_demographics": lambda: workforce.summarize_demographics(
            workers_df, as_of
        ),
        "assignment_statistics": lambda: workforce.assignment_statistics(
            assignments_df
        ),
        "contact_method_stats": lambda: workforce.count_contacts_by_type(contacts_df),
        "geographic_distribution": lambda: workforce.geographic_distribution(
            addresses_df
        ),
        "department_age_distribution": lambda: workforce.summarize_department_ages(
            workers_df, assignments_df, as_of
        ),
        "department_nationality_mix": lambda: workforce.count_department_nationalities(
            workers_df, assignments_df, as_of
        ),
        "country_contact_mix": lambda: workforce.count_contacts_by_country(
            addresses_df, contacts_df, as_of
        ),
    }
    return run.publish_together(report_builders)


def worker_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all workers with row numbers assigned in alphabetical order."""
    return workforce.build_worker_directory(Extract(spark, input_dir)[WORKERS])


def worker_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each worker's name and contact details."""
    extract = Extract(spark, input_dir)
    return workforce.list_contacts(extract[WORKERS], extract[COMMUNICATIONS])


def worker_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each worker's name and addresses."""
    extract = Extract(spark, input_dir)
    return workforce.list_addresses(extract[WORKERS], extract[ADDRESSES])


def worker_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each worker's name and past, current and future assignments."""
    extract = Extract(spark, input_dir)
    return workforce.list_assignments(extract[WORKERS], extract[ASSIGNMENTS])


def worker_complete_profile(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List each worker's name with every combination of their unexpired addresses, contacts and assignments."""
    tables = Extract(spark, input_dir).tables(
        [WORKERS, ADDRESSES, COMMUNICATIONS, ASSIGNMENTS]
    )
    return workforce.build_complete_profiles(*tables.values(), as_of)


def worker_demographics(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute worker count and mean age by nationality, sex and marital status."""
    return workforce.summarize_demographics(Extract(spark, input_dir)[WORKERS], as_of)


def assignment_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute worker and assignment counts and the mean, min, max and median assignment duration by department."""
    return workforce.assignment_statistics(Extract(spark, input_dir)[ASSIGNMENTS])


def contact_method_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count how often each contact method is used and how often it is marked as primary."""
    return workforce.count_contacts_by_type(Extract(spark, input_dir)[COMMUNICATIONS])


def geographic_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count workers and addresses by country and state."""
    return workforce.geographic_distribution(Extract(spark, input_dir)[ADDRESSES])


def department_age_distribution(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute headcount and mean, min and max age by department, using unexpired assignments."""
    extract = Extract(spark, input_dir)
    return workforce.summarize_department_ages(
        extract[WORKERS], extract[ASSIGNMENTS], as_of
    )


def department_nationality_mix(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the nationality distribution by department, using unexpired assignments."""
    extract = Extract(spark, input_dir)
    return workforce.count_department_nationalities(
        extract[WORKERS], extract[ASSIGNMENTS], as_of
    )


def country_contact_mix(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the contact method distribution by country of residence."""
    extract = Extract(spark, input_dir)
    return workforce.count_contacts_by_country(
        extract[ADDRESSES], extract[COMMUNICATIONS], as_of
    )


def active_workers_as_of(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List employees and their active assignments as of the given date."""
    extract = Extract(spark, input_dir)
    return point_in_time.get_active_workers(
        extract[PEOPLE], extract[JOB_HISTORY], as_of
    )


def _get_records_as_of(
    extract: Extract, table: str, as_of: date, persons: DataFrame | None
) -> DataFrame:
    if persons is None:
        persons = point_in_time.get_active_persons(
            extract[PEOPLE], extract[JOB_HISTORY], as_of
        )
    return point_in_time.filter_effective_for_persons(extract[table], persons, as_of)


def addresses_as_of(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Return the addresses effective on ``as_of`` for ``persons`` (default: active workers)."""
    effective_df = _get_records_as_of(
        Extract(spark, input_dir), PERSON_ADDRESSES, as_of, persons
    )
    return effective_df.select(
        "address_id",
        "person_id",
        "address_type",
        "address_line1",
        "town_or_city",
        "postal_code",
        "country",
    )


def contacts_as_of(
    spark: SparkSession,
    input_dir: str,
    as_of: date = EXTRACT_DATE,
    persons: DataFrame | None = None,
) -> DataFrame:
    """Return the email contacts effective on ``as_of`` for ``persons`` (default: active workers)."""
    effective_df = _get_records_as_of(Extract(spark, input_dir), EMAILS, as_of, persons)
    contacts_df = effective_df.select(
        "email_address_id", "person_id", "email_type", "email_address", "primary_flag"
    )
    return contacts_df.toDF(
        "contact_id", "person_id", "contact_type", "contact_value", "primary_flag"
    )


def monthly_headcount(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE, months: int = 60
) -> DataFrame:
    """Compute month-end active headcount by department for the ``months`` months before the month of ``as_of``."""
    extract = Extract(spark, input_dir)
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return point_in_time.compute_month_end_headcount(
        extract[PEOPLE], extract[JOB_HISTORY], date(year, month + 1, 1), months
    )
