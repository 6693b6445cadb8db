"""Payroll reports covering jobs, reporting lines and salaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterroll.functions.bands import Bands
from musterroll.operators import explore, organisation, payroll
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import DEPARTMENTS, EMPLOYEES, JOB_HISTORY, JOBS, PEOPLE


def employee_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's job title, department, pay and manager name."""
    extract = Extract(spark, input_dir)
    return payroll.summarize_employees(
        extract[EMPLOYEES], extract[JOBS], extract[DEPARTMENTS]
    )


def management_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each reporting line to its root, reporting broken links, cycles and each manager's total span."""
    return organisation.resolve_reporting_lines(Extract(spark, input_dir)[EMPLOYEES])


def payroll_reconciliation(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Reconcile payroll with HR records, flagging people missing from either side and department or job mismatches."""
    extract = Extract(spark, input_dir)
    return payroll.reconcile_payroll(
        extract[EMPLOYEES], extract[PEOPLE], extract[JOB_HISTORY], as_of
    )


def salary_band_counts(
    spark: SparkSession,
    input_dir: str,
    edges: Sequence[float] = (0, 50_000, 80_000, 120_000),
    labels: Sequence[str] = ("Low", "Medium", "High", "Very High"),
) -> DataFrame:
    """Count the employees in each salary band. Lower bounds are exclusive and upper bounds are inclusive."""
    counts_df = explore.count_by_band(
        Extract(spark, input_dir)[EMPLOYEES], "salary", Bands(edges, labels)
    )
    return counts_df.toDF("salary_category", "band_order", "employee_count")


def salary_pivot(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rank departments by mean salary and pivot the means by sex."""
    extract = Extract(spark, input_dir)
    return payroll.department_salaries_by_sex(
        extract[EMPLOYEES], extract[DEPARTMENTS], extract[PEOPLE], as_of
    )


def salary_anomaly_model(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE, factor: float = 3.0
) -> DataFrame:
    """Model expected salary from job and tenure, and flag outliers that are likely data entry errors."""
    return payroll.detect_salary_anomalies(
        Extract(spark, input_dir)[EMPLOYEES], as_of, factor
    )
