"""Payroll enrichment with job, department and manager details, HR reconciliation and salary analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from musterroll.functions.bands import Bands
from musterroll.functions.columns import is_set, explode_structs, make_struct
from musterroll.functions.dates import is_effective_on, years_since
from musterroll.functions.text import concat_non_empty
from musterroll.operators.point_in_time import (
    filter_current_employees,
    get_latest_versions,
)
from musterroll.scale.ordering import add_global_row_number
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged_and_measured

SALARY_RANGES = Bands(
    edges=(0, 30_000, 60_000, 90_000), labels=("0-30K", "30K-60K", "60K-90K", "90K+")
)

_DETAIL_COLUMNS = (
    "email",
    "phone_number",
    "hire_date",
    "job_title",
    "department_name",
    "salary",
    "commission_pct",
)


def _select_department_names(departments: DataFrame) -> DataFrame:
    return departments.select(
        col("organization_id").alias("department_id"),
        col("name").alias("department_name"),
    )


def with_job_and_department(
    employees: DataFrame, jobs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add ``job_title`` and ``department_name``; each is null when its join key is null or unmatched."""
    with_job_title = lookup(employees, jobs.select("job_id", "job_title"), "job_id")
    return lookup(
        with_job_title, _select_department_names(departments), "department_id"
    )


def summarize_employees(
    employees: DataFrame, jobs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return each employee with their job title, department, pay and manager's name."""
    full_name = concat_non_empty(" ", col("first_name"), col("last_name"))
    managers = employees.select(
        col("employee_id").alias("manager_id"), full_name.alias("manager_name")
    )
    enriched = with_job_and_department(
        lookup(employees, managers, "manager_id"), jobs, departments
    )
    return enriched.select(
        "employee_id", full_name.alias("full_name"), *_DETAIL_COLUMNS, "manager_name"
    )


def enrich_employees(
    employees: DataFrame, jobs: DataFrame, departments: DataFrame, as_of: date
) -> DataFrame:
    """Enrich employees with job, department, years of service, pay including commission, and salary range."""
    salary = col("salary")
    compensation = salary * (1 + coalesce("commission_pct", lit(0)))
    return with_job_and_department(employees, jobs, departments).select(
        "employee_id",
        "first_name",
        "last_name",
        *_DETAIL_COLUMNS,
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        years_since(col("hire_date"), as_of).alias("years_of_service"),
        compensation.cast("decimal(24,4)").alias("total_compensation"),
        SALARY_RANGES.label_of(salary).alias("salary_range"),
    )


def department_salaries_by_sex(
    employees: DataFrame,
    departments: DataFrame,
    people: DataFrame,
    as_of: date,
    sexes: Sequence[str] = ("F", "M", "X"),
) -> DataFrame:
    """Rank departments by mean salary rounded to two decimal places, with a mean salary column for each sex."""

    def safe_mean(salary: Column) -> Column:
        return try_divide(F.sum(salary).cast("double"), count(salary))

    salary = col("salary")
    sex_lookup = get_latest_versions(
        people.filter(is_effective_on(as_of)), "sex"
    ).withColumnRenamed("person_id", "employee_id")
    means_by_sex = {
        f"mean_salary_{code.lower()}": safe_mean(when(col("sex") == code, salary))
        for code in sexes
    }
    department_means = (
        lookup(
            employees.filter(salary.isNotNull()),
            _select_department_names(departments).dropna(),
            "department_id",
            "inner",
        )
        .join(sex_lookup, "employee_id", "left")
        .groupBy("department_name")
        .agg(
            count("*").alias("employee_count"),
            safe_mean(salary).alias("mean_salary"),
            F.round(F.sum(salary) / count("*"), 2).alias("level"),
            *(expr.alias(name) for name, expr in means_by_sex.items()),
        )
    )
    rank = F.min("place").over(Window.partitionBy("level")).alias("salary_rank")
    ranking = add_global_row_number(department_means, [desc("level")], "place")
    return ranking.select(
        "department_name", "employee_count", "mean_salary", rank, *means_by_sex
    )


def reconcile_payroll(
    employees: DataFrame, people: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per person and discrepancy between payroll and HR records on ``as_of``.

    A person may be on the payroll without being a current employee, or vice versa. People found in both sources are
    compared against their latest effective primary assignment.
    """
    payroll = employees.select(
        col("employee_id").alias("person_id"),
        struct("department_id", "job_id").alias("pay"),
    )
    employed = (
        filter_current_employees(people, as_of)
        .select("person_id")
        .distinct()
        .withColumn("employed", lit(True))
    )
    primary_assignments = assignments.filter(
        is_set("primary_flag") & is_effective_on(as_of) & col("person_id").isNotNull()
    )
    hr_struct = struct(
        "assignment_id", col("organization_id").alias("department_id"), "job_id"
    ).alias("hr")
    joined = payroll.join(employed, "person_id", "full").join(
        get_latest_versions(primary_assignments, hr_struct), "person_id", "left"
    )

    pay, hr = col("pay"), col("hr")
    missing_record_finding = (
        when(pay.isNull(), "NOT_ON_PAYROLL")
        .when(col("employed").isNull(), "NOT_EMPLOYED")
        .when(hr.isNull(), "NO_PRIMARY_ASSIGNMENT")
    )
    mismatches = [
        make_struct(
            finding=when(
                missing_record_finding.isNull() & ~pay[key].eqNullSafe(hr[key]), finding
            ),
            payroll_value=pay[key],
            hr_value=hr[key],
        )
        for key, finding in {
            "department_id": "OTHER_DEPARTMENT",
            "job_id": "OTHER_JOB",
        }.items()
    ]
    findings = explode_structs(
        [
            make_struct(
                finding=missing_record_finding, payroll_value=None, hr_value=None
            ),
            *mismatches,
        ]
    )
    return joined.select("person_id", findings).filter(col("finding").isNotNull())


def detect_salary_anomalies(
    employees: DataFrame, as_of: date, factor: float = 3.0
) -> DataFrame:
    """Flag salaries more than ``factor`` times above or below the value predicted from job and years of service.

    The model is a least-squares regression of log salary on years of service, with per-job intercepts and a shared
    slope. It has a closed form in each job's means and co-moments, so fitting takes one aggregation and no iteration.
    """
    service_years = col("service")
    log_salary = col("log_salary")
    eligible = employees.filter(
        (col("salary") > 0) & col("hire_date").isNotNull() & col("job_id").isNotNull()
    )
    eligible = eligible.withColumns(
        {"service": years_since(col("hire_date"), as_of), "log_salary": log("salary")}
    )

    # A job with a single hire date carries no information about the slope; its moments would be floating-point noise.
    has_multiple_hire_dates = F.min("hire_date") < F.max("hire_date")
    moments = eligible.groupBy("job_id").agg(
        avg(service_years).alias("mean_service"),
        avg(log_salary).alias("mean_log_salary"),
        when(has_multiple_hire_dates, regr_sxx(log_salary, service_years)).alias("sxx"),
        when(has_multiple_hire_dates, regr_sxy(log_salary, service_years)).alias("sxy"),
    )
    job_stats, slope = staged_and_measured(
        moments, "salary-model", try_divide(F.sum("sxy"), F.sum("sxx"))
    )

    expected_salary = exp(
        col("mean_log_salary") + (slope or 0.0) * (service_years - col("mean_service"))
    )
    ratio = col("salary").cast("double") / expected_salary
    return lookup(eligible, job_stats, "job_id", "inner").select(
        "employee_id",
        "salary",
        expected_salary.alias("expected_salary"),
        ratio.alias("salary_ratio"),
        ((ratio > factor) | (ratio < 1 / factor)).alias("is_outlier"),
    )
