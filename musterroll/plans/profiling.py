"""Data profiling for the HR tables. Jobs that take table names accept any flat Parquet table in the input directory."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, datediff, when

from musterroll.functions.columns import column
from musterroll.functions.dates import OPEN_END_DATE, days_since
from musterroll.operators import association, correlation, kendall, profiling
from musterroll.operators.integrity import CHILD_COUNTS
from musterroll.plans.run import Run
from musterroll.scale.together import run_concurrently, union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    COMMUNICATIONS,
    EMAILS,
    EMPLOYEES,
    JOB_HISTORY,
    PEOPLE,
    PERSON_ADDRESSES,
    PERSON_TABLES,
    WORKER_TABLES,
    WORKERS,
)

logger = logging.getLogger(__name__)

# Free-text columns, and columns whose values should be unique to each person.
FREE_TEXT_COLUMNS = {
    COMMUNICATIONS: ("contact_value",),
    WORKERS: ("first_name", "last_name"),
}
PERSONAL_IDENTIFIER_COLUMNS = {
    PEOPLE: ("national_identifier",),
    EMAILS: ("email_address",),
    COMMUNICATIONS: ("contact_value",),
}
# Low-cardinality code columns in the job history table.
ASSIGNMENT_CATEGORICAL_COLUMNS = (
    "assignment_status_type_id",
    "assignment_type",
    "business_group_id",
    "grade_id",
    "primary_flag",
)


def profile_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = (*WORKER_TABLES, PEOPLE, EMPLOYEES),
) -> DataFrame:
    """Profile every column of the given tables: data type, missing values, distinct values and string lengths.

    Each profile is published under a name that includes the run timestamp. Tables that cannot be profiled are logged
    and skipped; the job fails only if no table can be profiled.
    """
    run = Run.start(spark, input_dir, output_dir)

    def try_publish_profile(table: str) -> DataFrame | Exception:
        try:
            return _publish_profile(run, table)
        except Exception as error:
            logger.exception("Could not profile %s", table)
            return error

    results = list(
        run_concurrently(
            spark, {table: partial(try_publish_profile, table) for table in tables}
        ).values()
    )
    if profile_dfs := [result for result in results if isinstance(result, DataFrame)]:
        return union_all(profile_dfs)
    raise ExceptionGroup("No table could be profiled", results)


def _publish_profile(run: Run, table: str) -> DataFrame:
    profile_df = profiling.profile_columns(run.extract.as_found([table]))
    profile_df = run.warehouse.replace(f"profile_{table}_{run.run_id}", profile_df)
    columns_with_nulls_expr = collect_list(
        when(col("null_count") > 0, col("column_name"))
    )
    row_count, columns_with_nulls = profile_df.agg(
        F.max("total_rows"), columns_with_nulls_expr
    ).first()
    if not row_count:
        logger.warning("%s is empty", table)
    if columns_with_nulls:
        logger.warning(
            "%s has missing values in %s", table, ", ".join(sorted(columns_with_nulls))
        )
    return profile_df


def profile_table_inventory(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (*PERSON_TABLES, *WORKER_TABLES),
) -> DataFrame:
    """Count the rows, distinct rows, distinct keys and columns of each table."""
    return profiling.build_table_inventory(Extract(spark, input_dir).as_found(tables))


def profile_key_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct workers and distinct type or number values in each worker child table."""
    type_columns = {
        table: type_column for table, (type_column, _) in CHILD_COUNTS.items()
    }
    return profiling.compute_key_coverage(
        Extract(spark, input_dir).tables(type_columns), "worker_unique_id", type_columns
    )


def profile_top_values(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (PEOPLE, PERSON_ADDRESSES),
    limit: int = 10,
) -> DataFrame:
    """Return the most frequent values in each string column, with their relative frequencies."""
    return profiling.get_top_values(Extract(spark, input_dir).as_found(tables), limit)


def _select_columns(
    extract: Extract, columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        table: extract[table].select(*column_names)
        for table, column_names in columns.items()
    }


def profile_characters(
    spark: SparkSession,
    input_dir: str,
    columns: Mapping[str, Sequence[str]] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Compute character frequencies in the given string columns to detect unexpected and invisible characters."""
    return profiling.count_characters(
        _select_columns(Extract(spark, input_dir), columns)
    )


def profile_missing_patterns(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (PEOPLE, PERSON_ADDRESSES),
) -> DataFrame:
    """Count the rows for each combination of columns with missing values."""
    return profiling.profile_null_patterns(Extract(spark, input_dir).as_found(tables))


def profile_missing_correlations(
    spark: SparkSession, input_dir: str, table: str = PERSON_ADDRESSES
) -> DataFrame:
    """Compute nullity correlations to show which columns tend to be missing together."""
    return profiling.compute_null_correlations(Extract(spark, input_dir)[table])


def _build_pay_features(
    spark: SparkSession, input_dir: str, as_of: date, *codes: str
) -> DataFrame:
    service_days = days_since(col("hire_date"), as_of).alias("service_days")
    categorical_columns = [col(name).cast("string") for name in codes]
    return Extract(spark, input_dir)[EMPLOYEES].select(
        "commission_pct", "salary", service_days, *categorical_columns
    )


def profile_numeric(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute exact count, mean, dispersion, min, max and quartiles for commission, salary and days of service."""
    return profiling.numeric_summary(_build_pay_features(spark, input_dir, as_of))


def profile_correlations(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute Pearson and Spearman correlations between commission, salary and days of service."""
    return correlation.pearson_and_spearman(
        _build_pay_features(spark, input_dir, as_of)
    )


def profile_kendall(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute exact Kendall rank correlations between commission, salary and days of service."""
    return kendall.kendall_tau(_build_pay_features(spark, input_dir, as_of))


def profile_correlation_matrix(
    spark: SparkSession,
    input_dir: str,
    table: str = JOB_HISTORY,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute exact Pearson, Spearman and Kendall correlations between the numeric and date columns of any table."""
    df = Extract(spark, input_dir).as_found([table])[table]
    numeric_df = correlation.select_correlatable_columns(
        df.select(*map(column, columns or df.columns))
    )
    if len(numeric_df.columns) < 2:
        raise ValueError(
            f"A correlation needs two columns of numbers or dates, which {table} does not give"
        )
    methods = {
        "linear": correlation.pearson_and_spearman,
        "kendall": kendall.kendall_tau,
    }
    pearson_spearman_df, kendall_df = run_concurrently(
        spark, {name: partial(method, numeric_df) for name, method in methods.items()}
    ).values()
    return pearson_spearman_df.join(kendall_df, ["column_a", "column_b", "pair_count"])


def profile_associations(
    spark: SparkSession,
    input_dir: str,
    table: str = JOB_HISTORY,
    columns: Sequence[str] = (*ASSIGNMENT_CATEGORICAL_COLUMNS, "job_id", "location_id"),
) -> DataFrame:
    """Measure the association between each pair of categorical columns using Cramer's V."""
    return association.cramers_v(
        Extract(spark, input_dir)[table].select(*sorted(columns))
    )


def profile_phi_k(
    spark: SparkSession,
    input_dir: str,
    table: str = JOB_HISTORY,
    columns: Sequence[str] = ASSIGNMENT_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the phi-k correlation for each pair of categorical columns."""
    return association.phi_k(Extract(spark, input_dir)[table].select(*sorted(columns)))


def profile_mixed_associations(
    spark: SparkSession, input_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute pairwise associations between pay, tenure, job and department, choosing the measure by column type."""
    return association.compute_mixed_associations(
        _build_pay_features(spark, input_dir, as_of, "job_id", "department_id")
    )


def profile_distinct_approx(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = (JOB_HISTORY, PEOPLE)
) -> DataFrame:
    """Compute approximate distinct counts for every column, for fast profiling of the largest tables."""
    return profiling.estimate_distinct(Extract(spark, input_dir).as_found(tables))


def profile_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute duration quartiles of ended assignments by department, over the full job history."""
    start_date = col("effective_start_date")
    end_date = col("effective_end_date")
    ended_df = Extract(spark, input_dir)[JOB_HISTORY].filter(
        (start_date <= end_date) & (end_date < OPEN_END_DATE)
    )
    return profiling.compute_group_quartiles(
        ended_df.withColumn("days", datediff(end_date, start_date)),
        "organization_id",
        "days",
    )


def placeholder_values_approx(
    spark: SparkSession,
    input_dir: str,
    columns: Mapping[str, Sequence[str]] = PERSONAL_IDENTIFIER_COLUMNS,
    share: float = 0.002,
) -> DataFrame:
    """Detect likely placeholders: frequent identifier and contact values that should be unique to one person."""
    return profiling.find_frequent_values(
        _select_columns(Extract(spark, input_dir), columns), share
    )
