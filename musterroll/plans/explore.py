"""Ad hoc exploration of the HR tables. Jobs are parameterised, with defaults for typical use cases."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import NumericType

from musterroll.functions.columns import column
from musterroll.operators import correlation, explore, profiling
from musterroll.operators.explore import Relation
from musterroll.plans.run import Run
from musterroll.scale.together import union_all
from musterroll.session import clone_session
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COLUMNS,
    EMPLOYEES,
    PEOPLE,
    PERSON_ADDRESSES,
    WORKER_CHILD_TABLES,
    WORKERS,
)

WORKER_RELATIONS = tuple(
    Relation(table, "worker_unique_id", WORKERS, "unique_id")
    for table in WORKER_CHILD_TABLES
)
# Columns to include in search results, by table. Unlisted tables return all columns.
SEARCH_VIEWS = {
    PERSON_ADDRESSES: (
        "address_id",
        "person_id",
        "address_line1",
        "town_or_city",
        "postal_code",
    )
}
COLUMN_RENAMES = {
    "person_id": "employee_id",
    "first_name": "given_name",
    "last_name": "family_name",
    "sex": "sex",
    "date_of_birth": "date_of_birth",
}

DEFAULT_QUERY = r"""
    WITH staff AS (
        SELECT DISTINCT worker_unique_id AS unique_id FROM assignments WHERE department_id = :dept
    ), aged AS (
        SELECT unique_id, employee_number, first_name, last_name,
               int((int(date_format(:as_of, 'yyyyMMdd')) - try_cast(replace(birth_date, '-') AS int)) div 10000) AS age
        FROM workers
        WHERE birth_date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z' AND try_cast(birth_date AS date) IS NOT NULL
    )
    SELECT aged.* FROM aged JOIN staff ON staff.unique_id = aged.unique_id WHERE age > :min_age
"""
DEFAULT_QUERY_PARAMS = {"min_age": 25, "dept": "DEP100", "as_of": EXTRACT_DATE}


def parameterized_query(
    spark: SparkSession,
    input_dir: str,
    statement: str | None = None,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the HR tables, binding ``values`` to ``:name`` parameters to prevent SQL injection.

    Tables are registered by name as temporary views in a separate session, isolated from the caller's views.
    Invalid SQL, an unbound parameter or a missing table raises an error. The default query lists a department's
    workers above a given age.
    """
    if statement is None:
        statement, values = DEFAULT_QUERY, {**DEFAULT_QUERY_PARAMS, **(values or {})}
    extract = Extract(clone_session(spark), input_dir)
    table_refs = re.findall(r"\b(?:from|join)\s+`?(\w+)", statement.lower())
    required_tables = [
        table
        for table in COLUMNS
        if table in table_refs or (table in statement.lower() and table in extract)
    ]
    for table, df in extract.tables(required_tables).items():
        df.createTempView(table)
    return extract.spark.sql(statement, args=dict(values or {}))


def explore_search(
    spark: SparkSession,
    input_dir: str,
    table: str = PERSON_ADDRESSES,
    column: str = "address_line1",
    term: str = "FLAT",
    limit: int = 50,
) -> DataFrame:
    """Search a column for a substring and return up to ``limit`` matches, ordered by the table's first column."""
    df = Extract(spark, input_dir)[table]
    projected_df = df.select(
        *dict.fromkeys([*SEARCH_VIEWS.get(table, df.columns), column])
    )
    return explore.search(projected_df, column, term, order=df.columns[0], limit=limit)


def explore_join_related(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (WORKERS, ADDRESSES, ASSIGNMENTS),
    relations: Sequence[Relation] = WORKER_RELATIONS,
    how: str = "left",
) -> DataFrame:
    """Join tables on their foreign keys into one wide table, starting from the first."""
    return explore.join_related(
        Extract(spark, input_dir).tables(tables), relations, how
    )


def explore_sample(
    spark: SparkSession,
    input_dir: str,
    seed: int = 42,
    overall: int = 5,
    per_department: int = 3,
) -> DataFrame:
    """Draw reproducible, exact-size random samples of employees, both overall and stratified by department."""
    employees_df = Extract(spark, input_dir)[EMPLOYEES].select(
        "employee_id", "salary", "department_id"
    )
    department = coalesce(col("department_id").cast("string"), lit("none"))
    overall_sample_df = explore.draw_stratified_sample(
        employees_df, "employee_id", lit("all"), overall, seed
    )
    department_sample_df = explore.draw_stratified_sample(
        employees_df, "employee_id", department, per_department, seed
    )
    return overall_sample_df.unionByName(department_sample_df).drop("department_id")


def explore_tidy(
    spark: SparkSession,
    input_dir: str,
    table: str = PEOPLE,
    condition: str = "current_employee_flag = 'Y'",
    names: Mapping[str, str] = COLUMN_RENAMES,
) -> DataFrame:
    """Filter a table, select and rename columns, and drop incomplete and duplicate rows."""
    return explore.select_and_clean(Extract(spark, input_dir)[table], condition, names)


def explore_page(
    spark: SparkSession, input_dir: str, size: int = 5, offset: int = 11
) -> DataFrame:
    """Return the first, offset, middle and last pages of the people table, with row numbers in key order."""
    sort_columns = ["person_id", "effective_start_date", "last_update_date"]
    people_df = Extract(spark, input_dir)[PEOPLE].select(
        *sort_columns, "first_name", "middle_names", "last_name"
    )
    return explore.pages(people_df, sort_columns, size, offset, number="emp_rn").drop(
        "last_update_date"
    )


def explore_group_mean(
    spark: SparkSession,
    input_dir: str,
    table: str = EMPLOYEES,
    by: str = "job_id",
    value: str = "salary",
    top: int | None = None,
) -> DataFrame:
    """Rank groups by the mean of a column. By default, rank jobs by mean salary."""
    return explore.compute_group_means(Extract(spark, input_dir)[table], by, value, top)


def table_exploration_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "lineitem",
    identifiers: Sequence[str] = (
        "l_orderkey",
        "l_partkey",
        "l_suppkey",
        "l_linenumber",
    ),
    pivot: Sequence[str] = ("l_returnflag", "l_linestatus", "l_extendedprice"),
    order: Sequence[str] = ("l_orderkey",),
    offset: int = 0,
    page_size: int = 5,
    sample_size: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Publish summary statistics, correlations, a pivot of means, a page and a sample for any flat table.

    Statistics cover all numeric columns except ``identifiers``. ``pivot`` gives the grouping, pivot and value
    columns. Returns all metrics in long format: ``section``, ``row_label``, ``column_label`` and ``figure``.
    """
    run = Run.start(spark, input_dir, output_dir, [table])
    df = run.extract[table]
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    measure_columns = [name for name in numeric_columns if name not in identifiers]
    measures_df = explore.nullify_non_finite(df, measure_columns).select(
        *map(column, measure_columns)
    )

    def draw_sample() -> DataFrame:
        sample_df = explore.draw_stratified_sample(
            df, struct("*"), lit("all"), sample_size, seed
        )
        return sample_df.drop(sample_df.columns[0])

    report_builders = {
        "cell_means": partial(
            explore.cell_means, explore.nullify_non_finite(df, pivot[2:]), *pivot
        ),
        "page": partial(explore.page, df, order, offset, page_size),
        "sample": draw_sample,
    }
    if measure_columns:
        report_builders["statistics"] = partial(profiling.numeric_summary, measures_df)
    if len(measure_columns) > 1:
        report_builders["correlations"] = partial(
            correlation.pearson_and_spearman, measures_df
        )
    published = run.publish_together(
        {f"{table}_{name}": builder for name, builder in report_builders.items()}
    )
    reports = dict(zip(report_builders, published.values(), strict=True))
    means_df = reports["cell_means"]
    run.warehouse.replace(
        f"{table}_pivot",
        explore.pivot_means(means_df, "row_label", "column_label", None, "figure"),
    )

    metric_dfs = [means_df.select(lit("pivot").alias("section"), "*")]
    if measure_columns:
        stats_df = reports["statistics"].withColumnRenamed("column_name", "row_label")
        stats_df = stats_df.withColumn("section", lit("numeric"))
        metric_dfs.append(
            stats_df.unpivot(["section", "row_label"], None, "column_label", "figure")
        )
    if len(measure_columns) > 1:
        corr_df = reports["correlations"].withColumnsRenamed(
            {"column_a": "row_label", "column_b": "column_label"}
        )
        metric_dfs.append(
            corr_df.unpivot(
                ["row_label", "column_label"],
                ["pearson", "spearman"],
                "section",
                "figure",
            )
        )
    return union_all(metric_dfs)
