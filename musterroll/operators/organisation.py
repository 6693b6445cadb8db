"""Data quality metrics by department, rollups over the organisation hierarchy, and employee reporting lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    sort_array,
    struct,
    when,
)

from musterroll.functions.columns import is_set, or_zero
from musterroll.functions.dates import is_effective_on
from musterroll.operators.review import COUNTERS, issue_count_exprs, quality_score
from musterroll.scale.graphs import find_ancestors, traverse_parent_chains
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged


def get_department_memberships(
    assignments: DataFrame, departments: DataFrame, as_of: date
) -> DataFrame:
    """Return the known ``departments`` in which each person has a primary employee assignment on ``as_of``.

    Array size is bounded by the department table, regardless of how many assignment rows a person has.
    """
    primary_assignments = assignments.filter(
        is_set("primary_flag")
        & (col("assignment_type") == "E")
        & is_set("effective_latest_change")
        & is_effective_on(as_of)
    ).select("person_id", "organization_id")
    matched = lookup(
        primary_assignments,
        departments.select("organization_id"),
        "organization_id",
        "inner",
    )
    return matched.groupBy("person_id").agg(
        sort_array(collect_set("organization_id")).alias("departments")
    )


def count_by_unit(
    review: DataFrame, members: DataFrame, units: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate issue counts by unit (a group of departments), counting each person once per unit.

    ``units`` maps ``organization_id`` to the unit's key columns; a department may belong to several units. People with
    the same departments are pre-aggregated into cohorts, so units are joined to cohort totals rather than person rows.
    """
    unit_cols = [name for name in units.columns if name != "organization_id"]
    cohorts = (
        review.join(members, "person_id")
        .groupBy("departments", *by)
        .agg(F.min("person_id").alias("cohort"), *issue_count_exprs())
        .select(
            "cohort", *by, *COUNTERS, explode("departments").alias("organization_id")
        )
    )
    return (
        lookup(cohorts, units, "organization_id", "inner", costly=True)
        .groupBy(*unit_cols, *by, "cohort")
        .agg(*(F.max(name).alias(name) for name in COUNTERS))
        .groupBy(*unit_cols, *by)
        .agg(*(F.sum(name).alias(name) for name in COUNTERS))
    )


def department_quality(
    review: DataFrame, members: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the quality score by department name and parent, excluding sub-departments."""
    units = departments.select(
        "organization_id",
        col("name").alias("department_name"),
        "parent_organization_id",
    )
    return count_by_unit(review, members, units).select(
        "department_name",
        "parent_organization_id",
        "total_records",
        quality_score().alias("department_quality_score"),
        "name_issues",
        "email_issues",
    )


def department_trend(
    history: DataFrame, members: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the quality score by department name and review date, using the same membership for all dates."""
    units = departments.select("organization_id", col("name").alias("department_name"))
    return count_by_unit(history, members, units, by=["creation_date"]).select(
        "department_name",
        col("creation_date").alias("validation_date"),
        "total_records",
        quality_score().alias("department_quality_score"),
    )


def quality_rollup(
    review: DataFrame, members: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the quality score of each department, including all of its descendants."""
    ancestors = find_ancestors(
        departments.select("organization_id", "parent_organization_id").toDF(
            "node", "parent"
        )
    )
    subtree_sizes = ancestors.groupBy("ancestor").agg(
        count("*").alias("subtree_departments")
    )
    counts = count_by_unit(
        review, members, ancestors.withColumnRenamed("node", "organization_id")
    )
    totals = subtree_sizes.join(counts, "ancestor", "left").withColumnRenamed(
        "ancestor", "organization_id"
    )
    return departments.join(totals, "organization_id").select(
        "organization_id",
        col("name").alias("department_name"),
        "subtree_departments",
        or_zero("total_records"),
        or_zero("records_with_issues"),
        quality_score().alias("quality_score"),
    )


def resolve_reporting_lines(employees: DataFrame) -> DataFrame:
    """Return each employee's reporting chain status (OK, BROKEN or LOOP), root, depth and report counts.

    Most employees have no reports, so the traversal covers only managers, each weighted by their direct report
    count. All other employees inherit their manager's chain.
    """
    employee_id = col("employee_id")
    manager_id = col("manager_id")
    edges = employees.select(employee_id, manager_id)
    report_counts = edges.groupBy(manager_id.alias("node")).agg(
        count("*").alias("weight"),
        count_if(employee_id != manager_id).alias("direct_reports"),
    )
    managers = staged(
        edges.join(report_counts, employee_id == col("node")).drop("employee_id"),
        "managers",
    )
    parents = managers.select(
        col("node").alias("manager_id"), col("node").alias("parent")
    )
    chains = traverse_parent_chains(
        lookup(managers, parents, "manager_id").withColumn(
            "mark", manager_id.isNotNull()
        )
    )
    chains = staged(
        chains.join(managers.select("node", "direct_reports"), "node"), "manager-lines"
    )

    manager_chains = chains.select(
        col("node").alias("manager_id"),
        struct("top", "depth", "top_mark").alias("line"),
    )
    # A manager in a cycle is their own indirect report, so exclude them from their own total.
    total_reports = (col("reach") - col("on_loop").cast("int")).alias("total_reports")
    report_totals = chains.select(
        col("node").alias("employee_id"), "direct_reports", total_reports
    )

    is_root = col("line").isNull()
    is_broken = when(is_root, manager_id.isNotNull()).otherwise(col("line.top_mark"))
    return (
        lookup(edges, manager_chains, "manager_id")
        .join(report_totals, "employee_id", "left")
        .select(
            "employee_id",
            when(is_broken, "BROKEN")
            .when(~is_broken, "OK")
            .otherwise("LOOP")
            .alias("chain_status"),
            when(is_root, employee_id)
            .otherwise(col("line.top"))
            .alias("top_employee_id"),
            when(is_root, 0)
            .otherwise(col("line.depth") + 1)
            .cast("int")
            .alias("chain_depth"),
            or_zero("direct_reports"),
            or_zero("total_reports"),
        )
    )
