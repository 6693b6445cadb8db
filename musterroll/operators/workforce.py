"""Listings and aggregations over the four worker tables. Dates are stored as strings; invalid ones count as null."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    percentile,
    spark_partition_id,
)

from musterroll.functions.columns import is_set
from musterroll.functions.dates import parse_iso_date, whole_years
from musterroll.functions.ratios import percentage, percent_of_total, weighted_mean
from musterroll.scale.ordering import add_global_row_number
from musterroll.scale.skew import join_on_key, lookup

# Computes an age from a birth date and an as-of date: ``whole_years``, or ``years_since`` for fractional years.
AgeRule = Callable[[Column, date], Column]

_WORKER_KEY = "worker_unique_id"


def filter_unexpired(df: DataFrame, as_of: date) -> DataFrame:
    """Return the rows that end after ``as_of``, regardless of their start date."""
    end_date = col("effective_to")
    # Valid ISO dates sort lexicographically, and a string comparison can be pushed down to the scan.
    return df.filter(
        (end_date > as_of.isoformat()) & parse_iso_date(end_date).isNotNull()
    )


def _parse_date_column(name: str) -> Column:
    return parse_iso_date(col(name)).alias(name)


def _name_sort_keys(*then: str) -> list[Column]:
    """Return sort keys for ordering by name. The tiebreakers in ``then`` let a common name span several tasks."""
    return [asc_nulls_last(name) for name in ("last_name", "first_name", *then)]


def build_worker_directory(workers: DataFrame) -> DataFrame:
    """Return all workers with their ``row_position`` in alphabetical order."""
    cols = ["first_name", "last_name", "employee_number", "birth_date", "nationality"]
    ranked_df = add_global_row_number(
        workers.select("unique_id", *cols), _name_sort_keys("unique_id"), "row_position"
    )
    return ranked_df.withColumn("birth_date", _parse_date_column("birth_date")).select(
        "unique_id", "row_position", *cols
    )


def _build_listing(
    workers: DataFrame,
    child_df: DataFrame,
    key: str,
    cols: list[Column | str],
    then: str,
) -> DataFrame:
    names_df = workers.select(
        col("unique_id").alias(_WORKER_KEY), "first_name", "last_name"
    )
    joined_df = lookup(child_df, names_df, _WORKER_KEY, "inner")
    listing_df = joined_df.select(
        col("unique_id").alias(key), "first_name", "last_name", *cols
    )
    return listing_df.orderBy(*_name_sort_keys(then, key))


def list_contacts(workers: DataFrame, communications: DataFrame) -> DataFrame:
    """List the contacts of known workers, sorted by name and contact type."""
    cols = ["contact_type", "contact_value", "primary_flag"]
    return _build_listing(
        workers, communications, "contact_unique_id", cols, then="contact_type"
    )


def list_addresses(workers: DataFrame, addresses: DataFrame) -> DataFrame:
    """List the addresses of known workers, sorted by name and address type."""
    cols = ["address_type", "address_line1", "city", "state", "country"]
    return _build_listing(
        workers, addresses, "address_unique_id", cols, then="address_type"
    )


def list_assignments(workers: DataFrame, assignments: DataFrame) -> DataFrame:
    """List the assignments of known workers, sorted by name and start date."""
    id_cols = ["assignment_number", "position_id", "department_id", "location_id"]
    cols = [
        *id_cols,
        _parse_date_column("effective_from"),
        _parse_date_column("effective_to"),
    ]
    return _build_listing(
        workers, assignments, "assignment_unique_id", cols, then="effective_from"
    )


def build_complete_profiles(
    workers: DataFrame,
    addresses: DataFrame,
    communications: DataFrame,
    assignments: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return every combination of each worker's unexpired addresses, contacts and assignments, sorted by name."""

    def select_unexpired(df: DataFrame, *detail_cols: str) -> DataFrame:
        return filter_unexpired(df, as_of).select(
            *detail_cols, col(_WORKER_KEY).alias("unique_id")
        )

    cols = [
        "first_name",
        "last_name",
        "employee_number",
        _parse_date_column("birth_date"),
        "nationality",
        "sex",
        "marital_status",
    ]
    child_dfs = [
        select_unexpired(addresses, "address_line1", "city", "state", "country"),
        select_unexpired(communications, "contact_type", "contact_value"),
        select_unexpired(
            assignments, "assignment_number", "position_id", "department_id"
        ),
    ]
    profiles_df = join_on_key(
        workers.select("unique_id", *cols), child_dfs, "unique_id"
    )
    # Combinations can be identical in every column, so use the source partition ID as the final tiebreaker.
    sort_keys = [
        *_name_sort_keys(
            "unique_id", "address_line1", "contact_value", "assignment_number"
        ),
        "_origin",
    ]
    return (
        profiles_df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_keys)
        .drop("_origin")
    )


def summarize_demographics(
    workers: DataFrame, as_of: date, age_rule: AgeRule = whole_years
) -> DataFrame:
    """Compute the worker count and mean age by nationality, sex and marital status."""
    return (
        workers.withColumn("birth_date", _parse_date_column("birth_date"))
        .groupBy("nationality", "sex", "marital_status")
        .agg(
            count("*").alias("worker_count"),
            avg(age_rule(col("birth_date"), as_of)).alias("avg_age"),
        )
    )


def assignment_statistics(assignments: DataFrame) -> DataFrame:
    """Compute per-department worker and assignment counts and the mean, min, max and exact median duration in days.

    A single scan pre-aggregates row counts by worker and by duration. The median is computed from the duration
    histogram, whose size per department is bounded by the date range rather than the row count.
    """
    duration = col("duration")
    row_count = col("rows")
    counts_df = (
        assignments.withColumn(
            "duration",
            datediff(
                _parse_date_column("effective_to"), _parse_date_column("effective_from")
            ),
        )
        .groupingSets(
            [["department_id", _WORKER_KEY], ["department_id", "duration"]],
            "department_id",
            _WORKER_KEY,
            "duration",
        )
        .agg(count("*").alias("rows"), grouping(_WORKER_KEY).alias("by_duration"))
    )
    return counts_df.groupBy("department_id").agg(
        count(_WORKER_KEY).alias("worker_count"),
        F.sum(row_count * col("by_duration")).alias("total_assignments"),
        weighted_mean(duration, row_count).alias("avg_duration"),
        F.min(duration).alias("min_duration"),
        F.max(duration).alias("max_duration"),
        percentile(duration, 0.5, row_count).alias("median_duration"),
    )


def count_contacts_by_type(communications: DataFrame) -> DataFrame:
    """Count total and primary contacts for each contact type."""
    total_count = count("*")
    primary_count = count_if(is_set("primary_flag"))
    return communications.groupBy("contact_type").agg(
        total_count.alias("total_contacts"),
        primary_count.alias("primary_contacts"),
        percentage(primary_count, total_count).alias("primary_percentage"),
    )


def geographic_distribution(addresses: DataFrame) -> DataFrame:
    """Count addresses and distinct workers by country and state."""
    agg_exprs = [
        count_distinct(_WORKER_KEY).alias("worker_count"),
        count("*").alias("address_count"),
    ]
    return addresses.groupBy("country", "state").agg(*agg_exprs)


def _count_unexpired(
    df: DataFrame, group_col: str, as_of: date, alias: str
) -> DataFrame:
    """Count unexpired rows by worker and ``group_col``, so that workers with many rows do not skew later joins."""
    return (
        filter_unexpired(df, as_of)
        .groupBy(col(_WORKER_KEY).alias("unique_id"), group_col)
        .agg(count("*").alias(alias))
    )


def summarize_department_ages(
    workers: DataFrame,
    assignments: DataFrame,
    as_of: date,
    age_rule: AgeRule = whole_years,
) -> DataFrame:
    """Compute worker counts and ages by department from unexpired assignments, weighting the mean by assignments."""
    ages_df = workers.select("unique_id", _parse_date_column("birth_date")).withColumn(
        "age", age_rule(col("birth_date"), as_of)
    )
    return (
        _count_unexpired(assignments, "department_id", as_of, "assignments")
        .join(ages_df, "unique_id")
        .groupBy("department_id")
        .agg(
            count("*").alias("worker_count"),
            weighted_mean(col("age"), col("assignments")).alias("avg_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )


def count_department_nationalities(
    workers: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Count unexpired assignments by department and worker nationality, with their percentage of the department."""
    return (
        _count_unexpired(assignments, "department_id", as_of, "assignments")
        .join(workers.select("unique_id", "nationality"), "unique_id")
        .groupBy("department_id", "nationality")
        .agg(F.sum("assignments").alias("worker_count"))
        .withColumn("percentage", percent_of_total("worker_count", "department_id"))
    )


def count_contacts_by_country(
    addresses: DataFrame, communications: DataFrame, as_of: date
) -> DataFrame:
    """Count workers' unexpired address-contact pairs by country and contact type, without materializing the pairs."""
    return (
        _count_unexpired(addresses, "country", as_of, "addresses")
        .join(
            _count_unexpired(communications, "contact_type", as_of, "contacts"),
            "unique_id",
        )
        .groupBy("country", "contact_type")
        .agg(F.sum(col("addresses") * col("contacts")).alias("contact_count"))
        .withColumn("percentage", percent_of_total("contact_count", "country"))
    )
