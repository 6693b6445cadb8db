"""Integrity checks on the four worker tables. Strings are compared without normalisation.

``tables`` maps each table name to its DataFrame. Child rows are aggregated to one row per worker before being
joined to the workers table, so a worker with many child rows cannot skew the join.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from musterroll.functions.columns import (
    any_of,
    is_set,
    explode_structs,
    or_zero,
    make_struct,
)
from musterroll.functions.dates import parse_iso_date
from musterroll.scale.together import union_all
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COMMUNICATIONS,
    WORKER_CHILD_TABLES,
    WORKERS,
)

Tables = Mapping[str, DataFrame]

REQUIRED_FIELDS = {
    WORKERS: ("first_name", "last_name", "employee_number"),
    ADDRESSES: ("address_line1", "city", "country"),
}
BUSINESS_KEYS = {WORKERS: "employee_number", ASSIGNMENTS: "assignment_number"}
# Per child table: the column in which each worker needs at least one value, and the alias for its distinct count.
CHILD_COUNTS = {
    ADDRESSES: ("address_type", "address_count"),
    COMMUNICATIONS: ("contact_type", "contact_count"),
    ASSIGNMENTS: ("assignment_number", "assignment_count"),
}
# Allowed nationality codes.
NATIONALITIES = tuple(
    "US UK CA AU FR DE IT ES PT NL BE CH AT SE NO DK FI IE NZ".split()
)


def count_missing_fields(
    tables: Tables, required_fields: Mapping[str, Sequence[str]] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the total row count and null count for each required column."""

    def count_nulls(table: str, columns: Sequence[str]) -> DataFrame:
        null_counts = [count_if(col(name).isNull()).alias(name) for name in columns]
        counts = tables[table].agg(
            lit(table).alias("table_name"),
            F.count("*").alias("total_records"),
            *null_counts,
        )
        return counts.unpivot(
            ["table_name", "total_records"],
            list(columns),
            "column_name",
            "missing_count",
        )

    counts = union_all(
        count_nulls(table, columns) for table, columns in required_fields.items()
    )
    return counts.select("table_name", "column_name", "total_records", "missing_count")


def date_ranges(tables: Tables, as_of: date) -> DataFrame:
    """Count the rows in each table with a reversed, future or expired date range."""
    start, end = col("start"), col("end")
    dates = [
        parse_iso_date(col("effective_from")).alias("start"),
        parse_iso_date(col("effective_to")).alias("end"),
    ]
    counts = [
        F.count("*").alias("total_records"),
        count_if(start > end).alias("invalid_date_range"),
        count_if(start > as_of).alias("future_start_date"),
        count_if(end < as_of).alias("expired_records"),
    ]
    return union_all(
        df.select(*dates).agg(lit(table).alias("table_name"), *counts)
        for table, df in tables.items()
    )


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate employee and assignment numbers. Nulls within a table count as one key value."""
    keys = union_all(
        tables[table].select(
            lit(f"duplicate_{table}").alias("check_type"), col(key).alias("key_value")
        )
        for table, key in BUSINESS_KEYS.items()
    )
    counts = keys.groupBy("check_type", "key_value").agg(
        F.count("*").alias("record_count")
    )
    return counts.filter(col("record_count") > 1)


def find_unmatched_workers(tables: Tables) -> DataFrame:
    """Compute the shared input of ``count_orphans`` and ``missing_children`` in one scan of each table.

    Returns orphaned worker IDs (where ``known`` is null) and workers missing a type of child record. Each has a row
    count and a distinct value count for every child table.
    """
    child_index = col("child")
    count_cols = [name for _, name in CHILD_COUNTS.values()]
    per_value = (
        _union_child_tables(tables).groupBy("unique_id", "child", "value").count()
    )
    per_worker = per_value.groupBy("unique_id").agg(
        *(
            F.sum(when(child_index == index, col("count"))).alias(table)
            for index, table in enumerate(CHILD_COUNTS)
        ),
        *(
            F.count(when(child_index == index, col("value"))).alias(name)
            for index, name in enumerate(count_cols)
        ),
    )
    return (
        tables[WORKERS]
        .select("unique_id", "first_name", "last_name", lit(True).alias("known"))
        .join(per_worker, "unique_id", "full")
        .select(
            "unique_id",
            "first_name",
            "last_name",
            "known",
            *CHILD_COUNTS,
            *map(or_zero, count_cols),
        )
        .filter(col("known").isNull() | any_of(col(name) == 0 for name in count_cols))
    )


def count_orphans(tables: Tables, unmatched: DataFrame | None = None) -> DataFrame:
    """Count the rows in each child table whose worker ID is null or not in the workers table.

    Pass the result of ``find_unmatched_workers`` as ``unmatched`` to avoid rescanning the tables.
    """
    if unmatched is None:
        per_worker = (
            _union_child_tables(tables)
            .groupBy("unique_id")
            .agg(
                *(
                    count_if(col("child") == index).alias(table)
                    for index, table in enumerate(CHILD_COUNTS)
                )
            )
        )
        # Use an outer join: Spark would push an anti join below the aggregation and shuffle every child row.
        worker_ids = tables[WORKERS].select("unique_id", lit(True).alias("known"))
        unmatched = per_worker.join(worker_ids, "unique_id", "left")
    orphans = unmatched.filter(col("known").isNull())
    totals = orphans.agg(*(F.sum(table).alias(table) for table in WORKER_CHILD_TABLES))
    return totals.select(*map(or_zero, WORKER_CHILD_TABLES)).unpivot(
        [], None, "table_name", "orphaned_count"
    )


def missing_children(tables: Tables, unmatched: DataFrame | None = None) -> DataFrame:
    """Return workers missing an address type, contact type or assignment number, with the distinct count of each.

    Pass the result of ``find_unmatched_workers`` as ``unmatched`` to avoid rescanning the tables.
    """
    if unmatched is None:
        unmatched = find_unmatched_workers(tables)
    return unmatched.filter(col("known")).drop("known", *CHILD_COUNTS)


def _union_child_tables(tables: Tables) -> DataFrame:
    return union_all(
        tables[table].select(
            col("worker_unique_id").alias("unique_id"),
            lit(index).alias("child"),
            col(value_col).alias("value"),
        )
        for index, (table, (value_col, _)) in enumerate(CHILD_COUNTS.items())
    )


def count_disallowed_values(
    df: DataFrame, col_name: str, allowed: Collection[str]
) -> DataFrame:
    """Count the rows for each non-null value of ``col_name`` that is not in ``allowed``."""
    return (
        df.filter(~col(col_name).isin(*allowed))
        .groupBy(col_name)
        .agg(F.count("*").alias("record_count"))
    )


def multiple_primaries(communications: DataFrame) -> DataFrame:
    """Return the (worker, contact type) pairs with more than one primary contact."""
    return (
        communications.groupBy("worker_unique_id", "contact_type")
        .agg(
            F.count("*").alias("total_contacts"),
            count_if(is_set("primary_flag")).alias("primary_contacts"),
        )
        .filter(col("primary_contacts") > 1)
    )


def summarize_integrity_checks(
    tables: Tables,
    as_of: date,
    duplicates: DataFrame,
    workers_missing_children: DataFrame,
    primary_conflicts: DataFrame,
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Combine the counts of all seven checks into one table, using precomputed results for three of them."""

    def make_entry(
        table: Column | str, check: str, count: Column, subject: Column | str = ""
    ) -> Column:
        return make_struct(
            table_name=table, check_type=check, subject=subject, record_count=count
        )

    table = col("table_name")
    row_count = F.count("*")
    range_counts = date_ranges(tables, as_of)
    duplicate_entries = [
        make_entry(
            name, "duplicate_keys", count_if(col("check_type") == f"duplicate_{name}")
        )
        for name in BUSINESS_KEYS
    ]
    nationalities = count_disallowed_values(
        tables[WORKERS], "nationality", NATIONALITIES
    )
    checks = [
        (
            range_counts,
            [
                make_entry(table, check, col(check))
                for check in range_counts.columns[1:]
            ],
        ),
        (
            count_missing_fields(tables),
            [
                make_entry(
                    table, "missing_field", col("missing_count"), col("column_name")
                )
            ],
        ),
        (
            count_orphans(tables, unmatched),
            [make_entry(table, "orphaned", col("orphaned_count"))],
        ),
        (duplicates, duplicate_entries),
        (
            workers_missing_children,
            [make_entry(WORKERS, "missing_children", row_count)],
        ),
        (
            primary_conflicts,
            [make_entry(COMMUNICATIONS, "multiple_primaries", row_count)],
        ),
        (
            nationalities,
            [
                make_entry(
                    WORKERS,
                    "unlisted_nationality",
                    col("record_count"),
                    col("nationality"),
                )
            ],
        ),
    ]
    return union_all(
        result.select(explode_structs(entries)) for result, entries in checks
    )
