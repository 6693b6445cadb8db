"""Point-in-time queries and change detection on the effective-dated person tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    month,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from musterroll.functions.columns import is_set, explode_structs, make_struct
from musterroll.functions.dates import is_effective_on, is_held_on
from musterroll.functions.text import ascii_lower, remove_spaces
from musterroll.scale.ordering import latest_per_key
from musterroll.scale.skew import join_on_key, lookup

# The assignment_status_type_id of an active assignment.
ACTIVE_STATUS = 1
# Versions are ordered by effective start date, with the last update date as the tie-breaker.
VERSION_ORDER = ("effective_start_date", "last_update_date")

_PERSON_COLUMNS = (
    "person_id",
    "employee_number",
    "first_name",
    "last_name",
    "sex",
    "date_of_birth",
    "national_identifier",
    "current_employee_flag",
)
_ASSIGNMENT_COLUMNS = (
    "assignment_id",
    "assignment_type",
    "assignment_status_type_id",
    "business_group_id",
    "organization_id",
    "job_id",
    "position_id",
    "grade_id",
)
# Months are split into blocks whose bitmask fits in a long. Each block is identified by its first month's offset.
_BLOCK_MONTHS = 60


def is_current_employee(as_of: date) -> Column:
    """Return whether a version is effective on ``as_of`` and has the current employee flag set."""
    return is_set("current_employee_flag") & is_effective_on(as_of)


def filter_current_employees(people: DataFrame, as_of: date) -> DataFrame:
    return people.filter(is_current_employee(as_of))


def filter_recorded_by(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep rows last updated on or before ``cutoff_date``, and rows with no update date."""
    if "last_update_date" not in df.columns:
        return df
    return df.filter(
        col("last_update_date").isNull() | (to_date("last_update_date") <= cutoff_date)
    )


def get_latest_versions(people: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per person with the given columns from their latest version."""
    versions = people.select("person_id", *VERSION_ORDER, *columns)
    return latest_per_key(versions, ["person_id"], VERSION_ORDER).drop(*VERSION_ORDER)


def filter_by_persons(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Keep rows whose ``person_id`` appears in ``persons``, which may be of any size and contain duplicates."""
    return lookup(
        df, persons.select("person_id").distinct(), "person_id", "inner"
    ).select(*df.columns)


def _is_active() -> Column:
    return col("assignment_status_type_id") == ACTIVE_STATUS


def get_active_workers(
    people: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Join employee versions to their active assignments, returning every pair effective on ``as_of``."""
    employees = filter_current_employees(people, as_of).select(*_PERSON_COLUMNS)
    active_assignments = assignments.filter(
        _is_active() & is_effective_on(as_of)
    ).select(*_ASSIGNMENT_COLUMNS, "person_id")
    return join_on_key(employees, [active_assignments], "person_id")


def get_active_persons(
    people: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Return the distinct person IDs of ``get_active_workers`` without building its version-assignment pairs."""
    assigned_ids = (
        assignments.filter(_is_active() & is_effective_on(as_of))
        .select("person_id")
        .distinct()
    )
    return (
        filter_current_employees(people, as_of)
        .select("person_id")
        .distinct()
        .join(assigned_ids, "person_id")
    )


def filter_effective_for_persons(
    df: DataFrame, persons: DataFrame, as_of: date
) -> DataFrame:
    """Keep the address or contact rows that belong to ``persons`` and are effective on ``as_of``."""
    return filter_by_persons(df.filter(is_held_on(as_of)), persons)


def compute_month_end_headcount(
    people: DataFrame, assignments: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Count distinct active workers and assignments per department at each month end in the range.

    The month ends a row covers are encoded as a bitmask. Versions are combined with bitwise OR and the two tables with
    bitwise AND, so rows are exploded by month only after aggregation to department totals.
    """
    start_month = first_month.replace(day=1)
    employee_masks = _merge_month_bitmasks(
        _with_month_bitmask(
            people.filter(is_set("current_employee_flag")), start_month, months
        ),
        "person_id",
    )
    assignment_masks = _with_month_bitmask(
        assignments.filter(_is_active()), start_month, months
    ).select(
        "assignment_id",
        "person_id",
        "organization_id",
        "block",
        col("months").alias("assigned"),
    )
    active_masks = lookup(
        assignment_masks, employee_masks, ["person_id", "block"], "inner"
    ).select(
        "organization_id",
        "block",
        col("months").bitwiseAND(col("assigned")).alias("months"),
        explode_structs(
            make_struct(is_person=key == "person_id", id=col(key))
            for key in ("person_id", "assignment_id")
        ),
    )
    counts_by_mask = (
        _merge_month_bitmasks(active_masks, "organization_id", "is_person", "id")
        .groupBy("organization_id", "block", "months")
        .agg(
            count_if("is_person").alias("persons"),
            count_if(~col("is_person")).alias("assignments"),
        )
    )
    month_end = F.last_day(add_months(lit(start_month), col("block") + col("bit")))
    return (
        counts_by_mask.withColumn(
            "bit", explode(sequence(lit(0), lit(_BLOCK_MONTHS - 1)))
        )
        .filter(bit_get("months", "bit") == 1)
        .groupBy(month_end.alias("month_end"), "organization_id")
        .agg(
            F.sum("persons").alias("headcount"),
            F.sum("assignments").alias("assignment_count"),
        )
    )


def _with_month_bitmask(df: DataFrame, start_month: date, months: int) -> DataFrame:
    """Explode rows by ``block`` and add ``months``, a bitmask of the block's month ends in the effective range."""
    start = col("effective_start_date")
    end = col("effective_end_date")

    def overlaps_months(start_offset: int, stop_offset: int) -> Column:
        return (start < add_months(lit(start_month), stop_offset)) & (
            end >= F.last_day(add_months(lit(start_month), start_offset))
        )

    def month_offset_in_block(date_col: Column) -> Column:
        return (
            (year(date_col) - start_month.year) * 12
            + month(date_col)
            - start_month.month
            - col("block")
        )

    block_offsets = range(0, months, _BLOCK_MONTHS)
    blocks = array(
        *(
            when(overlaps_months(offset, offset + _BLOCK_MONTHS), offset)
            for offset in block_offsets
        )
    )
    block_length = least(months - col("block"), lit(_BLOCK_MONTHS))
    bit_bounds = {
        "first": greatest(month_offset_in_block(start), lit(0)),
        "beyond": least(month_offset_in_block(date_add(end, 1)), block_length),
    }
    return (
        df.filter(overlaps_months(0, months) & (start <= end))
        .withColumn("block", explode(blocks))
        .filter(col("block").isNotNull())
        .withColumns(bit_bounds)
        .withColumn("months", expr("shiftleft(1L, beyond) - shiftleft(1L, first)"))
    )


def _merge_month_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "block").agg(bit_or("months").alias("months"))


def find_field_changes(people: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per field change between consecutive versions, ignoring spaces and ASCII case.

    Versions are first deduplicated by start date, so each person's window partition has at most one row per day.
    """

    def normalize(text: Column) -> Column:
        return coalesce(ascii_lower(remove_spaces(text)), lit(""))

    dated_rows = people.filter(col("effective_start_date").isNotNull()).select(
        "person_id", *VERSION_ORDER, *fields
    )
    versions = latest_per_key(
        dated_rows, ["person_id", "effective_start_date"], ["last_update_date"]
    )
    previous = lag(struct(*fields)).over(
        Window.partitionBy("person_id").orderBy("effective_start_date")
    )
    field_values = explode_structs(
        make_struct(
            field_name=name,
            old_value=col("previous")[name].cast("string"),
            new_value=col(name).cast("string"),
        )
        for name in fields
    )
    old, new = col("old_value"), col("new_value")
    return (
        versions.withColumn("previous", previous)
        .filter(col("previous").isNotNull())
        .select(
            "person_id", col("effective_start_date").alias("changed_on"), field_values
        )
        .filter(when(~old.eqNullSafe(new), normalize(old) != normalize(new)))
    )


def find_gaps_and_overlaps(df: DataFrame, key: str) -> DataFrame:
    """Return one row per GAP or OVERLAP between the effective date ranges of a record's versions.

    Versions are deduplicated by start date, keeping the latest update; those with null or reversed dates are ignored.
    Each version is compared against the maximum end date of all earlier versions.
    """
    start = col("effective_start_date")
    end = col("effective_end_date")
    dated_rows = df.select(col(key).alias("record_id"), *VERSION_ORDER, end).filter(
        start.isNotNull()
    )
    versions = latest_per_key(
        dated_rows, ["record_id", "effective_start_date"], ["last_update_date"]
    ).filter(start <= end)
    preceding_window = (
        Window.partitionBy("record_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prior_end = col("reached")
    is_overlap = start <= max_prior_end
    first_day = when(is_overlap, start).otherwise(date_add(max_prior_end, 1))
    last_day = when(is_overlap, least(end, max_prior_end)).otherwise(date_sub(start, 1))
    return (
        versions.withColumn("reached", F.max(end).over(preceding_window))
        .filter(datediff(start, max_prior_end) != 1)
        .select(
            "record_id",
            when(is_overlap, "OVERLAP").otherwise("GAP").alias("break_type"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
    )
