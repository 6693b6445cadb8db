"""Audit trails: affected row counts for each cleansing step, and cell-level before and after values.

Each step records the rows it changed or flagged in a boolean column. Because the flags are stored on the rows, all
steps of a job are counted in the pass that writes its output, and they cost nothing in queries that do not select them.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from musterroll.functions.columns import any_of, explode_structs, make_struct, sum_of
from musterroll.functions.text import concat_non_empty

_STEP_FLAG_PREFIX = "_step"


def add_step_flag(
    df: DataFrame, operation: str, field: str, is_affected: Column
) -> DataFrame:
    """Add a flag column marking the rows affected by an operation."""
    return df.withColumn(_step_flag_name(operation, field), is_affected)


def update_with_audit(
    df: DataFrame,
    operation: str,
    updates: Mapping[str, Column],
    field: str | None = None,
) -> DataFrame:
    """Update columns and flag the rows that changed, with one flag per column or one combined flag for ``field``."""
    temp_cols = {name: f"_new_{name}" for name in updates}
    changed = {
        name.upper(): ~col(name).eqNullSafe(col(temp_col))
        for name, temp_col in temp_cols.items()
    }
    if field:
        changed = {field: any_of(changed.values())}
    flags = {
        _step_flag_name(operation, name): condition
        for name, condition in changed.items()
    }
    return (
        df.withColumns({temp_cols[name]: value for name, value in updates.items()})
        .withColumns(
            {**flags, **{name: col(temp_col) for name, temp_col in temp_cols.items()}}
        )
        .drop(*temp_cols.values())
    )


def _step_flag_name(operation: str, field: str) -> str:
    return f"{_STEP_FLAG_PREFIX}|{operation}|{field}"


def get_step_flag_columns(df: DataFrame) -> list[str]:
    """Return the names of the step flag columns."""
    return [name for name in df.columns if name.startswith(f"{_STEP_FLAG_PREFIX}|")]


def drop_step_flags(df: DataFrame) -> DataFrame:
    return df.drop(*get_step_flag_columns(df))


def step_count_exprs(df: DataFrame) -> list[Column]:
    """Return one aggregate expression per step, counting its affected rows."""
    return [count_if(flag).alias(flag) for flag in get_step_flag_columns(df)]


def unpivot_step_counts(counts: DataFrame, job_name: str) -> DataFrame:
    """Unpivot the single row of ``step_count_exprs`` results into one log entry per step, with its field's total."""
    return counts.select(
        explode_structs(_build_entry_structs(job_name, get_step_flag_columns(counts)))
    )


def _build_entry_structs(job_name: str, flags: Iterable[str]) -> Iterator[Column]:
    steps = {flag: flag.split("|")[1:] for flag in flags}
    for flag, (operation, field) in steps.items():
        yield make_struct(
            job_name=job_name,
            operation=operation,
            field_name=field,
            records_affected=col(flag),
            field_total=sum_of(
                col(other_flag)
                for other_flag, (_, other_field) in steps.items()
                if other_field == field
            ),
        )


def build_step_log(df: DataFrame, job_name: str) -> DataFrame:
    """Build the step log for a job's output, including steps that affected no rows."""
    return unpivot_step_counts(df.agg(*step_count_exprs(df)), job_name)


def build_combined_step_log(
    df: DataFrame, jobs: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Build the step logs of several jobs in one scan of their input table. Each job sees the original values.

    The jobs must preserve all rows, and no two may flag the same operation on the same field.
    """
    original_cols = {name: col("_original")[name] for name in df.columns}
    flagged_df, entries = df.withColumn("_original", struct("*")), []
    for job_name, transform in jobs.items():
        existing_flags = get_step_flag_columns(flagged_df)
        flagged_df = transform(flagged_df).withColumns(original_cols)
        entries += _build_entry_structs(
            job_name,
            (
                flag
                for flag in get_step_flag_columns(flagged_df)
                if flag not in existing_flags
            ),
        )
    return flagged_df.agg(*step_count_exprs(flagged_df)).select(
        explode_structs(entries)
    )


def sum_counts_by_field(step_log: DataFrame) -> DataFrame:
    """Sum the changed and flagged row counts per field across all jobs in the log."""
    return step_log.groupBy("field_name").agg(
        F.sum("records_affected").alias("total_records_cleaned")
    )


def build_work_address_log(work_addresses: DataFrame) -> DataFrame:
    """Build cell-level log entries for work addresses: one for the street line, and one for any sub-building number."""
    sub_building = col("sub_building_number")
    street = concat_non_empty(" ", col("main_building_number"), col("street_name"))
    changes = explode_structs(
        [
            make_struct(field_name="ADDRESS_LINE1", transformed_value=street),
            when(
                sub_building.isNotNull(),
                make_struct(field_name="SUB_BUILDING", transformed_value=sub_building),
            ),
        ]
    )
    cells = work_addresses.select(
        col("person_id").alias("record_id"),
        col("street_address").alias("original_value"),
        changes,
    ).filter(col("field_name").isNotNull())
    return _build_cell_log(
        cells, "EMPLOYEE_ADDRESS", "ADDRESS_STANDARDIZATION", "TRANSFORM"
    )


def build_postcode_log(assessed_df: DataFrame) -> DataFrame:
    """Build cell-level log entries for assessed addresses with an invalid postcode."""
    cells = assessed_df.filter(col("postal_code_status") == "Invalid").select(
        col("address_id").alias("record_id"),
        lit("POSTAL_CODE").alias("field_name"),
        col("postal_code").alias("original_value"),
        col("postal_code_status").alias("transformed_value"),
    )
    return _build_cell_log(cells, "ADDRESS", "ADDRESS_VALIDATION", "VALIDATE")


def _build_cell_log(
    cells: DataFrame, record_type: str, transformation: str, operation: str
) -> DataFrame:
    return cells.select(
        lit(record_type).alias("record_type"),
        "record_id",
        "field_name",
        lit(transformation).alias("transformation_name"),
        lit(operation).alias("operation_type"),
        "original_value",
        "transformed_value",
        lit("SUCCESS").alias("status"),
    )
