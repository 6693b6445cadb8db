"""Apply suggested NINO and birth date fixes to a copy of the people table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from musterroll.functions import births, ninos
from musterroll.functions.columns import any_of, explode_structs, make_struct
from musterroll.functions.dates import EARLIEST_DATE

# Composite key of a record version. Rows that share it are duplicates of the same version.
VERSION_KEY = ("person_id", "effective_start_date", "last_update_date")
# Maps each correctable column to the flag that marks it as corrected.
CORRECTED_FLAGS = {
    "national_identifier": "nino_corrected",
    "date_of_birth": "dob_corrected",
}


def init_correction_target(people: DataFrame) -> DataFrame:
    """Drop exact duplicates from the people table and initialize the correction flags to false."""
    return people.distinct().withColumns(
        {name: lit(False) for name in CORRECTED_FLAGS.values()}
    )


def find_fixes(people: DataFrame, as_of: date) -> DataFrame:
    """Return one row per correctable version, with its key, original values and corresponding ``fixed_`` columns.

    A suggested NINO is accepted only if it is valid. The sentinel for an unknown birth date is left unchanged.
    """
    suggestion = ninos.suggested_nino(ninos.compact_nino(col("national_identifier")))
    dob = col("date_of_birth")
    is_century_error = (
        births.birth_date_status(dob, col("effective_start_date"), as_of)
        == "CENTURY_ERROR"
    )
    fixes = people.select(
        *VERSION_KEY,
        *CORRECTED_FLAGS,
        when(ninos.is_valid_nino(ninos.compact_nino(suggestion)), suggestion).alias(
            "fixed_national_identifier"
        ),
        when(is_century_error & (dob != EARLIEST_DATE), births.add_century(dob)).alias(
            "fixed_date_of_birth"
        ),
    )
    return fixes.filter(
        any_of(_fixed_col(name).isNotNull() for name in CORRECTED_FLAGS)
    ).distinct()


def merge_fixes(target: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply fixes to the matching target versions. The merge is idempotent and never inserts or deletes rows."""
    new_values = fixes.select(_version_key_struct(), *map(_fixed_col, CORRECTED_FLAGS))
    joined_df = target.select("*", _version_key_struct()).join(
        new_values, "_version", "left"
    )
    updates = {}
    for name, flag_name in CORRECTED_FLAGS.items():
        updates[name] = coalesce(_fixed_col(name), name)
        updates[flag_name] = col(flag_name) | _fixed_col(name).isNotNull()
    return joined_df.withColumns(updates).select(*target.columns)


def find_unlogged_fixes(
    target: DataFrame, fixes: DataFrame, audit_log: DataFrame | None
) -> DataFrame:
    """Return the old and new values of each fix that has been applied to the target but not yet logged."""
    corrected_keys = target.filter(any_of(map(col, CORRECTED_FLAGS.values()))).select(
        _version_key_struct()
    )
    changes = explode_structs(
        make_struct(
            field_name=name,
            old_value=col(name).cast("string"),
            new_value=_fixed_col(name).cast("string"),
        )
        for name in CORRECTED_FLAGS
    )
    entries = (
        fixes.select(_version_key_struct(), *VERSION_KEY, changes)
        .filter(col("new_value").isNotNull())
        .join(corrected_keys, "_version", "left_semi")
    )
    if audit_log is not None:
        entries = entries.join(
            audit_log.select(_version_key_struct(), "field_name"),
            ["_version", "field_name"],
            "left_anti",
        )
    return entries.drop("_version")


def _version_key_struct() -> Column:
    """Pack the version key into a struct so that joins are null-safe, e.g. null start dates match."""
    return struct(*VERSION_KEY).alias("_version")


def _fixed_col(name: str) -> Column:
    return col(f"fixed_{name}")
