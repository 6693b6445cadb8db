"""Cleansing, validation and masking of personal names. Every step keeps all rows and needs no shuffle."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lower, substring, when

from musterroll.functions.columns import flag, flag_unless, is_set
from musterroll.functions.names import (
    capitalize_after_prefix,
    strip_spaces_around_punctuation,
    proper_case,
)
from musterroll.functions.text import (
    full_match,
    is_not_blank,
    mask_text,
    collapse_whitespace,
    trim_to_null,
)
from musterroll.operators.audit import add_step_flag, update_with_audit

LEGAL_NAMES = ("first_name", "middle_names", "last_name")
# Maps each name column to its masked output column.
MASKED_NAMES = {
    "first_name": "masked_first_name",
    "middle_names": "masked_middle_name",
    "last_name": "masked_last_name",
    "known_as": "masked_known_as",
}
OPTIONAL_NAMES = ("middle_names", "known_as", "preferred_name")


def trim_names(people: DataFrame) -> DataFrame:
    """Trim first, middle and last names, converting blank values to null."""
    return update_with_audit(
        people, "Remove spaces", {name: trim_to_null(col(name)) for name in LEGAL_NAMES}
    )


def clear_bad_suffixes(people: DataFrame) -> DataFrame:
    """Null out suffixes that are empty or contain a digit or space, keeping values such as ``Jr`` and ``III``."""
    suffix = col("suffix")
    return update_with_audit(
        people,
        "Remove numeric values",
        {"suffix": when(full_match(suffix, "[^0-9 ]+"), suffix)},
    )


def cleanse_people(people: DataFrame) -> DataFrame:
    """Trim names and clear invalid suffixes for the working copy. This step is idempotent."""
    return people.transform(trim_names).transform(clear_bad_suffixes)


def standardize_case(people: DataFrame) -> DataFrame:
    """Trim all four name columns and convert them to proper case."""
    return update_with_audit(
        people,
        "Standardize case",
        {name: proper_case(col(name)) for name in MASKED_NAMES},
    )


def clean_name_patterns(
    people: DataFrame, plain_surnames: Collection[str] = ()
) -> DataFrame:
    """Collapse whitespace and normalise last names to forms such as ``O'Brien``, ``Smith-Jones`` and ``McDonald``.

    ``plain_surnames`` lists names, such as ``Mack``, that are exempt from prefix capitalisation.
    """
    cleaned = {name: collapse_whitespace(col(name)) for name in LEGAL_NAMES}
    cleaned["last_name"] = collapse_whitespace(
        strip_spaces_around_punctuation(
            capitalize_after_prefix(col("last_name"), plain_surnames)
        )
    )
    return update_with_audit(
        people, "Clean name patterns", cleaned, field="NAME_FIELDS"
    )


def flag_missing_names(cleaned: DataFrame) -> DataFrame:
    """Add ``has_missing_required``: the first or last name is null."""
    is_missing = col("first_name").isNull() | col("last_name").isNull()
    flagged = cleaned.withColumn("has_missing_required", flag(is_missing))
    return add_step_flag(
        flagged,
        "Validate required fields",
        "NAME_FIELDS",
        is_set("has_missing_required"),
    )


def flag_inconsistent_names(
    cleaned: DataFrame, check_known_as: bool = True
) -> DataFrame:
    """Add ``has_name_inconsistency``, set when ``known_as`` is neither the first name nor initial plus last name.

    The comparison is case-insensitive.
    """
    known_as = col("known_as")
    initial_and_last = concat(substring("first_name", 1, 1), "last_name")
    is_consistent = (
        lower(known_as).isin(lower("first_name"), lower(initial_and_last))
        if check_known_as
        else True
    )
    return cleaned.withColumn(
        "has_name_inconsistency", flag_unless(known_as.isNull() | is_consistent)
    )


def validate_names(
    people: DataFrame, plain_surnames: Collection[str] = (), check_known_as: bool = True
) -> DataFrame:
    """Standardise the case and spelling of names, then flag those that are missing or inconsistent."""
    return (
        people.transform(standardize_case)
        .transform(clean_name_patterns, plain_surnames)
        .transform(flag_missing_names)
        .transform(flag_inconsistent_names, check_known_as)
    )


def compute_optional_name_coverage(people: DataFrame) -> DataFrame:
    """Return one row with the total record count and the non-blank count of each optional name column present."""
    non_blank_counts = [
        count_if(is_not_blank(col(name))).alias(f"with_{name}")
        for name in OPTIONAL_NAMES
        if name in people.columns
    ]
    return people.agg(count("*").alias("total_records"), *non_blank_counts)


def mask_names(people: DataFrame) -> DataFrame:
    """Replace the four name columns with masked columns that reveal only the first character and the length."""
    return people.withColumns(
        {masked_col: mask_text(col(name)) for name, masked_col in MASKED_NAMES.items()}
    ).drop(*MASKED_NAMES)
