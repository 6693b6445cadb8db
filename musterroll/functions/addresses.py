"""Column expressions for UK postcodes and address lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    overlay,
    regexp_replace,
    regexp_substr,
    substring,
    trim,
    upper,
    when,
)

from musterroll.functions.text import (
    full_match,
    null_if_empty,
    collapse_whitespace,
    trim_to_null,
)

# UK postcode patterns, with and without the separating space.
POSTCODE_PATTERN = "GIR 0AA|([A-Z][0-9]{1,2}|[A-Z][A-HJ-Y][0-9]{1,2}|[A-Z][0-9][A-Z]|[A-Z][A-HJ-Y][0-9]?[A-Z]) [0-9][A-Z]{2}"
POSTCODE_NO_SPACE_PATTERN = "[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}"
# Patterns for a building number at the start of an address line and a flat or unit number anywhere in it.
MAIN_NUMBER_PATTERN = r"\A[0-9]+[A-Za-z]*"
SUB_BUILDING_PATTERN = r"(?i:APT|FL|UNIT|SUITE|FLAT)\s*[0-9]+[A-Za-z]*"


def is_invalid_postcode(postcode: Column) -> Column:
    """Check whether the untrimmed value is an invalid UK postcode, ignoring ASCII case. Null is missing, not invalid."""
    return postcode.isNotNull() & ~full_match(postcode, f"(?i){POSTCODE_PATTERN}")


def normalize_postcode(postcode: Column) -> Column:
    """Trim and upper-case a postcode, inserting the space if missing. Return null if it is still invalid."""
    trimmed = trim(postcode)
    with_space = overlay(trimmed, lit(" "), length(trimmed) - 2, 0)
    return upper(
        when(full_match(trimmed, f"(?i){POSTCODE_PATTERN}"), trimmed).when(
            full_match(trimmed, f"(?i){POSTCODE_NO_SPACE_PATTERN}"), with_space
        )
    )


def normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace and trim lines with leading, trailing or repeated spaces. Empty results become null."""
    has_extra_spaces = line.startswith(" ") | line.endswith(" ") | line.contains("  ")
    return null_if_empty(
        when(has_extra_spaces, trim(collapse_whitespace(line))).otherwise(line)
    )


def extract_house_number(line: Column) -> Column:
    """Extract the leading digits of the untrimmed address line."""
    return regexp_substr(line, lit(r"\A[0-9]+"))


def is_missing_house_number(line: Column) -> Column:
    return line.isNull() | ~substring(line, 1, 1).between("0", "9")


def extract_main_building_number(line: Column) -> Column:
    return regexp_substr(line, lit(MAIN_NUMBER_PATTERN))


def extract_sub_building_number(line: Column) -> Column:
    return regexp_substr(line, lit(SUB_BUILDING_PATTERN))


def extract_street_name(line: Column) -> Column:
    """Extract the street name by removing the building number and all flat or unit numbers."""
    return trim_to_null(
        regexp_replace(
            line, rf"(?:{MAIN_NUMBER_PATTERN}|{SUB_BUILDING_PATTERN})\s*", ""
        )
    )
