"""Column expressions for strings. "Space" means U+0020 only; "whitespace" means any ASCII whitespace character."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rpad,
    substring,
    translate,
    trim,
    when,
)

# Strings that represent missing values in file exports.
NULL_MARKERS = ("", "None")


def full_match(value: Column, pattern: str) -> Column:
    """Check whether the entire value matches. Unlike ``$``, the end anchor used here rejects a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(value: Column) -> Column:
    return nullif(value, lit(""))


def trim_to_null(value: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(trim(value))


def is_not_blank(value: Column) -> Column:
    """Check whether the value contains a non-space character. Never returns null."""
    return value.isNotNull() & (trim(value) != "")


def remove_spaces(value: Column) -> Column:
    return replace(value, lit(" "))


def collapse_whitespace(value: Column) -> Column:
    """Replace each run of two or more whitespace characters with a single space."""
    return regexp_replace(value, r"\s{2,}", " ")


def ascii_lower(value: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def concat_non_empty(separator: str, *parts: Column) -> Column:
    """Concatenate the non-null, non-empty parts, returning null if there are none."""
    return null_if_empty(concat_ws(separator, *map(null_if_empty, parts)))


def mask_text(value: Column) -> Column:
    """Mask every character after the first with ``*``. Return null for an empty string."""
    return when(value != "", rpad(substring(value, 1, 1), length(value), "*"))
