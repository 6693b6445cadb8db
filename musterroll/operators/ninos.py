"""Validation of UK National Insurance numbers (NINOs)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    when,
)

from musterroll.functions import ninos
from musterroll.functions.ninos import REJECTION_RULES, RejectionRule
from musterroll.functions.text import is_not_blank
from musterroll.operators.audit import add_step_flag, update_with_audit

_FIELD = "NATIONAL_IDENTIFIER"


def _normalized_nino() -> Column:
    return ninos.compact_nino(col("national_identifier"))


def classify_ninos(
    people: DataFrame, refusals: Sequence[RejectionRule] = REJECTION_RULES
) -> DataFrame:
    """Add ``nino_validation_status`` and ``nino_validation_message``; both are null where there is no number."""
    status, message = ninos.validate_nino(_normalized_nino(), refusals)
    classified = people.withColumns(
        {"nino_validation_status": status, "nino_validation_message": message}
    )
    return add_step_flag(
        classified, "Validate NINO", _FIELD, col("nino_validation_status") != "VALID"
    )


def suggest_nino_fixes(classified: DataFrame) -> DataFrame:
    """Add ``suggested_nino`` and append hints to the validation message for letter-for-digit typos."""
    nino = _normalized_nino()
    message = col("nino_validation_message")
    message_with_hints = coalesce(
        concat(message, lit(" "), ninos.typo_hints(nino)), message
    )
    with_suggestions = classified.withColumns(
        {
            "suggested_nino": ninos.suggested_nino(nino),
            "nino_validation_message": message_with_hints,
        }
    )
    return add_step_flag(
        with_suggestions,
        "Add NINO suggestions",
        _FIELD,
        col("suggested_nino").isNotNull(),
    )


def standardize_ninos(people: DataFrame) -> DataFrame:
    """Remove spaces from NINOs and upper-case them, then format well-formed values like ``XA 123456C``."""
    return update_with_audit(
        people,
        "Remove spaces",
        {"national_identifier": ninos.format_nino(_normalized_nino())},
    )


def validate_ninos(
    people: DataFrame,
    refusals: Sequence[RejectionRule] = REJECTION_RULES,
    *,
    keep_missing: bool = False
) -> DataFrame:
    """Run all NINO steps. Rows without a NINO are dropped, or kept with nulls if ``keep_missing`` is set."""
    nino = col("national_identifier")
    if keep_missing:
        people = people.withColumn(
            "national_identifier", when(is_not_blank(nino), nino)
        )
    else:
        people = people.filter(is_not_blank(nino))
    return (
        people.transform(classify_ninos, refusals)
        .transform(suggest_nino_fixes)
        .transform(standardize_ninos)
    )


def find_nino_typos(people: DataFrame) -> DataFrame:
    """Return rows with letter-for-digit NINO typos, adding ``original_nino``, ``suggested_nino`` and ``hints``."""
    nino = _normalized_nino()
    suggestion_cols = {
        "original_nino": nino,
        "suggested_nino": ninos.suggested_nino(nino),
        "hints": ninos.typo_hints(nino),
    }
    return people.filter(ninos.has_typo(nino)).withColumns(suggestion_cols)


def filter_valid_ninos(people: DataFrame) -> DataFrame:
    """Keep rows with a valid NINO and convert it to the standard format."""
    nino = _normalized_nino()
    return people.filter(ninos.is_valid_nino(nino)).withColumn(
        "national_identifier", ninos.format_nino(nino)
    )


def find_shared_ninos(people: DataFrame) -> DataFrame:
    """Return valid NINOs that are shared by more than one person."""
    return (
        filter_valid_ninos(people)
        .groupBy("national_identifier")
        .agg(
            count_distinct("person_id").alias("person_count"),
            count("*").alias("row_count"),
            F.min("person_id").alias("first_person_id"),
            F.max("person_id").alias("last_person_id"),
        )
        .filter(col("person_count") > 1)
    )
