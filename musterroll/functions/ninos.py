"""Column expressions for UK National Insurance numbers (NINOs).

Normalise values with ``compact_nino`` first: all other functions expect upper case with no spaces.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    overlay,
    substring,
    translate,
    upper,
    when,
)

from musterroll.functions.columns import case_when
from musterroll.functions.text import full_match, remove_spaces

NINO_PATTERN = "[A-Z]{2}[0-9]{6}[A-Z]"


class RejectionRule(NamedTuple):
    """A regex matched at the start of a NINO, with the status and message to report on a match."""

    start: str
    status: str
    message: str


VALID_MESSAGE = "Valid UK NINO"
ADMINISTRATIVE_MESSAGE = "Administrative number - not a valid NINO for benefits"
# NINO issuing rules, in evaluation order.
REJECTION_RULES = (
    RejectionRule(
        rf"(?!{NINO_PATTERN}\z)",
        "INVALID",
        "Invalid format - must be 2 letters, 6 numbers, 1 letter",
    ),
    RejectionRule(
        "[DFIQUV]",
        "INVALID",
        "Invalid prefix - first letter cannot be D, F, I, Q, U, or V",
    ),
    RejectionRule(
        ".[DFIOQUV]",
        "INVALID",
        "Invalid prefix - second letter cannot be D, F, I, O, Q, U, or V",
    ),
    RejectionRule(
        "BG|GB|KN|NK|NT|TN|ZZ",
        "INVALID",
        "Invalid prefix combination - BG, GB, KN, NK, NT, TN, ZZ not allowed",
    ),
    RejectionRule("NC|PZ|PY|PP999999", "ADMINISTRATIVE", ADMINISTRATIVE_MESSAGE),
    RejectionRule(".{8}[^ABCD]", "INVALID", "Invalid suffix - must be A, B, C, or D"),
)
# Rejects the same NINOs as REJECTION_RULES, but reports legacy prefixes as administrative or temporary.
REJECTION_RULES_WITH_LEGACY_PREFIXES = (
    REJECTION_RULES[0],
    RejectionRule("OO|FY", "ADMINISTRATIVE", ADMINISTRATIVE_MESSAGE),
    RejectionRule("TN", "TEMPORARY", "Temporary number (TN) - no longer permitted"),
    *REJECTION_RULES[1:],
)

# Letters commonly mistyped for digits, as (letter, intended digit, hint for the data steward).
LOOKALIKES = (
    ("O", "0", "(Possible typo: letter O instead of zero)"),
    ("S", "5", "(Possible typo: letter S instead of 5)"),
    ("I", "1", "(Possible typo: letter I instead of 1)"),
)
_LOOKALIKE_LETTERS = "".join(letter for letter, _, _ in LOOKALIKES)
_LOOKALIKE_DIGITS = "".join(digit for _, digit, _ in LOOKALIKES)


def compact_nino(raw_nino: Column) -> Column:
    return upper(remove_spaces(raw_nino))


def format_nino(nino: Column) -> Column:
    """Format a well-formed NINO as ``XA 123456C``, leaving other values unchanged."""
    return when(
        full_match(nino, NINO_PATTERN), overlay(nino, lit(" "), 3, 0)
    ).otherwise(nino)


def is_valid_nino(nino: Column) -> Column:
    """Check that no rejection rule matches, using a single combined regex."""
    return ~_matches_prefix(nino, "|".join(rule.start for rule in REJECTION_RULES))


def validate_nino(
    nino: Column, rules: Sequence[RejectionRule] = REJECTION_RULES
) -> tuple[Column, Column]:
    """Return the status and message of the first matching rule. Both are null for an empty NINO."""
    cases = [(is_valid_nino(nino), "VALID", VALID_MESSAGE), (nino == "", None, None)]
    cases += [
        (_matches_prefix(nino, pattern), status, message)
        for pattern, status, message in rules
    ]
    status_col = case_when((condition, status) for condition, status, _ in cases)
    return status_col, case_when(
        (condition, message) for condition, _, message in cases
    )


def has_typo(nino: Column) -> Column:
    """Check whether the NINO is well formed except for lookalike letters in its six digit positions."""
    return full_match(
        nino, f"[A-Z]{{2}}(?![0-9]{{6}})[0-9{_LOOKALIKE_LETTERS}]{{6}}[A-Z]"
    )


def suggested_nino(nino: Column) -> Column:
    """Return the formatted NINO with lookalike letters replaced by digits, or null if it has no such typo."""
    digits = translate(_extract_digit_part(nino), _LOOKALIKE_LETTERS, _LOOKALIKE_DIGITS)
    return when(has_typo(nino), overlay(nino, concat(lit(" "), digits), 3, 6))


def typo_hints(nino: Column) -> Column:
    """Return a hint for each lookalike letter in the digit positions, or null if the NINO has no such typo."""
    hints = [
        when(_extract_digit_part(nino).contains(letter), hint)
        for letter, _, hint in LOOKALIKES
    ]
    return when(has_typo(nino), concat_ws(" ", *hints))


def _matches_prefix(nino: Column, pattern: str) -> Column:
    return nino.rlike(rf"\A(?:{pattern})")


def _extract_digit_part(nino: Column) -> Column:
    return substring(nino, 3, 6)
