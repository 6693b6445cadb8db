"""Column expressions for email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from musterroll.functions.text import full_match

# Accepted email and phone number formats.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_STRICT_PATTERN = r"\+?1?[0-9]{9,15}"
PHONE_LOOSE_PATTERN = r"\+?[0-9\s()-]+"


def is_valid_email(email: Column) -> Column:
    """Check whether the untrimmed email address is well formed. Return null for null input."""
    return full_match(email, EMAIL)


def extract_email_domain(email: Column) -> Column:
    """Extract the domain after the last ``@``, or return null if there is no ``@``."""
    return when(email.contains("@"), substring_index(email, "@", -1))
