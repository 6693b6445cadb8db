"""Email address validation: format, duplicates across people, and outdated company domains."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, when

from musterroll.functions.columns import flag, flag_unless, is_set, map_values
from musterroll.functions.contacts import extract_email_domain, is_valid_email
from musterroll.operators.audit import add_step_flag, update_with_audit
from musterroll.scale.skew import lookup


def check_email_format(emails: DataFrame) -> DataFrame:
    """Add ``is_valid_format``, evaluated on the raw address. Null addresses pass."""
    checked_df = emails.withColumn(
        "is_valid_format", flag_unless(~is_valid_email(col("email_address")))
    )
    return add_step_flag(
        checked_df, "Validate format", "EMAIL_ADDRESS", ~is_set("is_valid_format")
    )


def lowercase_emails(emails: DataFrame) -> DataFrame:
    return update_with_audit(
        emails, "Standardize format", {"email_address": lower("email_address")}
    )


def build_email_holder_index(emails: DataFrame) -> DataFrame:
    """Map each lowercased address to its minimum and maximum person ID, as ``first_holder`` and ``last_holder``.

    An address is shared if these differ, so only two IDs are stored regardless of how many people use it.
    """
    id_bounds = F.min("person_id").alias("first_holder"), F.max("person_id").alias(
        "last_holder"
    )
    return (
        emails.dropna(subset="email_address")
        .groupBy(lower("email_address").alias("email_address"))
        .agg(*id_bounds)
    )


def flag_shared_emails(
    emails: DataFrame, holders: DataFrame | None = None
) -> DataFrame:
    """Add ``is_duplicate``, set when another person has the same address. Rows with a null person ID are not flagged.

    Addresses must already be lowercase. If ``emails`` is a subset of a table, pass the full table's ``holders`` index.
    """
    holders = build_email_holder_index(emails) if holders is None else holders
    shared_df = holders.filter("first_holder < last_holder").select(
        "email_address", lit(True).alias("_shared")
    )
    flagged_df = (
        lookup(emails, shared_df, "email_address", rare=True)
        .withColumn("is_duplicate", flag(col("_shared") & col("person_id").isNotNull()))
        .drop("_shared")
    )
    return add_step_flag(
        flagged_df, "Identify duplicates", "EMAIL_ADDRESS", is_set("is_duplicate")
    )


def classify_emails(
    emails: DataFrame, domain_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the email domain, its replacement company domain (if any), and ``email_validation_status``."""
    status = (
        when(~is_set("is_valid_format"), "INVALID")
        .when(is_set("is_duplicate"), "DUPLICATE")
        .when(col("standard_company_domain").isNotNull(), "NON_STANDARD_DOMAIN")
        .otherwise("VALID")
    )
    return (
        emails.withColumn("email_domain", extract_email_domain(col("email_address")))
        .withColumn(
            "standard_company_domain",
            map_values(col("email_domain"), domain_aliases or {}),
        )
        .withColumn("email_validation_status", status)
    )


def validate_emails(
    emails: DataFrame,
    domain_aliases: Mapping[str, str] | None = None,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Run all email validation steps. ``domain_aliases`` maps lowercase legacy company domains to the current one."""
    return (
        emails.transform(check_email_format)
        .transform(lowercase_emails)
        .transform(flag_shared_emails, holders)
        .transform(classify_emails, domain_aliases)
    )


def filter_valid_emails(emails: DataFrame) -> DataFrame:
    """Keep rows with a person ID and a well-formed address, and lowercase the address. Supports streaming input."""
    valid_df = emails.filter(
        col("person_id").isNotNull() & is_valid_email(col("email_address"))
    )
    return valid_df.withColumn("email_address", lower("email_address"))


def shared_emails(emails: DataFrame) -> DataFrame:
    """Return well-formed addresses shared by multiple people, with their row and distinct person counts."""
    return (
        filter_valid_emails(emails)
        .groupBy("email_address")
        .agg(
            count("*").alias("occurrence_count"),
            count_distinct("person_id").alias("person_count"),
        )
        .filter(col("person_count") > 1)
    )
