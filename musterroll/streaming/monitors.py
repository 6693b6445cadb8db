"""Transformations for the streaming jobs. Each function accepts either a streaming or a batch DataFrame.

No watermarks are set, because HR records can arrive months late and must still be counted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from musterroll.functions.columns import any_of
from musterroll.functions.ratios import percentage
from musterroll.operators.addresses import (
    assess_addresses,
    failed_house_number,
    has_invalid_postcode,
)
from musterroll.operators.emails import filter_valid_emails
from musterroll.operators.review import (
    YELLOW_SCORE,
    validate_people,
    person_issue_conditions,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings


def route_people(
    people_df: DataFrame, as_of: date, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each row independently. Set ``route`` to REVIEW if its name, NINO or birth date fails, else PASS."""
    return validate_people(people_df, as_of, settings).select(
        "person_id",
        "effective_start_date",
        "last_update_date",
        "has_missing_required",
        "has_name_inconsistency",
        "nino_validation_status",
        "dob_validation_status",
        when(any_of(person_issue_conditions().values()), "REVIEW")
        .otherwise("PASS")
        .alias("route"),
    )


def track_shared_emails(emails_df: DataFrame) -> DataFrame:
    """Return valid email addresses used by more than one person. State holds four values per address ever seen."""
    return (
        filter_valid_emails(emails_df)
        .groupBy("email_address")
        .agg(
            count("*").alias("occurrence_count"),
            F.min("person_id").alias("first_person_id"),
            F.max("person_id").alias("last_person_id"),
            F.max("last_update_date").alias("last_seen"),
        )
        .filter(col("first_person_id") < col("last_person_id"))
    )


def daily_address_quality(
    addresses_df: DataFrame, alert_threshold: float = YELLOW_SCORE
) -> DataFrame:
    """Aggregate UK addresses by entry date into failure counts per check, a quality score and an alert flag."""
    address_count = count("*")
    quality_score = percentage(
        count_if(~has_invalid_postcode() & ~failed_house_number()), address_count
    )
    return (
        assess_addresses(
            addresses_df.filter(
                (col("country") == "GB") & col("last_update_date").isNotNull()
            )
        )
        .groupBy(to_date("last_update_date").alias("entry_date"))
        .agg(
            address_count.alias("address_count"),
            count_if(has_invalid_postcode()).alias("invalid_postcodes"),
            count_if(failed_house_number()).alias("missing_house_numbers"),
            quality_score.alias("quality_score"),
        )
        .withColumn("is_alert", col("quality_score") < alert_threshold)
    )
