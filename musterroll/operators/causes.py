"""Root-cause counts for the data quality issues in each domain, computed over all validated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    regexp_replace,
    when,
)

from musterroll.functions.addresses import is_invalid_postcode
from musterroll.functions.columns import explode_structs, make_struct
from musterroll.functions.ratios import percentage
from musterroll.functions.text import full_match
from musterroll.operators.addresses import failed_house_number, has_invalid_postcode
from musterroll.operators.review import Findings
from musterroll.scale.skew import lookup
from musterroll.scale.together import union_all

NINO_LENGTH = 9


def count_causes(
    findings: Findings, review: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the affected row count, evaluated row count and percentage for each ``section`` and ``finding``."""
    sections = [
        _count_address_causes(findings.employee_addresses),
        _count_section_findings(
            findings.emails,
            "email",
            missing_at=~col("email_address").contains("@"),
            personal=col("email_type") == "PERSONAL",
        ),
        _count_shared_email_causes(findings.emails, review, members),
        _count_section_findings(
            findings.names,
            "name",
            special_characters=concat_ws("", "first_name", "last_name").rlike(
                r"[^\p{L} '-]"
            ),
            multipart_last_name=col("last_name").rlike("[ -]"),
        ),
        _count_nino_causes(findings.ninos),
    ]
    return union_all(sections).withColumn(
        "percentage", percentage(col("record_count"), col("base_count"))
    )


def _count_section_findings(
    df: DataFrame, section: str, weight: Column | int = 1, **conditions: Column
) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, weight)), lit(0))

    return df.select(
        explode_structs(
            make_struct(
                section=section,
                finding=name,
                record_count=count_where(cond),
                base_count=count_where(lit(True)),
            )
            for name, cond in conditions.items()
        )
    )


def _count_address_causes(addresses: DataFrame) -> DataFrame:
    postcode = col("postal_code")
    return _count_section_findings(
        addresses,
        "address",
        missing_postcode=postcode.isNull(),
        missing_town=col("town_or_city").isNull(),
        unspaced_postcode=has_invalid_postcode()
        & ~is_invalid_postcode(regexp_replace(postcode, r"(?s).{3}\z", " $0")),
        fully_valid=postcode.isNotNull()
        & ~has_invalid_postcode()
        & ~failed_house_number(),
    )


def _count_shared_email_causes(
    emails: DataFrame, review: DataFrame, members: DataFrame
) -> DataFrame:
    """Count email addresses shared between active and inactive people, and those shared across departments.

    An address is cross-department if at least two holders have a department and together they span more than one.
    """
    holders = emails.filter(col("email_validation_status") == "DUPLICATE").select(
        "person_id", "email_address"
    )
    staff = review.select("person_id", lit(True).alias("reviewed")).join(
        members, "person_id", "left"
    )
    has_multiple_departments = F.min(array_min("departments")) < F.max(
        array_max("departments")
    )
    addresses = (
        lookup(holders.distinct(), staff, "person_id", costly=True)
        .groupBy("email_address")
        .agg(
            count("reviewed").between(1, count("*") - 1).alias("mixed"),
            ((count("departments") > 1) & has_multiple_departments).alias("spread"),
        )
    )
    return _count_section_findings(
        addresses,
        "shared_email",
        active_inactive=col("mixed"),
        cross_department=col("spread"),
    )


def _count_nino_causes(validated_df: DataFrame) -> DataFrame:
    nino = col("national_identifier")
    message = col("nino_validation_message")
    nino_counts = validated_df.groupBy(nino, message, "nino_validation_status").agg(
        count("*").alias("rows"),
        (F.min("person_id") < F.max("person_id")).alias("several_holders"),
    )
    return _count_section_findings(
        nino_counts,
        "nino",
        weight=col("rows"),
        invalid_prefix=message.startswith("Invalid prefix"),
        invalid_suffix=message.startswith("Invalid suffix"),
        temporary=full_match(nino, "TN [0-9]{6}[A-Z]"),
        missing_characters=length(nino) < NINO_LENGTH,
        shared=(col("nino_validation_status") == "VALID") & col("several_holders"),
    )
