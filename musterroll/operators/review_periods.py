"""Daily reviews over a period, represented as date intervals during which a person's result is constant.

As in ``build_review_history``, each day uses only the rows effective on that day. Here, each row is validated once
and yields the intervals in which it is effective and in which it fails. A sweep-line algorithm combines those
intervals without joins, so a ten-year period takes the same number of scans as a single day.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    lower,
    sequence,
    when,
)

from musterroll.functions.addresses import is_invalid_postcode, is_missing_house_number
from musterroll.functions.births import accepted_date_range
from musterroll.functions.columns import flag, is_set, explode_structs, make_struct
from musterroll.functions.contacts import is_valid_email
from musterroll.operators.review import (
    COUNTERS,
    DOMAIN_COUNTERS,
    DOMAINS,
    has_issue,
    issue_domain_count,
    validate_people,
    person_issue_conditions,
    quality_score,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.intervals import sum_overlapping_intervals
from musterroll.scale.together import union_all

_FLAGS = [f"has_{domain}_issues" for domain in DOMAINS]


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"A period cannot end on {self.last}, before it begins on {self.first}"
            )

    def clip(self, df: DataFrame, start: Column, stop: Column) -> DataFrame:
        """Keep rows whose ``[start, stop)`` interval overlaps the period and clip them to it. Null means unbounded."""
        bounds = {
            "start": greatest(start, lit(self.first)),
            "stop": least(stop, date_add(lit(self.last), 1)),
        }
        overlaps = (start.isNull() | (start <= self.last)) & (
            stop.isNull() | (stop > self.first)
        )
        return df.filter(overlaps).withColumns(bounds)

    def effective(self, df: DataFrame) -> DataFrame:
        """Apply ``clip`` to effective-dated rows, dropping those with a null start or end date."""
        start = col("effective_start_date")
        end = col("effective_end_date")
        return self.clip(
            df.filter((start <= self.last) & (end >= self.first)),
            start,
            date_add(end, 1),
        )


def build_review_intervals(
    people: DataFrame,
    person_types: DataFrame,
    emails: DataFrame,
    addresses: DataFrame,
    period: Period,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the disjoint ``[start, stop)`` intervals in which each person is reviewed, with the five issue flags."""
    effective_types = period.effective(
        person_types.filter(col("user_person_type").isNotNull())
    )
    invalid_addresses = addresses.filter(
        is_invalid_postcode(col("postal_code"))
        | is_missing_house_number(col("address_line1"))
    )
    sources = [
        _build_person_intervals(period.effective(people), period, settings),
        _to_weighted_intervals(effective_types, "typed"),
        _build_email_intervals(emails, period),
        _to_weighted_intervals(
            period.clip(invalid_addresses, col("date_from"), col("date_to")), "address"
        ),
    ]
    interval_totals = sum_overlapping_intervals(
        union_all(sources, fill_missing=True).filter(col("person_id").isNotNull()),
        ["person_id"],
    )
    flags = (
        flag(col(domain) > 0).alias(name)
        for domain, name in zip(DOMAINS, _FLAGS, strict=True)
    )
    return interval_totals.filter((col("employed") > 0) & (col("typed") > 0)).select(
        "person_id", "start", "stop", *flags
    )


def merge_review_intervals(intervals: DataFrame) -> DataFrame:
    """Merge a person's adjacent intervals with identical flags into inclusive ``valid_from`` to ``valid_to`` ranges."""
    merged = sum_overlapping_intervals(
        intervals.withColumn("reviewed", lit(1)), ["person_id", *_FLAGS]
    )
    validity_columns = col("start").alias("valid_from"), date_sub("stop", 1).alias(
        "valid_to"
    )
    return merged.select(
        "person_id",
        *validity_columns,
        *_FLAGS,
        issue_domain_count().alias("total_issues"),
    )


def compute_daily_trend(intervals: DataFrame) -> DataFrame:
    """Return record counts, quality score and per-domain issue counts for each ``report_date`` with reviewed persons."""
    conditions = [lit(True), has_issue(), *map(has_issue, DOMAINS)]
    weights = (
        condition.cast("int").alias(name)
        for name, condition in zip(COUNTERS, conditions, strict=True)
    )
    return sum_overlapping_intervals(
        intervals.select("start", "stop", *weights), []
    ).select(
        explode(sequence("start", date_sub("stop", 1))).alias("report_date"),
        "total_records",
        "records_with_issues",
        quality_score().alias("overall_quality_score"),
        *DOMAIN_COUNTERS,
    )


def _to_weighted_intervals(
    df: DataFrame, weight_col: str, weight: int = 1
) -> DataFrame:
    return df.select("person_id", "start", "stop", lit(weight).alias(weight_col))


def _build_person_intervals(
    versions: DataFrame, period: Period, settings: RuleSettings
) -> DataFrame:
    """Build weighted intervals per version. ``dob`` is +1 while it is effective, offset by -1 while its DOB is valid."""
    birth_date = col("date_of_birth")
    issue_conditions = person_issue_conditions()
    static_conditions = {
        "employed": is_set("current_employee_flag"),
        "name": issue_conditions["has_name_issues"],
        "nino": issue_conditions["has_nino_issues"],
    }
    dob_weight = (birth_date.isNotNull() | lit(settings.report_missing_births)).cast(
        "int"
    )
    weights = {
        name: condition.cast("int") for name, condition in static_conditions.items()
    }
    effective_interval = make_struct(
        start=col("start"), stop=col("stop"), dob=dob_weight, **weights
    )

    valid_start, valid_stop = accepted_date_range(
        birth_date, col("effective_start_date"), settings.age_limits
    )
    start = when(valid_start.isNotNull(), greatest("start", valid_start))
    stop = least("stop", valid_stop)
    valid_dob_interval = make_struct(
        start=start, stop=stop, dob=-1, **dict.fromkeys(static_conditions, 0)
    )
    return validate_people(versions, period.last, settings).select(
        "person_id", explode_structs([effective_interval, valid_dob_interval])
    )


def _build_email_intervals(emails: DataFrame, period: Period) -> DataFrame:
    """Build weighted email issue intervals: a person's malformed addresses, plus all their addresses minus unshared ones.

    While an address has a single holder, the sum of its holder IDs equals that person's ID. This avoids both a
    self-join on the address and joining shared addresses back to their holders.
    """
    active_emails = emails.dropna(subset=["person_id", "email_address"]).withColumn(
        "address", lower("email_address")
    )
    active_emails = period.clip(active_emails, col("date_from"), date_add("date_to", 1))
    holder_keys = ["address", "person_id"]
    unit_weight = lit(1).alias("count")
    holder_intervals = sum_overlapping_intervals(
        active_emails.select(*holder_keys, "start", "stop", unit_weight), holder_keys
    )
    holder_counts = sum_overlapping_intervals(
        holder_intervals.select(
            "address",
            "start",
            "stop",
            unit_weight,
            col("person_id").cast("decimal(19)"),
        ),
        ["address"],
    )
    unshared = holder_counts.filter(col("count") == 1).withColumn(
        "person_id", col("person_id").try_cast("bigint")
    )
    malformed = active_emails.filter(~is_valid_email(col("email_address")))
    return union_all(
        [
            _to_weighted_intervals(malformed, "email"),
            _to_weighted_intervals(holder_intervals, "email"),
            _to_weighted_intervals(unshared, "email", -1),
        ]
    )
