"""Point-in-time reviews for a series of dates, each using only the rows effective on that date.

Each batch of dates is reviewed in one pass. A row's validation results are encoded as bitmasks with one bit per date,
so the sources are read and shuffled once per batch. Results are exploded to one row per person and date at the end.
"""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_or,
    coalesce,
    col,
    inline_outer,
    lit,
    lower,
    posexplode,
    when,
)

from musterroll.functions.addresses import is_invalid_postcode, is_missing_house_number
from musterroll.functions.births import birth_date_status, is_birth_date_issue
from musterroll.functions.columns import is_set, make_struct, sum_of
from musterroll.functions.contacts import is_valid_email
from musterroll.functions.dates import is_effective_on, is_held_on
from musterroll.operators.addresses import is_active_after
from musterroll.operators.review import (
    FLAGS,
    IssueSource,
    aggregate_issues_by_person,
    issue_domain_count,
    validate_people,
    person_issue_conditions,
    collect_type_names,
    with_review_result,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged
from musterroll.scale.together import union_all

# Longer date series are split into several passes to limit the size of Spark's generated code.
DATES_PER_PASS = 12


def build_review_history(
    people: DataFrame,
    person_types: DataFrame,
    emails: DataFrame,
    addresses: DataFrame,
    dates: Sequence[date],
    settings: RuleSettings = DEFAULT_SETTINGS,
    *,
    reused: bool = False,
) -> DataFrame:
    """Return one row per date and reviewed person. An issue stops counting once a newer version fixes it.

    Set ``reused`` to stage the per-person bitmasks, so each use of the result only has to explode them.
    """

    def review_batch(batch_dates: Sequence[date]) -> DataFrame:
        bitmasks = _build_person_bitmasks(
            people, person_types, emails, addresses, batch_dates, settings
        )
        return _explode_by_date(
            staged(bitmasks, "reviews") if reused else bitmasks, batch_dates
        )

    return union_all(map(review_batch, batched(sorted(set(dates)), DATES_PER_PASS)))


def _build_person_bitmasks(
    people: DataFrame,
    person_types: DataFrame,
    emails: DataFrame,
    addresses: DataFrame,
    dates: Sequence[date],
    settings: RuleSettings,
) -> DataFrame:
    """Return each person's ``employed``, ``typed`` (has a person type) and issue bitmasks, and ``types`` per date."""
    in_period = (col("effective_start_date") <= dates[-1]) & (
        col("effective_end_date") >= dates[0]
    )
    effective_mask = _date_bitmask(dates, is_effective_on)
    people = people.filter(in_period).withColumn("in_force", effective_mask)

    types_by_date = [
        collect_type_names(when(is_effective_on(day), col("user_person_type")))
        for day in dates
    ]
    types_by_person = (
        person_types.filter(in_period & col("user_person_type").isNotNull())
        .groupBy("person_id")
        .agg(
            bit_or(effective_mask).alias("typed"),
            array(*(array_join(names, ", ") for names in types_by_date)).alias("types"),
        )
    )
    sources = [
        _person_issue_source(people, dates, settings),
        _email_issue_source(emails, dates),
        _address_issue_source(addresses, dates),
    ]
    return (
        aggregate_issues_by_person(sources)
        .filter(col("employed") != 0)
        .join(types_by_person, "person_id")
    )


def _explode_by_date(person_bitmasks: DataFrame, dates: Sequence[date]) -> DataFrame:
    def is_date_bit_set(bitmask: Column) -> Column:
        return bit_get(bitmask, col("bit")) == 1

    is_reviewed = is_date_bit_set(col("employed").bitwiseAND(col("typed")))
    exploded = person_bitmasks.select(
        "*", posexplode(lit(list(dates))).alias("bit", "creation_date")
    ).filter(is_reviewed)
    return with_review_result(exploded, is_date_bit_set).select(
        "creation_date",
        "person_id",
        col("types")[col("bit")].alias("person_types"),
        *FLAGS,
        "validation_comments",
        issue_domain_count().alias("total_issues"),
    )


def _date_bitmask(dates: Sequence[date], predicate: Callable[[date], Column]) -> Column:
    return sum_of(
        when(predicate(day), 1 << index).otherwise(0) for index, day in enumerate(dates)
    )


def _effective_mask_when(condition: Column) -> Column:
    return when(condition, col("in_force")).otherwise(0)


def _person_issue_source(
    people: DataFrame, dates: Sequence[date], settings: RuleSettings
) -> IssueSource:
    """Compute the people table's issue bitmasks and the ``employed`` bitmask in a single scan.

    A birth date is valid over one contiguous date range, so if it is valid on the first and last dates, it is valid
    on all of them. Only the remaining rows are validated per date.
    """

    def has_dob_issue_on(day: Column | date) -> Column:
        status = birth_date_status(
            col("date_of_birth"), col("effective_start_date"), day, settings.age_limits
        )
        return coalesce(
            is_birth_date_issue(status), lit(settings.report_missing_births)
        )

    static_conditions = person_issue_conditions() | {
        "employed": is_set("current_employee_flag")
    }
    dob_issue_on_last_date = static_conditions.pop("has_dob_issues")
    date_bits = array(
        *(make_struct(day=day, bit=1 << index) for index, day in enumerate(dates))
    )
    validated = (
        validate_people(people, dates[-1], settings)
        .withColumns(
            {
                name: _effective_mask_when(condition)
                for name, condition in static_conditions.items()
            }
        )
        .select(
            "*",
            inline_outer(
                when(dob_issue_on_last_date | has_dob_issue_on(dates[0]), date_bits)
            ),
        )
    )
    dob_issue_mask = when(
        col("day").isNotNull() & has_dob_issue_on(col("day")),
        col("in_force").bitwiseAND(col("bit")),
    )
    return validated, {name: col(name) for name in static_conditions} | {
        "has_dob_issues": dob_issue_mask
    }


def _email_issue_source(emails: DataFrame, dates: Sequence[date]) -> IssueSource:
    def is_shared_on(day: date) -> Column:
        holder_id = when(
            bit_get("in_force", lit(dates.index(day))) == 1, col("person_id")
        )
        return F.min(holder_id) < F.max(holder_id)

    active_emails = emails.dropna(subset=["person_id", "email_address"]).select(
        "person_id",
        lower("email_address").alias("address"),
        is_valid_email(col("email_address")).alias("well_formed"),
        _date_bitmask(dates, lambda day: is_held_on(day, start_required=False)).alias(
            "in_force"
        ),
    )
    active_emails = active_emails.filter(col("in_force") != 0)
    shared_emails = (
        active_emails.groupBy("address")
        .agg(_date_bitmask(dates, is_shared_on).alias("shared"))
        .filter(col("shared") != 0)
    )
    issue_mask = when(
        col("well_formed"), col("in_force").bitwiseAND(col("shared"))
    ).otherwise(col("in_force"))
    return lookup(active_emails, shared_emails, "address", rare=True), {
        "has_email_issues": issue_mask
    }


def _address_issue_source(addresses: DataFrame, dates: Sequence[date]) -> IssueSource:
    invalid_addresses = addresses.filter(
        is_invalid_postcode(col("postal_code"))
        | is_missing_house_number(col("address_line1"))
    )
    active_mask = _date_bitmask(
        dates, lambda day: is_held_on(day, start_required=False) & is_active_after(day)
    )
    return invalid_addresses, {"has_address_issues": active_mask}
