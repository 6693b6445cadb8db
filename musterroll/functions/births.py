"""Column expressions for validating dates of birth."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    greatest,
    least,
    lit,
    regexp_replace,
    trunc,
    when,
)

from musterroll.functions.columns import case_when, map_values
from musterroll.functions.dates import EARLIEST_DATE, parse_iso_date, years_before

# Message shown to the data steward for each status. VALID has no message.
STATUS_MESSAGES = {
    "NULL": "Missing date of birth",
    "INVALID": "Invalid date format or value",
    "FUTURE": "Date of birth is in the future",
    "WARNING": "Employee appears to be under minimum working age",
    "CENTURY_ERROR": "Possible wrong century",
    "IMPLAUSIBLE": "Implausible age (over {plausible} years old)",
    "SENIOR": "Employee is over retirement age",
    "CROSS_ERROR": "Hire date before birth date",
    "CROSS_WARNING": "Hired below minimum working age",
}
# Statuses that are not a data quality issue.
ACCEPTED_STATUSES = ("VALID", "SENIOR")
# Age bands, youngest first.
AGE_GROUPS = ("Under 20", "20-29", "30-39", "40-49", "50-59", "60-69", "70+")


@dataclass(frozen=True)
class AgeLimits:
    """Age thresholds, in years, for birth date validation."""

    working: int = 16
    retirement: int = 67
    plausible: int = 110
    # Someone this old would be an adult if the birth date were a century later.
    wrong_century: int = 118
    # Whether 29 February birthdays fall on 28 February rather than 1 March in non-leap years.
    early_leap_birthdays: bool = True


UK_AGE_LIMITS = AgeLimits()


def birth_date_status(
    birth_date: Column,
    hire_date: Column,
    as_of: Column | date,
    limits: AgeLimits = UK_AGE_LIMITS,
) -> Column:
    """Return the first matching validation status, or null if the birth date is null."""

    def has_reached_age(age: int, day: Column) -> Column:
        return (
            add_months(birth_date, 12 * age) <= day
            if limits.early_leap_birthdays
            else birth_date <= years_before(day, age)
        )

    as_of_date = lit(as_of)
    previous_day = date_sub(as_of_date, 1)
    # Check datediff first: it is much cheaper than calendar arithmetic and rules out almost every row.
    hired_underage = (
        datediff(hire_date, birth_date) < 366 * limits.working
    ) & ~has_reached_age(limits.working, hire_date)
    return case_when(
        [
            (
                (birth_date < EARLIEST_DATE)
                | (birth_date >= add_months(trunc(as_of_date, "year"), 12)),
                "INVALID",
            ),
            (birth_date > as_of_date, "FUTURE"),
            (~has_reached_age(limits.working, as_of_date), "WARNING"),
            (has_reached_age(limits.wrong_century, as_of_date), "CENTURY_ERROR"),
            (has_reached_age(limits.plausible, previous_day), "IMPLAUSIBLE"),
            (has_reached_age(limits.retirement, previous_day), "SENIOR"),
            (hire_date < birth_date, "CROSS_ERROR"),
            (hired_underage, "CROSS_WARNING"),
            (birth_date.isNotNull(), "VALID"),
        ]
    )


def accepted_date_range(
    birth_date: Column, hire_date: Column, limits: AgeLimits = UK_AGE_LIMITS
) -> tuple[Column, Column]:
    """Return the ``[start, end)`` range of as-of dates for which ``birth_date_status`` accepts the birth date.

    The range starts at working age or, if the person was hired before that age, once the status becomes SENIOR.
    The start is null if the birth date is null or before ``EARLIEST_DATE``.
    """

    def get_birthday(age: int) -> Column:
        day = add_months(birth_date, 12 * age)
        return (
            day
            if limits.early_leap_birthdays
            else date_add(day, dayofmonth(birth_date) - dayofmonth(day))
        )

    working_age_date = get_birthday(limits.working)
    senior_date = date_add(get_birthday(limits.retirement), 1)
    start_date = when(
        birth_date >= EARLIEST_DATE,
        greatest(working_age_date, when(hire_date < working_age_date, senior_date)),
    )
    return start_date, least(
        get_birthday(limits.wrong_century), date_add(get_birthday(limits.plausible), 1)
    )


def birth_status_message(status: Column, limits: AgeLimits = UK_AGE_LIMITS) -> Column:
    return map_values(
        status,
        {
            name: template.format(plausible=limits.plausible)
            for name, template in STATUS_MESSAGES.items()
        },
    )


def is_birth_date_issue(status: Column) -> Column:
    return ~status.isin(*ACCEPTED_STATUSES)


def add_century(birth_date: Column) -> Column:
    return add_months(birth_date, 1200)


def age_group(age: Column) -> Column:
    """Return the age band for an age in whole years."""
    *bounded_groups, oldest_group = AGE_GROUPS
    return case_when(
        (age < 20 + 10 * index, label) for index, label in enumerate(bounded_groups)
    ).when(age >= 70, oldest_group)


def parse_swapped_day_month(text: Column) -> Column:
    """Parse the text as yyyy-dd-MM, returning null if it is not a valid date."""
    return parse_iso_date(regexp_replace(text, r"\A(.{4})-(..)-(..)\z", "$1-$3-$2"))
