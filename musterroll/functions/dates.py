"""Column expressions for dates, ages and validity periods. Dates are passed in, never read from the system clock."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    dayofmonth,
    lit,
    month,
    when,
    year,
)

from musterroll.functions.text import full_match

# Sentinel end date that the HR database uses for open-ended records.
OPEN_END_DATE = date(4712, 12, 31)
# Earliest date allowed in HR records. Also entered as a placeholder for unknown birth dates.
EARLIEST_DATE = date(1900, 1, 1)

# yyyy-MM-dd; the Gregorian calendar has no year 0.
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse the text strictly as yyyy-MM-dd, returning null if it is not a valid date."""
    return when(full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def years_before(day: Column, years: int) -> Column:
    """Subtract ``years`` from ``day``, giving the latest birth date of someone who is that age on ``day``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    return add_months(day, -12 * years)


def whole_years(start: Column, end: Column | date) -> Column:
    """Return the years from start to end, truncated toward zero. Negative if end is at least a year before start."""
    return ((_to_yyyymmdd(lit(end)) - _to_yyyymmdd(start)) / 10000).cast("int")


def _to_yyyymmdd(day: Column) -> Column:
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def days_since(start: Column, day: date) -> Column:
    return datediff(lit(day), start)


def years_since(start: Column, day: date) -> Column:
    """Return the fractional years from ``start`` to ``day``, assuming 365.25 days per year."""
    return days_since(start, day) / 365.25


def is_effective_on(day: date) -> Column:
    """Check whether ``day`` is in the row's effective date range, inclusive. Rows with a null date never match."""
    return (col("effective_start_date") <= day) & (col("effective_end_date") >= day)


def is_held_on(day: date, *, start_required: bool = True) -> Column:
    """Check whether ``day`` is between ``date_from`` and ``date_to``, inclusive. A null ``date_to`` is open-ended."""
    start, end = col("date_from"), col("date_to")
    has_started = start <= day if start_required else start.isNull() | (start <= day)
    return has_started & (end.isNull() | (end >= day))
