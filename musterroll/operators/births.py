"""Date of birth validation and related reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, when

from musterroll.functions import births
from musterroll.functions.births import UK_AGE_LIMITS, AgeLimits
from musterroll.functions.dates import EARLIEST_DATE, parse_iso_date, whole_years
from musterroll.functions.ratios import percent_of_total
from musterroll.functions.text import NULL_MARKERS
from musterroll.operators.audit import add_step_flag

# Checks reported in the step log, mapped to the validation statuses that each one counts.
CHECKS = {
    "Basic validation": ("INVALID", "FUTURE"),
    "Age range validation": ("WARNING", "IMPLAUSIBLE", "SENIOR", "CENTURY_ERROR"),
    "Date format checks": ("CENTURY_ERROR",),
    "Cross-validation": ("CROSS_ERROR", "CROSS_WARNING"),
    "Add age categories": ("VALID",),
}


def classify_births(
    people: DataFrame,
    as_of: date,
    limits: AgeLimits = UK_AGE_LIMITS,
    *,
    report_missing: bool = False
) -> DataFrame:
    """Add ``dob_validation_status`` and its message, using ``effective_start_date`` as a proxy for the hire date.

    A missing birth date gets a null status, or the string "NULL" if ``report_missing`` is set.
    """
    status = births.birth_date_status(
        col("date_of_birth"), col("effective_start_date"), as_of, limits
    )
    if report_missing:
        status = status.otherwise("NULL")
    message = births.birth_status_message(col("dob_validation_status"), limits)
    return people.withColumn("dob_validation_status", status).withColumn(
        "dob_validation_message", message
    )


def suggest_century_fixes(classified: DataFrame) -> DataFrame:
    """Add ``adjusted_date_of_birth``, a hundred years on, where the century looks wrong."""
    is_century_error = col("dob_validation_status") == "CENTURY_ERROR"
    adjusted_dob = when(is_century_error, births.add_century(col("date_of_birth")))
    return classified.withColumn("adjusted_date_of_birth", adjusted_dob)


def add_age_bands(classified: DataFrame, as_of: date) -> DataFrame:
    """Add ``age_years`` and ``age_group`` to the valid rows."""
    age = when(
        col("dob_validation_status") == "VALID",
        whole_years(col("date_of_birth"), as_of),
    )
    return classified.withColumn("age_years", age).withColumn(
        "age_group", births.age_group(col("age_years"))
    )


def validate_birth_dates(
    people: DataFrame,
    as_of: date,
    limits: AgeLimits = UK_AGE_LIMITS,
    *,
    report_missing: bool = False
) -> DataFrame:
    """Run all birth date validation steps. Rows with a null birth date are dropped unless ``report_missing`` is set."""
    input_df = (
        people if report_missing else people.filter(col("date_of_birth").isNotNull())
    )
    df = classify_births(input_df, as_of, limits, report_missing=report_missing)
    for check, statuses in CHECKS.items():
        df = add_step_flag(
            df, check, "DATE_OF_BIRTH", col("dob_validation_status").isin(*statuses)
        )
    return df.transform(suggest_century_fixes).transform(add_age_bands, as_of)


def compute_age_band_distribution(validated_df: DataFrame) -> DataFrame:
    """Return the row count and percentage for each non-empty age band."""
    age_counts = (
        validated_df.groupBy("age_years")
        .agg(count("age_years").alias("rows"))
        .filter(col("rows") > 0)
    )
    band_counts = age_counts.groupBy(
        births.age_group(col("age_years")).alias("age_group")
    ).agg(F.sum("rows").alias("employee_count"))
    return band_counts.select(
        "age_group",
        array_position(lit(list(births.AGE_GROUPS)), col("age_group"))
        .cast("int")
        .alias("band_order"),
        "employee_count",
        percent_of_total("employee_count").alias("percentage"),
    ).orderBy("band_order")


def get_century_corrections(validated_df: DataFrame, as_of: date) -> DataFrame:
    """Return the rows that have a suggested birth date, with their original and adjusted ages."""
    original_dob = col("date_of_birth")
    suggested_dob = col("adjusted_date_of_birth")
    return validated_df.filter(suggested_dob.isNotNull()).select(
        "person_id",
        "employee_number",
        original_dob.alias("original_dob"),
        suggested_dob.alias("suggested_dob"),
        "dob_validation_message",
        whole_years(original_dob, as_of).alias("original_age"),
        whole_years(suggested_dob, as_of).alias("adjusted_age"),
    )


def find_unparseable_birth_dates(workers: DataFrame, as_of: date) -> DataFrame:
    """Return rows with an unparseable ``birth_date``: TRANSPOSED if swapping day and month fixes it, else INVALID."""
    raw_dob = col("birth_date")
    swapped_dob = births.parse_swapped_day_month(raw_dob)
    adjusted_dob = when(
        swapped_dob.between(EARLIEST_DATE, date(as_of.year, 12, 31)), swapped_dob
    )
    status = when(col("adjusted_date_of_birth").isNotNull(), "TRANSPOSED").otherwise(
        "INVALID"
    )
    return (
        workers.filter(~raw_dob.isin(*NULL_MARKERS) & parse_iso_date(raw_dob).isNull())
        .withColumn("adjusted_date_of_birth", adjusted_dob)
        .withColumn("dob_validation_status", status)
    )
