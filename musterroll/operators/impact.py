"""Impact of custom rule settings. Default and custom rules are applied in one scan, so rows need no join key.

Every function returns ``job_name``, ``column_name``, ``default_value``, ``custom_value`` and ``record_count``.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from musterroll.functions.columns import explode_structs, make_struct
from musterroll.operators.addresses import cleanse_uk_addresses
from musterroll.operators.job_history import standardize_titles
from musterroll.operators.review import DOMAINS, validate_people
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings

# Maps each people result column that settings can affect to the job that publishes it.
PEOPLE_RESULT_JOBS = {
    "has_name_inconsistency": "name_validation",
    "last_name": "name_validation",
    "dob_validation_status": "dob_validation",
    "nino_validation_status": "nino_validation",
}


def measure_people_impact(
    people: DataFrame, as_of: date, settings: RuleSettings
) -> DataFrame:
    return _compare_with_defaults(
        people,
        lambda df, rules: validate_people(df, as_of, rules),
        settings,
        PEOPLE_RESULT_JOBS,
    )


def measure_county_impact(addresses: DataFrame, settings: RuleSettings) -> DataFrame:
    def cleanse(df: DataFrame, rules: RuleSettings) -> DataFrame:
        return cleanse_uk_addresses(df, rules.county_spellings)

    return _compare_with_defaults(
        addresses, cleanse, settings, {"region_1": "uk_address_cleanse"}
    )


def measure_title_impact(
    assignments: DataFrame, jobs: DataFrame, settings: RuleSettings
) -> DataFrame:
    default_titles = standardize_titles(jobs).select(
        "job_id", struct("standard_title").alias("by_default")
    )
    titles = standardize_titles(jobs, settings.title_phrases).join(
        default_titles, "job_id"
    )
    assigned_titles = titles.join(assignments.groupBy("job_id").count(), "job_id")
    return _count_changes(
        assigned_titles,
        {"standard_title": "job_history_validation"},
        weight=col("count"),
    )


def measure_review_impact(
    default_review: DataFrame, custom_review: DataFrame
) -> DataFrame:
    flag_jobs = {f"has_{domain}_issues": "dq_review" for domain in DOMAINS}
    default_flags = default_review.select(
        "person_id", struct(*flag_jobs).alias("by_default")
    )
    return _count_changes(custom_review.join(default_flags, "person_id"), flag_jobs)


def _compare_with_defaults(
    df: DataFrame,
    apply_rules: Callable[[DataFrame, RuleSettings], DataFrame],
    settings: RuleSettings,
    result_jobs: Mapping[str, str],
) -> DataFrame:
    default_df = apply_rules(df.withColumn("as_stored", struct("*")), DEFAULT_SETTINGS)
    return _count_changes(
        apply_rules(
            default_df.select("as_stored.*", struct(*result_jobs).alias("by_default")),
            settings,
        ),
        result_jobs,
    )


def _count_changes(
    df: DataFrame, result_jobs: Mapping[str, str], weight: Column | int = 1
) -> DataFrame:
    value_pairs = explode_structs(
        make_struct(
            job_name=job,
            column_name=name,
            default_value=col(f"by_default.{name}"),
            custom_value=col(name),
        )
        for name, job in result_jobs.items()
    )
    return (
        df.select(lit(weight).alias("weight"), value_pairs)
        .filter(~col("default_value").eqNullSafe(col("custom_value")))
        .groupBy("job_name", "column_name", "default_value", "custom_value")
        .agg(F.sum("weight").alias("record_count"))
    )
