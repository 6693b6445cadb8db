"""Cleanse UK addresses, validate employee addresses, and build work addresses."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
    trim,
    when,
)

from musterroll.functions import addresses as parts
from musterroll.functions.columns import any_of, flag_unless, is_set, map_values
from musterroll.functions.ratios import percentage
from musterroll.functions.text import concat_non_empty
from musterroll.operators.audit import add_step_flag, update_with_audit
from musterroll.operators.point_in_time import (
    filter_by_persons,
    filter_current_employees,
)
from musterroll.scale.ordering import add_global_row_number
from musterroll.scale.skew import lookup

# Standard county names mapped to their variant spellings.
COUNTY_SPELLINGS = {
    "Greater London": (
        "London",
        "LONDON",
        "G London",
        "G. London",
        "Greater London Area",
    ),
    "West Yorkshire": ("W. Yorkshire", "W Yorkshire", "WEST YORKSHIRE", "W.Yorkshire"),
    "Lancashire": ("Lancs", "LANCS", "Lancs.", "LANCASHIRE"),
}
# Columns required for a deliverable postal address.
REQUIRED_ADDRESS_COLUMNS = ("address_line1", "town_or_city", "postal_code")


def standardize_counties(
    addresses: DataFrame, spellings: Mapping[str, Sequence[str]] = COUNTY_SPELLINGS
) -> DataFrame:
    """Replace exact matches of the variant spellings in ``region_1`` with the standard county name."""
    county_by_variant = {
        variant: county
        for county, variants in spellings.items()
        for variant in variants
    }
    county = coalesce(map_values(col("region_1"), county_by_variant), "region_1")
    return update_with_audit(addresses, "Standardize county", {"region_1": county})


def repair_postcodes(addresses: DataFrame) -> DataFrame:
    """Normalise postcode case and spacing. Unrepairable values are left unchanged, with ``is_valid_uk_postcode`` N."""
    is_unrepairable = col("postal_code").isNotNull() & col("_repaired").isNull()
    validated_df = addresses.withColumn(
        "_repaired", parts.normalize_postcode(col("postal_code"))
    ).withColumn("is_valid_uk_postcode", flag_unless(is_unrepairable))
    repaired_df = update_with_audit(
        validated_df,
        "Format UK postcodes",
        {"postal_code": coalesce("_repaired", "postal_code")},
    )
    is_invalid = ~is_set("is_valid_uk_postcode")
    return add_step_flag(
        repaired_df.drop("_repaired"),
        "Mark invalid UK postcodes",
        "POSTAL_CODE",
        is_invalid,
    )


def tidy_address_spacing(addresses: DataFrame) -> DataFrame:
    """Normalise whitespace in the first two address lines and the town."""
    columns = ("address_line1", "address_line2", "town_or_city")
    return update_with_audit(
        addresses,
        "Remove spaces",
        {name: parts.normalize_whitespace(col(name)) for name in columns},
    )


def flag_incomplete_addresses(addresses: DataFrame) -> DataFrame:
    """Add the ``is_complete`` flag, set when all required columns are non-null and the postcode is valid."""
    is_incomplete = any_of(
        col(name).isNull() for name in REQUIRED_ADDRESS_COLUMNS
    ) | ~is_set("is_valid_uk_postcode")
    flagged_df = addresses.withColumn("is_complete", flag_unless(is_incomplete))
    return add_step_flag(
        flagged_df,
        "Identify incomplete UK addresses",
        "ADDRESS",
        ~is_set("is_complete"),
    )


def cleanse_uk_addresses(
    addresses: DataFrame, spellings: Mapping[str, Sequence[str]] = COUNTY_SPELLINGS
) -> DataFrame:
    """Filter to rows whose country is exactly GB and apply all cleansing steps."""
    return (
        addresses.filter(col("country") == "GB")
        .transform(standardize_counties, spellings)
        .transform(repair_postcodes)
        .transform(tidy_address_spacing)
        .transform(flag_incomplete_addresses)
    )


def is_active_after(as_of: date) -> Column:
    """Check whether an address is open-ended or ends after ``as_of``."""
    return col("date_to").isNull() | (col("date_to") > as_of)


def assess_addresses(addresses: DataFrame) -> DataFrame:
    """Check raw addresses from any country for a house number and a UK postcode. Supports streaming DataFrames."""
    line = col("address_line1")
    address_cols = (
        "address_line1",
        "address_line2",
        "address_line3",
        "town_or_city",
        "postal_code",
    )
    return addresses.withColumns(
        {
            "full_address": concat_non_empty(" ", *map(trim, address_cols)),
            "house_number": parts.extract_house_number(line),
            "missing_house_number": when(
                parts.is_missing_house_number(line), "Yes"
            ).otherwise("No"),
            "postal_code_status": when(
                parts.is_invalid_postcode(col("postal_code")), "Invalid"
            ).otherwise("Valid"),
            "address_status": when(is_set("primary_flag"), "Primary").otherwise(
                "Secondary"
            ),
        }
    )


def has_invalid_postcode() -> Column:
    """Check whether an assessed address has an invalid postcode."""
    return col("postal_code_status") == "Invalid"


def failed_house_number() -> Column:
    """Check whether an assessed address is missing a house number."""
    return col("missing_house_number") == "Yes"


def employee_addresses(
    addresses: DataFrame, people: DataFrame, as_of: date
) -> DataFrame:
    """Return the active addresses of people who are employees on ``as_of``."""
    return filter_by_persons(
        addresses.filter(is_active_after(as_of)),
        filter_current_employees(people, as_of),
    )


def add_recency_row_number(addresses: DataFrame) -> DataFrame:
    """Add a global ``row_number``, ordered by ``last_update_date`` descending with nulls first."""
    return add_global_row_number(
        addresses, [desc_nulls_first("last_update_date"), "address_id"], "row_number"
    )


def compute_town_statistics(assessed_df: DataFrame) -> DataFrame:
    """Return per-town counts and integer percentages of the assessed addresses that pass and fail each check."""
    conditions = {
        "valid": ~has_invalid_postcode(),
        "invalid": has_invalid_postcode(),
        "missing_number": failed_house_number(),
        "has_number": ~failed_house_number(),
    }
    counts = assessed_df.groupBy("town_or_city").agg(
        count("*").alias("assessed_count"),
        *(
            count_if(condition).alias(f"{name}_count")
            for name, condition in conditions.items()
        ),
    )
    total = col("assessed_count")
    return counts.withColumns(
        {
            f"{name}_percentage": percentage(
                col(f"{name}_count"), total, decimals=0
            ).cast("int")
            for name in conditions
        }
    )


def split_address_line(df: DataFrame, line_col: str) -> DataFrame:
    """Add ``main_building_number``, ``sub_building_number`` and ``street_name``, parsed from ``line_col``."""
    return df.withColumns(
        {
            "main_building_number": parts.extract_main_building_number(col(line_col)),
            "sub_building_number": parts.extract_sub_building_number(col(line_col)),
            "street_name": parts.extract_street_name(col(line_col)),
        }
    )


def build_work_addresses(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Build a standardised work address for each employee whose department has a location.

    Addresses are parsed before the join to avoid parsing them once per employee. Each employee has one work address,
    so the employee id serves as an ``address_id`` that is stable across runs.
    """
    street = concat_non_empty(" ", col("main_building_number"), col("street_name"))
    town = concat_non_empty(" ", col("city"), col("postal_code"))
    locations = split_address_line(
        departments.filter(col("location_id").isNotNull()), "street_address"
    ).select(
        col("organization_id").alias("department_id"),
        lit("WORK").alias("address_type"),
        concat_non_empty(
            ", ", street, col("sub_building_number"), town, col("country_name")
        ).alias("full_address"),
        "main_building_number",
        "sub_building_number",
        "street_name",
        col("city").alias("town_and_city"),
        col("state_province").alias("state"),
        col("postal_code").alias("post_code"),
        col("country_name").alias("country"),
        lit("Y").alias("is_valid"),
        lit("Y").alias("is_active"),
        "street_address",
    )
    employee_id = col("employee_id")
    employee_keys = employees.select(
        employee_id.alias("person_id"), employee_id.alias("address_id"), "department_id"
    )
    return lookup(employee_keys, locations, "department_id", "inner").drop(
        "department_id"
    )
