"""Test the cleansing rules against hand-computed expected values. All names and numbers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from musterroll.functions.bands import Bands
from musterroll.functions.births import AgeLimits
from musterroll.functions.dates import parse_iso_date, whole_years
from musterroll.functions.ninos import REJECTION_RULES_WITH_LEGACY_PREFIXES
from musterroll.functions.ratios import percentage
from musterroll.operators import addresses, births, emails, job_history, names, ninos
from musterroll.operators.audit import build_step_log
from musterroll.operators.payroll import SALARY_RANGES
from musterroll.sources.schemas import (
    COLUMNS,
    EMAILS,
    EMPLOYEES,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
    WORKERS,
)
from tests.support import make_table_df, collect_sorted_rows

TODAY = date(2025, 1, 15)


@pytest.fixture
def check(spark):
    """Apply an operator to one row for each case, and compare the named output columns with the expected values."""

    def as_tuple(values):
        return values if isinstance(values, tuple) else (values,)

    def run_cases(table, operator, input_cols, output_cols, cases):
        key_col, key_type = next(iter(COLUMNS[table].items()))
        cases_by_id = {
            str(i) if key_type == "string" else i: case for i, case in enumerate(cases)
        }
        rows = [
            {key_col: id_, **dict(zip(input_cols.split(), as_tuple(case), strict=True))}
            for id_, case in cases_by_id.items()
        ]
        results = collect_sorted_rows(
            operator(make_table_df(spark, table, rows)), key_col, *output_cols.split()
        )
        assert {cases_by_id[id_]: tuple(values) for id_, *values in results} == {
            case: as_tuple(expected) for case, expected in cases.items()
        }

    return run_cases


def test_standardizes_last_names(check):
    cases = {
        "  sMITH ": "Smith",
        "mcdonald": "McDonald",
        "MACK": "MacK",
        "o ' brien": "O'Brien",
        "smith - jones": "Smith-Jones",
        "d'arcy-lee": "D'Arcy-Lee",
        "van  der berg": "Van Der Berg",
        "ØRN\tÉLAN 2ND": "Ørn\tÉlan 2nd",
        "иВАНОВ": "Иванов",
        "  ": None,
        None: None,
    }
    check(PEOPLE, names.validate_names, "last_name", "last_name", cases)


def test_listed_surnames_are_exempt_from_prefix_rule(check):
    cases = {"MACK": "Mack", "macleod": "MacLeod"}
    check(
        PEOPLE,
        lambda df: names.validate_names(df, ["Mack"]),
        "last_name",
        "last_name",
        cases,
    )


def test_flags_inconsistent_and_missing_names(check):
    cases = {
        ("Jane", "Smith", None): ("N", "N"),
        ("Jane", "Smith", " JANE "): ("N", "N"),
        ("Jane", "Smith", "jsmith"): ("N", "N"),
        ("Jane", "o ' neil", "JO'Neil"): ("N", "N"),
        ("Jane", "Smith", "Bob"): ("Y", "N"),
        ("Jane", " ", "J"): ("Y", "Y"),
        (None, "Smith", "Smith"): ("Y", "Y"),
        ("\t", "Smith", " "): ("N", "N"),
    }
    output_cols = "has_name_inconsistency has_missing_required"
    check(
        PEOPLE,
        names.validate_names,
        "first_name last_name known_as",
        output_cols,
        cases,
    )


def test_sets_invalid_suffixes_to_null(check):
    cases = {"Jr": "Jr", "III": "III", "3rd": None, "1 2": None, "Jr ": None, "": None}
    check(PEOPLE, names.cleanse_people, "suffix", "suffix", cases)


def test_masks_names_after_first_character(check):
    cases = {
        "Alex": "A***",
        "A": "A",
        " Jo Ann": " ******",
        "𠂯𠃔": "𠂯*",
        "A***": "A***",
        "": None,
        None: None,
    }
    check(PEOPLE, names.mask_names, "first_name", "masked_first_name", cases)


def test_cleansing_is_idempotent(spark, awkward_dir):
    people_df = spark.read.parquet(f"{awkward_dir}/{PEOPLE}.parquet")
    cleansed_df = names.cleanse_people(people_df)
    assert all(
        count > 0
        for (count,) in collect_sorted_rows(
            build_step_log(cleansed_df, "job"), "records_affected"
        )
    )
    assert (
        collect_sorted_rows(
            build_step_log(names.cleanse_people(cleansed_df), "job"), "records_affected"
        )
        == [(0,)] * 4
    )


def test_formats_and_validates_ninos(check):
    format_message = "Invalid format - must be 2 letters, 6 numbers, 1 letter"
    administrative_message = "Administrative number - not a valid NINO for benefits"
    cases = {
        "ab 12 34 56 c": ("AB 123456C", "VALID", "Valid UK NINO"),
        "AB12345C": ("AB12345C", "INVALID", format_message),
        "AB123456C\n": ("AB123456C\n", "INVALID", format_message),
        "DA123456A": (
            "DA 123456A",
            "INVALID",
            "Invalid prefix - first letter cannot be D, F, I, Q, U, or V",
        ),
        "OO123456A": (
            "OO 123456A",
            "INVALID",
            "Invalid prefix - second letter cannot be D, F, I, O, Q, U, or V",
        ),
        "TN123456A": (
            "TN 123456A",
            "INVALID",
            "Invalid prefix combination - BG, GB, KN, NK, NT, TN, ZZ not allowed",
        ),
        "NC123456A": ("NC 123456A", "ADMINISTRATIVE", administrative_message),
        "PP999999P": ("PP 999999P", "ADMINISTRATIVE", administrative_message),
        "AB123456E": (
            "AB 123456E",
            "INVALID",
            "Invalid suffix - must be A, B, C, or D",
        ),
        "AB12345IC": (
            "AB12345IC",
            "INVALID",
            f"{format_message} (Possible typo: letter I instead of 1)",
        ),
    }
    output_cols = "national_identifier nino_validation_status nino_validation_message"
    check(PEOPLE, ninos.validate_ninos, "national_identifier", output_cols, cases)


def test_optional_rules_classify_legacy_nino_prefixes(check):
    def validate(df):
        return ninos.validate_ninos(df, REJECTION_RULES_WITH_LEGACY_PREFIXES)

    cases = {
        "TN123456A": "TEMPORARY",
        "OO123456A": "ADMINISTRATIVE",
        "TN1": "INVALID",
        "AB123456C": "VALID",
    }
    check(PEOPLE, validate, "national_identifier", "nino_validation_status", cases)


def test_nino_suggestions_change_only_digit_positions(check):
    cases = {
        "xa12O4S6c": "XA 120456C",
        "OSIIIIIIO": "OS 111111O",
        "OS123456I": None,
        "XA12Z456C": None,
    }
    check(PEOPLE, ninos.validate_ninos, "national_identifier", "suggested_nino", cases)


def test_validates_birth_dates(check):
    cases = {
        ("1899-12-31", "2020-01-01"): ("INVALID", None, None),
        ("2026-03-01", "2020-01-01"): ("INVALID", None, None),
        ("2025-06-01", "2020-01-01"): ("FUTURE", None, None),
        ("2009-01-16", "2020-01-01"): ("WARNING", None, None),
        ("2009-01-15", "2025-01-15"): ("VALID", None, "Under 20"),
        ("1958-01-15", "2020-01-01"): ("VALID", None, "60-69"),
        ("1958-01-14", "2020-01-01"): ("SENIOR", None, None),
        ("1915-01-15", "2020-01-01"): ("SENIOR", None, None),
        ("1907-01-16", "2020-01-01"): ("IMPLAUSIBLE", None, None),
        ("1907-01-15", "2020-01-01"): ("CENTURY_ERROR", date(2007, 1, 15), None),
        ("1990-05-05", "1989-01-01"): ("CROSS_ERROR", None, None),
        ("1990-05-05", "2006-05-04"): ("CROSS_WARNING", None, None),
        ("1990-05-05", "2006-05-05"): ("VALID", None, "30-39"),
    }
    parsed_cases = {
        tuple(map(date.fromisoformat, case)): expected
        for case, expected in cases.items()
    }
    input_cols = "date_of_birth effective_start_date"
    output_cols = "dob_validation_status adjusted_date_of_birth age_group"
    check(
        PEOPLE,
        lambda df: births.validate_birth_dates(df, TODAY),
        input_cols,
        output_cols,
        parsed_cases,
    )


def test_validates_birth_dates_with_custom_as_of_date_and_age_limits(check):
    def validate(df):
        limits = AgeLimits(working=18, retirement=75)
        return births.validate_birth_dates(
            df, date(2024, 2, 29), limits, report_missing=True
        )

    cases = {
        date(2006, 3, 1): ("WARNING", None),
        date(2006, 2, 28): ("VALID", "Under 20"),
        date(1949, 3, 1): ("VALID", "70+"),
        date(1949, 2, 28): ("SENIOR", None),
        None: ("NULL", None),
    }
    check(PEOPLE, validate, "date_of_birth", "dob_validation_status age_group", cases)


def test_detects_transposed_day_and_month(check):
    cases = {
        "1985-25-03": ("TRANSPOSED", date(1985, 3, 25)),
        "1985-31-04": ("INVALID", None),
        "1899-25-03": ("INVALID", None),
        "25/03/1985": ("INVALID", None),
    }
    output_cols = "dob_validation_status adjusted_date_of_birth"
    check(
        WORKERS,
        lambda df: births.find_unparseable_birth_dates(df, TODAY),
        "birth_date",
        output_cols,
        cases,
    )


def test_computes_age_only_from_valid_iso_date_strings(check):
    def add_age(df):
        return df.withColumn(
            "age", whole_years(parse_iso_date(col("birth_date")), TODAY)
        )

    cases = {"2000-01-15": 25, "2000-01-16": 24, "2026-01-14": 0, "2026-01-15": -1}
    cases |= dict.fromkeys(
        [
            "2023-02-30",
            "2023-3-7",
            " 2023-03-07",
            "2023-03-07\n",
            "0000-01-01",
            "None",
            "",
        ]
    )
    check(WORKERS, add_age, "birth_date", "age", cases)


def test_validates_and_repairs_postcodes(check):
    def assess_then_repair(df):
        return addresses.repair_postcodes(addresses.assess_addresses(df))

    cases = {
        " sw1a 1aa ": ("SW1A 1AA", "Y", "Invalid"),
        "m11ae": ("M1 1AE", "Y", "Invalid"),
        "w1a 0ax": ("W1A 0AX", "Y", "Valid"),
        "GIR 0AA": ("GIR 0AA", "Y", "Valid"),
        "SW1A  1AA": ("SW1A  1AA", "N", "Invalid"),
        "xx SW1A 1AA": ("xx SW1A 1AA", "N", "Invalid"),
        "ſw1 1aa": ("ſw1 1aa", "N", "Invalid"),
        "": ("", "N", "Invalid"),
        None: (None, "Y", "Valid"),
    }
    output_cols = "postal_code is_valid_uk_postcode postal_code_status"
    check(PERSON_ADDRESSES, assess_then_repair, "postal_code", output_cols, cases)


def test_splits_address_lines(check):
    def split_address(df):
        return addresses.split_address_line(df, "address_line1")

    cases = {
        "12A High Street Flat 3b": ("12A", "Flat 3b", "High Street"),
        "Flat 2 Rose Court unit9": (None, "Flat 2", "Rose Court"),
        "56 Mill Lane Apt. 6": ("56", None, "Mill Lane Apt. 6"),
        " 7 Lead Road": (None, None, "7 Lead Road"),
        "7": ("7", None, None),
        None: (None, None, None),
    }
    check(
        PERSON_ADDRESSES,
        split_address,
        "address_line1",
        "main_building_number sub_building_number street_name",
        cases,
    )


def test_validates_emails(check):
    def validate(df):
        return emails.validate_emails(df, {"old.example": "new.example"})

    cases = {
        (1, "Shared@Mail.example"): ("DUPLICATE", "Y", None),
        (2, "shared@mail.example"): ("DUPLICATE", "Y", None),
        (None, "shared@mail.example"): ("VALID", "N", None),
        (3, "twice@mail.example"): ("VALID", "N", None),
        (3, "TWICE@mail.example"): ("VALID", "N", None),
        (4, "no-at"): ("INVALID", "Y", None),
        (5, "no-at"): ("INVALID", "Y", None),
        (6, " lead@old.example"): ("INVALID", "N", "new.example"),
        (7, "former@OLD.example"): ("NON_STANDARD_DOMAIN", "N", "new.example"),
        (8, None): ("VALID", "N", None),
        (9, None): ("VALID", "N", None),
    }
    output_cols = "email_validation_status is_duplicate standard_company_domain"
    check(EMAILS, validate, "person_id email_address", output_cols, cases)


def test_email_domains_are_not_flagged_without_aliases(check):
    check(
        EMAILS,
        emails.validate_emails,
        "email_address",
        "email_validation_status",
        {"a@old.example": "VALID"},
    )


def test_standardizes_job_titles(check):
    cases = {
        "Senior sw engineer": "Software Engineer",
        "SW Eng / Sales Rep": "Sales Representative",
        "Clerk": "Clerk",
        None: None,
    }
    check(JOBS, job_history.standardize_titles, "job_title", "standard_title", cases)


def test_labels_salary_ranges(check):
    def add_label(df):
        return df.withColumn("label", SALARY_RANGES.label_of(col("salary")))

    cases = {
        Decimal(30000): "0-30K",
        Decimal("30000.01"): "30K-60K",
        Decimal(90001): "90K+",
    }
    check(
        EMPLOYEES, add_label, "salary", "label", cases | {Decimal(0): None, None: None}
    )


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 5), ("a",)), ((5, 5), ("a", "b")), ((), ())]
)
def test_rejects_malformed_bands(edges, labels):
    with pytest.raises(ValueError, match="[Ee]dge"):
        Bands(edges, labels)


def test_percentage_rounds_half_up(spark):
    counts_df = spark.sql(
        "VALUES (201, 20000), (1, 3), (2, 3), (0, 0), (5, 5) AS t (part, whole)"
    )
    percentages_df = counts_df.select(percentage(col("part"), col("whole")))
    assert [pct for (pct,) in percentages_df.collect()] == [
        1.01,
        33.33,
        66.67,
        None,
        100.0,
    ]
