"""Check reports on the small company against hand-computed results, to catch mistakes shared by the implementations."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from musterroll.catalog import JOBS
from musterroll.sources import schemas
from musterroll.sources.schemas import EMAILS, JOB_HISTORY, PEOPLE
from tests.small_company import person, assignment_row
from tests.support import assert_same_rows, collect_sorted_rows, write_extract

AUG, SEP, OCT, NOV, DEC = (date(2024, month, 15) for month in range(8, 13))
FIRST_DAY = date(2024, 1, 17)
JAN = date(2025, 1, 15)
NAME, EMAIL, DOB, NINO = (
    f"{domain} issues detected" for domain in ("Name", "Email", "DOB", "NINO")
)

EXPECTED_ROWS = {
    "dq_review": [
        (1, "E1", "A**", None, "L**", None, 1, "EMPLOYEE", *"NNNNNN", None, JAN),
        (2, "E1", "B**", None, None, None, 1, "EMPLOYEE", *"NYNNNN", NAME, JAN),
        (
            3,
            "E3",
            "C***",
            None,
            "M*******",
            "C**",
            1,
            "CONTRACTOR",
            *"YNNNYN",
            NAME,
            JAN,
        ),
        (
            4,
            "E4",
            "D**",
            None,
            "R******",
            None,
            1,
            "EX_EMPLOYEE",
            *"NNYNNN",
            EMAIL,
            JAN,
        ),
        (5, "E5", "E**", None, " ***", None, 1, "EMPLOYEE", *"NNNYNY", DOB, JAN),
        (
            7,
            "E7",
            "ı***",
            None,
            "K***",
            "I***",
            2,
            "EMPLOYEE, INTERN",
            *"NNNNNN",
            None,
            JAN,
        ),
        (8, "E8", "H**", None, "I**", None, 1, "EMPLOYEE", *"NNNNYN", NINO, JAN),
    ],
    "dq_summary": [
        (
            *(7, 4, 57.14, 42.86, "Red", 1, 1, 1, 2, 1),
            "CONTRACTOR: 1\nEMPLOYEE: 2\nEX_EMPLOYEE: 1",
            f"Person ID: 3 | Type: CONTRACTOR | Issues: {NAME}\nPerson ID: 4 | Type: EX_EMPLOYEE | Issues: {EMAIL}\n"
            f"Person ID: 5 | Type: EMPLOYEE | Issues: {DOB}\nPerson ID: 8 | Type: EMPLOYEE | Issues: {NINO}",
        )
    ],
    "dq_review_refresh": [(5, "CHANGED", "has_address_issues", 1, 2)],
    "kpi_quality_score": [(42.86, "Red", 3, 4)],
    "kpi_dimension_scores": [(7, 28.57, 42.86, 100.0)],
    "kpi_issues_by_person_type": [
        ("CONTRACTOR", 1, 1, 25.0, 1, 0, 0, 1, 0, 2, 100.0, 0.0),
        ("EMPLOYEE", 4, 2, 50.0, 0, 0, 1, 1, 1, 3, 0.0, 0.0),
        ("EMPLOYEE, INTERN", 1, 0, 0.0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
        ("EX_EMPLOYEE", 1, 1, 25.0, 0, 1, 0, 0, 0, 1, 0.0, 100.0),
    ],
    "kpi_priority_records": [
        (3, 1, "CONTRACTOR", 2, NAME),
        (5, 2, "EMPLOYEE", 2, DOB),
        (4, 3, "EX_EMPLOYEE", 1, EMAIL),
        (8, 4, "EMPLOYEE", 1, NINO),
    ],
    "kpi_issue_heatmap": [
        ("CONTRACTOR", NAME, 1),
        ("EMPLOYEE", DOB, 1),
        ("EMPLOYEE", NINO, 1),
        ("EX_EMPLOYEE", EMAIL, 1),
    ],
    "kpi_business_impact": [
        (NAME, 1, 25.0, 0, 1),
        (EMAIL, 1, 25.0, 1, 0),
        (DOB, 1, 25.0, 1, 0),
        (NINO, 1, 25.0, 1, 0),
    ],
    "kpi_issue_cooccurrence": [
        (0, 0, 0, 0, 3),
        (1, 0, 0, 1, 1),
        (0, 1, 0, 0, 1),
        (0, 0, 1, 0, 1),
        (0, 0, 0, 1, 1),
    ],
    "kpi_quality_trend": [
        (AUG, 8, 5, 37.5, 1, 2, 1, 3, 0, 5),
        (SEP, 8, 5, 37.5, 1, 2, 1, 3, 0, 10),
        (OCT, 6, 3, 50.0, 1, 1, 1, 1, 0, 13),
        (NOV, 7, 3, 57.14, 1, 1, 0, 2, 0, 16),
        (DEC, 7, 3, 57.14, 1, 1, 0, 1, 1, 19),
        (JAN, 7, 3, 57.14, 1, 1, 0, 1, 1, 22),
    ],
    "kpi_resolution_rate": [
        (AUG, 5, 0, 0.0),
        (SEP, 5, 0, 0.0),
        (OCT, 3, 1, 33.33),
        (NOV, 3, 1, 33.33),
        (DEC, 3, 0, 0.0),
        (JAN, 3, 0, 0.0),
    ],
    "kpi_time_to_resolution": [
        (3, "name", AUG, JAN, None, "OPEN", 153),
        (3, "nino", AUG, JAN, None, "OPEN", 153),
        (4, "email", AUG, JAN, None, "OPEN", 153),
        (5, "dob", AUG, OCT, NOV, "RESOLVED", 92),
        (5, "address", DEC, JAN, None, "OPEN", 31),
        (6, "email", AUG, SEP, None, "LAPSED", 31),
        (6, "nino", AUG, SEP, None, "LAPSED", 31),
        (8, "nino", AUG, NOV, DEC, "RESOLVED", 122),
    ],
    "kpi_department_quality": [
        ("Head office", None, 3, 100.0, 0, 0),
        ("Sales", 30, 2, 0.0, 1, 1),
        ("Retail", 20, 1, 0.0, 0, 0),
    ],
    "kpi_department_trend": [
        row
        for day in (AUG, SEP, OCT, NOV, DEC, JAN)
        for row in [
            ("Head office", day, 3, 100.0),
            ("Sales", day, 2, 0.0),
            ("Retail", day, 1, 100.0 * (day == NOV)),
        ]
    ],
    "department_quality_rollup": [
        (10, "Head office", 1, 3, 0, 100.0),
        (20, "Sales", 2, 3, 3, 0.0),
        (30, "Retail", 2, 3, 3, 0.0),
    ],
    "findings_report": [
        ("address", "missing_postcode", 0, 2, 0.0),
        ("address", "missing_town", 0, 2, 0.0),
        ("address", "unspaced_postcode", 1, 2, 50.0),
        ("address", "fully_valid", 1, 2, 50.0),
        ("email", "missing_at", 1, 4, 25.0),
        ("email", "personal", 1, 4, 25.0),
        ("shared_email", "active_inactive", 1, 1, 100.0),
        ("shared_email", "cross_department", 0, 1, 0.0),
        ("name", "special_characters", 0, 11, 0.0),
        ("name", "multipart_last_name", 1, 11, 9.09),
        ("nino", "invalid_prefix", 1, 11, 9.09),
        ("nino", "invalid_suffix", 1, 11, 9.09),
        ("nino", "temporary", 1, 11, 9.09),
        ("nino", "missing_characters", 2, 11, 18.18),
        ("nino", "shared", 0, 11, 0.0),
    ],
    "rule_settings_impact": [
        ("name_validation", "has_name_inconsistency", "Y", "N", 1),
        ("name_validation", "last_name", "MacKford", "Mackford", 1),
        ("dob_validation", "dob_validation_status", "VALID", "SENIOR", 1),
        ("dob_validation", "dob_validation_status", None, "NULL", 1),
        ("nino_validation", "nino_validation_status", "INVALID", "TEMPORARY", 1),
        ("uk_address_cleanse", "region_1", "W Yorks", "West Yorkshire", 1),
        (
            "job_history_validation",
            "standard_title",
            "Senior data analyst",
            "Data Analyst",
            2,
        ),
        ("dq_review", "has_name_issues", "Y", "N", 1),
        ("dq_review", "has_dob_issues", "N", "Y", 1),
    ],
    "contract_key_rules": [
        (PEOPLE, "employee_number", "unique", "E1", 2),
        (JOB_HISTORY, "assignment_id", "unique_key", "107|2020-01-01|4712-12-31", 2),
        (EMAILS, "person_id", "foreign_key", "99", 1),
    ],
    "person_change_history": [
        (5, date(2024, 11, 1), "date_of_birth", "2080-01-05", "1980-01-05"),
        (8, date(2024, 12, 1), "national_identifier", "AB123458X", "AB123458C"),
    ],
    "version_continuity": [
        (PEOPLE, 6, "GAP", date(2024, 10, 1), date(2024, 10, 2)),
        (PEOPLE, 8, "OVERLAP", date(2024, 12, 1), date(2024, 12, 2)),
    ],
    "payroll_reconciliation": [
        (3, "NOT_ON_PAYROLL", None, None),
        (4, "OTHER_DEPARTMENT", 30, 20),
        (5, "OTHER_JOB", 2, 1),
        (6, "NOT_EMPLOYED", None, None),
        (7, "NOT_ON_PAYROLL", None, None),
        (8, "NO_PRIMARY_ASSIGNMENT", None, None),
    ],
    "salary_pivot": [
        ("Retail", 2, 20_000.0, 1, 30_000.0, 10_000.0, None),
        ("Head office", 2, 10_000.0, 2, 10_000.0, 10_000.0, None),
        ("Sales", 1, 10_000.0, 2, 10_000.0, None, None),
    ],
    "salary_anomaly_model": [
        *((employee_id, 10_000, 20_000.0, 0.5, False) for employee_id in (1, 2, 4, 6)),
        (5, 30_000, 30_000.0, 1.0, False),
        (8, 320_000, 20_000.0, 16.0, True),
    ],
    "check_missing_fields": [
        ("workers", "first_name", 3, 1),
        ("workers", "last_name", 3, 0),
        ("workers", "employee_number", 3, 2),
        ("addresses", "address_line1", 3, 0),
        ("addresses", "city", 3, 1),
        ("addresses", "country", 3, 0),
    ],
    "check_date_ranges": [
        ("workers", 3, 1, 1, 1),
        ("addresses", 3, 0, 0, 0),
        ("assignments", 5, 0, 0, 0),
        ("communications", 5, 0, 0, 0),
    ],
    "check_duplicate_keys": [
        ("duplicate_workers", None, 2),
        ("duplicate_assignments", "A", 2),
    ],
    "check_orphans": [("addresses", 0), ("assignments", 1), ("communications", 1)],
    "check_missing_children": [("w3", None, "Po", 0, 0, 1)],
    "check_nationality_codes": [("GB", 1)],
    "check_primary_contacts": [("w1", "EMAIL", 2, 2)],
    "rule_pack_gate": [
        ("c1", "EMAIL", "ada@mail.example", "PASS", None),
        ("c2", "EMAIL", "ada", "QUARANTINE", "contact_value:pattern"),
        ("c3", "PHONE", "+999 (0) 12-34", "PASS", None),
        ("c4", "EMAIL", "bea@mail.example", "PASS", None),
        (
            *("c5", "FAX", None, "QUARANTINE"),
            "contact_type:allowed_values,contact_value:not_null,"
            "effective_from:date_format,worker_unique_id:foreign_key",
        ),
    ],
    "name_optional_coverage": [(11, 0, 2)],
    "email_duplicate_report": [("desk@staff.example", 2, 2)],
    "dob_band_distribution": [("40-49", 4, 8, 88.89), ("60-69", 6, 1, 11.11)],
    "address_town_stats": [("Leeds", 2, 1, 1, 0, 2, 50, 50, 0, 100)],
    "issues_per_employee": [
        (2, "E1", "B**", None, 1),
        (3, "E3", "C***", "M*******", 2),
        (4, "E4", "D**", "R******", 1),
        (5, "E5", "E**", " ***", 1),
        (8, "E8", "H**", "I**", 1),
    ],
    "issues_by_type": [
        ("Name issue:", 2, 33.33),
        ("Email issue:", 1, 16.67),
        ("DOB issue:", 1, 16.67),
        ("NINO issue:", 2, 33.33),
    ],
    "dq_review_periods": [
        *((person_id, FIRST_DAY, JAN, *"NNNNN", 0) for person_id in (1, 2, 7)),
        (3, FIRST_DAY, JAN, *"YNNYN", 2),
        (4, FIRST_DAY, JAN, *"NYNNN", 1),
        (5, FIRST_DAY, date(2024, 10, 31), *"NNYNN", 1),
        (5, date(2024, 11, 1), date(2024, 11, 30), *"NNNNN", 0),
        (5, date(2024, 12, 1), JAN, *"NNNNY", 1),
        (6, FIRST_DAY, date(2024, 9, 30), *"NYNYN", 2),
        (8, FIRST_DAY, date(2024, 9, 30), *"NNNYN", 1),
        (8, date(2024, 11, 1), date(2024, 12, 2), *"NNNYN", 1),
        (8, date(2024, 12, 3), JAN, *"NNNNN", 0),
    ],
    "explore_tidy": [
        (1, "Ann", "Lee", "F", date(1980, 1, 1)),
        (3, "Cara", "Mackford", "F", date(1980, 1, 3)),
        (4, "Dev", "Roy-Sen", "M", date(1958, 6, 1)),
        (5, "Eve", "Fox", "F", date(2080, 1, 5)),
        (5, "Eve", " FOX", "F", date(1980, 1, 5)),
        (6, "Fay", "Gil", "F", date(1980, 1, 6)),
        (8, "Hal", "Ito", "X", date(1980, 1, 8)),
    ],
    "profile_key_coverage": [
        ("addresses", 3, 2, "address_type", 2),
        ("assignments", 5, 3, "assignment_number", 4),
        ("communications", 5, 3, "contact_type", 3),
    ],
    "worker_contacts": [
        ("c1", "Ada", "Ng", "EMAIL", "ada@mail.example", "Y"),
        ("c2", "Ada", "Ng", "EMAIL", "ada", "Y"),
        ("c3", "Ada", "Ng", "PHONE", "+999 (0) 12-34", "N"),
        ("c4", "Bea", "Oy", "EMAIL", "bea@mail.example", "N"),
    ],
    "worker_addresses": [
        ("a1", "Ada", "Ng", "HOME", "1 Way", "York", "N", "UK"),
        ("a2", "Ada", "Ng", "WORK", "2 Way", None, "N", "UK"),
        ("a3", "Bea", "Oy", "HOME", "3 Way", "Lyon", "R", "FR"),
    ],
    "worker_complete_profile": [
        (
            "w1",
            "Ada",
            "Ng",
            "1",
            date(1985, 1, 15),
            "UK",
            "F",
            "S",
            *address,
            "N",
            "UK",
            *contact,
            assignment,
            None,
            "D1",
        )
        for address in [("1 Way", "York"), ("2 Way", None)]
        for contact in [
            ("EMAIL", "ada@mail.example"),
            ("EMAIL", "ada"),
            ("PHONE", "+999 (0) 12-34"),
        ]
        for assignment in ["A", "A"]
    ],
    "worker_demographics": [("UK", "F", "S", 2, 34.5), ("GB", "M", "M", 1, None)],
    "assignment_statistics": [
        ("D1", 3, 4, 50.0, 20, 110, 35.0),
        ("D2", 0, 1, None, None, None, None),
    ],
    "contact_method_stats": [
        ("EMAIL", 3, 2, 66.67),
        ("PHONE", 1, 0, 0.0),
        ("FAX", 1, 0, 0.0),
    ],
    "geographic_distribution": [("UK", "N", 1, 2), ("FR", "R", 1, 1)],
    "department_age_distribution": [("D1", 3, 109 / 3, 29, 40)],
    "department_nationality_mix": [("D1", "UK", 3, 75.0), ("D1", "GB", 1, 25.0)],
    "country_contact_mix": [("UK", "EMAIL", 4, 66.67), ("UK", "PHONE", 2, 33.33)],
}

# Synthetic rows covering data quality issues that the small company dataset lacks.
EDGE_CASE_TABLES = {
    PEOPLE: [
        *[person(1, "Ann", "Lee", national_identifier="ab 12 34 56 c")] * 2,
        person(
            2,
            "Bob",
            None,
            national_identifier="AB123456C",
            date_of_birth=date(1905, 1, 16),
            suffix="",
        ),
    ],
    schemas.JOBS: [
        {"job_id": 1, "job_title": "SW Eng II"},
        {"job_id": 2, "job_title": "Software Engineer"},
    ],
    JOB_HISTORY: [
        assignment_row(1, 10),
        assignment_row(1, 10),
        assignment_row(2, 10, job_id=2),
    ],
    schemas.WORKERS: [
        {"unique_id": "w1", "first_name": "aa🙂"},
        {"unique_id": "w2", "first_name": "a\t"},
    ],
}
EDGE_CASE_EXPECTED_ROWS = {
    "nino_shared_report": [("AB 123456C", 2, 3, 1, 2)],
    "dob_correction_report": [
        (
            2,
            "E2",
            date(1905, 1, 16),
            date(2005, 1, 16),
            "Possible wrong century",
            119,
            19,
        )
    ],
    "job_title_change_report": [("SW Eng II", "Software Engineer", 2)],
    "profile_characters": [
        ("workers", "first_name", *counts)
        for counts in [(9, 1, 1), (97, 3, 2), (0x1F642, 1, 1)]
    ],
    "profile_missing_patterns": [
        (PEOPLE, "middle_names,known_as,suffix", 3, 2, 66.67),
        (PEOPLE, "middle_names,last_name,known_as", 3, 1, 33.33),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, company_dir) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected reports' rows. They run concurrently, as query planning dominates on tiny inputs."""
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_rows(job(spark, company_dir)), JOBS[name]
            )
            for name in report_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", EDGE_CASE_EXPECTED_ROWS)
def test_edge_case_report_matches_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        collect_sorted_rows(
            JOBS[name](spark, write_extract(tmp_path, EDGE_CASE_TABLES))
        ),
        EDGE_CASE_EXPECTED_ROWS[name],
    )
