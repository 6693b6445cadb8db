"""A synthetic company dataset, small enough to verify every report by hand. Some records are deliberately invalid.

1 Ann is valid, and 2 Bob is missing only a last name, which is not reported as an issue.
3 Cara, a contractor, has a nickname and a NINO with a disallowed prefix.
4 Dev, whose type is EX_EMPLOYEE, shares an email address with 6 Fay, who left in September with an invalid NINO.
5 Eve's birth date was corrected in November. In December she moved to an address whose postcode is missing its space.
7 Işıl is valid, although the name was entered in lowercase.
8 Hal had no person type in October, and an invalid NINO that was corrected in December.

Sales and Retail are each other's parent department, forming a cycle in the hierarchy.
"""

from datetime import date, datetime
from decimal import Decimal

from musterroll.functions.dates import OPEN_END_DATE
from musterroll.sources import schemas

HIRED = date(2020, 1, 1)
KEYED_IN = datetime(2020, 1, 1)


def dated(start=HIRED, end=OPEN_END_DATE):
    return {"effective_start_date": start, "effective_end_date": end}


def person(number, first, last, **overrides):
    defaults = {
        "employee_number": f"E{number}",
        "sex": "F",
        "date_of_birth": date(1980, 1, number),
    }
    defaults |= {
        "national_identifier": f"AB12345{number}C",
        "current_employee_flag": "Y",
        "last_update_date": KEYED_IN,
    }
    return {
        "person_id": number,
        "first_name": first,
        "last_name": last,
        **dated(),
        **defaults,
        **overrides,
    }


def person_type(number, name, **overrides):
    return {
        "person_id": number,
        "person_type_id": 1,
        "user_person_type": name,
        **dated(),
        **overrides,
    }


def assignment_row(number, department, **overrides):
    defaults = {
        "primary_flag": "Y",
        "assignment_type": "E",
        "effective_latest_change": "Y",
        "job_id": 1,
    }
    ids = {
        "assignment_id": 100 + number,
        "person_id": number,
        "organization_id": department,
    }
    return {**ids, **dated(), **defaults, "last_update_date": KEYED_IN, **overrides}


def address_row(number, postcode, **overrides):
    defaults = {
        "address_line1": "1 High Street",
        "town_or_city": "Leeds",
        "postal_code": postcode,
        "country": "GB",
    }
    return {"address_id": number, "person_id": number, **defaults, **overrides}


def employee_row(number, department, salary, job=1):
    ids = {"employee_id": number, "department_id": department, "job_id": job}
    return {**ids, "salary": Decimal(salary), "hire_date": HIRED}


def worker_rows(columns, *rows):
    """Build row dicts from values in column order. The effective period defaults to 2020 to 2030."""
    default_period = {"effective_from": "2020-01-01", "effective_to": "2030-01-01"}
    return [
        default_period
        | dict(zip([*columns.split(), *default_period], row, strict=False))
        for row in rows
    ]


TABLES = {
    schemas.PEOPLE: [
        person(1, "Ann", "Lee"),
        person(2, "Bob", None, sex="M", employee_number="E1"),
        person(3, "Cara", "Mackford", known_as="Caz", national_identifier="TN123456A"),
        person(4, "Dev", "Roy-Sen", sex="M", date_of_birth=date(1958, 6, 1)),
        person(
            5,
            "Eve",
            "Fox",
            date_of_birth=date(2080, 1, 5),
            **dated(end=date(2024, 10, 31)),
        ),
        person(5, "Eve", " FOX", **dated(date(2024, 11, 1))),
        person(
            6,
            "Fay",
            "Gil",
            national_identifier="AB1234",
            **dated(end=date(2024, 9, 30)),
        ),
        person(
            6,
            "Fay",
            "Gil",
            national_identifier="AB1234",
            current_employee_flag="N",
            **dated(date(2024, 10, 3)),
        ),
        person(7, "ışıl", "Kaya", known_as="Işıl", date_of_birth=None),
        person(
            8,
            "Hal",
            "Ito",
            sex="X",
            national_identifier="AB123458X",
            **dated(end=date(2024, 12, 2)),
        ),
        person(8, "Hal", "Ito", sex="X", **dated(date(2024, 12, 1))),
    ],
    schemas.PERSON_TYPES: [
        *(person_type(number, "EMPLOYEE") for number in (1, 2, 5, 6, 7)),
        person_type(3, "CONTRACTOR"),
        person_type(4, "EX_EMPLOYEE"),
        person_type(7, "INTERN"),
        person_type(8, "EMPLOYEE", **dated(end=date(2024, 9, 30))),
        person_type(8, "EMPLOYEE", **dated(date(2024, 11, 1))),
    ],
    schemas.EMAILS: [
        {
            "email_address_id": 1,
            "person_id": 1,
            "email_address": "ann@staff.example",
            "email_type": "PERSONAL",
        },
        {"email_address_id": 4, "person_id": 4, "email_address": "desk@staff.example"},
        {"email_address_id": 6, "person_id": 6, "email_address": "DESK@staff.example"},
        {"email_address_id": 9, "person_id": 99, "email_address": "nobody"},
    ],
    schemas.PERSON_ADDRESSES: [
        address_row(1, "LS1 4AB", region_1="W Yorks"),
        address_row(
            5,
            "LS14AB",
            date_from=date(2024, 12, 1),
            last_update_date=datetime(2024, 12, 16),
        ),
    ],
    schemas.JOB_HISTORY: [
        *(
            assignment_row(number, department)
            for number, department in {1: 10, 2: 10, 3: 20, 4: 20, 5: 30}.items()
        ),
        assignment_row(7, 10, job_id=2),
        assignment_row(7, 10, job_id=2),
    ],
    schemas.JOBS: [
        {"job_id": 1, "job_title": "Clerk"},
        {"job_id": 2, "job_title": "Senior data analyst"},
    ],
    schemas.DEPARTMENTS: [
        {"organization_id": 10, "name": "Head office"},
        {"organization_id": 20, "name": "Sales", "parent_organization_id": 30},
        {"organization_id": 30, "name": "Retail", "parent_organization_id": 20},
    ],
    schemas.EMPLOYEES: [
        employee_row(1, 10, 10_000),
        employee_row(2, 10, 10_000),
        employee_row(4, 30, 10_000),
        employee_row(5, 30, 30_000, job=2),
        employee_row(6, 20, 10_000),
        employee_row(8, None, 320_000),
    ],
    schemas.WORKERS: worker_rows(
        "unique_id employee_number first_name last_name birth_date sex marital_status nationality",
        ("w1", "1", "Ada", "Ng", "1985-01-15", "F", "S", "UK"),
        ("w2", None, "Bea", "Oy", "1995-01-16", "F", "S", "UK"),
        (
            "w3",
            None,
            None,
            "Po",
            "1990-02-30",
            "M",
            "M",
            "GB",
            "2026-01-01",
            "2021-01-01",
        ),
    ),
    schemas.ADDRESSES: worker_rows(
        "unique_id worker_unique_id address_type address_line1 city state country",
        ("a1", "w1", "HOME", "1 Way", "York", "N", "UK"),
        ("a2", "w1", "WORK", "2 Way", None, "N", "UK"),
        ("a3", "w2", "HOME", "3 Way", "Lyon", "R", "FR", "2020-01-01", "2025-01-15"),
    ),
    schemas.ASSIGNMENTS: worker_rows(
        "unique_id worker_unique_id assignment_number department_id",
        ("s1", "w1", "A", "D1", "2025-01-01", "2025-01-21"),
        ("s2", "w1", "A", "D1", "2025-01-01", "2025-01-31"),
        ("s3", "w2", "B", "D1", "2025-01-01", "2025-02-10"),
        ("s4", "w3", "C", "D1", "2025-01-01", "2025-04-21"),
        ("s5", None, "D", "D2", "2020-01-01", "None"),
    ),
    schemas.COMMUNICATIONS: worker_rows(
        "unique_id worker_unique_id contact_type contact_value primary_flag",
        ("c1", "w1", "EMAIL", "ada@mail.example", "Y"),
        ("c2", "w1", "EMAIL", "ada", "Y"),
        ("c3", "w1", "PHONE", "+999 (0) 12-34", "N"),
        ("c4", "w2", "EMAIL", "bea@mail.example", "N"),
        ("c5", "w9", "FAX", None, "N", "2020-1-1"),
    ),
}
