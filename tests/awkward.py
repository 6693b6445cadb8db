"""An edge-case extract with skewed keys: one person, address, manager and worker each account for a third of the rows.

All names, numbers and addresses are synthetic, and much of the text is deliberately malformed.
"""

import random
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from musterroll.sources import schemas

BLANKS = [None, "", " ", "  ", "\t", "\t\t", "\n", " ", "None"]
NAMES = (
    "Ann|ann| ANN |Ann  Marie|ann\t marie|Bo|bo\n|Smith|asmith|ASmith|bsmith|smith - jones|Asmith-Jones|o ' brien"
    "|d'arcy-lee|mcdonald|MACK|Mac|mc-x|macé|van  der berg|x2y 3rd|ÉLODIE|élodie|иВАН|井𠂯|a_b.c|o’neil|\x0b\x0bvee"
    '|say "hi", \\ there|two\nlines|cr\rlf\r\nend|#hash|\\|"'
).split("|") + ["Long" * 60]
NINOS = (
    "AB123456C|ab 12 34 56 c|AB123457C|XA000001A|XA000002B|AB12345C|DA123456A|AO123456A|OO123456A|GB123456A|TN123456A"
    "|NC123456A|PY123456Z|PP999999P|PP999998A|AB123456E|AB12O4S6C|xa i2o4s6 c|DA12345OA|ABOOOOOOE|AB123456C\n"
    "|AB\t123456C|OS123456I|UNKNOWN|ÁB123456C"
).split("|")
EMAILS = (
    "a@staff.example|A@Staff.Example|b@legacy.example|c@LEGACY.example|x@y@legacy.example|no-at.example|@|d@e.f"
    "| e@staff.example|f@staff.example\n|É@staff.example|é@staff.example|g%+_-.@sub.staff.example|h@"
).split("|")
POSTCODES = (
    "SW1A 1AA| sw1a 1aa |m11ae|W1A 0AX|GIR 0AA|gir0aa|SW1A  1AA|xx SW1A 1AA|01234|LS1 4AP|LS1 4AP\n|AZ1 1AA|AZ11AA"
    "|LS1\t4AP|ls14ap |ſw1 1aa|AB-12"
).split("|")
LINES = (
    "12A High Street Flat 3b|Flat 2 Rose Court|56 Mill Lane Apt. 6| 7 Lead Road|7|7b |1 Fl2 unit\t9Z suite 1 Way"
    "|12Flat 3 Side St|3  Wide \t Gap|4\t\tTab Row|50% _ FLAT|٣ Digit Way|9 Snaffl 8, Top\nFloor|The Lodge "
).split("|")
COUNTIES = ["London", "london", "G. London", "Lancs.", "W.Yorkshire", " Lancs", "Kent"]
TITLES = [
    "Senior SW Engineer",
    "SW Eng / Sales Rep",
    "software engineer",
    "Software Engineer",
    "Clerk",
    "Clerk",
]
TYPES = ["EMPLOYEE", "EMPLOYEE", "CONTRACTOR", "EX_EMPLOYEE", "intern", "Émigré", ""]
DATE_TEXTS = (
    "2025-01-14|2025-01-15|2025-01-16|2026-01-15|2026-01-16|2027-06-01|1999-01-15|1999-01-16|2000-02-29|1900-01-01"
    "|1899-12-31|2099-12-31|2100-01-01|9999-12-31|0001-01-01|0000-01-01|0000-00-00|1985-25-03|1985-31-04|1899-25-03"
    "|2026-25-03|2023-02-30|2023-3-7|07/03/2023| 2030-01-01|2030-01-01\n|2030-01-01 10:00|+2030-01-01|٢٠٣٠-٠١-٠١"
).split("|")
BIRTHS = (
    "1899-12-31 1900-01-01 1900-01-02 1904-02-29 1907-01-15 1907-01-16 1906-10-20 1915-01-14 1915-01-15 1958-01-14"
    " 1958-01-15 1990-05-05 2000-02-29 2005-01-15 2005-01-16 2008-11-15 2009-01-15 2009-01-16 2024-10-01 2025-01-15"
    " 2025-06-01 2026-03-01 1500-02-28"
).split()
DAYS = (
    "1899-12-30 1989-01-01 2006-05-04 2006-05-05 2016-02-28 2016-02-29 2019-12-31 2020-01-31 2020-02-01 2020-02-29"
    " 2024-08-15 2024-10-14 2024-10-15 2024-12-30 2024-12-31 2025-01-14 2025-01-15 2025-01-16 4712-12-31 9999-12-31"
).split()
PERSONS = 150
HOT_PERSON_ID = 7


class _RandomValueGenerator(random.Random):
    def pick(
        self, options: Sequence, edge_cases: Sequence = (None,), rate: float = 0.1
    ):
        return self.choice(edge_cases if self.random() < rate else options)

    def text(
        self, options: Sequence[str], common_value: str | None = None
    ) -> str | None:
        return (
            common_value
            if common_value and self.random() < 0.7
            else self.pick(options, BLANKS, 0.15)
        )

    def hot(self, hot_key, other_key):
        return hot_key if self.random() < 1 / 3 else other_key

    def person(self) -> int | None:
        return self.hot(HOT_PERSON_ID, self.pick(range(-2, PERSONS + 5), rate=0.03))

    def period(self, open_end: date | None) -> tuple[date | None, date | None]:
        start = date(2018, 1, 1) + timedelta(self.randrange(2500))
        end_dates = [open_end, open_end, start + timedelta(self.randrange(-5, 400))]
        boundary_dates = list(map(date.fromisoformat, DAYS))
        return self.pick([start], [None, *boundary_dates], 0.2), self.pick(
            end_dates, [None, *boundary_dates], 0.2
        )

    def moment(self) -> datetime:
        return datetime(2024, 3, 30) + timedelta(minutes=30 * self.randrange(200))

    def key(self) -> str:
        key = str(uuid.UUID(int=self.getrandbits(128), version=4))
        return self.pick([key], [key.upper(), key[:20], key + "\n"])


def _make_tied_versions_identical(
    rows: list[dict], key: str, rng: _RandomValueGenerator
) -> list[dict]:
    """Deduplicate on key, start date and update time, then add some exact duplicates, so tied rows are identical."""
    distinct = list(
        {
            (row[key], row["effective_start_date"], row["last_update_date"]): row
            for row in rows
        }.values()
    )
    return distinct + rng.choices(distinct, k=len(distinct) // 10)


def _generate_person_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def generate_effective_dates() -> dict:
        return dict(
            zip(
                ("effective_start_date", "effective_end_date"),
                rng.period(date(4712, 12, 31)),
                strict=True,
            )
        )

    def generate_contact_fields() -> dict:
        period = dict(zip(("date_from", "date_to"), rng.period(None), strict=True))
        updated_at = rng.pick([rng.moment()])
        return {
            "person_id": rng.person(),
            "primary_flag": rng.pick("YNy"),
            "last_update_date": updated_at,
            **period,
        }

    people = [
        {
            "person_id": rng.hot(HOT_PERSON_ID, rng.randrange(-1, PERSONS)),
            "employee_number": rng.text(["E1", "e2", "E-3"], f"E{i}"),
            "first_name": rng.text(NAMES, "Ann"),
            "middle_names": rng.text(NAMES),
            "last_name": rng.text(NAMES, rng.choice(["Smith", None])),
            "known_as": rng.pick([None, "Ann"], NAMES + BLANKS, 0.2),
            "suffix": rng.text(["Jr", "III", "3rd", "Jr ", "Jr\t", "٣"]),
            "sex": rng.text("MFXOm"),
            "date_of_birth": rng.pick(
                [date(1980, 1, 1)], [None, *map(date.fromisoformat, BIRTHS)], 0.4
            ),
            "national_identifier": rng.text(NINOS, f"XB{i:06d}A"),
            "current_employee_flag": rng.pick("YYYYYNy"),
            "last_update_date": rng.moment(),
            **generate_effective_dates(),
        }
        for i in range(420)
    ]
    job_history = [
        {
            "assignment_id": rng.randrange(500),
            "person_id": rng.person(),
            "primary_flag": rng.pick("YYYN"),
            "assignment_type": rng.pick("EEEC"),
            "assignment_status_type_id": rng.pick([1, 1, 2, 3]),
            "business_group_id": rng.pick([81]),
            "organization_id": rng.hot(3, rng.pick(range(32))),
            "job_id": rng.pick(range(12)),
            "grade_id": rng.pick(range(4)),
            "effective_latest_change": rng.pick("YYYN"),
            "last_update_date": rng.moment(),
            **generate_effective_dates(),
        }
        for _ in range(700)
    ]
    job_history += [
        {**row, **generate_effective_dates()} for row in rng.choices(job_history, k=300)
    ]
    addresses = [
        {
            "address_id": i,
            "address_type": rng.text(["HOME", "MAILING", "home"]),
            "address_line1": rng.text(LINES, "1 Plain Road"),
            "address_line2": rng.text(LINES),
            "address_line3": rng.text(LINES),
            "town_or_city": rng.text(["leeds", " Leeds", "Old  Town"], "Leeds"),
            "region_1": rng.text(COUNTIES),
            "postal_code": rng.text(POSTCODES, "LS1 4AP"),
            "country": rng.text(["UK", "gb", "GB"], "GB"),
            **generate_contact_fields(),
        }
        for i in range(400)
    ]
    emails = [
        {
            "email_address_id": i,
            "email_address": rng.hot(
                "none@staff.example",
                rng.text(EMAILS, f"p{rng.randrange(400)}@staff.example"),
            ),
            "email_type": rng.pick(["WORK", "PERSONAL"]),
            **generate_contact_fields(),
        }
        for i in range(300)
    ]
    person_types = [
        {
            "person_id": rng.person() or 0,
            "person_type_id": 1,
            "user_person_type": rng.pick(TYPES),
            **generate_effective_dates(),
        }
        for _ in range(600)
    ]
    return {
        schemas.PEOPLE: _make_tied_versions_identical(people, "person_id", rng),
        schemas.JOB_HISTORY: _make_tied_versions_identical(
            job_history, "assignment_id", rng
        ),
        schemas.PERSON_ADDRESSES: addresses,
        schemas.EMAILS: emails,
        schemas.PERSON_TYPES: person_types,
    }


def _generate_payroll_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    boundary_salaries = [
        "-1",
        "0",
        "0.01",
        "30000",
        "30000.01",
        "50000",
        "60000",
        "80000",
        "90000",
        "120000",
        "9999999999.99",
    ]
    # A 40-level reporting chain, a five-employee cycle with one outside report, and an isolated self-loop.
    manager_ids = {i: i + 1 for i in range(20, 60)} | {
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: 1,
        0: 3,
        6: 6,
        60: None,
    }
    employees = [
        {
            "employee_id": i,
            "first_name": rng.text(NAMES),
            "last_name": rng.text(NAMES),
            "email": rng.text(EMAILS),
            "phone_number": rng.text(["+999000000001", "007"]),
            "hire_date": rng.pick(
                [date(2010, 1, 1) + timedelta(200 * rng.randrange(30))]
            ),
            "job_id": rng.pick(range(12)),
            "department_id": rng.hot(3, rng.pick(range(32))),
            "manager_id": manager_ids.get(
                i, rng.hot(20, rng.pick(range(PERSONS + 10)))
            ),
            "salary": rng.pick(
                [Decimal(500 * rng.randrange(20, 200))],
                [None, *map(Decimal, boundary_salaries)],
                0.3,
            ),
            "commission_pct": rng.pick(
                [Decimal(rng.randrange(-5, 30)) / 100], rate=0.5
            ),
        }
        for i in range(PERSONS)
    ]
    parent_ids = {0: None, 1: 99, 2: 3, 3: 4, 4: 2, 5: 5}
    departments = [
        {
            "organization_id": i,
            "name": rng.text(["Sales", "sales", "Works"], f"Unit {i % 20}"),
            "parent_organization_id": parent_ids.get(i, max(0, i - rng.randint(1, 4))),
            "location_id": rng.pick([1]),
            "street_address": rng.text(LINES),
            "city": rng.text(["Leeds"]),
            "state_province": rng.text(COUNTIES),
            "postal_code": rng.text(POSTCODES),
            "country_name": rng.text(["United Kingdom"]),
        }
        for i in range(30)
    ]
    jobs = [
        {"job_id": i, "job_title": title}
        for i, title in enumerate([*TITLES, None, "", TITLES[0]])
    ]
    return {
        schemas.EMPLOYEES: employees,
        schemas.DEPARTMENTS: departments,
        schemas.JOBS: jobs,
    }


def _generate_worker_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    worker_ids = [rng.key() for _ in range(120)]

    def generate_rows(
        table_name: str,
        num_rows: int,
        hot_worker_id: str | None,
        **choices: Sequence[str],
    ) -> list[dict]:
        def generate_value(column: str, row_index: int) -> str | None:
            if column == "unique_id":
                return (
                    worker_ids[row_index]
                    if table_name == schemas.WORKERS
                    else rng.key()
                )
            if column == "worker_unique_id":
                return rng.hot(hot_worker_id, rng.text([*worker_ids, "nobody"]))
            common_dates = {
                "effective_from": "2020-01-01",
                "effective_to": "2030-01-01",
                "birth_date": None,
            }
            return (
                rng.text(DATE_TEXTS, common_dates[column])
                if column in common_dates
                else rng.text(choices.get(column, NAMES))
            )

        return [
            {
                column: generate_value(column, i)
                for column in schemas.COLUMNS[table_name]
            }
            for i in range(num_rows)
        ]

    country_codes = ["US", "UK", "GB", "NA", "uk", "USA", "U"]
    contact_choices = {
        "contact_type": ["EMAIL", "PHONE", "MOBILE", "email"],
        "contact_value": [
            *EMAILS,
            "+1999000000001",
            "999000000",
            "99900000",
            "(999) 000 000",
            "999000000\n",
        ],
        "primary_flag": "YYNy",
    }
    department_ids = ["DEP100", "dep100", "DEP2"]
    return {
        schemas.WORKERS: generate_rows(
            schemas.WORKERS,
            len(worker_ids),
            None,
            sex="MFOX",
            marital_status="SMQ",
            nationality=country_codes,
        ),
        schemas.ADDRESSES: generate_rows(
            schemas.ADDRESSES,
            300,
            worker_ids[0],
            address_type=["HOME", "WORK", "x"],
            country=country_codes,
        ),
        schemas.ASSIGNMENTS: generate_rows(
            schemas.ASSIGNMENTS, 300, worker_ids[0], department_id=department_ids
        ),
        schemas.COMMUNICATIONS: generate_rows(
            schemas.COMMUNICATIONS, 300, None, **contact_choices
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    return (
        _generate_person_tables(rng)
        | _generate_payroll_tables(rng)
        | _generate_worker_tables(rng)
    )
