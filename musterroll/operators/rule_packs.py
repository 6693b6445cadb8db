"""Declared contracts for the worker files and person tables. Some rules differ between the two source systems."""

from collections.abc import Collection, Iterable
from datetime import date

from musterroll.functions.contacts import (
    EMAIL,
    PHONE_LOOSE_PATTERN,
    PHONE_STRICT_PATTERN,
)
from musterroll.functions.dates import EARLIEST_DATE, OPEN_END_DATE
from musterroll.operators.rules import (
    AllowedValues,
    ContactFormat,
    DateFormat,
    DateOrder,
    DateRange,
    ForeignKey,
    Length,
    NotNull,
    OneOwner,
    Pattern,
    Rule,
    UniqueKey,
)
from musterroll.operators.table_contracts import TableContract
from musterroll.sources import schemas

# Regex patterns for version 4 UUIDs, names, employee numbers and postcodes.
UUID_V4 = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
NAME_PATTERN = r"[A-Za-z\s.-]+"
EMPLOYEE_NUMBER_PATTERN = "[A-Z0-9]+"
POSTCODE_CHARACTERS = r"[A-Z0-9\s-]+"

LATEST_WORKER_DATE = date(2099, 12, 31)

_EFFECTIVE_DATE_COLUMNS = ("effective_start_date", "effective_end_date")
_PERSON_FOREIGN_KEY = ForeignKey("person_id", schemas.PEOPLE)


def build_worker_contracts(as_of: date) -> list[TableContract]:
    """Build the contracts for the four worker files. ``as_of`` is the latest valid birth date."""
    worker_rules = [
        *_build_length_rules(1, 50, "person_id", "employee_number"),
        *_build_length_rules(2, 50, "first_name", "last_name"),
        DateFormat("birth_date"),
        DateRange("birth_date", EARLIEST_DATE, as_of),
        AllowedValues("sex", ("M", "F", "O")),
        AllowedValues("marital_status", ("S", "M", "D", "W")),
        Length("nationality", 2, 3),
    ]
    address_rules = [
        AllowedValues("address_type", ("HOME", "WORK", "OTHER")),
        Length("address_line1", 1, 100),
        Length("address_line2", 0, 100),
        *_build_length_rules(1, 50, "city", "state"),
        Length("postal_code", 1, 20),
        Length("country", 2, 3),
    ]
    assignment_rules = _build_length_rules(
        1, 50, "assignment_number", "position_id", "department_id", "location_id"
    )
    communication_rules = [
        AllowedValues("contact_type", ("EMAIL", "PHONE")),
        ContactFormat(
            "contact_value",
            "contact_type",
            {"EMAIL": EMAIL, "PHONE": PHONE_STRICT_PATTERN},
        ),
        AllowedValues("primary_flag", ("Y", "N")),
    ]
    return [
        _build_worker_contract(schemas.WORKERS, worker_rules),
        _build_worker_contract(
            schemas.ADDRESSES, address_rules, optional=["address_line2"]
        ),
        _build_worker_contract(schemas.ASSIGNMENTS, assignment_rules),
        _build_worker_contract(schemas.COMMUNICATIONS, communication_rules),
    ]


def _build_length_rules(
    min_length: int, max_length: int, *column_names: str
) -> list[Rule]:
    return [Length(name, min_length, max_length) for name in column_names]


def _build_worker_contract(
    table: str, table_rules: Iterable[Rule], optional: Collection[str] = ()
) -> TableContract:
    column_names = list(schemas.COLUMNS[table])
    effective_date_cols = ("effective_from", "effective_to")
    common_rules = [
        *(NotNull(name) for name in column_names if name not in optional),
        *(
            Pattern(name, UUID_V4)
            for name in column_names
            if name.endswith("unique_id")
        ),
        *map(DateFormat, effective_date_cols),
        *(
            DateRange(name, EARLIEST_DATE, LATEST_WORKER_DATE)
            for name in effective_date_cols
        ),
        DateOrder("effective_to", start="effective_from"),
    ]
    return TableContract(
        table, "unique_id", [*common_rules, *table_rules], required_columns=column_names
    )


PERSON_CONTRACTS = (
    TableContract(
        schemas.PEOPLE,
        row_key="person_id",
        required_columns=("national_identifier", "current_employee_flag"),
        rules=[
            *map(
                NotNull,
                (
                    *_EFFECTIVE_DATE_COLUMNS,
                    "date_of_birth",
                    "first_name",
                    "last_name",
                    "sex",
                    "employee_number",
                ),
            ),
            *(
                DateRange(name, EARLIEST_DATE, OPEN_END_DATE)
                for name in (*_EFFECTIVE_DATE_COLUMNS, "date_of_birth")
            ),
            *_build_length_rules(1, 150, "first_name", "last_name"),
            Pattern("first_name", NAME_PATTERN),
            Pattern("last_name", NAME_PATTERN),
            AllowedValues("sex", ("M", "F", "X")),
            Pattern("employee_number", EMPLOYEE_NUMBER_PATTERN),
            UniqueKey("person_id", together_with=_EFFECTIVE_DATE_COLUMNS),
            OneOwner("employee_number", owner="person_id"),
        ],
    ),
    TableContract(
        schemas.JOB_HISTORY,
        row_key="assignment_id",
        required_columns=(
            "assignment_type",
            "assignment_status_type_id",
            "business_group_id",
            "organization_id",
            "job_id",
            "position_id",
            "grade_id",
        ),
        rules=[
            *map(NotNull, (*_EFFECTIVE_DATE_COLUMNS, "person_id")),
            UniqueKey("assignment_id", together_with=_EFFECTIVE_DATE_COLUMNS),
            _PERSON_FOREIGN_KEY,
        ],
    ),
    TableContract(
        schemas.PERSON_ADDRESSES,
        row_key="address_id",
        required_columns=(
            "address_id",
            "date_to",
            "address_line1",
            "town_or_city",
            "country",
        ),
        rules=[
            *map(NotNull, ("person_id", "date_from", "address_type", "postal_code")),
            AllowedValues("address_type", ("HOME", "WORK", "MAILING")),
            Pattern("postal_code", POSTCODE_CHARACTERS),
            _PERSON_FOREIGN_KEY,
        ],
    ),
    TableContract(
        schemas.EMAILS,
        row_key="email_address_id",
        required_columns=(
            "email_address_id",
            "date_from",
            "date_to",
            "email_type",
            "email_address",
            "primary_flag",
        ),
        rules=[_PERSON_FOREIGN_KEY],
    ),
)

# For HR databases that store phone numbers and email addresses in a single effective-dated table.
PERSON_CONTACTS_CONTRACT = TableContract(
    "per_contacts_f",
    row_key="contact_id",
    required_columns=("primary_flag",),
    rules=[
        *map(
            NotNull,
            (*_EFFECTIVE_DATE_COLUMNS, "person_id", "contact_type", "contact_value"),
        ),
        AllowedValues("contact_type", ("EMAIL", "PHONE", "MOBILE")),
        ContactFormat(
            "contact_value",
            "contact_type",
            {
                "EMAIL": EMAIL,
                "PHONE": PHONE_LOOSE_PATTERN,
                "MOBILE": PHONE_LOOSE_PATTERN,
            },
        ),
        UniqueKey("contact_id", together_with=_EFFECTIVE_DATE_COLUMNS),
        _PERSON_FOREIGN_KEY,
    ],
)
