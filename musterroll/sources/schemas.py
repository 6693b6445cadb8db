"""Schemas of the twelve HR tables."""

PEOPLE = "per_all_people_f"
JOB_HISTORY = "per_all_assignments_f"
PERSON_ADDRESSES = "per_addresses"
EMAILS = "per_email_addresses"
PERSON_TYPES = "per_person_type_usages_f"
EMPLOYEES = "employees"
JOBS = "per_jobs"
DEPARTMENTS = "hr_departments"

WORKERS = "workers"
ADDRESSES = "addresses"
ASSIGNMENTS = "assignments"
COMMUNICATIONS = "communications"

# Extracts from the HR database, with typed columns.
PERSON_TABLES = (
    PEOPLE,
    JOB_HISTORY,
    PERSON_ADDRESSES,
    EMAILS,
    PERSON_TYPES,
    EMPLOYEES,
    JOBS,
    DEPARTMENTS,
)
# File exports from a second source system, where every column is a string.
WORKER_CHILD_TABLES = (ADDRESSES, ASSIGNMENTS, COMMUNICATIONS)
WORKER_TABLES = (WORKERS, *WORKER_CHILD_TABLES)

WORKER_DATE_COLUMNS = ("birth_date", "effective_from", "effective_to")

_EFFECTIVE_DATE_COLUMNS = {"effective_start_date": "date", "effective_end_date": "date"}
_VALIDITY_DATE_COLUMNS = {"date_from": "date", "date_to": "date"}
_LAST_UPDATE_COLUMNS = {"last_update_date": "timestamp_ntz"}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _ids(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


# Column names and Spark SQL types for each table, in schema order.
COLUMNS: dict[str, dict[str, str]] = {
    PEOPLE: {
        **_ids("person_id"),
        **_EFFECTIVE_DATE_COLUMNS,
        **_string_columns(
            "employee_number",
            "first_name",
            "middle_names",
            "last_name",
            "known_as",
            "suffix",
            "sex",
        ),
        "date_of_birth": "date",
        **_string_columns("national_identifier", "current_employee_flag"),
        **_LAST_UPDATE_COLUMNS,
    },
    JOB_HISTORY: {
        **_ids("assignment_id"),
        **_EFFECTIVE_DATE_COLUMNS,
        **_ids("person_id"),
        **_string_columns("primary_flag", "assignment_type"),
        **_ids(
            "assignment_status_type_id",
            "business_group_id",
            "organization_id",
            "job_id",
        ),
        **_ids("position_id", "grade_id", "location_id", "supervisor_id"),
        **_string_columns("effective_latest_change"),
        **_LAST_UPDATE_COLUMNS,
    },
    PERSON_ADDRESSES: {
        **_ids("address_id", "person_id"),
        **_string_columns(
            "address_type",
            "address_line1",
            "address_line2",
            "address_line3",
            "town_or_city",
        ),
        **_string_columns(
            "region_1", "region_2", "postal_code", "country", "primary_flag"
        ),
        **_VALIDITY_DATE_COLUMNS,
        **_LAST_UPDATE_COLUMNS,
    },
    EMAILS: {
        **_ids("email_address_id", "person_id"),
        **_string_columns("email_address", "email_type", "primary_flag"),
        **_VALIDITY_DATE_COLUMNS,
        **_LAST_UPDATE_COLUMNS,
    },
    PERSON_TYPES: {
        **_ids("person_id", "person_type_id"),
        **_string_columns("user_person_type"),
        **_EFFECTIVE_DATE_COLUMNS,
    },
    EMPLOYEES: {
        **_ids("employee_id"),
        **_string_columns("first_name", "last_name", "email", "phone_number"),
        "hire_date": "date",
        **_ids("job_id", "department_id", "manager_id"),
        "salary": "decimal(18,2)",
        "commission_pct": "decimal(4,2)",
    },
    JOBS: {**_ids("job_id"), **_string_columns("job_title")},
    DEPARTMENTS: {
        **_ids("organization_id"),
        **_string_columns("name"),
        **_ids("parent_organization_id", "location_id"),
        **_string_columns(
            "street_address", "city", "state_province", "postal_code", "country_name"
        ),
    },
    WORKERS: {
        **_string_columns(
            "unique_id",
            "person_id",
            "employee_number",
            "first_name",
            "last_name",
            "birth_date",
        ),
        **_string_columns(
            "sex", "marital_status", "nationality", "effective_from", "effective_to"
        ),
    },
    ADDRESSES: {
        **_string_columns(
            "unique_id",
            "worker_unique_id",
            "address_type",
            "address_line1",
            "address_line2",
        ),
        **_string_columns(
            "city", "state", "postal_code", "country", "effective_from", "effective_to"
        ),
    },
    ASSIGNMENTS: {
        **_string_columns(
            "unique_id",
            "worker_unique_id",
            "assignment_number",
            "position_id",
            "department_id",
        ),
        **_string_columns("location_id", "effective_from", "effective_to"),
    },
    COMMUNICATIONS: {
        **_string_columns(
            "unique_id",
            "worker_unique_id",
            "contact_type",
            "contact_value",
            "primary_flag",
        ),
        **_string_columns("effective_from", "effective_to"),
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
