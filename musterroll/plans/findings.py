"""Row-level validation results for an extract, and the data quality review derived from them."""

from collections.abc import Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterroll.functions.columns import any_of
from musterroll.operators import addresses, births, emails, job_history, names, ninos
from musterroll.operators.point_in_time import filter_by_persons
from musterroll.operators.review import (
    RESULT_COLUMNS,
    build_review,
    validate_people,
    filter_without_pushdown,
    person_issue_conditions,
    select_people_for_review,
)
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.staging import staged
from musterroll.scale.together import run_concurrently
from musterroll.sources.extract import Extract
from musterroll.sources.schemas import (
    EMAILS,
    JOB_HISTORY,
    JOBS,
    PEOPLE,
    PERSON_ADDRESSES,
    PERSON_TYPES,
)

# Maps legacy company email domains to their replacements.
DOMAIN_ALIASES = {"legacy.example": "staff.example"}

REVIEW_INPUTS = (PEOPLE, PERSON_TYPES, EMAILS, PERSON_ADDRESSES)


class ExtractFindings:
    """Lazily built validation results. A precomputed DataFrame passed by keyword overrides the matching property."""

    def __init__(
        self,
        extract: Extract | Mapping[str, DataFrame],
        as_of: date,
        domain_aliases: Mapping[str, str] = DOMAIN_ALIASES,
        settings: RuleSettings = DEFAULT_SETTINGS,
        **precomputed: DataFrame,
    ):
        self.extract = extract
        self.as_of = as_of
        self.domain_aliases = domain_aliases
        self.settings = settings
        for name, df in precomputed.items():
            setattr(self, name, df)

    @cached_property
    def people(self) -> DataFrame:
        return validate_people(self.extract[PEOPLE], self.as_of, self.settings)

    @cached_property
    def names(self) -> DataFrame:
        return names.validate_names(
            self.extract[PEOPLE],
            self.settings.plain_surnames,
            self.settings.check_known_as,
        )

    @cached_property
    def emails(self) -> DataFrame:
        return emails.validate_emails(self.extract[EMAILS], self.domain_aliases)

    @cached_property
    def births(self) -> DataFrame:
        age_limits = self.settings.age_limits
        report_missing = self.settings.report_missing_births
        return births.validate_birth_dates(
            self.extract[PEOPLE], self.as_of, age_limits, report_missing=report_missing
        )

    @cached_property
    def ninos(self) -> DataFrame:
        return ninos.validate_ninos(self.extract[PEOPLE], self.settings.nino_refusals)

    @cached_property
    def uk_addresses(self) -> DataFrame:
        return addresses.cleanse_uk_addresses(
            self.extract[PERSON_ADDRESSES], self.settings.county_spellings
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return job_history.validate_assignments(self.extract[JOB_HISTORY])

    @cached_property
    def titles(self) -> DataFrame:
        return job_history.standardize_titles(
            self.extract[JOBS], self.settings.title_phrases
        )

    @cached_property
    def employee_addresses(self) -> DataFrame:
        addresses_df = addresses.employee_addresses(
            self.extract[PERSON_ADDRESSES], self.extract[PEOPLE], self.as_of
        )
        return addresses.assess_addresses(addresses_df)

    @cached_property
    def live_addresses(self) -> DataFrame:
        return addresses.assess_addresses(
            self.extract[PERSON_ADDRESSES].filter(addresses.is_active_after(self.as_of))
        )

    @cached_property
    def reviewed(self) -> DataFrame:
        return select_people_for_review(
            self.extract[PEOPLE], self.extract[PERSON_TYPES], self.as_of
        )

    @cached_property
    def review(self) -> DataFrame:
        return build_review(self, self.extract[PERSON_TYPES], self.as_of)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Review results without personal names, materialised once for reports that read them repeatedly."""
        return staged(self.review.select(*RESULT_COLUMNS), "verdicts")

    def failures(self) -> "ExtractFindings":
        """Validate once and stage only what issue lists and the review need: failing rows and current employees."""
        person_columns = (
            "person_id",
            "identity",
            "employee_number",
            "has_name_inconsistency",
            "has_missing_required",
        )
        validation_columns = (
            "national_identifier",
            "nino_validation_status",
            "dob_validation_status",
            "dob_validation_message",
        )
        is_employee = col("identity").isNotNull()
        people_df = filter_without_pushdown(
            self.people, is_employee | any_of(person_issue_conditions().values())
        )
        failure_dfs = {
            "people": ninos.standardize_ninos(people_df).select(
                *person_columns, *validation_columns
            ),
            "emails": self.emails.filter(
                col("email_validation_status") != "VALID"
            ).select(
                "email_address_id",
                "person_id",
                "email_address",
                "email_validation_status",
            ),
            "live_addresses": self.live_addresses.select(
                "address_id",
                "person_id",
                "full_address",
                "missing_house_number",
                "postal_code_status",
            ).filter(
                addresses.has_invalid_postcode() | addresses.failed_house_number()
            ),
        }
        staged_dfs = run_concurrently(
            people_df.sparkSession,
            {name: partial(staged, df, name) for name, df in failure_dfs.items()},
        )
        staged_dfs |= dict.fromkeys(("names", "ninos", "births"), staged_dfs["people"])
        staged_dfs["employee_addresses"] = filter_by_persons(
            staged_dfs["live_addresses"], staged_dfs["people"].filter(is_employee)
        )
        return ExtractFindings(
            self.extract, self.as_of, self.domain_aliases, self.settings, **staged_dfs
        )
