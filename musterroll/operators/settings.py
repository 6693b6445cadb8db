"""Rule settings that can be configured per organisation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from musterroll.functions.births import UK_AGE_LIMITS, AgeLimits
from musterroll.functions.ninos import (
    REJECTION_RULES,
    REJECTION_RULES_WITH_LEGACY_PREFIXES,
    RejectionRule,
)
from musterroll.operators.addresses import COUNTY_SPELLINGS
from musterroll.operators.job_history import TITLE_PHRASES

WordLists = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class RuleSettings:
    """Rule configuration. Omitted settings use their defaults. On the command line, pass overrides as a JSON object."""

    # Whether a known-as name must be derivable from the legal name.
    check_known_as: bool = True
    # Surnames exempt from prefix handling because they only appear to have a prefix, such as Mack.
    plain_surnames: Sequence[str] = ()
    working_age: int = UK_AGE_LIMITS.working
    retirement_age: int = UK_AGE_LIMITS.retirement
    plausible_age: int = UK_AGE_LIMITS.plausible
    # Whether 29 February birthdays fall on 28 February instead of 1 March in non-leap years.
    early_leap_birthdays: bool = UK_AGE_LIMITS.early_leap_birthdays
    # Whether to report a missing birth date as an issue with status NULL.
    report_missing_births: bool = False
    # Whether to classify legacy NINO prefixes as ADMINISTRATIVE or TEMPORARY instead of INVALID.
    name_old_nino_prefixes: bool = False
    # Additional spellings per county and matching phrases per job title, merged with the defaults.
    more_county_spellings: WordLists = field(default_factory=dict)
    more_title_phrases: WordLists = field(default_factory=dict)

    @property
    def age_limits(self) -> AgeLimits:
        ages = (self.working_age, self.retirement_age, self.plausible_age)
        return AgeLimits(*ages, early_leap_birthdays=self.early_leap_birthdays)

    @property
    def nino_refusals(self) -> Sequence[RejectionRule]:
        return (
            REJECTION_RULES_WITH_LEGACY_PREFIXES
            if self.name_old_nino_prefixes
            else REJECTION_RULES
        )

    @property
    def county_spellings(self) -> WordLists:
        return _merge_word_lists(COUNTY_SPELLINGS, self.more_county_spellings)

    @property
    def title_phrases(self) -> WordLists:
        return _merge_word_lists(TITLE_PHRASES, self.more_title_phrases)


DEFAULT_SETTINGS = RuleSettings()


def _merge_word_lists(defaults: WordLists, extras: WordLists) -> WordLists:
    return {
        name: (*defaults.get(name, ()), *extras.get(name, ()))
        for name in {**defaults, **extras}
    }
