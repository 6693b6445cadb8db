"""Row-level validation against configured data quality rules, so that failing rows can be quarantined."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from musterroll.functions.columns import any_of, column, make_unique_name
from musterroll.functions.text import null_if_empty
from musterroll.operators import rules
from musterroll.scale.skew import lookup

BROKEN_RULES = "broken_rules"

_RULE_TYPES = {
    "not_null": rules.NotNull,
    "pattern": rules.Pattern,
    "allowed_values": rules.AllowedValues,
    "length": rules.Length,
    "number_range": rules.NumberRange,
    "date_format": rules.DateFormat,
    "date_range": rules.DateRange,
    "date_order": rules.DateOrder,
    "contact_format": rules.ContactFormat,
    "check": rules.Check,
    "foreign_key": rules.ForeignKey,
}


def rules_from_json(text: str) -> list[rules.Rule]:
    """Parse a JSON array of rule objects, each with a ``rule`` type, a ``column`` and any type-specific fields."""

    def parse_rule(rule: str, **params) -> rules.Rule:
        if rule not in _RULE_TYPES:
            raise ValueError(
                f"Unknown rule {rule!r}; the kinds are {', '.join(_RULE_TYPES)}"
            )
        date_fields = [
            field.name
            for field in fields(_RULE_TYPES[rule])
            if field.type in (date, date | None) and field.name in params
        ]
        return _RULE_TYPES[rule](
            **params | {name: date.fromisoformat(params[name]) for name in date_fields}
        )

    return [parse_rule(**entry) for entry in json.loads(text)]


def get_required_columns(
    table: str, ruleset: Sequence[rules.Rule]
) -> dict[str, list[str]]:
    """Return the columns required by the rules, grouped by table."""
    required_cols = {table: [name for rule in ruleset for name in rule.needs]}
    for rule in ruleset:
        if isinstance(rule, rules.ForeignKey):
            required_cols.setdefault(rule.parent, []).append(rule.parent_key)
    return required_cols


def get_rule_labels(ruleset: Sequence[rules.Rule]) -> list[str]:
    return sorted({_format_rule_label(rule) for rule in ruleset})


def _format_rule_label(rule: rules.Rule) -> str:
    return f"{rule.column}:{rule.name}"


def with_broken_rules(
    df: DataFrame, ruleset: Sequence[rules.Rule], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``broken_rules``: the sorted, comma-separated ``<column>:<rule>`` labels of failed rules, or null if none.

    The column is appended last. It gets an underscore suffix if the name already exists, as in a quarantine table.
    """
    joined_df = df
    violations = {label: [] for label in get_rule_labels(ruleset)}
    join_key = make_unique_name("_key", df.columns)
    for rule in ruleset:
        if isinstance(rule, rules.ForeignKey):
            match_flag = make_unique_name("_known", joined_df.columns)
            parent_keys = (
                parents[rule.parent]
                .select(column(rule.parent_key).alias(join_key))
                .distinct()
            )
            joined_df = lookup(
                joined_df.withColumn(join_key, rule.value),
                parent_keys.withColumn(match_flag, lit(True)),
                join_key,
            )
            violations[_format_rule_label(rule)].append(
                rule.value.isNotNull() & col(match_flag).isNull()
            )
        else:
            violations[_format_rule_label(rule)].append(rule.broken(df))
    failed_labels = concat_ws(
        ",",
        *(when(any_of(conditions), label) for label, conditions in violations.items()),
    )
    return joined_df.select(
        *map(column, df.columns),
        null_if_empty(failed_labels).alias(make_unique_name(BROKEN_RULES, df.columns)),
    )
