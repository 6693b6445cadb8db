"""Validation rules for table contracts.

Row rules validate each row independently, and nulls only violate ``NotNull``. Key rules check constraints across rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count,
    expr,
    length,
    lit,
)
from pyspark.sql.types import StringType

from musterroll.functions.columns import all_of, any_of, column, case_when
from musterroll.functions.dates import parse_iso_date
from musterroll.functions.text import full_match


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a rule on one column. Violations are reported under the rule's ``name``."""

    column: str
    name: ClassVar[str]
    # Description template, formatted with the rule's fields.
    wording: ClassVar[str]

    @property
    def description(self) -> str:
        return self.wording.format(**vars(self))

    @property
    def needs(self) -> tuple[str, ...]:
        """All columns that the rule reads."""
        return (self.column,)

    @property
    def value(self) -> Column:
        return column(self.column)


class RowRule(Rule):
    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return a boolean column that is true for rows that violate the rule."""


class KeyRule(Rule):
    @abstractmethod
    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per violating ``key_value``, with its ``record_count``."""


def _as_date(df: DataFrame, name: str) -> Column:
    is_string = isinstance(df.schema[name].dataType, StringType)
    return parse_iso_date(column(name)) if is_string else column(name).cast("date")


class NotNull(RowRule):
    name = "not_null"
    wording = "is filled"

    def broken(self, df: DataFrame) -> Column:
        return self.value.isNull()


@dataclass(frozen=True)
class Pattern(RowRule):
    """The value must fully match a regex. ``only_where`` optionally limits the rule to rows with given column values."""

    pattern: str
    only_where: Mapping[str, Collection[str]] = field(default_factory=dict)
    name = "pattern"
    wording = "matches {pattern}"

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, *self.only_where)

    def broken(self, df: DataFrame) -> Column:
        applies = all_of(
            column(name).isin(*values) for name, values in self.only_where.items()
        )
        return applies & ~full_match(self.value, self.pattern)


@dataclass(frozen=True)
class AllowedValues(RowRule):
    values: Collection[str]
    name = "allowed_values"
    wording = "is one of {values}"

    def broken(self, df: DataFrame) -> Column:
        return ~self.value.isin(*self.values)


@dataclass(frozen=True)
class Length(RowRule):
    """The string length must be within inclusive bounds."""

    shortest: int
    longest: int
    name = "length"
    wording = "has {shortest} to {longest} characters"

    def broken(self, df: DataFrame) -> Column:
        return ~length(self.value).between(self.shortest, self.longest)


@dataclass(frozen=True)
class NumberRange(RowRule):
    """The number must be within inclusive bounds."""

    least: float
    greatest: float
    name = "number_range"
    wording = "lies from {least:.12g} to {greatest:.12g}"

    def broken(self, df: DataFrame) -> Column:
        return ~self.value.between(self.least, self.greatest)


class DateFormat(RowRule):
    """The string must be a valid date in strict yyyy-MM-dd format. Other date rules skip unparseable strings."""

    name = "date_format"
    wording = "is a date written yyyy-MM-dd"

    def broken(self, df: DataFrame) -> Column:
        return self.value.isNotNull() & parse_iso_date(self.value).isNull()


@dataclass(frozen=True)
class DateRange(RowRule):
    """The date must be within inclusive bounds or equal the ``open_end`` sentinel date."""

    earliest: date
    latest: date
    open_end: date | None = None
    name = "date_range"
    wording = "lies from {earliest} to {latest}"

    def broken(self, df: DataFrame) -> Column:
        date_col = _as_date(df, self.column)
        out_of_range = ~date_col.between(self.earliest, self.latest)
        return (
            out_of_range & (date_col != self.open_end)
            if self.open_end
            else out_of_range
        )


@dataclass(frozen=True)
class DateOrder(RowRule):
    """The date must be on or after the dates in the ``start`` and ``other_starts`` columns."""

    start: str
    other_starts: Sequence[str] = ()
    name = "date_order"

    @property
    def description(self) -> str:
        return f"is not before {' or '.join(self.needs[1:])}"

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, self.start, *self.other_starts)

    def broken(self, df: DataFrame) -> Column:
        return any_of(
            _as_date(df, self.column) < _as_date(df, start) for start in self.needs[1:]
        )


@dataclass(frozen=True)
class ContactFormat(RowRule):
    """The value must match the pattern for its contact type. If the type has no pattern, any non-null value fails."""

    type_column: str
    patterns: Mapping[str, str]
    name = "contact_format"
    wording = "has the format of its {type_column}"

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, self.type_column)

    def broken(self, df: DataFrame) -> Column:
        contact_type = column(self.type_column)
        is_valid = case_when(
            (contact_type == name, full_match(self.value, pattern))
            for name, pattern in self.patterns.items()
        )
        return (
            contact_type.isNotNull()
            & self.value.isNotNull()
            & ~is_valid.otherwise(False)
        )


@dataclass(frozen=True)
class Check(RowRule):
    """A custom SQL check constraint. A row fails if the condition evaluates to false."""

    condition: str
    label: str = "check"
    wording = "meets {condition}"

    @property
    def name(self) -> str:
        return self.label

    def broken(self, df: DataFrame) -> Column:
        return ~expr(self.condition)


def _format_key_violations(counts_df: DataFrame, key: Column) -> DataFrame:
    return counts_df.select(
        key.cast("string").alias("key_value"), col("count").alias("record_count")
    )


@dataclass(frozen=True)
class UniqueKey(KeyRule):
    """The column and the ``together_with`` columns must form a unique key. Nulls compare as equal."""

    together_with: Sequence[str] = ()
    name = "unique_key"
    wording = "is unique together with {together_with}"

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, *self.together_with)

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        duplicates_df = df.groupBy(*self.needs).count().filter(col("count") > 1)
        key_parts = array(*(column(name).cast("string") for name in self.needs))
        return _format_key_violations(
            duplicates_df, array_join(key_parts, "|", null_replacement="")
        )


@dataclass(frozen=True)
class OneOwner(KeyRule):
    """Each non-null value must map to a single ``owner``. ``record_count`` is the number of distinct owners."""

    owner: str
    name = "unique"
    wording = "belongs to one {owner}"

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.column, self.owner)

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        owner_counts_df = (
            df.select(*self.needs).dropna().distinct().groupBy(self.column).count()
        )
        return _format_key_violations(
            owner_counts_df.filter(col("count") > 1), self.value
        )


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    """Each non-null value must exist in ``parent_column`` (default: same column name) of the ``parent`` table."""

    parent: str
    parent_column: str | None = None
    name = "foreign_key"
    wording = "occurs in {parent}"

    @property
    def parent_key(self) -> str:
        return self.parent_column or self.column

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        # Union and aggregate to avoid skew: an anti join would shuffle every row of a hot key.
        child_keys_df = df.select(self.column, lit(False).alias("known"))
        parent_keys_df = tables[self.parent].select(
            column(self.parent_key).alias(self.column), lit(True).alias("known")
        )
        grouped_keys = (
            child_keys_df.unionByName(parent_keys_df).dropna().groupBy(self.column)
        )
        orphan_keys_df = grouped_keys.agg(
            count("*").alias("count"), bool_or("known").alias("known")
        ).filter(~col("known"))
        return _format_key_violations(orphan_keys_df, self.value)
