"""Column helpers for flags, conditions and reshaping."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores until the name no longer collides with an existing name (case-insensitive)."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def flag(condition: Column) -> Column:
    """Return 'Y' if the condition is true, or 'N' if it is false or null."""
    return when(condition, "Y").otherwise("N")


def flag_unless(condition: Column) -> Column:
    """Return 'N' if the condition is true, or 'Y' if it is false or null."""
    return when(condition, "N").otherwise("Y")


def is_set(name: str) -> Column:
    """Check whether a Y/N column is exactly 'Y'."""
    return col(name) == "Y"


def or_zero(count: str) -> Column:
    """Replace null counts, e.g. from an outer join, with 0 and keep the column name."""
    return coalesce(count, lit(0)).alias(count)


def hash_or_null(value: Column) -> Column:
    """Return a 64-bit hash of a value of any type, preserving nulls."""
    return when(value.isNotNull(), xxhash64(value))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Defaults to null unless ``.otherwise(...)`` is chained."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def map_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the value in a small string mapping, returning null if it is not found."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return map_col.cast("map<string,string>")[value]


def item_at(items: Sequence[str], index: Column) -> Column:
    """Return the item at a 0-based index in a small list of strings. The index must not be null."""
    return lit(list(items)).cast("array<string>")[index]


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct. A null struct produces a row of nulls."""
    return inline(array(*structs))
