"""Infer table contracts from data by finding rules that hold for nearly all values of a column.

Inferred rules use the same classes as declared rules, so an inferred contract can be evaluated, inspected and edited
like any other.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import groupby, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if

from musterroll.functions.dates import OPEN_END_DATE
from musterroll.operators import rules
from musterroll.operators.column_evidence import (
    SHAPE_LEVELS,
    SHAPE_CHAR_CLASSES,
    MIN_SUPPORT_ROWS,
    ColumnStats,
    collect_column_stats,
)
from musterroll.operators.table_contracts import TableContract
from musterroll.scale.together import run_concurrently

# Maximum fraction of a column's values that may violate an inferred rule.
TOLERANCE = 0.05
# Minimum relative frequency for a value or shape to be considered valid.
MIN_SHARE = 0.0001

_EPOCH = date(1970, 1, 1)


def learn_contracts(
    tables: Mapping[str, DataFrame],
    tolerance: float = TOLERANCE,
    min_share: float = MIN_SHARE,
) -> list[TableContract]:
    """Infer a contract for each table, using its first column as the row key."""
    stats_by_table = collect_column_stats(tables, tolerance, min_share)

    def infer_contract(table: str) -> TableContract:
        df = tables[table]
        column_stats = stats_by_table[table]
        candidates = [
            rule
            for stats in column_stats
            for rule in _infer_column_rules(stats, tolerance)
        ]
        candidates += _infer_date_order_rules(df, column_stats, tolerance)
        return TableContract(
            table, df.columns[0], _filter_supported_rules(df, candidates, tolerance)
        )

    spark = next(iter(tables.values())).sparkSession
    return list(
        run_concurrently(
            spark, {table: partial(infer_contract, table) for table in tables}
        ).values()
    )


def _meets_tolerance(match_count: int, total_count: int, tolerance: float) -> bool:
    return (
        total_count >= MIN_SUPPORT_ROWS and match_count >= (1 - tolerance) * total_count
    )


def _infer_column_rules(stats: ColumnStats, tolerance: float) -> Iterator[rules.Rule]:
    """Yield a not-null rule if applicable, then the most specific value rules that the statistics support."""
    name = stats.name
    if _meets_tolerance(stats.filled, stats.rows, tolerance):
        yield rules.NotNull(name)
    if stats.filled < MIN_SUPPORT_ROWS:
        return

    if _meets_tolerance(stats.dated, stats.filled, tolerance):
        if stats.kind == "text":
            yield rules.DateFormat(name)
        if stats.middle["day"]:
            yield rules.DateRange(
                name,
                *map(_epoch_days_to_date, _widen_bounds(stats.middle["day"], 0.5)),
                open_end=OPEN_END_DATE,
            )
    elif stats.kind == "number" and stats.middle["number"]:
        yield rules.NumberRange(name, *_widen_bounds(stats.middle["number"], 1))
    elif stats.kind == "text":
        yield from _infer_text_rules(stats, tolerance)


def _infer_text_rules(stats: ColumnStats, tolerance: float) -> Iterator[rules.Rule]:
    value_counts = stats.usual["value"]
    # Deduplicate case-insensitively, keeping the most frequent spelling as the canonical value.
    canonical_values = {
        value.casefold(): value
        for value in reversed(value_counts)
        if _is_clean_text(value)
    }.values()
    if _meets_tolerance(
        sum(map(value_counts.get, canonical_values)), stats.filled, tolerance
    ):
        yield rules.AllowedValues(stats.name, sorted(canonical_values))
        return

    for level, shapes in _candidate_shape_sets(stats):
        if _meets_tolerance(
            sum(map(stats.usual[level].get, shapes)), stats.filled, tolerance
        ):
            yield rules.Pattern(
                stats.name, "|".join(_shape_to_regex(shape, level) for shape in shapes)
            )
            if level == "exact":
                return
            break
    length_bounds = stats.middle["length"]
    min_length, max_length = map(round, _widen_bounds(length_bounds, 1))
    allow_empty = length_bounds[0] < 1
    yield rules.Length(stats.name, 0 if allow_empty else max(min_length, 1), max_length)


def _candidate_shape_sets(stats: ColumnStats) -> Iterator[tuple[str, list[str]]]:
    """Yield candidate ``(level, shapes)`` pairs for a column, strictest first."""
    clean_shapes = {
        level: list(filter(_is_clean_text, stats.usual[level]))
        for level in SHAPE_LEVELS
    }
    # Exact shapes are only useful for fixed-width codes, where they don't outnumber the run-level shapes.
    if len(clean_shapes["exact"]) > len(clean_shapes["runs"]):
        del clean_shapes["exact"]
    for level, shapes in clean_shapes.items():
        yield level, list(_drop_case_variants(shapes, level))
        yield level, shapes


def _drop_case_variants(shapes: Sequence[str], level: str) -> Iterator[str]:
    """Drop shapes that are all-uppercase or all-lowercase variants of a more frequent shape."""
    case_variants = set()
    for shape in shapes:
        if shape not in case_variants:
            yield shape
        case_variants.update(
            re.sub("[Aa]" if level == "exact" else "[Aa]+", case, shape)
            for case in "Aa"
        )


def _is_clean_text(text: str) -> bool:
    """Check that the text is not blank and has no irregular whitespace. Both are invalid regardless of frequency."""
    return text != "" and text == " ".join(text.split())


def _shape_to_regex(shape: str, level: str) -> str:
    def run_to_regex(symbol: str, length: int) -> str:
        if symbol in SHAPE_CHAR_CLASSES and level != "exact":
            return f"{SHAPE_CHAR_CLASSES[symbol]}+"
        char_pattern = SHAPE_CHAR_CLASSES.get(symbol, re.escape(symbol))
        return char_pattern if length == 1 else f"{char_pattern}{{{length}}}"

    return "".join(
        run_to_regex(symbol, len(list(run))) for symbol, run in groupby(shape)
    )


def _widen_bounds(bounds: Sequence[float], margin: float) -> tuple[float, float]:
    """Extend each bound by ``margin`` times the range width, so that only extreme outliers violate the rule."""
    low, high = bounds
    return low - margin * (high - low), high + margin * (high - low)


def _epoch_days_to_date(number: float) -> date:
    return _EPOCH + min(
        max(timedelta(round(number)), date.min - _EPOCH), date.max - _EPOCH
    )


def _infer_date_order_rules(
    df: DataFrame, column_stats: Sequence[ColumnStats], tolerance: float
) -> list[rules.Rule]:
    """Infer orderings between date columns that hold within tolerance, omitting those implied by transitivity."""
    date_cols = [
        stats.name
        for stats in column_stats
        if _meets_tolerance(stats.dated, stats.filled, tolerance)
    ]
    pairs = list(permutations(date_cols, 2))
    if not pairs:
        return []
    violation_flags = [
        rules.DateOrder(later, start=earlier).broken(df) for earlier, later in pairs
    ]
    pair_counts = df.agg(
        *(array(count_if(~flag), F.count(flag)) for flag in violation_flags)
    ).first()
    ordered_pairs = set()
    for pair, counts in zip(pairs, pair_counts, strict=True):
        if _meets_tolerance(*counts, tolerance) and pair[::-1] not in ordered_pairs:
            ordered_pairs.add(pair)
    direct_pairs = {
        (start, end)
        for start, end in ordered_pairs
        if not any({(start, via), (via, end)} <= ordered_pairs for via in date_cols)
    }
    starts_by_end = {
        end: [start for start in date_cols if (start, end) in direct_pairs]
        for end in date_cols
    }
    return [
        rules.DateOrder(end, starts[0], starts[1:])
        for end, starts in starts_by_end.items()
        if starts
    ]


def _filter_supported_rules(
    df: DataFrame, candidates: Sequence[rules.Rule], tolerance: float
) -> list[rules.Rule]:
    """Drop range and date order rules whose failure rate exceeds the tolerance. Other rules come from exact counts."""
    estimated_rules = [
        rule
        for rule in candidates
        if isinstance(rule, rules.NumberRange | rules.DateRange | rules.DateOrder)
    ]
    if not estimated_rules:
        return list(candidates)
    row_count, *failure_counts = df.agg(
        F.count("*"), *(count_if(rule.broken(df)) for rule in estimated_rules)
    ).first()
    rejected_rules = [
        rule
        for rule, count in zip(estimated_rules, failure_counts, strict=True)
        if count > tolerance * row_count
    ]
    return [rule for rule in candidates if rule not in rejected_rules]
