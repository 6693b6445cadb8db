"""Column profiling that aggregates all rows into a bounded set of statistics per column."""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    octet_length,
    percentile,
    percentile_approx,
    regexp_replace,
    struct,
    substring,
    translate,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from musterroll.functions.columns import column, item_at, explode_structs, make_struct
from musterroll.functions.dates import OPEN_END_DATE, parse_iso_date
from musterroll.operators.profiling import cells
from musterroll.scale.staging import staged
from musterroll.scale.together import union_all

# Minimum number of supporting rows for any inference.
MIN_SUPPORT_ROWS = 5
# A value or shape is frequent if it reaches the first fraction of its column's outlier tolerance or, for
# high-cardinality columns, the second fraction of the most common one's row count.
PART_OF_TOLERANCE, PART_OF_MOST_COMMON = 0.1, 0.2

# Shapes encode uppercase letters as A, lowercase as a, caseless letters as x and digits as 9. "exact" has one symbol
# per character, "runs" one per run of the same character class, and "words" one w per word.
SHAPE_LEVELS = ("exact", "runs", "words")
SHAPE_CHAR_CLASSES = {
    "a": r"\p{Ll}",
    "A": r"\p{Lu}",
    "x": r"\p{Lo}",
    "9": "[0-9]",
    "w": r"[\p{L}0-9]",
}


@dataclass
class ColumnStats:
    """Profiling statistics for one column.

    ``usual`` holds the frequent values and shapes with their counts, by level. ``middle`` holds the lower and upper
    quantile bounds for lengths, dates (as days since the Unix epoch) and numeric values.
    """

    name: str
    kind: str
    rows: int = 0
    filled: int = 0
    dated: int = 0
    middle: dict[str, Sequence[float] | None] = field(default_factory=dict)
    usual: dict[str, dict[str, int]] = field(default_factory=lambda: defaultdict(dict))


def collect_column_stats(
    tables: Mapping[str, DataFrame], tail_fraction: float, min_support: float
) -> dict[str, list[ColumnStats]]:
    """Collect statistics for every column of every table.

    ``tail_fraction`` is the fraction of a column's values outside its quantile bounds. Values and shapes with a
    relative frequency below ``min_support`` are dropped, so at most 1 / ``min_support`` are collected per column and
    level.
    """
    table_stats = {
        table: [ColumnStats(col.name, _classify_column(col)) for col in df.schema]
        for table, df in tables.items()
    }
    columns = [
        stats for table_columns in table_stats.values() for stats in table_columns
    ]
    features = staged(_count_features(tables, columns), "traits")

    for position, null_count, non_null_count, date_count, bounds in _summarize_features(
        features, tail_fraction
    ).collect():
        stats = columns[position]
        stats.rows, stats.filled, stats.dated, stats.middle = (
            null_count + non_null_count,
            non_null_count,
            date_count,
            bounds.asDict(),
        )
    frequent = _filter_frequent_features(
        features,
        [max(MIN_SUPPORT_ROWS, min_support * stats.filled) for stats in columns],
    ).collect()
    for position, level, feature, count in sorted(
        frequent, key=lambda row: (-row["count"], row["trait"])
    ):
        level_counts = columns[position].usual[level]
        max_count = next(iter(level_counts.values()), count)
        if count >= min(
            PART_OF_TOLERANCE * tail_fraction * columns[position].filled,
            PART_OF_MOST_COMMON * max_count,
        ):
            level_counts[feature] = count
    for table, df in tables.items():
        if numeric_stats := [
            stats for stats in table_stats[table] if stats.kind == "number"
        ]:
            numeric_bounds = df.agg(
                *(
                    _approx_quantile_bounds(stats.name, tail_fraction)
                    for stats in numeric_stats
                )
            ).first()
            for stats, bounds in zip(numeric_stats, numeric_bounds, strict=True):
                stats.middle["number"] = bounds
    return table_stats


def _approx_quantile_bounds(name: str, tail_fraction: float) -> Column:
    """Return approximate lower and upper quantiles: actual column values, with a relative rank error of 1/10,000."""
    value = column(name).cast("double")
    return percentile_approx(
        when(F.abs(value) < math.inf, value), [tail_fraction / 2, 1 - tail_fraction / 2]
    )


def _classify_column(schema_field: StructField) -> str:
    if isinstance(schema_field.dataType, StringType):
        return "text"
    if isinstance(schema_field.dataType, DateType | TimestampType | TimestampNTZType):
        return "date"
    return (
        "number"
        if isinstance(schema_field.dataType, NumericType)
        and not schema_field.name.endswith("_id")
        else "other"
    )


def _count_features(
    tables: Mapping[str, DataFrame], columns: Sequence[ColumnStats]
) -> DataFrame:
    """Count rows per value, shape, length and day for each column, keyed by its position across all tables.

    Values are aggregated first, so features are computed only once per distinct value.
    """
    offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    all_cells = union_all(
        cells(df, df.columns).withColumn("position", F.col("position") + offset)
        for df, offset in zip(tables.values(), offsets, strict=False)
    )
    value = F.col("value")
    shape = F.col("exact")
    count = F.sum("count").alias("count")
    kind = item_at([stats.kind for stats in columns], F.col("position"))
    text = when(kind == "text", value)
    base_features = {
        "value": when(F.col("count") >= MIN_SUPPORT_ROWS, text),
        "exact": _exact_shape(text),
        "length": length(value),
        "day": unix_date(
            parse_iso_date(
                when(kind == "date", substring(value, 1, 10)).otherwise(text)
            )
        ),
    }
    features = {name: F.col(name) for name in base_features} | {
        "null": when(F.col("length").isNull(), ""),
        "runs": regexp_replace(shape, r"([Aax9])\1+", "$1"),
        "words": regexp_replace(shape, "[Aax9]+", "w"),
    }
    exploded = explode_structs(
        make_struct(level=name, trait=feature.cast("string"))
        for name, feature in features.items()
    )
    return (
        all_cells.groupBy("position", "value")
        .count()
        .groupBy(
            "position",
            *(feature.alias(name) for name, feature in base_features.items()),
        )
        .agg(count)
        .select("position", "count", exploded)
        .filter(F.col("trait").isNotNull())
        .groupBy("position", "level", "trait")
        .agg(count)
    )


def _exact_shape(text: Column) -> Column:
    ascii_shape = translate(
        text, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
    )
    unicode_shape = reduce(
        lambda shape, symbol: regexp_replace(shape, SHAPE_CHAR_CLASSES[symbol], symbol),
        "aAx9",
        text,
    )
    return when(octet_length(text) == length(text), ascii_shape).otherwise(
        unicode_shape
    )


def _summarize_features(features: DataFrame, tail_fraction: float) -> DataFrame:
    level = F.col("level")
    numeric_value = F.col("trait").try_cast("double")
    count = F.col("count")
    is_open_ended = (level == "day") & (numeric_value == unix_date(lit(OPEN_END_DATE)))

    def count_rows(level_name: str) -> Column:
        return coalesce(F.sum(when(level == level_name, count)), lit(0))

    def compute_bounds(level_name: str) -> Column:
        quantiles = [tail_fraction / 2, 1 - tail_fraction / 2]
        return percentile(
            when((level == level_name) & ~is_open_ended, numeric_value),
            quantiles,
            count,
        ).alias(level_name)

    bounds = struct(*map(compute_bounds, ("length", "day")))
    return features.groupBy("position").agg(
        count_rows("null"), count_rows("length"), count_rows("day"), bounds
    )


def _filter_frequent_features(
    features: DataFrame, min_counts: Sequence[float]
) -> DataFrame:
    """Keep the values and shapes that meet their column's minimum row count."""
    min_count = lit([float(count) for count in min_counts])[F.col("position")]
    frequent_df = features.filter(
        F.col("level").isin("value", *SHAPE_LEVELS) & (F.col("count") >= min_count)
    )
    return frequent_df.select("position", "level", "trait", "count")
