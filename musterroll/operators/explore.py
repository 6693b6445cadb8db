"""Exploratory queries for any table: search, pagination, sampling, extracts, binning, group means and joins."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    desc_nulls_last,
    explode,
    least,
    lit,
    lower,
    row_number,
    struct,
    when,
    xxhash64,
)

from musterroll.functions.bands import Bands
from musterroll.functions.columns import (
    column,
    make_unique_name,
    explode_structs,
    make_struct,
)
from musterroll.scale.ordering import select_row_ranges
from musterroll.scale.skew import join_on_key, lookup
from musterroll.scale.staging import staged


class Relation(NamedTuple):
    """A foreign key: ``table.column`` references ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


def search(
    rows: DataFrame, name: str, term: str, order: str, limit: int = 50
) -> DataFrame:
    """Return the first rows by ``order`` where column ``name`` contains ``term`` (literal, case-insensitive).

    ``total_matches`` is the number of matches in the whole table.
    """
    matches = rows.filter(lower(column(name).cast("string")).contains(lower(lit(term))))
    return (
        matches.orderBy(column(order))
        .limit(limit)
        .withColumn("total_matches", matches.agg(count("*")).scalar())
    )


def pages(
    rows: DataFrame,
    order: Sequence[str],
    size: int,
    offset: int,
    number: str = "row_number",
) -> DataFrame:
    """Return the head, offset, middle and tail pages with row numbers, sorted ascending with nulls last."""
    total = rows.count()
    offsets = {"head": 0, "offset": offset, "middle": total // 2, "tail": total - size}
    ranges = {name: (start + 1, start + size) for name, start in offsets.items()}
    slice_name = explode(
        array(
            *(
                when(F.col(number).between(*bounds), name)
                for name, bounds in ranges.items()
            )
        )
    )
    return (
        select_row_ranges(rows, order, list(ranges.values()), total, number)
        .select(slice_name.alias("slice_name"), number, *map(column, rows.columns))
        .filter(F.col("slice_name").isNotNull())
    )


def page(rows: DataFrame, order: Sequence[str], offset: int, size: int) -> DataFrame:
    """Return one page of rows in ascending order, adding a ``row_number`` column (renamed on a name collision)."""
    aliases = {name: f"c{i}" for i, name in enumerate(rows.columns)}
    order_cols = rows.select(*map(column, order)).columns
    aliases_by_lower = {name.lower(): alias for name, alias in aliases.items()}
    sort_keys = list(
        dict.fromkeys(
            [
                *(aliases_by_lower[name.lower()] for name in order_cols),
                *aliases.values(),
            ]
        )
    )
    page_df = select_row_ranges(
        rows.toDF(*aliases.values()),
        sort_keys,
        [(offset + 1, offset + size)],
        rows.count(),
        "number",
    )
    return page_df.select(*aliases.values(), "number").toDF(
        *rows.columns, make_unique_name("row_number", rows.columns)
    )


def draw_stratified_sample(
    rows: DataFrame, key: Column | str, stratum: Column, size: int, seed: int
) -> DataFrame:
    """Sample an exact number of rows per stratum, adding ``stratum``, ``draw_number`` and ``stratum_size``.

    Rows are ranked by a hash of seed, stratum and key, so the sample is independent of row order and partitioning.
    Only candidates below a hash threshold are ranked; the threshold is raised if any stratum has too few.
    Added columns get an underscore suffix if their names collide with existing columns.
    """

    def sum_capped_counts(count_col: str) -> Column:
        return F.sum(least(count_col, lit(size)))

    key = column(key) if isinstance(key, str) else key
    keyed_df = rows.select(
        key.alias("key"), stratum.alias("stratum"), struct("*").alias("row")
    )
    added_cols = [
        F.col(name).alias(make_unique_name(name, rows.columns))
        for name in ("stratum", "draw_number", "stratum_size")
    ]
    stratum_sizes = staged(
        keyed_df.groupBy("stratum").agg(count("*").alias("stratum_size")).dropna(),
        "strata",
    )
    (target_count,) = stratum_sizes.agg(sum_capped_counts("stratum_size")).first()
    row_hash = xxhash64(lit(seed), "stratum", "key")
    draw_number = row_number().over(
        Window.partitionBy("stratum").orderBy(row_hash, "key")
    )
    sized_df = lookup(keyed_df, stratum_sizes, "stratum", "inner")
    pool_size = _entrants(size)
    while True:
        candidates = staged(
            sized_df.filter(
                row_hash / 2.0**64 + 0.5 <= pool_size / F.col("stratum_size")
            ),
            "entrants",
        )
        (actual_count,) = (
            candidates.groupBy("stratum")
            .count()
            .agg(sum_capped_counts("count"))
            .first()
        )
        if actual_count == target_count:
            sample_df = candidates.withColumn("draw_number", draw_number).filter(
                F.col("draw_number") <= size
            )
            return sample_df.select(*added_cols, "row.*")
        pool_size *= 2


def _entrants(size: int) -> float:
    """Return the expected candidate count per stratum, oversampled so that fewer than ``size`` is very unlikely."""
    return max(size, 0) + 6 * math.sqrt(max(size, 0)) + 20


def select_and_clean(
    rows: DataFrame, condition: Column | str, names: Mapping[str, str]
) -> DataFrame:
    """Filter rows, select and rename the given columns, then drop rows with nulls and deduplicate."""
    selected_df = rows.filter(condition).select(
        *(column(old).alias(new) for old, new in names.items())
    )
    return selected_df.dropna().distinct()


def count_by_band(rows: DataFrame, name: str, bands: Bands) -> DataFrame:
    """Count rows per band, including empty bands. Returns ``band``, ``band_order`` and ``row_count``."""
    counts = [
        make_struct(
            band=label,
            band_order=band_number,
            row_count=count_if(F.col("number") == band_number),
        )
        for band_number, label in enumerate(bands.labels, start=1)
    ]
    return rows.select(bands.number_of(column(name)).alias("number")).select(
        explode_structs(counts)
    )


def compute_group_means(
    rows: DataFrame, by: str, value: str, top: int | None = None
) -> DataFrame:
    """Compute the count and mean of ``value`` per group, highest mean first, optionally limited to ``top`` groups."""
    means = rows.groupBy(column(by)).agg(
        count(column(value)).alias("value_count"),
        avg(column(value).cast("double")).alias("mean_value"),
    )
    sorted_df = means.orderBy(desc_nulls_last("mean_value"), column(by))
    return sorted_df if top is None else sorted_df.limit(top)


def cell_means(rows: DataFrame, by: str, across: str, value: str) -> DataFrame:
    """Compute the mean of ``value``, as ``figure``, for each observed ``row_label`` and ``column_label`` pair."""
    cells = rows.select(
        column(by).cast("string"),
        column(across).cast("string"),
        column(value).cast("double"),
    )
    cells = cells.toDF("row_label", "column_label", "figure").dropna()
    return cells.groupBy("row_label", "column_label").agg(avg("figure").alias("figure"))


def pivot_means(
    rows: DataFrame, by: str, across: str, categories: Sequence[str] | None, value: str
) -> DataFrame:
    """Compute the mean of ``value`` per group, pivoted on the given ``categories`` of ``across`` (all if None).

    A saved table cannot have column names that differ only in case, so later duplicates get a numeric suffix.
    """
    pivot = rows.groupBy(column(by)).pivot(across, categories and list(categories))
    wide_df = pivot.agg(avg(column(value).cast("double")))
    seen = Counter()
    names = []
    for name in wide_df.columns:
        seen[name.lower()] += 1
        names.append(
            name
            if name and seen[name.lower()] == 1
            else f"{name} ({seen[name.lower()]})"
        )
    return wide_df.toDF(*names)


def nullify_non_finite(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinite values with null."""
    double_cols = {name: column(name).cast("double") for name in names}
    return rows.withColumns(
        {name: when(F.abs(col) < math.inf, col) for name, col in double_cols.items()}
    )


def join_related(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation], how: str = "left"
) -> DataFrame:
    """Join the tables along foreign keys, starting from the first and naming each column ``<table>_<column>``.

    Foreign keys can be traversed in either direction. Tables joined on the same column share one shuffle.
    """
    pending = {
        table: df.toDF(*(f"{table}_{name}" for name in df.columns))
        for table, df in tables.items()
    }
    joined_df = pending.pop(next(iter(tables)))
    edges = [edge for relation in relations for edge in _bidirectional_edges(*relation)]
    while pending:
        frontier = [
            (source, table, key)
            for source, table, key in edges
            if source in joined_df.columns and table in pending
        ]
        if not frontier:
            raise ValueError(f"No foreign key leads to {', '.join(pending)}")
        left_key = frontier[0][0]
        right_keys = {
            table: key for source, table, key in frontier if source == left_key
        }
        right_dfs = [
            pending.pop(table).withColumn("_key", column(key))
            for table, key in right_keys.items()
        ]
        joined_df = join_on_key(
            joined_df.withColumn("_key", column(left_key)), right_dfs, "_key", how
        ).drop("_key")
    return joined_df


def _bidirectional_edges(
    table: str, key: str, parent: str, parent_key: str
) -> list[tuple[str, str, str]]:
    """Return a (source column, target table, target column) edge for each direction of a foreign key."""
    child_col = f"{table}_{key}"
    parent_col = f"{parent}_{parent_key}"
    return [(parent_col, table, child_col), (child_col, parent, parent_col)]
