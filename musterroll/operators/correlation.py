"""Pairwise correlations for a table of numeric columns. Each pair uses the rows where both values are non-null."""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    posexplode,
    spark_partition_id,
    sqrt,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType

from musterroll.functions.columns import column, explode_structs, or_zero, make_struct
from musterroll.functions.ratios import correlation_coefficient
from musterroll.scale.shipping import ship_package
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured

# Number of ranks per block when computing cross products.
BLOCK_RANKS = 1 << 18
# Maximum number of ranks to broadcast (8 MB), taking the lowest-cardinality columns first.
BROADCAST_RANKS = 1 << 20

_SUM_COLUMNS = [
    f"{measure}_{term}"
    for measure in ("pearson", "spearman")
    for term in ("xy", "xx", "yy")
]

# Maps a column index to its sorted distinct values and a rank matrix with one row per null mask.
RankLookups = Mapping[int, tuple[np.ndarray, np.ndarray]]


class Numbers(NamedTuple):
    """A staged table of doubles with positional column ``names``, a row ``id``, and NaN replaced by null."""

    rows: DataFrame
    names: list[str]
    total: int
    filled: list[int]

    @classmethod
    def of(cls, rows: DataFrame) -> "Numbers":
        ship_package(rows.sparkSession)
        names = [f"c{i}" for i in range(len(rows.columns))]
        cast_exprs = (f"nanvl(double({name}), NULL) AS {name}" for name in names)
        indexed_df = rows.toDF(*names).selectExpr(
            "monotonically_increasing_id() AS id", *cast_exprs
        )
        staged_df, (total, *non_null_counts) = staged_and_measured(
            indexed_df, "numbers", array(*map(F.count, indexed_df.columns))
        )
        return cls(staged_df, names, total, non_null_counts)


def select_correlatable_columns(rows: DataFrame) -> DataFrame:
    """Select the numeric and date columns, converting dates to days since the Unix epoch."""
    selected_cols = []
    for field in rows.schema:
        if isinstance(field.dataType, NumericType):
            selected_cols.append(column(field.name))
        elif isinstance(field.dataType, DateType):
            selected_cols.append(unix_date(column(field.name)).alias(field.name))
    return rows.select(*selected_cols)


def explode_column_pairs(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per non-null column pair, with its ``pair`` index and values ``x`` and ``y``."""
    pairs = enumerate(combinations(rows.columns, 2))
    return rows.select(
        explode_structs(
            make_struct(pair=pair, x=column(a), y=column(b)) for pair, (a, b) in pairs
        )
    ).dropna()


def attach_pair_names(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Replace the pair index with ``column_a`` and ``column_b``, and include pairs that have no rows."""
    pair_type = pa.struct(
        {"pair": pa.int32(), "column_a": pa.string(), "column_b": pa.string()}
    )
    pairs = pa.array(
        [(pair, *names) for pair, names in enumerate(combinations(rows.columns, 2))],
        pair_type,
    )
    named_df = rows.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pairs)
    ).join(measures, "pair", "left")
    return named_df.withColumn("pair_count", or_zero("pair_count")).drop("pair")


def pearson_and_spearman(rows: DataFrame) -> DataFrame:
    """Compute exact Pearson and Spearman correlations. Both are null if a column is constant over the pair's rows.

    Each column is sorted once. A value's rank depends on the other column in a pair only through that column's null
    mask, so each value gets one rank over all rows plus one per column that contains nulls. Ranks are mapped back to
    their rows and the cross-product matrix is accumulated block by block, without exploding rows into column pairs.
    Only high-cardinality columns are joined to their ranks; the rest use a broadcast lookup within each block.
    """
    numeric = Numbers.of(rows)
    cols_with_nulls = [
        name
        for name, count in zip(numeric.names, numeric.filled, strict=True)
        if count < numeric.total
    ]
    # For each column, the index of its null mask, which selects the rank to use for any column paired with it.
    mask_ids = np.array(
        [
            cols_with_nulls.index(name) + 1 if name in cols_with_nulls else 0
            for name in numeric.names
        ]
    )
    cells = numeric.rows.select(
        "id",
        *cols_with_nulls,
        posexplode(array(*numeric.names)).alias("column", "value"),
    )
    cells = cells.filter(F.col("value").isNotNull())
    ranks, means, cardinality = _compute_ranks_and_means(
        cells, ["id", *cols_with_nulls], len(mask_ids)
    )

    by_cardinality = np.argsort(cardinality, kind="stable")
    broadcast_cols = by_cardinality[
        np.cumsum(cardinality[by_cardinality]) * means.shape[1] <= BROADCAST_RANKS
    ].tolist()
    is_broadcast = F.col("column").isin(broadcast_cols)
    rank_lookups = rows.sparkSession.sparkContext.broadcast(
        _build_rank_lookups(ranks.filter(is_broadcast))
    )
    cells_to_join = cells.filter(~is_broadcast).select("id", "column", "value")
    joined_df = lookup(
        cells_to_join, ranks.filter(~is_broadcast), ["column", "value"], "inner"
    )

    block_expr = f"id div {max(BLOCK_RANKS // means.size, len(mask_ids))} AS block"
    blocks = numeric.rows.selectExpr(block_expr, "*").groupBy("block")
    blocks = blocks.cogroup(
        joined_df.selectExpr(block_expr, "id AS row", "column", "ranks").groupBy(
            "block"
        )
    )
    schema = ", ".join(
        [
            "pair bigint",
            "pair_count bigint",
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    sums = blocks.applyInArrow(
        lambda block, ranked: _sum_cross_products(
            block, ranked, rank_lookups.value, mask_ids, means
        ),
        schema,
    )
    pearson, spearman = (
        correlation_coefficient(
            F.sum(f"{measure}_xy"),
            sqrt(F.sum(f"{measure}_xx")) * sqrt(F.sum(f"{measure}_yy")),
        )
        for measure in ("pearson", "spearman")
    )
    measures = when(spearman.isNotNull(), pearson).alias("pearson"), spearman.alias(
        "spearman"
    )
    return attach_pair_names(
        rows,
        sums.groupBy("pair").agg(F.sum("pair_count").alias("pair_count"), *measures),
    )


def _compute_ranks_and_means(
    cells: DataFrame, masks: list[str], columns: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the ``ranks`` of each ``column`` and ``value``, and each column's means and cardinality.

    Ranks and means are computed once per column in ``masks``, over the rows where that column is non-null.
    Ranks are scaled and centred to [-0.5, 0.5]. Distinct values are range-partitioned into sorted blocks, so a rank is
    the row count of all preceding blocks plus a running count. Only per-block totals are collected to the driver.
    """
    counts = cells.groupBy("column", "value").agg(
        *(F.count(mask).alias(mask) for mask in masks)
    )
    blocks = staged(
        counts.orderBy("column", "value").withColumn("block", spark_partition_id()),
        "ranked",
    )
    weighted_sums = (expr(f"sum(if({mask} > 0, {mask} * value, 0))") for mask in masks)
    totals = array(*map(F.sum, masks)), array(*weighted_sums), F.count("*")
    sizes, sums, offsets = (
        np.zeros((columns, len(masks))),
        np.zeros((columns, len(masks))),
        [],
    )
    cardinality = np.zeros(columns, np.int64)
    for col_idx, block, size, total, distinct_count in sorted(
        blocks.groupBy("column", "block").agg(*totals).collect()
    ):
        offsets.append((col_idx, block, sizes[col_idx].tolist()))
        sizes[col_idx] += size
        sums[col_idx] += total
        cardinality[col_idx] += distinct_count

    array_type = pa.list_(pa.float64())
    offset_type = pa.struct(
        {
            "column": pa.int32(),
            "block": pa.int32(),
            "before": array_type,
            "size": array_type,
        }
    )
    sizes = np.maximum(sizes, 1)
    offsets = pa.Table.from_struct_array(
        pa.array([(*offset, sizes[offset[0]]) for offset in offsets], offset_type)
    )
    running_window = (
        Window.partitionBy("column", "block")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranks = (
        (F.col("before")[i] + F.sum(mask).over(running_window) - F.col(mask) / 2)
        / F.col("size")[i]
        - 0.5
        for i, mask in enumerate(masks)
    )
    joined_df = lookup(
        blocks,
        cells.sparkSession.createDataFrame(offsets),
        ["column", "block"],
        "inner",
    )
    return (
        joined_df.select("column", "value", array(*ranks).alias("ranks")),
        sums / sizes,
        cardinality,
    )


def _to_rank_matrix(rank_table: pa.Table) -> np.ndarray:
    return (
        rank_table["ranks"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rank_table), -1)
    )


def _build_rank_lookups(ranks: DataFrame) -> RankLookups:
    ranks = ranks.toArrow().sort_by("value")
    col_indices = ranks["column"].to_numpy()
    rank_tables = {
        col_idx: ranks.filter(col_indices == col_idx)
        for col_idx in np.unique(col_indices).tolist()
    }
    return {
        col_idx: (table["value"].to_numpy(), _to_rank_matrix(table).T.copy())
        for col_idx, table in rank_tables.items()
    }


def _sum_cross_products(
    rows: pa.Table,
    cells: pa.Table,
    rank_lookups: RankLookups,
    mask_ids: np.ndarray,
    means: np.ndarray,
) -> pa.Table:
    """Compute each pair's row count and cross-product sums of centred values and ranks for one block of rows.

    ``cells`` supplies the ranks of the columns that are not in ``rank_lookups``.
    """
    ids, *values = (
        col.to_numpy() for col in rows.drop_columns("block").sort_by("id").columns
    )
    values = np.array(values)
    ranks = np.zeros((*means.shape, len(ids)))
    for col_idx, (distinct_values, rank_matrix) in rank_lookups.items():
        ranks[col_idx] = rank_matrix.take(
            distinct_values.searchsorted(values[col_idx]), axis=1, mode="clip"
        )
    if len(cells):
        ranks[
            cells["column"].to_numpy(), :, ids.searchsorted(cells["row"].to_numpy())
        ] = _to_rank_matrix(cells)

    non_null, counts, sums = ~np.isnan(values), [], []
    for i in range(len(mask_ids) - 1):
        rest = slice(i + 1, None)
        both_non_null = non_null[i] & non_null[rest]
        centred = (
            values[i] - means[i, mask_ids[rest], None],
            values[rest] - means[rest, mask_ids[i], None],
        )
        terms = []
        for x, y in (centred, (ranks[i, mask_ids[rest]], ranks[rest, mask_ids[i]])):
            x, y = np.where(both_non_null, x, 0), np.where(both_non_null, y, 0)
            terms += [
                np.einsum("ij,ij->i", *factors) for factors in ((x, y), (x, x), (y, y))
            ]
        counts.append(both_non_null.sum(axis=1))
        sums.append(terms)
    counts = np.concatenate(counts)
    return pa.table(
        [np.arange(len(counts)), counts, *np.hstack(sums)],
        ["pair", "pair_count", *_SUM_COLUMNS],
    )
