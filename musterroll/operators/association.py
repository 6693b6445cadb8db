"""Pairwise association measures between the columns of a table, treating each column as categorical."""

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    width_bucket,
)
from pyspark.sql.types import NumericType

from musterroll.functions.columns import (
    column,
    hash_or_null,
    explode_structs,
    make_struct,
)
from musterroll.operators.correlation import (
    attach_pair_names,
    explode_column_pairs,
    pearson_and_spearman,
)
from musterroll.scale.together import create_single_row_df

# The standard normal distribution is binned over plus or minus _NORMAL_SPAN standard deviations.
# Phi-k is solved in a single process on a grid with one cell per pair of categories, so the grid size is capped.
MAX_PHI_K_CELLS = 4_000_000

_NORMAL_SPAN = 5.0
_ANGLE_STEPS = 1000


def chi_square(df: DataFrame) -> DataFrame:
    """Return each column pair's row count, category counts (``levels_a``, ``levels_b``) and Pearson's chi-square.

    The contingency tables of all pairs are built in one scan. An empty cell contributes its expected count to the
    statistic, and the sum of those follows from the non-empty cells, so empty cells are never materialised.
    """
    hashed_cols = [hash_or_null(column(name)).alias(name) for name in df.columns]
    cells = (
        explode_column_pairs(df.select(*hashed_cols)).groupBy("pair", "x", "y").count()
    )
    for axis in "xy":
        category_window = Window.partitionBy("pair", axis)
        cells = cells.withColumns(
            {
                f"{axis}_rows": F.sum("count").over(category_window),
                f"{axis}_cells": count("*").over(category_window),
            }
        )

    observed = col("count").cast("double")
    total = F.sum("count")
    levels_a, levels_b = (
        F.round(F.sum(1 / col(f"{axis}_cells"))).cast("bigint") for axis in "xy"
    )
    statistic = total * greatest(
        F.sum(observed / col("x_rows") * observed / col("y_rows")) - 1, lit(0.0)
    )
    pair_stats = cells.groupBy("pair").agg(
        total.alias("pair_count"),
        levels_a.alias("levels_a"),
        levels_b.alias("levels_b"),
        when(least(levels_a, levels_b) > 1, statistic).alias("chi_square"),
    )
    return attach_pair_names(df, pair_stats)


def cramers_v(df: DataFrame) -> DataFrame:
    """Compute Cramér's V without bias correction; null if a column has fewer than two categories in the pair's rows."""
    max_statistic = col("pair_count") * (least("levels_a", "levels_b") - 1)
    strength = sqrt(try_divide("chi_square", max_statistic))
    return chi_square(df).select(
        "column_a", "column_b", "pair_count", "chi_square", strength.alias("cramers_v")
    )


def compute_mixed_associations(df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute an association ``strength`` for each column pair, choosing the ``method`` by data type.

    Two numeric columns use Spearman's correlation. All other pairs use Cramér's V, with any numeric column
    bucketed into equal-width bins.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    bounds = df.agg(
        count("*"),
        *(struct(F.min(column(name)), F.max(column(name))) for name in numeric_cols),
    ).first()
    binned_cols = {
        name: width_bucket(column(name), lit(low), lit(high), num_bins)
        - (column(name) == high).cast("int")
        for name, (low, high) in zip(numeric_cols, bounds[1:], strict=True)
        if low != high
    }

    def select_strength(results: DataFrame, method: str) -> DataFrame:
        strength_cols = [lit(method).alias("method"), col(method).alias("strength")]
        return results.select("column_a", "column_b", "pair_count", *strength_cols)

    cramers_df = select_strength(cramers_v(df.withColumns(binned_cols)), "cramers_v")
    if len(numeric_cols) < 2:
        return cramers_df
    spearman_df = select_strength(
        pearson_and_spearman(df.select(*map(column, numeric_cols))), "spearman"
    )
    return spearman_df.unionByName(
        cramers_df.filter(
            ~col("column_a").isin(numeric_cols) | ~col("column_b").isin(numeric_cols)
        )
    )


def phi_k(df: DataFrame) -> DataFrame:
    """Compute the phi-k correlation for each column pair (Baak, Koopman, Snoek and Klous, 2020).

    Spark aggregates each pair to four numbers; only those are collected to the driver and converted to a correlation.
    """
    result_structs = [
        make_struct(
            column_a=pair.column_a,
            column_b=pair.column_b,
            pair_count=lit(pair.pair_count).cast("bigint"),
            phi_k=lit(
                solve_phi_k(
                    pair.chi_square, pair.pair_count, pair.levels_a, pair.levels_b
                )
            ).cast("double"),
        )
        for pair in chi_square(df).collect()
    ]
    return create_single_row_df(df.sparkSession, explode_structs(result_structs))


def solve_phi_k(
    statistic: float | None, row_count: int, levels_a: int, levels_b: int
) -> float | None:
    """Find the correlation at which a bivariate normal, binned to the same table shape, gives this statistic.

    With the correlation written as sin(angle), the derivative of the CDF with respect to the angle has a closed form
    (Sheppard's formula). Integrating it at the cell corners gives the statistic for correlations from 0 to 1.
    """
    if statistic is None:
        return None
    noise = (levels_a - 1) * (levels_b - 1)
    max_statistic = row_count * (min(levels_a, levels_b) - 1)
    if statistic <= noise:
        return 0.0
    # With few cells the curve is flat near 1, so allow for rounding error when detecting a perfect association.
    if statistic >= max_statistic * (1 - 1e-12):
        return 1.0

    if levels_a * levels_b > MAX_PHI_K_CELLS:
        raise ValueError(
            f"Phi-k is for categories, not for columns with {levels_a} and {levels_b} distinct values"
        )
    x, y = (
        np.linspace(-_NORMAL_SPAN, _NORMAL_SPAN, levels + 1)
        for levels in (levels_a, levels_b)
    )
    expected_probs = np.outer(
        *(np.diff([NormalDist().cdf(edge) for edge in edges]) for edges in (x, y))
    )
    squares = np.add.outer(x * x, y * y)
    products = np.outer(x, y)
    angles, step = np.linspace(0, np.pi / 2, _ANGLE_STEPS + 1, retstep=True)
    cdf_delta, curve = np.zeros_like(products), [0.0]
    for angle in angles[:-1] + step / 2:
        cdf_delta += (
            np.exp((products * np.sin(angle) - squares / 2) / np.cos(angle) ** 2)
            * step
            / (2 * np.pi)
        )
        curve.append(
            np.sum(np.diff(np.diff(cdf_delta, axis=0), axis=1) ** 2 / expected_probs)
        )
    target = curve[-1] * (statistic - noise) / (max_statistic - noise)
    return float(np.sin(np.interp(target, np.maximum.accumulate(curve), angles)))
