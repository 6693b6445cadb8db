"""Pearson, Spearman and Kendall correlations are exact for every column pair of wide tables with nulls and ties."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from musterroll.operators import correlation, kendall
from musterroll.plans import profiling
from musterroll.scale.inversions import compute_concordance
from musterroll.sources.schemas import JOB_HISTORY, JOBS
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def signs(values: np.ndarray) -> np.ndarray:
    return np.greater.outer(values, values).astype(np.int8) - np.less.outer(
        values, values
    )


def brute_force_correlations(pdf: pd.DataFrame) -> list[tuple]:
    results = []
    for a, b in combinations(pdf.columns, 2):
        complete_pairs = pdf[[a, b]].dropna()
        coefficients = [None] * 3
        if complete_pairs.nunique().min() > 1:
            x_signs, y_signs = map(signs, complete_pairs.to_numpy().T)
            tau = (x_signs * y_signs).sum() / math.sqrt(
                np.count_nonzero(x_signs) * np.count_nonzero(y_signs)
            )
            coefficients = [
                np.corrcoef(complete_pairs.T)[0, 1],
                np.corrcoef(complete_pairs.rank().T)[0, 1],
                tau,
            ]
        results.append((a, b, len(complete_pairs), *coefficients))
    return results


@pytest.fixture(scope="module")
def wide() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(4), 300
    trend = rng.normal(size=num_rows)
    pdf = pd.DataFrame(
        {
            f"v.{n}": (trend * (n % 5 - 2) + rng.normal(size=num_rows)).round(n % 3)
            for n in range(24)
        }
    )
    for name in pdf.columns[::3]:
        pdf.loc[rng.random(num_rows) < 0.3, name] = np.nan
    return pdf.assign(
        id=np.where(trend > 1, 1e15, 1e6 + trend),
        value=np.where(trend > 1, np.nan, -trend),
        column=np.where(trend > 1, trend, 0.1),
        constant=0.1,
        empty=np.nan,
        lone=[1.0] + [np.nan] * (num_rows - 1),
    )


@pytest.mark.usefixtures("as_if_large")
def test_wide_table_matches_brute_force_across_blocks_and_strips(
    spark, wide, monkeypatch
):
    monkeypatch.setattr(correlation, "BLOCK_RANKS", 20_000)
    monkeypatch.setattr(kendall, "STRIP_VALUES", 30 * 50)
    df = spark.createDataFrame(pa.Table.from_pandas(wide))
    expected = brute_force_correlations(wide)
    assert_same_rows(
        collect_sorted_rows(correlation.pearson_and_spearman(df)),
        [row[:5] for row in expected],
    )
    assert_same_rows(
        collect_sorted_rows(kendall.kendall_tau(df)),
        [(*row[:3], row[5]) for row in expected],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_ranks", [0, 3000])
def test_correlations_match_when_ranks_exceed_broadcast_limit(
    spark, wide, monkeypatch, broadcast_ranks
):
    monkeypatch.setattr(correlation, "BROADCAST_RANKS", broadcast_ranks)
    result_df = correlation.pearson_and_spearman(
        spark.createDataFrame(pa.Table.from_pandas(wide))
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [row[:5] for row in brute_force_correlations(wide)],
    )


@pytest.mark.parametrize(
    "measure", [correlation.pearson_and_spearman, kendall.kendall_tau]
)
def test_low_cardinality_columns_avoid_per_cell_shuffle(spark, measure):
    num_rows, num_cols = 40_000, 8
    df = spark.range(num_rows).selectExpr(
        *(f"nullif(pmod(xxhash64(id, {n}), 5), 0) AS code{n}" for n in range(num_cols))
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(measure(df))
    )
    assert len(actual) == math.comb(num_cols, 2)
    assert shuffle_bytes < 12 * num_rows * num_cols


def test_kendall_treats_signed_zeros_as_ties_and_orders_infinities(spark, monkeypatch):
    monkeypatch.setattr(kendall, "STRIP_VALUES", 3 * 40)
    values = np.random.default_rng(1).choice(
        [-np.inf, -1.5, -0.0, 0.0, 2.0, np.inf, np.nan], (200, 3)
    )
    pdf = pd.DataFrame(values, columns=["a", "b", "c"])
    result_df = kendall.kendall_tau(spark.createDataFrame(pa.Table.from_pandas(pdf)))
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*row[:3], row[5]) for row in brute_force_correlations(pdf.clip(-9, 9))],
    )


def test_correlation_matrix_matches_brute_force_and_requires_two_columns(
    spark, small_dir
):
    pdf = pd.DataFrame(read_rows(small_dir, JOB_HISTORY)).filter(
        regex="_id$|^effective_.*_date$"
    )
    numeric_pdf = pdf.map(
        lambda value: value.toordinal() if hasattr(value, "toordinal") else value
    ).astype(float)
    assert_same_rows(
        collect_sorted_rows(profiling.profile_correlation_matrix(spark, small_dir)),
        brute_force_correlations(numeric_pdf),
    )
    with pytest.raises(ValueError, match="needs two columns"):
        profiling.profile_correlation_matrix(spark, small_dir, JOBS)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 500])
@pytest.mark.parametrize("levels", [1, 3, 1000])
def test_concordance_matches_brute_force(size, levels):
    xs, ys = np.random.default_rng(size).integers(0, levels, (2, size))
    assert compute_concordance(xs, ys) == np.triu(signs(xs) * signs(ys)).sum()
