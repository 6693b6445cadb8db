"""Check that statistical estimates stay within their stated error bounds by comparing them with exact results."""

import math
import random
from collections import Counter, defaultdict
from statistics import NormalDist

import numpy as np
import pytest

from musterroll.functions.dates import OPEN_END_DATE
from musterroll.operators import kendall
from musterroll.operators import profiling as profiles
from musterroll.operators.association import compute_mixed_associations, solve_phi_k
from musterroll.plans import profiling
from musterroll.sources.extract import EXTRACT_DATE
from musterroll.sources.schemas import EMPLOYEES, JOB_HISTORY
from tests.support import assert_same_rows, read_rows, collect_sorted_rows


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request, data_dir):
    return (
        str(data_dir / request.param)
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def brute_force_kendall_tau(xs, ys):
    points = np.array(
        [(x, y) for x, y in zip(xs, ys, strict=True) if None not in (x, y)], dtype=float
    ).reshape(-1, 2)
    x_signs, y_signs = (
        np.sign(np.subtract.outer(values, values)) for values in points.T
    )
    denominator = math.sqrt(np.abs(x_signs).sum() * np.abs(y_signs).sum())
    return len(points), (x_signs * y_signs).sum() / denominator if denominator else None


def assert_taus(result_df, columns):
    results = collect_sorted_rows(result_df)
    assert len(results) == math.comb(len(columns), 2)
    for a, b, count, tau in results:
        assert (count, tau) == pytest.approx(
            brute_force_kendall_tau(columns[a], columns[b]), abs=1e-12
        ), (a, b)


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir", "empty_dir"])
def test_kendall_tau_matches_brute_force_on_pay_columns(spark, request, extract):
    input_dir = request.getfixturevalue(extract)
    rows = read_rows(input_dir, EMPLOYEES)
    columns = {
        name: [row[name] for row in rows] for name in ("commission_pct", "salary")
    }
    columns["service_days"] = [
        row["hire_date"] and (EXTRACT_DATE - row["hire_date"]).days for row in rows
    ]
    assert_taus(profiling.profile_kendall(spark, input_dir), columns)


@pytest.mark.usefixtures("as_if_large")
def test_kendall_tau_matches_brute_force_on_skewed_columns(spark):
    rng = random.Random(2)
    samples = [rng.gauss(0, 1) for _ in range(3000)]
    columns = {
        "spread": samples,
        "falling": [-math.exp(9 * value) for value in samples],
        "nearly_constant": [value if abs(value) > 3 else 0.0 for value in samples],
        "noisy_with_nulls": [
            rng.choice([None, 1.0, value + rng.random()]) for value in samples
        ],
        "constant": [0.1] * len(samples),
    }
    df = spark.createDataFrame(
        list(zip(*columns.values(), strict=True)), " double, ".join(columns) + " double"
    )
    assert_taus(kendall.kendall_tau(df), columns)


def reference_normal_statistic(rho, levels_a, levels_b):
    """Compute chi-squared per observation for a binned bivariate normal by integrating the conditional distribution."""
    cdf = np.vectorize(NormalDist().cdf)
    # No subinterval crosses a bin edge on either axis, so the integration stays accurate at a correlation of 1.
    starts, width = np.linspace(
        -5, 5, levels_a * levels_b * 10, endpoint=False, retstep=True
    )
    nodes, weights = np.polynomial.legendre.leggauss(8)
    x = np.add.outer(starts, (nodes + 1) * width / 2).reshape(-1, 1)
    mass = (
        np.exp(-x * x / 2)
        / math.sqrt(2 * math.pi)
        * np.tile(weights * width / 2, len(starts))[:, None]
    )

    def compute_cell_probs(corr):
        conditional_cdf = cdf(
            (np.linspace(-5, 5, levels_b + 1) - corr * x)
            / math.sqrt(1 - corr**2 + 1e-18)
        )
        return (
            (mass * np.diff(conditional_cdf))
            .reshape(levels_a, -1, levels_b)
            .sum(axis=1)
        )

    return (
        (compute_cell_probs(rho) - compute_cell_probs(0)) ** 2 / compute_cell_probs(0)
    ).sum()


@pytest.mark.parametrize("levels", [(2, 2), (2, 3), (3, 3), (3, 20), (7, 5)])
@pytest.mark.parametrize("rho", [0.05, 0.5, 0.9, 0.97])
def test_phi_k_recovers_bivariate_normal_correlation(levels, rho):
    count = 10_000
    noise_pedestal = (levels[0] - 1) * (levels[1] - 1)
    fraction_of_max = reference_normal_statistic(
        rho, *levels
    ) / reference_normal_statistic(1, *levels)
    statistic = (
        noise_pedestal + (count * (min(levels) - 1) - noise_pedestal) * fraction_of_max
    )
    assert solve_phi_k(statistic, count, *levels) == pytest.approx(rho, abs=0.002)


def test_phi_k_handles_boundary_values():
    statistics = (None, 2.0, math.nextafter(100, 0), 100.0)
    assert [solve_phi_k(statistic, 100, 2, 3) for statistic in statistics] == [
        None,
        0.0,
        1.0,
        1.0,
    ]


def test_phi_k_matches_reference_on_assignment_codes(spark, folder):
    rows = read_rows(folder, JOB_HISTORY)
    results = collect_sorted_rows(profiling.profile_phi_k(spark, folder))
    assert len(results) == 10
    for a, b, count, phi_k in results:
        pairs = [(row[a], row[b]) for row in rows if None not in (row[a], row[b])]
        observed, x_counts, y_counts = (
            Counter(pairs),
            Counter(x for x, _ in pairs),
            Counter(y for _, y in pairs),
        )
        expected = {
            (x, y): x_counts[x] * y_counts[y] / len(pairs)
            for x in x_counts
            for y in y_counts
        }
        statistic = sum(
            (observed[cell] - freq) ** 2 / freq for cell, freq in expected.items()
        )
        expected_phi_k = (
            solve_phi_k(statistic, len(pairs), len(x_counts), len(y_counts))
            if min(len(x_counts), len(y_counts)) > 1
            else None
        )
        assert (count, phi_k) == pytest.approx((len(pairs), expected_phi_k), abs=1e-6)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    results = collect_sorted_rows(profiling.profile_distinct_approx(spark, folder))
    tables = {
        table: read_rows(folder, table) for table in {table for table, *_ in results}
    }
    assert len(results) == 30
    for table, column, non_null_count, estimate in results:
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_approx_quartiles_are_within_tolerance(spark, folder):
    durations = defaultdict(list)
    for row in read_rows(folder, JOB_HISTORY):
        start = row["effective_start_date"]
        end = row["effective_end_date"]
        if start and end and start <= end < OPEN_END_DATE:
            durations[row["organization_id"]].append((end - start).days)
    results = collect_sorted_rows(profiling.profile_quantiles_approx(spark, folder))
    assert len(results) == len(durations)
    for department, count, min_days, *quartiles, max_days in results:
        days = np.array(durations[department])
        assert (count, min_days, max_days) == (len(days), days.min(), days.max())
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in days
            assert (
                (days < quartile).mean() - 0.01
                <= probability
                <= (days <= quartile).mean() + 0.01
            )


def test_approx_placeholder_counts_are_within_tolerance(spark, folder):
    results = collect_sorted_rows(profiling.placeholder_values_approx(spark, folder))
    for table, (column,) in profiling.PERSONAL_IDENTIFIER_COLUMNS.items():
        counts = Counter(
            row[column] for row in read_rows(folder, table) if row[column] is not None
        )
        total = counts.total()
        reported = {
            value: metrics
            for result_table, _, value, *metrics in results
            if result_table == table
        }
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= reported.keys()
        for value, (estimate, non_null_count) in reported.items():
            assert non_null_count == total
            assert abs(estimate - counts[value]) <= 0.001 * total <= counts[value]


def test_profiling_supports_arbitrary_flat_schemas(spark):
    df = spark.sql(
        "VALUES (1.5, 'ab', true), (1.5, '', NULL), (NULL, 'abcde', false) AS t (`a.b`, value, count)"
    )
    tables = {"odd": df, "no text": df.drop("value")}
    profile_df = profiles.profile_columns({"odd": df})
    assert collect_sorted_rows(
        profile_df, "column_name", "null_count", "distinct_count", "median_length"
    ) == [
        ("a.b", 1, 1, None),
        ("count", 1, 2, None),
        ("value", 0, 3, 2.0),
    ]
    assert collect_sorted_rows(profiles.build_table_inventory(tables)) == [
        ("no text", 3, 3, 1, 2),
        ("odd", 3, 3, 1, 3),
    ]
    assert collect_sorted_rows(profiles.get_top_values(tables, limit=1)) == [
        ("odd", "value", 1, "", 1, 33.33)
    ]
    assert collect_sorted_rows(profiles.compute_null_correlations(df)) == [
        ("a.b", "count", 0, pytest.approx(-0.5))
    ]


def test_mixed_associations_select_method_by_column_type(spark):
    df = spark.range(100).selectExpr(
        "id AS rising", "-id * id AS falling", "string(id < 50) AS half", "7 AS fixed"
    )
    results = {
        (a, b): tuple(rest)
        for a, b, *rest in collect_sorted_rows(compute_mixed_associations(df))
    }
    assert len(results) == 6
    assert results["rising", "falling"] == (100, "spearman", pytest.approx(-1))
    assert results["rising", "half"] == (100, "cramers_v", pytest.approx(1))
    # One bin of `falling` has five rows for each value of `half`; the other 90 rows are in bins with a single value.
    assert results["falling", "half"] == (
        100,
        "cramers_v",
        pytest.approx(math.sqrt(0.9)),
    )
    assert results["half", "fixed"] == (100, "cramers_v", None)


def test_mixed_associations_match_spearman_correlations(spark, folder):
    associations = profiling.profile_mixed_associations(spark, folder).collect()
    assert len(associations) == 10
    spearman_rows = [
        (*row[:3], row.strength) for row in associations if row.method == "spearman"
    ]
    assert_same_rows(
        spearman_rows,
        collect_sorted_rows(
            profiling.profile_correlations(spark, folder).drop("pearson")
        ),
    )


def test_sketches_merged_across_partitions_are_within_tolerance(spark):
    value_expr = "case when id % 400 = 0 then 'common' when id % 1200 = 1 then 'rare' else string(id) end AS value"
    tables = {"table": spark.range(0, 600_000, 1, 20).selectExpr(value_expr)}
    assert collect_sorted_rows(profiles.find_frequent_values(tables)) == [
        ("table", "value", "common", pytest.approx(1500, abs=240), 600_000)
    ]
    assert collect_sorted_rows(
        profiles.estimate_distinct(tables), "approx_distinct"
    ) == [(pytest.approx(598_002, rel=0.03),)]
