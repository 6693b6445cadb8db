import math
import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterroll.llm import jobs, vector_blocks
from musterroll.llm.vector_codes import (
    QuantizerConfig,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.corpus import table
from tests.support import sort_rows, read_rows, collect_sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force_codes(rows: list[tuple]) -> list[tuple]:
    """Compute reference codes by comparing every subvector with every centroid, using exact Python integers."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = len(rows[0][1]) // 8
    subvectors = [
        [
            [math.floor(4096 * x) for x in row[1][i * sub_dim :][:sub_dim]]
            for row in rows
        ]
        for i in range(8)
    ]

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    codebooks = [points[:16] for points in subvectors]
    for _, (points, codebook) in product(range(6), zip(subvectors, codebooks)):
        assignments = [find_nearest_centroid(point, codebook)[1] for point in points]
        for index in set(assignments):
            cluster_points = [
                point
                for point, assignment in zip(points, assignments)
                if assignment == index
            ]
            codebook[index] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    encoded = list(
        zip(
            *(
                [find_nearest_centroid(point, codebook) for point in points]
                for points, codebook in zip(subvectors, codebooks)
            )
        )
    )
    codes = [bytes(index for _, index in matches).hex() for matches in encoded]
    errors = [sum(error for error, _ in matches) for matches in encoded]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    return sort_rows(
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    )


def run_job(spark, input_dir, rows):
    conflicting_columns = (
        f"'extra' AS {name}"
        for name in ("vector", "code", "error", "label_error", "draw", "_group")
    )
    table(spark, rows, SCHEMA).selectExpr("*", *conflicting_columns).write.parquet(
        f"{input_dir}/embeddings.parquet"
    )
    return jobs.embedding_codes(spark, str(input_dir))


def generate_clustered_vectors(count: int, dim: int) -> list[tuple]:
    rng = random.Random(count)
    centres = [[rng.uniform(-1, 1) for _ in range(dim)] for _ in range(3)]
    return [
        (n, [rng.gauss(x, 0.05) for x in centres[n % 3]], n % 4 or None)
        for n in range(count)
    ]


def test_sample_codes_match_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    result_df = jobs.embedding_codes(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_sorted_rows(result_df) == brute_force_codes(rows)


def test_handles_invalid_vectors_ties_and_skew(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    grid_rows = [
        (-n, [rng.randint(-2, 2) / 4096 for _ in range(16)], 7) for n in range(1, 9)
    ]
    skewed_rows = [(5000 + n, [0.25] * 16, None) for n in range(900)]
    valid_rows = [
        *generate_clustered_vectors(1200, 16),
        *grid_rows,
        *grid_rows[:2],
        *skewed_rows,
        (None, [0.5] * 16, 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.1] * 8,
        *([0.1] * 15 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = valid_rows + [
        (-100 - n, vector, 7) for n, vector in enumerate(invalid_vectors)
    ]
    assert collect_sorted_rows(run_job(spark, tmp_path, rows)) == brute_force_codes(
        valid_rows
    )


def test_error_is_zero_with_fewer_vectors_than_centroids(spark, tmp_path):
    rows = generate_clustered_vectors(5, 8)
    actual = collect_sorted_rows(run_job(spark, tmp_path, rows))
    assert actual == brute_force_codes(rows)
    assert {row[2] for row in actual} == {0}


@pytest.mark.parametrize("rows", [[], [{"vec_id": 1}]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "embeddings.parquet")
    result_df = jobs.embedding_codes(spark, str(tmp_path))
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert result_df.isEmpty()


def test_reconstruction_error_matches_reported_error(spark):
    rows = generate_clustered_vectors(300, 10)
    vectors_df = table(spark, rows, SCHEMA)
    codebooks = fit_codebooks(
        vectors_df, QuantizerConfig(parts=4, entries=200, scale=64), iterations=2
    )
    codes_df = encode_vectors(vectors_df, codebooks)
    decoded = dict(collect_sorted_rows(decode_vectors(codes_df, codebooks)))
    errors = [
        (n, sum((math.floor(64 * x) - 64 * y) ** 2 for x, y in zip(vector, decoded[n])))
        for n, vector, _ in rows
    ]
    assert {len(vector) for vector in decoded.values()} == {10}
    assert collect_sorted_rows(codes_df, "vec_id", "error") == errors


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(Exception, match="choose a lower one"):
        fit_codebooks(table(spark, [(1, [1e30] * 8, 1)], SCHEMA))


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2), (8, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    indices = vector_blocks.hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_candidate_lists_are_small_and_include_nearest_centroid():
    rng = np.random.default_rng(0)
    points = rng.integers(-40, 40, (100_000, 2))
    centroids = rng.integers(-40, 40, (16, 2))
    centroids[9] = centroids[2]
    curve = vector_blocks.HilbertCurve(-40, 40)
    expected = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        vector_blocks.find_nearest_entries(points, centroids, curve) == expected
    ).all()
    _, box_mins, box_maxes = vector_blocks.compute_bounding_boxes(
        points[np.argsort(curve.keys(points))]
    )
    assert (
        np.mean(
            [
                len(candidates)
                for candidates in vector_blocks.find_candidate_entries(
                    box_mins, box_maxes, centroids
                )
            ]
        )
        < 2
    )
