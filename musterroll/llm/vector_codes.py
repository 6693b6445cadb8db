"""Compress embeddings to a few bytes each with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subvector is encoded as the index of its nearest codebook centroid. The
codebooks are fitted on all rows with Lloyd's algorithm, using integer arithmetic so they do not depend on partitioning.

Subvectors are first sorted globally along a Hilbert curve and stored in flat blocks, each with its bounding box and the
sum of its points. Each iteration uses the bounding boxes to prune centroids. A block with a single candidate centroid
contributes its precomputed sum; points in other blocks are compared only with that block's candidates. The bounding
boxes get tighter as the row count grows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    col,
    concat,
    conv,
    count,
    desc,
    forall,
    from_json,
    greatest,
    lit,
    raise_error,
    size,
    struct,
    substring,
    when,
)

from musterroll.llm import vector_blocks
from musterroll.llm.vector_blocks import HilbertCurve
from musterroll.scale.shipping import ship_package
from musterroll.scale.skew import lookup
from musterroll.scale.staging import freeing_shuffles, staged

_BLOCK_SCHEMA = "part int, low array<bigint>, high array<bigint>, total array<bigint>, points array<int>"


@dataclass(frozen=True)
class QuantizerConfig:
    """Quantiser settings. A component x becomes ``floor(scale * x)``; a code has ``parts`` bytes, one per subvector."""

    parts: int = 8
    entries: int = 16
    scale: int = 4096

    def __post_init__(self):
        if not (self.parts > 0 and 0 < self.entries <= 256 and self.scale > 0):
            raise ValueError(
                "A code needs at least one part, a positive scale, and 1 to 256 entries in a codebook"
            )

    def cut(self, vectors: pa.Array, dim: int) -> np.ndarray:
        """Split vectors into integer subvectors indexed by (vector, part, position), zero-padding an uneven split."""
        scaled = np.floor(
            vectors.flatten().to_numpy().reshape(-1, dim) * self.scale
        ).astype(np.int64)
        return np.pad(scaled, ((0, 0), (0, -dim % self.parts))).reshape(
            len(vectors), self.parts, -1
        )


@dataclass(frozen=True)
class Codebooks:
    """Codebooks for vectors of dimension ``length``. ``entries`` holds the centroids by (part, index, position)."""

    shape: QuantizerConfig
    length: int
    curve: HilbertCurve
    entries: np.ndarray


def fit_codebooks(
    vectors: DataFrame, config: QuantizerConfig = QuantizerConfig(), iterations: int = 6
) -> Codebooks:
    """Fit one codebook per part of ``embedding``, initialised from the vectors with the smallest ``vec_id``.

    Each iteration moves every centroid to the floored mean of its assigned subvectors; an empty cluster keeps its
    centroid. Vectors are skipped if they are null or empty, contain a null or non-finite component, or do not have the
    most common dimension (the larger on a tie). Null ids sort last, and equal ids are ordered by vector. Duplicate rows
    are all counted. Fewer vectors than centroids give smaller codebooks, and no vectors give empty ones. Other columns
    are ignored.
    """
    vector = col("vector")
    bounds = (
        avg(bound_fn(vector)) * config.scale for bound_fn in (array_min, array_max)
    )
    dim_stats = (
        _filter_finite_vectors(vectors)
        .groupBy(size(vector).alias("length"))
        .agg(count("*").alias("rows"), *bounds)
    )
    most_common = dim_stats.orderBy(desc("rows"), desc("length")).first()
    if most_common is None:
        return Codebooks(
            config, 0, HilbertCurve(0, 0), np.empty((config.parts, 0, 0), np.int64)
        )

    dim, _, low, high = most_common
    valid_df = _filter_valid_vectors(vectors, config, dim)
    seed_rows = (
        valid_df.orderBy(asc_nulls_last("vec_id"), vector)
        .limit(config.entries)
        .collect()
    )
    centroids = config.cut(pa.array([row.vector for row in seed_rows]), dim).swapaxes(
        0, 1
    )
    codebooks = Codebooks(config, dim, HilbertCurve(low, high), centroids)
    ship_package(vectors.sparkSession)
    with freeing_shuffles(vectors.sparkSession):
        blocks = staged(_blocks(valid_df, codebooks), "vector-blocks")
    for _ in range(iterations):
        centroids = _update_centroids(blocks, centroids)
    return replace(codebooks, entries=centroids)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, *passthrough_cols: str
) -> DataFrame:
    """Return ``vec_id``, ``passthrough_cols``, the binary ``code``, and its squared ``error`` in scaled integer units.

    Ties between centroids go to the lowest index. Vectors that ``fit_codebooks`` would skip are dropped. All other rows
    are encoded, including duplicates and rows with a null id. Empty input gives empty output.
    """
    valid_df = _filter_valid_vectors(
        vectors, codebooks.shape, codebooks.length, *passthrough_cols
    )
    centroids = codebooks.entries
    parts = range(codebooks.shape.parts)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = codebooks.shape.cut(batch["vector"], codebooks.length)
            nearest = [
                vector_blocks.find_nearest_entries(
                    points[:, part], centroids[part], codebooks.curve
                )
                for part in parts
            ]
            codes = np.column_stack(nearest).astype(np.uint8)
            errors = ((points - centroids[parts, codes]) ** 2).sum(axis=(1, 2))
            encoded = batch.drop_columns("vector").append_column(
                "code", pa.array(map(bytes, codes), pa.binary())
            )
            yield encoded.append_column("error", pa.array(errors))

    ship_package(vectors.sparkSession)
    return valid_df.mapInArrow(
        encode, f"{valid_df.drop('vector').schema.toDDL()}, code binary, error bigint"
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` reconstructed from each ``code``, or null for a null code."""
    subvectors = []
    for part, centroids in enumerate(
        (codebooks.entries / codebooks.shape.scale).tolist()
    ):
        index = conv(F.hex(substring("code", part + 1, 1)), 16, 10).cast("int")
        subvectors.append(from_json(lit(str(centroids)), "array<array<double>>")[index])
    return codes.select(
        "vec_id", F.slice(concat(*subvectors), 1, codebooks.length).alias("embedding")
    )


def with_group_error(codes: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the sum of ``error`` per ``group_col`` value. Nulls form a single group."""
    keyed_df = staged(codes, "codes").withColumn("_group", struct(group_col))
    totals = keyed_df.groupBy("_group").agg(F.sum("error").alias(output_col))
    return lookup(keyed_df, totals, "_group", rare=True).drop("_group")


def _filter_finite_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    df = vectors.select(
        "vec_id",
        *passthrough_cols,
        col("embedding").cast("array<double>").alias("vector"),
    )
    return df.filter(
        (size("vector") > 0) & forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def _filter_valid_vectors(
    vectors: DataFrame, config: QuantizerConfig, dim: int, *passthrough_cols: str
) -> DataFrame:
    """Keep finite vectors of dimension ``dim``. The query fails if a component could overflow a 64-bit distance."""
    vector = col("vector")
    limit = (2**61 / max(dim, 1)) ** 0.5 / config.scale - 1 / config.scale
    in_range = greatest(array_max(vector), -array_min(vector)) < limit
    range_error = raise_error(
        f"At the scale {config.scale}, components must lie within ±{limit:.6g}; choose a lower one"
    )
    df = _filter_finite_vectors(vectors, *passthrough_cols).filter(size(vector) == dim)
    return df.withColumn("vector", when(in_range, vector).otherwise(range_error))


def _blocks(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Pack subvectors into blocks in Hilbert order. The id hash salts the key to spread duplicates across tasks."""

    def add_hilbert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points in enumerate(
                codebooks.shape.cut(batch["vector"], codebooks.length).swapaxes(0, 1)
            ):
                sort_keys = {
                    "part": np.full(len(points), part, np.int32),
                    "key": codebooks.curve.keys(points),
                }
                yield pa.record_batch(
                    sort_keys
                    | {
                        "draw": batch["draw"],
                        "point": _to_list_array(points.astype(np.int32)),
                    }
                )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, batch in _split_by_part(batches):
            points = _to_matrix(batch["point"])
            starts, lows, highs = vector_blocks.compute_bounding_boxes(points)
            offsets = np.append(starts, len(points)) * points.shape[1]
            yield pa.record_batch(
                {
                    "part": np.full(len(starts), part, np.int32),
                    "low": _to_list_array(lows),
                    "high": _to_list_array(highs),
                    "total": _to_list_array(
                        np.add.reduceat(_append_ones_column(points), starts)
                    ),
                    "points": pa.ListArray.from_arrays(
                        offsets, points.astype(np.int32).ravel()
                    ),
                }
            )

    keyed_df = vectors.select("vector", F.hash("vec_id").alias("draw"))
    keyed_df = keyed_df.mapInArrow(
        add_hilbert_keys, "part int, key bigint, draw int, point array<int>"
    )
    sorted_df = keyed_df.repartitionByRange("part", "key", "draw").sortWithinPartitions(
        "part", "key"
    )
    return sorted_df.select("part", "point").mapInArrow(pack_blocks, _BLOCK_SCHEMA)


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one Lloyd iteration. Each task emits one partial sum and count per centroid."""
    totals_shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(totals_shape, np.int64)
        for part, batch in _split_by_part(batches):
            block_candidates = vector_blocks.find_candidate_entries(
                _to_matrix(batch["low"]), _to_matrix(batch["high"]), centroids[part]
            )
            for candidates, total, block_points in zip(
                block_candidates,
                _to_matrix(batch["total"]),
                batch["points"],
                strict=True,
            ):
                if len(candidates) == 1:
                    totals[part, candidates] += total
                else:
                    points = (
                        block_points.values.to_numpy()
                        .reshape(-1, centroids.shape[2])
                        .astype(np.int64)
                    )
                    nearest = vector_blocks.find_nearest_candidates(
                        points, centroids[part], candidates
                    )
                    totals[part, candidates] += (
                        candidates[:, None] == nearest
                    ) @ _append_ones_column(points)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cells = (
        blocks.mapInArrow(compute_partial_sums, "cell bigint, total bigint")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    sums, counts = np.split(
        np.reshape([total for _, total in sorted(cells)], totals_shape), [-1], axis=2
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _split_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        parts = batch["part"].to_numpy()
        for part in np.unique(parts):
            yield part, batch.filter(parts == part)


def _append_ones_column(points: np.ndarray) -> np.ndarray:
    """Append a column of ones, so that summing the points also gives their count."""
    return np.column_stack((points, np.ones(len(points), np.int64)))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1).astype(np.int64)
