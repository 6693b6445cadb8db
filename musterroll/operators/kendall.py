"""Exact Kendall's tau-b for all column pairs of a table, without materialising row pairs.

Each column is split into quantile buckets (``strip``). Every cut point gets its own bucket, so all other buckets are
bounded in size regardless of skew. For columns a and b, each pair of rows falls into exactly one of three cases:

- same bucket of a: that bucket's task compares the rows by value;
- same bucket of b only: that bucket's task compares them by b's values and a's bucket IDs;
- different buckets of both: bucket IDs alone determine their order, so they are counted from the contingency table.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    col,
    explode,
    expr,
    inline,
    lit,
    product,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from musterroll.functions.ratios import correlation_coefficient
from musterroll.operators.correlation import Numbers, attach_pair_names
from musterroll.scale.inversions import compute_concordance, count_untied_pairs
from musterroll.scale.staging import staged

# Approximate number of values a task processes at once: rows per bucket times number of columns.
STRIP_VALUES = 1 << 22

# Initial hash table size for factorising. Kept small so tables stay in the CPU cache unless they have to grow.
_FEW = 1024
_COUNTS_SCHEMA = pa.schema(
    {
        "pair": pa.int32(),
        "is_first": pa.bool_(),
        "x": pa.int64(),
        "rows": pa.int64(),
        "untied": pa.int64(),
        "balance": pa.int64(),
        "y": pa.list_(pa.int64()),
        "count": pa.list_(pa.int64()),
    }
)

CutPoints = Sequence[np.ndarray]


def kendall_tau(rows: DataFrame) -> DataFrame:
    """Compute ``kendall_tau`` per column pair over rows where both are non-null; null if either is constant there."""
    numeric = Numbers.of(rows)
    rows_per_bucket = max(STRIP_VALUES // len(rows.columns), 1)
    num_buckets = max(math.ceil(numeric.total / rows_per_bucket), 2)
    quantiles = numeric.rows.approxQuantile(
        numeric.names,
        [i / num_buckets for i in range(1, num_buckets)],
        0.1 / num_buckets,
    )
    cuts, repeats = zip(
        *(np.unique(values, return_counts=True) for values in quantiles), strict=True
    )

    salted = numeric.rows.select(xxhash64("id").alias("draw"), *numeric.names)
    bucketize = partial(_partition_by_bucket, cuts, repeats, rows_per_bucket)
    bucketed = salted.mapInArrow(
        bucketize, "column bigint, strip bigint, run bigint, rows binary"
    )
    counts = bucketed.groupBy("column", "strip", "run").applyInArrow(
        lambda strip: _count_bucket_pairs(cuts, strip),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    counts = staged(counts, "strips")

    by_bucket = counts.groupBy("pair", "is_first", "x").agg(
        *map(_exact_sum, ("rows", "untied", "balance"))
    )
    cross_bucket_pairs = (
        F.sum("rows") * F.sum("rows") - F.sum(col("rows") * col("rows"))
    ).cast("double") / 2
    untied = (cross_bucket_pairs + F.sum("untied").cast("double")).alias("untied")
    by_side = by_bucket.groupBy("pair", "is_first").agg(
        _exact_sum("rows"), _exact_sum("balance"), untied
    )
    cross_bucket_terms = _cross_bucket_concordance(
        counts.where("is_first"), (2 * num_buckets).bit_length()
    )
    tau = correlation_coefficient(
        F.sum("balance").cast("double"), sqrt(product("untied"))
    ).alias("kendall_tau")
    by_pair = by_side.unionByName(cross_bucket_terms, allowMissingColumns=True).groupBy(
        "pair"
    )
    return attach_pair_names(
        rows, by_pair.agg(F.max("rows").cast("bigint").alias("pair_count"), tau)
    )


def _exact_sum(name: str) -> Column:
    """Sum as a decimal, since pair counts overflow 64 bits at a few billion rows."""
    return F.sum(col(name).cast("decimal(38,0)")).alias(name)


def _assign_buckets(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return order-preserving bucket IDs: odd for values equal to a cut point, even otherwise."""
    return cuts.searchsorted(values, "left") + cuts.searchsorted(values, "right")


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialise a matrix of doubles with byte stream split encoding, which compresses well in a shuffle."""
    return (
        matrix.view(np.uint8)
        .reshape(*matrix.shape, 8)
        .transpose(2, 0, 1)
        .copy()
        .tobytes()
    )


def _deserialize_matrix(payloads: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    byte_planes = np.dstack(
        [
            np.frombuffer(payload.as_buffer(), np.uint8).reshape(8, num_columns, -1)
            for payload in payloads
        ]
    )
    return np.stack(byte_planes, axis=2).view(np.float64).reshape(num_columns, -1)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _partition_by_bucket(
    cuts: CutPoints, repeats: CutPoints, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per non-null column, packing each chunk of about ``size`` rows into one payload per group.

    Rows equal to a cut point are all tied, so they are salted across runs: one per quantile with that value.
    """
    for chunk in _coalesce_batches(batches, size):
        salts, *columns = (values.to_numpy() for values in chunk.columns)
        matrix = np.array(columns)
        for col_index, values in enumerate(columns):
            codes, uniques = pd.factorize(values, size_hint=_FEW)
            if not len(non_null_indices := np.flatnonzero(codes >= 0)):
                continue
            run_counts = np.ones(2 * len(cuts[col_index]) + 1, np.int64)
            run_counts[1::2] = repeats[col_index]
            buckets = _assign_buckets(cuts[col_index], uniques)[codes[non_null_indices]]
            run_ids = (np.cumsum(run_counts) - run_counts)[buckets] + salts[
                non_null_indices
            ] % run_counts[buckets]
            order = np.argsort(
                run_ids.astype(np.min_scalar_type(run_counts.sum())), kind="stable"
            )
            starts = np.flatnonzero(np.diff(run_ids[order], prepend=-1))
            keys = {
                "column": np.full(len(starts), col_index),
                "strip": buckets[order[starts]],
                "run": run_ids[order[starts]],
            }
            payloads = [
                _serialize_matrix(matrix.take(indices, axis=1))
                for indices in np.split(non_null_indices[order], starts[1:])
            ]
            yield pa.record_batch(keys | {"rows": pa.array(payloads, pa.binary())})


def _count_bucket_pairs(cuts: CutPoints, strip: pa.Table) -> pa.Table:
    """Compute the pair counts within bucket ``x`` and its contingency table cells ``y``, against each other column."""
    bucket_col = strip["column"][0].as_py()
    matrix = _deserialize_matrix(strip["rows"], len(cuts))
    counts = []
    ranks = pd.factorize(matrix[bucket_col], sort=True, size_hint=_FEW)[0]
    for pair, (first, second) in enumerate(combinations(range(len(cuts)), 2)):
        if bucket_col in (first, second):
            other_col = first + second - bucket_col
            ys, uniques = pd.factorize(matrix[other_col], sort=True, size_hint=_FEW)
            xs, ys = ranks[ys >= 0], ys[ys >= 0]
            other_buckets, bucket_ranks = np.unique(
                _assign_buckets(cuts[other_col], uniques), return_inverse=True
            )
            concordance = compute_concordance(
                xs, ys if bucket_col == first else bucket_ranks[ys]
            )
            cells = (
                (other_buckets, np.bincount(bucket_ranks[ys]))
                if bucket_col == first
                else (None, None)
            )
            counts.append(
                (
                    pair,
                    bucket_col == first,
                    strip["strip"][0].as_py(),
                    len(xs),
                    count_untied_pairs(xs),
                    concordance,
                    *cells,
                )
            )
    return pa.Table.from_struct_array(pa.array(counts, pa.struct(_COUNTS_SCHEMA)))


def _cross_bucket_concordance(counts: DataFrame, num_bits: int) -> DataFrame:
    """Return partial sums of concordant minus discordant row pairs that are in different buckets of both columns.

    Any two distinct x buckets fall into opposite halves of exactly one block of 2, 4, 8... buckets. So for each block
    it is enough to count, along y, how many rows of the lower half lie below and above each row of the upper half.
    """
    count = col("count")
    in_upper_half = bit_get("x", "level") == 1
    half_counts = (
        counts.select("pair", "x", inline(arrays_zip("y", "count")))
        .withColumn("level", explode(lit(list(range(num_bits)))))
        .groupBy("pair", "level", expr("shiftright(x, level + 1)").alias("block"), "y")
        .agg(
            F.sum(when(in_upper_half, count).otherwise(0)).alias("upper"),
            F.sum(when(in_upper_half, 0).otherwise(count)).alias("lower"),
        )
    )
    block_window = Window.partitionBy("pair", "level", "block").orderBy("y")
    running_total = F.sum("lower").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    block_total = F.sum("lower").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    concordance = col("upper").cast("decimal(19,0)") * (
        (running_total - col("lower")) - (block_total - running_total)
    )
    return half_counts.select("pair", concordance.alias("balance"))
