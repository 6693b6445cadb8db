"""Helpers for running NumPy and Arrow code over text in Spark's Python workers with bounded memory."""

import ctypes
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from musterroll.scale.shipping import ship_package

# Bytes of text a worker processes at a time. Kept small because intermediate arrays are many times the input size.
SLICE_BYTES = 2 << 20

_COUNT_BLOCK_SIZE = 1 << 12


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap Arrow batches at ``SLICE_BYTES``, unless the session has a byte limit.

    An executor holds several off-heap copies of each batch while passing it to a worker.
    """
    ship_package(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``max_bytes`` each. A text belongs entirely to the slice where it starts."""
    slice_ids = (
        np.cumulative_sum(pc.binary_length(texts).to_numpy(), include_initial=True)[:-1]
        // max_bytes
    )
    boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(texts)])
    ]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def text_function(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that takes an array of non-null texts and returns one value per text."""
    prepare_workers(spark)

    @arrow_udf(returns)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice].cast(pa.string()))
                for row_slice in slice_by_bytes(texts, max_bytes)
            ]
        )

    return text_udf


def map_bounded_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    bulky: str = "text",
) -> DataFrame:
    """Run ``mapInArrow`` on batches bounded by the byte size of the ``bulky`` column, which must not contain nulls."""
    prepare_workers(df.sparkSession)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch[bulky])
        )
        release_memory()

    return df.mapInArrow(map_slices, schema)


def distributed_bincount(
    df: DataFrame,
    get_bin_indices: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count how often ``get_bin_indices`` produces each index below ``num_bins`` across all rows.

    Each task builds a local histogram. The histograms are split into blocks and summed across the cluster,
    so the driver collects a single histogram of ``num_bins`` counts regardless of the input size.
    """
    schema = "start bigint, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for indices in get_bin_indices(batch):
                np.add.at(counts, indices, 1)
        yield _compress_count_blocks(
            {
                start: counts[start : start + _COUNT_BLOCK_SIZE]
                for start in range(0, num_bins, _COUNT_BLOCK_SIZE)
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = defaultdict(int)
        for batch in batches:
            for block in batch.to_pylist():
                blocks[block["start"]] += _decompress_counts(block["counts"])
        yield _compress_count_blocks(blocks)

    totals = np.zeros(num_bins, np.int64)
    for start, counts in (
        map_bounded_batches(df, count_partition, schema)
        .repartition("start")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        totals[start : start + _COUNT_BLOCK_SIZE] = _decompress_counts(counts)
    return totals


def _compress_count_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        start: zstandard.compress(counts.tobytes(), 1)
        for start, counts in blocks.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(list(compressed), pa.int64()),
            "counts": pa.array(compressed.values(), pa.binary()),
        }
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)
