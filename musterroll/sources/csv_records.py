"""Split CSV files into records in parallel across byte ranges, even when quoted fields contain newlines.

At a newline the parser is either inside or outside a quoted field. A task cannot know which state its range starts in,
so the first pass computes each range's end state for both. Composing these transitions in file order gives each range
its actual start state (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019), and the second pass joins lines into
records within each partition. Text is shuffled only for records that span a range boundary.
"""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    endswith,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
    xxhash64,
)

from musterroll.functions.text import full_match
from musterroll.scale.shipping import ship_package
from musterroll.scale.staging import staged
from musterroll.session import clone_session

# Longer records raise an error: they indicate an unmatched quote, which would pull much of a file into one value.
MAX_RECORD_BYTES = 64 << 20

# A quote opens a quoted field only as its first character, and within that field a doubled quote is an escaped quote.
# Anywhere else, as in 5" pipe, it is a literal character.
_OPEN_FIELD = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_OPEN_FIELD}"|(?!"))[^,]*+'
_UNFINISHED_RECORD = f"(?:{_FIELD},)*+{_OPEN_FIELD}"


class ByteRange(NamedTuple):
    """A file split, identified by file path hash and start offset. A line belongs to the range it starts in."""

    file: int
    start: int


def parse_header(line: str) -> list[str]:
    return [name.lower() for name in next(csv.reader([line]))]


def read_records(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Return the raw text of each ``record``, skipping headers and blank lines. Every file must have ``header``."""
    ship_package(spark)
    lines_df = _read_lines(spark, path)
    continued = _find_continuation_ranges(lines_df, path)
    assemble = partial(_assemble_records, header, continued)
    schema = "file bigint, start bigint, begun bigint, text binary"

    text = col("text").cast("string")
    records_df = (
        lines_df.mapInArrow(assemble, schema).filter(col("begun").isNull()).select(text)
    )
    if continued:
        start_offsets = {byte_range.start for byte_range in continued} | set(
            continued.values()
        )
        boundary_df = lines_df.filter(
            col("file").isin({byte_range.file for byte_range in continued})
            & col("start").isin(start_offsets)
        )
        grouped_fragments = staged(
            boundary_df.mapInArrow(assemble, schema).dropna(), "pieces"
        ).groupBy("file", "begun")
        if (
            not grouped_fragments.agg(F.sum(length("text")).alias("size"))
            .filter(col("size") > MAX_RECORD_BYTES)
            .isEmpty()
        ):
            raise ValueError(_record_too_long_message())
        sorted_fragments = array_sort(
            collect_list(struct("start", text.alias("text")))
        )["text"]
        records_df = records_df.union(
            grouped_fragments.agg(array_join(sorted_fragments, "\n")).drop(
                "file", "begun"
            )
        )

    record = (
        when(
            octet_length("text") > MAX_RECORD_BYTES,
            raise_error(_record_too_long_message()),
        )
        .when(endswith("text", lit("\r")), left("text", length("text") - 1))
        .otherwise(col("text"))
    )
    caller_session_df = (
        spark.range(0).select(lit("").alias("text")).limit(0).union(records_df)
    )
    return caller_session_df.filter(~col("text").isin("", "\r")).select(
        record.alias("record")
    )


def _record_too_long_message() -> str:
    return f"A CSV record is longer than {MAX_RECORD_BYTES} bytes; a closing quote may be missing"


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its range and whether it ends in quotes when starting ``outside`` or ``inside`` them.

    Spark sizes splits by the current core count. A cloned session pins that value so that both passes split the
    files identically, even if executors are added or removed.
    """
    pinned_session = clone_session(spark)
    conf_key = "spark.sql.files.minPartitionNum"
    pinned_session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    line = col("value")
    return pinned_session.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        (line.contains('"') & full_match(line, _UNFINISHED_RECORD)).alias("outside"),
        (
            ~line.contains('"') | full_match(concat(lit('"'), line), _UNFINISHED_RECORD)
        ).alias("inside"),
        line.cast("binary").alias("line"),
    )


def _find_continuation_ranges(lines_df: DataFrame, path: str) -> dict[ByteRange, int]:
    """Map each range that starts mid-record to the offset of the range where that record starts.

    Only three booleans per range are collected to the driver.
    """
    schema = (
        "file bigint, start bigint, outside boolean, inside boolean, closes boolean"
    )
    transitions = sorted(
        lines_df.drop("line").mapInArrow(_compute_quote_transitions, schema).collect()
    )
    continued = {}
    for file_hash, file_transitions in groupby(transitions, itemgetter("file")):
        origin_offset = None
        for _, start, outside, inside, closes_record in file_transitions:
            if origin_offset is None:
                origin_offset = start if outside else None
            else:
                continued[ByteRange(file_hash, start)] = origin_offset
                if closes_record:
                    origin_offset = start if inside else None
        if origin_offset is not None:
            raise ValueError(f"A quoted field of {path} is never closed")
    return continued


def _compute_quote_transitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each range's final quote state for both start states, and whether it closes a record open at its start."""
    for byte_range, range_batches in _group_by_range(batches):
        outside = False
        inside = True
        closes_record = False
        for batch in range_batches:
            states = _ends_inside_quotes(batch, inside)
            outside = _ends_inside_quotes(batch, outside)[-1]
            inside = states[-1]
            closes_record = closes_record or not states.all()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    **byte_range._asdict(),
                    "outside": outside,
                    "inside": inside,
                    "closes": closes_record,
                }
            ]
        )


def _assemble_records(
    header: Sequence[str],
    continued: Mapping[ByteRange, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield complete records and fragments. For a fragment, ``begun`` is the offset of its record's first range."""
    for byte_range, range_batches in _group_by_range(batches):
        origin_offset = continued.get(byte_range)
        pending_lines = pa.array([], pa.binary())
        for batch_index, batch in enumerate(range_batches):
            if byte_range.start == batch_index == 0:
                if parse_header(
                    batch["line"][0].as_py().decode(errors="replace")
                ) != list(header):
                    raise ValueError("The CSV files have different headers")
                batch = batch[1:]
            ends_in_quotes = _ends_inside_quotes(
                batch, origin_offset is not None or len(pending_lines) > 0
            )
            offsets = np.append(
                0, np.flatnonzero(~ends_in_quotes) + len(pending_lines) + 1
            )
            pending_lines = pa.concat_arrays(
                [pending_lines, batch["line"].cast(pa.binary())]
            )
            records = _join_lines(pending_lines, offsets)
            pending_lines = pending_lines[offsets[-1] :]
            if origin_offset is not None and len(records):
                yield _build_record_batch(records[:1], byte_range, origin_offset)
                records, origin_offset = records[1:], None
            yield _build_record_batch(records, byte_range, None)
            if (
                pc.sum(pc.binary_length(pending_lines), min_count=0).as_py()
                > MAX_RECORD_BYTES
            ):
                raise ValueError(_record_too_long_message())
        if len(pending_lines):
            yield _build_record_batch(
                _join_lines(pending_lines, [0, len(pending_lines)]),
                byte_range,
                byte_range.start if origin_offset is None else origin_offset,
            )


def _group_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[ByteRange, Iterator[pa.RecordBatch]]]:
    def split_at_range_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["start"])) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_at_range_boundaries(),
        lambda batch: ByteRange(batch["file"][0].as_py(), batch["start"][0].as_py()),
    )


def _ends_inside_quotes(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line either preserves, toggles or overwrites the quote state."""
    outside, inside = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("outside", "inside")
    )
    prefix_xor = np.logical_xor.accumulate(
        np.concatenate(([False, starts_in_quotes], outside))
    )
    last_reset_index = np.maximum.accumulate(
        np.where(outside == inside, np.arange(1, len(batch) + 1), 0)
    )
    return prefix_xor[2:] ^ prefix_xor[last_reset_index]


def _join_lines(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")


def _build_record_batch(
    texts: pa.Array, byte_range: ByteRange, begun: int | None
) -> pa.RecordBatch:
    constant_columns = (
        pa.repeat(pa.scalar(value, pa.int64()), len(texts))
        for value in (*byte_range, begun)
    )
    return pa.record_batch(
        [*constant_columns, texts], ["file", "start", "begun", "text"]
    )
