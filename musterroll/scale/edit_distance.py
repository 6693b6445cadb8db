"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

Two edits leave at least one of a string's three segments unchanged (the partition filter of Li, Deng, Wang and Feng,
2011). Each string is indexed as an ``original`` in one bucket per segment, and also probes the buckets of any original
it could be derived from in two edits. Only strings that share a bucket are compared. Oversized buckets are repeatedly
split by segmenting the remaining characters (``rest``) until every bucket is small. There are no false negatives.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    col,
    count,
    explode,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    split,
    substr,
    xxhash64,
    zip_with,
)

from musterroll.functions.columns import explode_structs, make_struct
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured
from musterroll.scale.together import union_all

MAX_EDITS = 2
# Buckets with roughly this many entries or more are split further. Bucket sizes are estimated from a sample.
CROWDED_BUCKET = 160
_SAMPLE_FRACTION = 1 / 16

_NUM_SEGMENTS = MAX_EDITS + 1
# Maps the length increase after up to two edits to the possible (index, shift) pairs of the unchanged segment.
_SEGMENT_SHIFTS = {
    0: ((0, 0), (1, -1), (1, 0), (1, 1), (2, 0)),
    1: ((0, 0), (1, 0), (1, 1), (2, 1)),
    2: ((0, 0), (1, 1), (2, 2)),
}


def find_similar_pairs(texts_df: DataFrame) -> DataFrame:
    """Return similar pairs within each block and their edit ``distance``, given distinct (``block``, ``text``) rows.

    Strings must have at least three characters. ``text_a`` is the shorter of a pair, with ties broken by sort order.
    """
    return union_all(
        map(_compare_within_buckets, _split_large_buckets(texts_df))
    ).distinct()


def _split_large_buckets(texts_df: DataFrame) -> Iterator[DataFrame]:
    entries = texts_df.select(
        "text",
        "block",
        xxhash64("block").alias("bucket"),
        col("text").alias("rest"),
        lit(True).alias("original"),
        explode(lit(list(_SEGMENT_SHIFTS))).alias("grown"),
    )
    while True:
        sample_counts_df = (
            _bucket_by_segment(entries.sample(_SAMPLE_FRACTION, seed=0))
            .filter(_is_splittable())
            .groupBy("bucket")
            .count()
        )
        oversized_df = sample_counts_df.filter(
            col("count") >= CROWDED_BUCKET * _SAMPLE_FRACTION
        ).select("bucket")
        oversized_df, oversized_count = staged_and_measured(
            oversized_df, "crowded-buckets", count("*")
        )
        bucketed_df = _bucket_by_segment(entries)
        if not oversized_count:
            yield bucketed_df
            return
        yield lookup(bucketed_df, oversized_df, "bucket", "left_anti")
        entries = _prune_and_trim_buckets(
            staged(
                lookup(bucketed_df, oversized_df, "bucket", "left_semi"),
                "crowded-entries",
            )
        )


def _original_length() -> Column:
    """Return the ``rest`` length of the originals that an entry can match. This is constant within a bucket."""
    return F.length("rest") - col("grown")


def _is_splittable() -> Column:
    return _original_length() >= _NUM_SEGMENTS


def _bucket_by_segment(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-bucket per candidate segment of ``rest``, removing that segment from ``rest``."""
    remainder, length_diff, segment_index, shift = (
        col(name) for name in ("rest", "grown", "third", "moved")
    )
    length, start, size = (col(name) for name in ("length", "start", "size"))
    candidate_segments = explode_structs(
        make_struct(growth=diff, third=index, moved=offset)
        for diff, shifts in _SEGMENT_SHIFTS.items()
        for index, offset in shifts
    )
    segment_start, segment_end = (
        (index * length / _NUM_SEGMENTS).cast("int")
        for index in (segment_index, segment_index + 1)
    )
    return (
        entries.withColumn("length", _original_length())
        .select("*", candidate_segments)
        .filter((col("growth") == length_diff) & (length >= _NUM_SEGMENTS))
        .withColumns(
            {"start": segment_start + shift + 1, "size": segment_end - segment_start}
        )
        .select(
            "text",
            "block",
            xxhash64(
                "bucket", length, segment_index, substr(remainder, start, size)
            ).alias("bucket"),
            overlay(remainder, lit(""), start, size).alias("rest"),
            (col("original") & (length_diff == 0) & (shift == 0)).alias("original"),
            "grown",
        )
    )


def _prune_and_trim_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with no original entry, and strip each bucket's common prefix and suffix from ``rest``.

    Neither step changes which pairs match, and trimming focuses the next split on the part where the strings differ.
    """
    max_trim = F.min(_original_length()) - _NUM_SEGMENTS
    prefix_len = least(_common_prefix_length(col("rest")), max_trim)
    suffix_len = least(_common_prefix_length(reverse("rest")), max_trim - prefix_len)
    stats_df = entries.groupBy("bucket").agg(
        prefix_len.alias("head"),
        suffix_len.alias("tail"),
        bool_or("original").alias("alive"),
    )
    trimmed = substr(
        "rest", col("head") + 1, F.length("rest") - col("head") - col("tail")
    )
    return (
        lookup(entries, stats_df.filter("alive"), "bucket", "inner")
        .withColumn("rest", trimmed)
        .select(*entries.columns)
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's longest common prefix length. Comparing its min and max strings is enough."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    text_a, text_b = col("text_a"), col("text_b")
    originals_df = entries.filter("original").select(
        "bucket", "block", col("text").alias("text_a")
    )
    probes_df = entries.select("bucket", "block", col("text").alias("text_b"), "grown")
    # Force a sort-merge join: Spark's size estimates miss the explode fan-out, so it might broadcast a large input.
    return (
        probes_df.join(originals_df.hint("merge"), ["bucket", "block"])
        .filter((col("grown") > 0) | (text_a < text_b))
        .select(
            "block",
            text_a,
            text_b,
            levenshtein(text_a, text_b, MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") > 0)
    )
