"""Document quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose depends mostly on its length. Text that compresses much better is repetitive, and
text that compresses much worse is noise or encoded data. Both the whole document and each fixed-size chunk are
checked, because a repetitive half and a random half can average out to a normal ratio.

Compression ratios vary by script and corpus, so the document-level limits are learned from the corpus itself,
assuming that most documents of a given script and length are prose. Metrics are computed once per text; fitting and
applying the limits reads only the staged metrics.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log2,
    when,
)

from musterroll.llm.documents import pack_rows, text_or_empty
from musterroll.llm.word_hashes import is_space, hash_word_ngrams, hash_words
from musterroll.llm.workers import sum_segments, text_function, get_utf8_buffers
from musterroll.scale.staging import staged

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COMPRESSION_LEVEL = 3

# (length in bytes, min ratio, max ratio) for prose in any script, where the ratio is compressed size divided by
# original size. Limits learned from a corpus always fall within these bounds.
PROSE_BANDS = (
    (32, 0.70, 1.60),
    (128, 0.45, 1.15),
    (256, 0.38, 1.06),
    (1024, 0.26, 0.80),
    (4096, 0.19, 0.70),
    (16384, 0.15, 0.65),
    (262144, 0.10, 0.60),
)

Bands = tuple[tuple[float, float, float], ...]

_BANDS_PER_DOUBLING = 2
# Number of histogram bins for ratios between 0 and 1.
_RATIO_STEPS = 2000
# Converts the median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826

_SLICE_BYTES = 1 << 19
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_INTERNAL_COUNT_COLUMNS = (
    "n_bytes",
    "n_chunks",
    "n_low_chunks",
    "n_high_chunks",
    "least_window",
    "greatest_window",
)
_METRICS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS + _INTERNAL_COUNT_COLUMNS)
    + ", ratio double, script string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Ratio limits are interpolated between ``bands`` by log length.

    The limits shrink towards ``deviations_below`` and ``deviations_above`` standard deviations from the median of the
    distinct documents of each script and length. Small samples have little effect; samples of at least
    ``trusted_peers`` get full weight. The upper margin is wider because names, numbers and accents raise the ratio.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 30
    trusted_peers: int = 50
    deviations_below: float = 4.0
    deviations_above: float = 8.0

    def limits(
        self, lengths: np.ndarray | int, learned_bands: Bands = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper compression ratio limits for each length.

        Outside the length range of ``learned_bands``, the learned limits widen by as much as ``bands`` changes.
        """
        lower, upper = _interpolate_limits(self.bands, lengths)
        if not learned_bands:
            return lower, upper
        learned_lower, learned_upper = _interpolate_limits(learned_bands, lengths)
        edge_lower, edge_upper = _interpolate_limits(
            self.bands, np.clip(lengths, min(learned_bands)[0], max(learned_bands)[0])
        )
        learned_lower = learned_lower + np.minimum(lower - edge_lower, 0)
        learned_upper = learned_upper + np.maximum(upper - edge_upper, 0)
        return np.maximum(lower, learned_lower), np.minimum(upper, learned_upper)


def _interpolate_limits(
    bands: Bands, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    band_lengths, lower, upper = zip(*sorted(bands), strict=True)
    log_lengths = np.log(np.maximum(lengths, 1))
    return np.interp(log_lengths, np.log(band_lengths), lower), np.interp(
        log_lengths, np.log(band_lengths), upper
    )


def learn_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, Bands]:
    """Fit per-script compression ratio limits from the median and MAD of all documents within the ``rules``.

    Documents that share their minimum or maximum word n-gram hash are deduplicated, so that a heavily duplicated text
    does not skew the fit. Only histograms are collected to the driver, regardless of corpus size. The result can be
    saved as JSON to apply the same limits to later batches.
    """
    return _fit_bands_from_metrics(
        staged(docs.select(_metrics_column(docs, rules)), "measures"), rules
    )


def _fit_bands_from_metrics(
    metrics_df: DataFrame, rules: QualityRules
) -> dict[str, Bands]:
    within_bands = col("measures.ratio").between(
        col("limits.lowest"), col("limits.highest")
    )
    valid_df = metrics_df.filter(_base_rejection_reason(rules).isNull()).withColumn(
        "limits", _limits_column(rules, {})
    )
    valid_df = valid_df.filter(within_bands).select("measures.*")
    samples_df = valid_df.withColumn(
        "band", floor(_BANDS_PER_DOUBLING * log2("n_bytes"))
    )
    min_ratio = F.min("ratio").alias("ratio")
    stratum_columns = ["script", "band"]
    samples_df = samples_df.groupBy(*stratum_columns, "least_window").agg(
        min_ratio, F.max("greatest_window").alias("greatest_window")
    )
    samples_df = samples_df.groupBy(*stratum_columns, "greatest_window").agg(min_ratio)
    bin_counts_df = samples_df.groupBy(
        *stratum_columns,
        (F.round(col("ratio") * _RATIO_STEPS) / _RATIO_STEPS).alias("ratio"),
    ).count()
    histograms_df = bin_counts_df.groupBy(*stratum_columns).agg(
        collect_list(array("ratio", "count"))
    )

    by_script = defaultdict(dict)
    for script, band, histogram in sorted(histograms_df.collect()):
        by_script[script][band] = np.array(histogram).T
    return {
        script: _smooth_bands(script_histograms, rules)
        for script, script_histograms in by_script.items()
    }


def _smooth_bands(histograms: Mapping[int, np.ndarray], rules: QualityRules) -> Bands:
    """Fit one script's limits, working outwards from the band with the most documents.

    Each band blends its neighbour's limits with its own estimate, weighted by sample size.
    """
    largest_band = max(histograms, key=lambda band: histograms[band][1].sum())
    learned_bands = ()
    for band in sorted(
        range(min(histograms), max(histograms) + 1),
        key=lambda band: abs(band - largest_band),
    ):
        length = 2 ** ((band + 0.5) / _BANDS_PER_DOUBLING)
        limits = np.array(rules.limits(length, learned_bands))
        if band in histograms:
            ratios, counts = histograms[band]
            median = partial(np.quantile, q=0.5, weights=counts, method="inverted_cdf")
            robust_std = _MAD_SCALE * max(
                median(np.abs(ratios - median(ratios))), 1 / _RATIO_STEPS
            )
            band_limits = median(ratios) + robust_std * np.array(
                [-rules.deviations_below, rules.deviations_above]
            )
            weight = min(counts.sum() / rules.trusted_peers, 1)
            limits += weight**2 * (3 - 2 * weight) * (band_limits - limits)
        learned_bands += ((length, *limits.tolist()),)
    return tuple(sorted(learned_bands))


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    learned_bands: Mapping[str, Bands] | None = None,
) -> DataFrame:
    """Evaluate each document against ``learned_bands``, fitted on ``docs`` if omitted. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, code points in words, and ``SYMBOLS`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by repeated 8-grams, including the first occurrence;
    - ``base_failed``: whether the document has too few words or too many repeated words;
    - ``kept`` and ``reason``: whether the document passed and, if not, the first rule it failed;
    - ``compression_ratio``: compressed size divided by original size.

    Null or empty text has zero counts and a null ratio, and fails for too few words. Limits are inclusive. Duplicate
    rows get the same result, null ids are preserved, other columns are ignored, and empty input gives empty output.
    Long texts are not truncated: the whole text and every chunk are measured.
    """
    metrics_df = _with_limits(
        staged(docs.select("doc_id", _metrics_column(docs, rules)), "measures"),
        rules,
        learned_bands,
    )
    reason = _rejection_reason(rules)
    return metrics_df.select(
        "doc_id",
        *(f"measures.{name}" for name in _COUNT_COLUMNS),
        coalesce(reason.isin("too_few_words", "repeated_words"), lit(False)).alias(
            "base_failed"
        ),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        col("measures.ratio").alias("compression_ratio"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    learned_bands: Mapping[str, Bands] | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns. No text is shuffled."""
    metrics_df = _with_limits(
        staged(pack_rows(docs, _metrics_column(docs, rules)), "measured"),
        rules,
        learned_bands,
    )
    return metrics_df.filter(_rejection_reason(rules).isNull()).select("row.*")


def _base_rejection_reason(rules: QualityRules) -> Column:
    metrics = col("measures")
    too_many_repeats = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return when(metrics.n_words < rules.min_words, "too_few_words").when(
        too_many_repeats, "repeated_words"
    )


def _rejection_reason(rules: QualityRules) -> Column:
    metrics = col("measures")
    too_many_outlier_chunks = (
        100 * (metrics.n_low_chunks + metrics.n_high_chunks)
        > rules.max_odd_chunk_percent * metrics.n_chunks
    )
    return (
        _base_rejection_reason(rules)
        .when(metrics.ratio < col("limits.lowest"), "repetitive")
        .when(metrics.ratio > col("limits.highest"), "incompressible")
        .when(
            too_many_outlier_chunks & (metrics.n_low_chunks >= metrics.n_high_chunks),
            "repetitive_chunks",
        )
        .when(too_many_outlier_chunks, "incompressible_chunks")
    )


def _metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    metrics_udf = text_function(
        docs.sparkSession,
        partial(_compute_metrics, rules),
        _METRICS_SCHEMA,
        _SLICE_BYTES,
    )
    return metrics_udf(text_or_empty()).alias("measures")


def _with_limits(
    metrics_df: DataFrame,
    rules: QualityRules,
    learned_bands: Mapping[str, Bands] | None,
) -> DataFrame:
    return metrics_df.withColumn(
        "limits",
        _limits_column(
            rules,
            (
                _fit_bands_from_metrics(metrics_df, rules)
                if learned_bands is None
                else learned_bands
            ),
        ),
    )


def _limits_column(rules: QualityRules, learned_bands: Mapping[str, Bands]) -> Column:
    @arrow_udf("lowest double, highest double")
    def compute_limits(scripts: pa.Array, lengths: pa.Array) -> pa.Array:
        scripts = scripts.to_numpy(zero_copy_only=False)
        lengths = lengths.to_numpy()
        lower, upper = rules.limits(lengths)
        for script in learned_bands.keys() & set(scripts):
            script_mask = scripts == script
            lower[script_mask], upper[script_mask] = rules.limits(
                lengths[script_mask], learned_bands[script]
            )
        return pa.StructArray.from_arrays([lower, upper], ["lowest", "highest"])

    return compute_limits("measures.script", "measures.n_bytes")


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    content, offsets = get_utf8_buffers(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    n_words, ngram_hashes_by_doc = _count_words_and_hash_windows(texts)
    is_char_start = (content & 0xC0) != 0x80

    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    chunks = [_split_into_chunks(text, rules.chunk_bytes) for text in encoded]
    chunk_offsets = np.cumsum([0, *map(len, chunks)])
    chunk_ratios = np.array(
        [
            len(compress(chunk)) / len(chunk)
            for doc_chunks in chunks
            for chunk in doc_chunks
        ]
    )
    chunk_lower, chunk_upper = rules.limits(rules.chunk_bytes)
    metrics = {
        "n_words": n_words,
        "word_chars": sum_segments(is_char_start & ~is_space(content), offsets),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": [
            _count_repeated_words(hashes) for hashes in ngram_hashes_by_doc
        ],
        "n_bytes": np.diff(offsets),
        "n_chunks": np.diff(chunk_offsets),
        "n_low_chunks": sum_segments(chunk_ratios < chunk_lower, chunk_offsets),
        "n_high_chunks": sum_segments(chunk_ratios > chunk_upper, chunk_offsets),
        "least_window": np.array(
            [hashes.min() if len(hashes) else 0 for hashes in ngram_hashes_by_doc],
            np.uint64,
        ).view(np.int64),
        "greatest_window": np.array(
            [hashes.max() if len(hashes) else 0 for hashes in ngram_hashes_by_doc],
            np.uint64,
        ).view(np.int64),
        "ratio": pa.array(
            [len(compress(text)) / len(text) if text else None for text in encoded],
            pa.float64(),
        ),
        "script": pa.array([_detect_script(text) for text in encoded], pa.string()),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_words_and_hash_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, list[np.ndarray]]:
    word_hashes, offsets = hash_words(texts)
    ngram_hashes = hash_word_ngrams(word_hashes, REPEAT_WINDOW)
    ngram_hashes_by_doc = [
        ngram_hashes[start : max(stop - REPEAT_WINDOW + 1, start)]
        for start, stop in pairwise(offsets)
    ]
    return np.diff(offsets), ngram_hashes_by_doc


def _detect_script(text: bytes) -> str:
    """Return the first word of the Unicode name of the text's median code point, ignoring those below "A"."""
    if text.isascii():
        return "LATIN"
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    code_points = code_points[code_points >= ord("A")]
    median_char = chr(
        np.partition(code_points, len(code_points) // 2)[len(code_points) // 2]
    )
    return (
        "LATIN"
        if median_char.isascii()
        else unicodedata.name(median_char, "").partition(" ")[0]
    )


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into chunks of exactly ``size`` bytes. The last two may overlap; shorter text yields no chunks."""
    if len(text) < size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(ngram_hashes), mode="clip")
        == ngram_hashes
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
