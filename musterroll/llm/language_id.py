"""Language identification for web pages based on their text, HTML markup, URL and related pages.

The signals are combined with Bayes' rule. A byte trigram model gives the likelihood of the text under each language.
The declared language gives a second likelihood, estimated from how often pages in each language declare it. The prior
is the language distribution of the other pages on the same host, smoothed hierarchically towards the rest of the
domain, the rest of the top-level domain (TLD), and finally the corpus distribution and the main language of the TLD's
country. As a result, the text dominates for long pages, while short pages rely more on the prior.
"""

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from musterroll.functions.columns import map_values
from musterroll.llm.documents import text_or_empty
from musterroll.llm.urls import extract_host, extract_host_suffix
from musterroll.llm.workers import distributed_bincount, text_function
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured

UNDETERMINED = "und"

# Main language of selected country-code TLDs.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}
# Prior probabilities that a country-code TLD and a language declaration indicate the correct language.
SUFFIX_TRUST = 0.8
DECLARATION_TRUST = 0.9

_CELL_BITS = 16
_BACKGROUND_SHARE = 0.01
_LETTER_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)
)
_OTHER_LANGUAGE = "*"
_HIDDEN_MARKUP_PATTERN = r"(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)|<[a-z/!?][^>]*>?"
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{8,})")
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed byte trigrams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray = field(repr=False)

    def posterior(self, text: str) -> np.ndarray:
        """Return the probability of each language given only the text, or all zeros if it has no letters."""
        buckets = _hash_trigrams(text)
        if not len(buckets):
            return np.zeros(len(self.languages))
        # Each byte appears in three trigrams, so divide by 3 to avoid triple counting.
        scores = (
            np.array(
                [
                    log_probs[buckets].sum(dtype=np.float64)
                    for log_probs in self.log_probabilities
                ]
            )
            / 3
        )
        likelihoods = np.exp(scores - scores.max())
        return likelihoods / likelihoods.sum()


def _hash_trigrams(text: str) -> np.ndarray:
    letters = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTER_BYTES), np.uint8
    ).astype(np.uint32)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[
        letters[1:-1] > 0
    ]
    return (trigrams * np.uint32(0x9E3779B1) >> (32 - _CELL_BITS)).astype(np.int64)


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a trigram model on ``text`` labelled by ``lang``. If there are no labels, the only language is ``und``."""
    labelled = docs.select(
        lower(text_or_empty("lang")).alias("lang"), text_or_empty().alias("text")
    ).filter(col("lang") != "")
    language_rows = (
        labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    languages = tuple(row.lang for row in language_rows) or (UNDETERMINED,)

    def compute_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in batch.to_pylist():
            yield _hash_trigrams(row["text"]) + (
                languages.index(row["lang"]) << _CELL_BITS
            )

    counts = distributed_bincount(
        labelled, compute_buckets, len(languages) << _CELL_BITS
    ).reshape(len(languages), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (frequencies.mean(axis=0) + 2.0**-_CELL_BITS) / 2
    smoothed = (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 10.0
) -> DataFrame:
    """Return ``page_id``, ``language``, ``confidence``, ``text_language`` and ``declared_language`` for each page.

    ``smoothing`` is the pseudocount, in pages, given to each parent level of the prior. Pages without text are
    classified from the other signals, and pages without a URL use the corpus distribution as their prior. Ties are
    broken alphabetically. Duplicate rows get the same result and each count as a page. Null IDs are preserved, extra
    columns are ignored, and empty input gives empty output. Long pages are not truncated, and invalid numeric character
    references decode to U+FFFD.
    """
    languages = lit(list(model.languages))
    summed_counts = array(
        *(F.sum(col("counts")[index]) for index in range(len(model.languages)))
    )
    signals, totals = staged_and_measured(
        _extract_language_signals(pages, model), "evidence", summed_counts
    )
    corpus_counts = np.array([total or 0.0 for total in totals]) + 1

    def sum_counts_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(summed_counts.alias("counts"))

    host_counts = staged(
        sum_counts_by(signals.filter(col("host") != ""), "suffix", "domain", "host"),
        "hosts",
    )
    df = signals
    for level in ("host", "domain", "suffix"):
        df = lookup(
            df,
            sum_counts_by(host_counts, level).withColumnRenamed(
                "counts", f"{level}_counts"
            ),
            level,
        )

    df = df.withColumn(
        "prior",
        _country_prior(model.languages, (corpus_counts / corpus_counts.sum()).tolist()),
    )
    for level, child_col in (
        ("suffix", "domain_counts"),
        ("domain", "host_counts"),
        ("host", "counts"),
    ):
        sibling_counts = zip_with(
            f"{level}_counts",
            child_col,
            lambda total, child: greatest(total - child, lit(0.0)),
        )
        smoothed = zip_with(
            sibling_counts,
            "prior",
            lambda count, parent_prior: count + smoothing * parent_prior,
        )
        df = _normalize_weights(df, "prior", coalesce(smoothed, "prior"))

    # Small enough to broadcast: at most one row per model language, plus one for all other languages.
    declarations, declaration_totals = staged_and_measured(
        sum_counts_by(signals.dropna(subset="declared"), "declared"),
        "declarations",
        summed_counts,
    )
    reliability = _declaration_likelihood(
        languages, [total or 0.0 for total in declaration_totals], smoothing
    )
    df = df.join(
        broadcast(declarations.select("declared", reliability.alias("reliability"))),
        "declared",
        "left",
    )

    has_text = array_max("counts") > 0
    joint = col("prior")
    for likelihood in (when(has_text, col("counts")), col("reliability")):
        joint = zip_with(
            joint,
            coalesce(likelihood, lit([1.0] * len(corpus_counts))),
            lambda x, y: x * y,
        )

    def argmax_language(col_name: str) -> Column:
        return element_at(
            languages, array_position(col_name, array_max(col_name)).cast("int")
        )

    return _normalize_weights(df, "posterior", joint).select(
        "page_id",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(has_text, argmax_language("counts")).alias("text_language"),
        "declared_language",
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract per-page language signals. ``counts`` holds the text posterior, used as fractional page counts."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    posterior_udf = text_function(
        pages.sparkSession, partial(_text_posteriors, broadcast_model), "array<double>"
    )
    markup = text_or_empty("html")
    declared = col("declared_language")
    tags = [
        nullif(regexp_extract(markup, pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    declared_key = when(declared.isin(*model.languages), declared).when(
        declared.isNotNull(), _OTHER_LANGUAGE
    )
    return pages.select(
        "page_id",
        extract_host().alias("host"),
        extract_host_suffix(extract_host(), 2).alias("domain"),
        extract_host_suffix(extract_host(), 1).alias("suffix"),
        lower(coalesce(*tags)).alias("declared_language"),
        posterior_udf(markup).alias("counts"),
    ).withColumn("declared", declared_key)


def _text_posteriors(shared, markup: pa.Array) -> pa.Array:
    visible_texts = pc.replace_substring_regex(
        markup, _HIDDEN_MARKUP_PATTERN, " "
    ).to_pylist()
    return pa.array(
        [shared.value.posterior(_unescape_html(text)) for text in visible_texts],
        pa.list_(pa.float64()),
    )


def _unescape_html(text: str) -> str:
    """Unescape HTML, truncating long numeric character references to stay within Python's integer parsing limit.

    Eight significant digits are enough to identify a code point as out of range.
    """
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _country_prior(languages: Sequence[str], corpus_prior: list[float]) -> Column:
    tld_languages = {
        suffix: language
        for suffix, language in SUFFIX_LANGUAGES.items()
        if language in languages
    }
    tld_language = map_values(col("suffix"), tld_languages)

    def blend_prior(language: Column, prior: Column) -> Column:
        return coalesce(
            SUFFIX_TRUST * (language == tld_language).cast("int")
            + (1 - SUFFIX_TRUST) * prior,
            prior,
        )

    return zip_with(lit(list(languages)), lit(corpus_prior), blend_prior)


def _declaration_likelihood(
    languages: Column, declaration_totals: list[float], smoothing: float
) -> Column:
    """Estimate P(declared language | actual language) for each language, among pages that declare one."""

    def estimate_likelihood(language: Column, index: Column) -> Column:
        mismatch_prior = (1 - DECLARATION_TRUST) / len(declaration_totals)
        prior = when(language == col("declared"), DECLARATION_TRUST).otherwise(
            mismatch_prior
        )
        return (col("counts")[index] + smoothing * prior) / (
            lit(declaration_totals)[index] + smoothing
        )

    return transform(languages, estimate_likelihood)


def _normalize_weights(df: DataFrame, col_name: str, weights: Column) -> DataFrame:
    df = df.withColumn(col_name, weights).withColumn(
        "total", aggregate(col_name, lit(0.0), lambda acc, x: acc + x)
    )
    return df.withColumn(
        col_name, transform(col_name, lambda weight: weight / col("total"))
    )
