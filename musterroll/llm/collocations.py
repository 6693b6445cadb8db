"""Per-language collocation extraction: find phrases whose words occur together far more often than separately.

Only maximum-length sliding windows are counted: one starts at each word, padded at the end of its text segment. A
shorter n-gram occurs once for each window it is a prefix of, so a single ROLLUP over the window columns yields the
counts of all shorter n-grams, unigrams and the language total. This avoids exploding the text once per n-gram length.

Most windows occur only once, and shuffling their words would move many times the corpus size. To prune them, a first
pass counts unigram and bigram hashes. More bigrams become frequent as the corpus grows, so a second pass counts the
hashes of trigrams formed by two frequent bigrams. An n-gram is never more frequent than any of its parts (the Apriori
property), so a window can be padded from its first infrequent unigram, bigram or trigram onward without affecting
the count of any frequent n-gram. Final counts use the words rather than their hashes and are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from musterroll.functions.columns import any_of
from musterroll.llm.documents import text_or_empty
from musterroll.llm.phrase_windows import (
    BIT_FIELDS,
    CELL_SHIFT,
    PADDING,
    BloomFilter,
    Words,
)
from musterroll.llm.workers import map_bounded_batches
from musterroll.scale.ordering import top_n_per_key
from musterroll.scale.skew import lookup
from musterroll.scale.staging import freeing_shuffles, staged, staged_and_measured

UNKNOWN_LANGUAGE = "und"
# Approximate number of frequent keys per 8-byte Bloom filter cell. The filter is capped at 32 MB; beyond that its
# false positive rate rises, which slows the job but does not change the result.
KEYS_PER_CELL = 6
MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for candidate phrases: 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is a fragment if a longer candidate containing it has at least ``fragment_percent`` of its count.
    """

    max_words: int = 4
    min_count: int = 30
    fragment_percent: int = 80

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "A phrase has at least two words, and occurs at least once"
            )


def count_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return the ``count`` of each frequent n-gram (``words``) per ``lang``. The empty n-gram holds the word total.

    ASCII letters are lower-cased, and overlapping occurrences and duplicate rows are all counted. Long texts are not
    truncated. Null text is treated as empty and a null language as ``und``. Other columns are ignored.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(
        text_or_empty().alias("text"),
        lang.alias("lang"),
        xxhash64(lang).alias("lang_hash"),
    )
    word_cols = [f"word{offset}" for offset in range(rules.max_words)]
    total_count = F.sum("count").alias("count")

    with freeing_shuffles(docs.sparkSession):
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _build_frequent_ngram_filter(texts_df, rules)
        )

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from Words.of(batch).window_counts(
                    rules.max_words, broadcast_filter.value
                ).to_batches()

        windows = map_bounded_batches(
            texts_df, count_windows, "lang string, window string, count bigint"
        ).groupBy("lang", "window")
        # Staging frees the first shuffle before the second starts. Sorting makes the second compress much better.
        windows = staged(
            windows.agg(total_count).sortWithinPartitions("lang", "window"), "windows"
        )
        word_exprs = (
            col("words")[offset].alias(name) for offset, name in enumerate(word_cols)
        )
        words_df = windows.withColumn("words", split("window", " ")).select(
            "lang", "count", *word_exprs
        )
        prefixes_df = words_df.rollup("lang", *word_cols).agg(total_count)
        has_padding = any_of(col(name).eqNullSafe(PADDING) for name in word_cols)
        phrases_df = prefixes_df.filter(
            col("lang").isNotNull() & ~has_padding & (col("count") >= rules.min_count)
        )
        return staged(
            phrases_df.select(
                "lang", array_compact(array(*word_cols)).alias("words"), "count"
            ),
            "phrases",
        )


def score_phrases(counts: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Score non-fragment candidates from ``count_phrases``, returning ``lang``, ``phrase``, a, l, r, n and ``score``.

    Here a is the phrase count, n is the language's total word count, and l and r are the counts of the left and right
    parts of a split. The score is the minimum Dice coefficient, 2a / (l + r), over all split points, in integer
    millionths. Ties go to the earliest split.
    """
    words, size = col("words"), F.size("words")
    candidates_df = counts.filter(size >= 2).withColumnRenamed("count", "a")
    phrases_df = _drop_fragments(candidates_df, rules)

    split_pos = col("cut")
    splits_df = phrases_df.withColumn("cut", explode(sequence(lit(1), size - 1)))
    parts = array(F.slice(words, 1, split_pos), F.slice(words, split_pos + 1, size))
    parts_df = splits_df.select("*", posexplode(parts).alias("side", "part"))
    part_counts_df = lookup(
        parts_df,
        counts.withColumnRenamed("words", "part"),
        ["lang", "part"],
        "inner",
        costly=True,
    )
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    score = call_function(
        "div", _to_decimal("a") * 2_000_000, _to_decimal("l") + _to_decimal("r")
    ).alias("score")
    min_scores_df = (
        part_counts_df.groupBy("lang", "words", "a", "cut")
        .agg(*side_counts)
        .groupBy("lang", "words", "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
    )
    totals_df = counts.filter(size == 0).select("lang", col("count").alias("n"))
    scored_df = lookup(
        min_scores_df.select("words", "lang", "a", "weakest.*"),
        totals_df,
        "lang",
        "inner",
        costly=True,
        rare=True,
    )
    return scored_df.select(
        "lang", array_join(words, " ").alias("phrase"), "a", "l", "r", "n", "score"
    )


def top_collocations(
    docs: DataFrame, rules: PhraseRules = PhraseRules(), top: int = 2000
) -> DataFrame:
    """Return the top-scoring phrases per language with their ``rank``. Break ties by higher count, then UTF-8 order.

    Edge cases are handled as in ``count_phrases``. A language or input with no candidates produces no rows.
    """
    scored_df = score_phrases(count_phrases(docs, rules), rules)
    ranked_df = top_n_per_key(
        scored_df, "lang", [desc("score"), desc("a"), "phrase"], top, "rank"
    )
    return ranked_df.select("lang", col("rank").cast("bigint"), *scored_df.columns[1:])


def _build_frequent_ngram_filter(
    texts_df: DataFrame, rules: PhraseRules
) -> BloomFilter:
    """Build a Bloom filter of all frequent unigrams and bigrams, plus trigrams if ``max_words`` is at least 3."""
    keys_df, num_keys = _find_frequent_keys(texts_df, Words.key_counts, rules.min_count)
    if rules.max_words > 2:
        broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(keys_df, num_keys)
        )
        trigrams_df, num_trigrams = _find_frequent_keys(
            texts_df,
            lambda words: words.triple_counts(broadcast_filter.value),
            rules.min_count,
        )
        broadcast_filter.destroy()
        keys_df = keys_df.union(trigrams_df)
        num_keys = num_keys + num_trigrams
    return _build_bloom_filter(keys_df, num_keys)


def _find_frequent_keys(
    texts_df: DataFrame, count_fn: Callable[[Words], pa.RecordBatch], min_count: int
) -> tuple[DataFrame, int]:
    """Return the keys with a total count of at least ``min_count``, and the number of such keys."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (count_fn(Words.of(batch)) for batch in batches)

    counts = (
        map_bounded_batches(texts_df, count_keys, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return staged_and_measured(
        counts.filter(col("count") >= min_count).select("key"), "keys", F.count("*")
    )


def _build_bloom_filter(keys_df: DataFrame, num_keys: int) -> BloomFilter:
    """Build a Bloom filter of the keys, sized for ``num_keys``. Only the filter's cells are collected to the driver."""
    cells = np.zeros(
        min(1 << (num_keys // KEYS_PER_CELL).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    cell_index = (
        shiftrightunsigned("key", CELL_SHIFT).bitwiseAND(len(cells) - 1).cast("int")
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in BIT_FIELDS)
    )
    nonzero_cells = (
        keys_df.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def _drop_fragments(candidates_df: DataFrame, rules: PhraseRules) -> DataFrame:
    """Drop fragments of longer candidates. Counts never rise with length, so only one-word extensions are checked."""
    size = F.size("words")
    subphrase = explode(
        array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))
    ).alias("words")
    subphrases_df = candidates_df.filter(size > 2).select("lang", subphrase, "a")
    extension_counts_df = subphrases_df.groupBy("lang", "words").agg(
        F.max("a").alias("most")
    )
    is_fragment = _to_decimal("most") * 100 >= _to_decimal("a") * rules.fragment_percent
    return (
        candidates_df.join(extension_counts_df, ["lang", "words"], "left")
        .filter(col("most").isNull() | ~is_fragment)
        .drop("most")
    )


def _to_decimal(count: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond the 64-bit range."""
    return col(count).cast("decimal(19,0)")
