"""Detect secrets in text using known patterns and randomness tests on long tokens.

Each long token is tested against the null hypothesis that it was randomly generated. Tokens for which it is rejected
are treated as identifiers, paths or words; the rest are reported. The false discovery rate of the rejections is
controlled across the corpus (Benjamini and Hochberg, 1995), separately for each encoding and length band. The tests
have more power on longer tokens, so the rate is halved each time the length doubles.

Only positions and scores are staged or shuffled, never the secrets themselves.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    greatest,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from musterroll.llm.documents import text_or_empty
from musterroll.llm.randomness import ENCODINGS, with_randomness_score
from musterroll.scale.staging import staged

MIN_HEX_LENGTH = 32
# Secret kinds detected by regex alone. Their order breaks ties between spans with the same start.
# The lookahead on the keyword's first letter avoids trying every keyword at every position.
KNOWN_PATTERNS = {
    "assign": r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": f"[0-9a-f]{{{MIN_HEX_LENGTH},}}",
}
RANDOM_KIND = "random"
SECRET_KINDS = [*KNOWN_PATTERNS, RANDOM_KIND]
MIN_ASSIGNED_LENGTH = 8

# P-values are binned on a log scale: the number of bins per power of ten, and the number of powers covered.
_GRID_STEPS = 20
_GRID_POWERS = 20
_STRATUM_COLUMNS = ["encoding", "band"]


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: an array of ``kind``, ``start`` and ``end``, ordered by start and then kind.

    Positions are zero-based code point offsets, and the end is exclusive. Each known pattern yields its leftmost
    non-overlapping matches; assignments with a value shorter than eight characters are dropped. A token of at least
    ``min_length`` characters that passes the randomness tests is added unless a known match contains it. If a token
    matches no alphabet, such as a path containing a key, its maximal runs in each alphabet are tested as tokens, and
    overlapping runs that pass are merged into one span.
    ``false_discovery_rate`` bounds the expected fraction of true keys among the rejected tokens in the shortest band.

    Null or empty text has no spans. Duplicate rows get the same spans and count once towards the thresholds. Null ids
    are preserved, other columns are ignored, and empty input gives empty output. Long texts are not truncated.
    """
    kind = col("kind")
    start = col("start")
    end = col("end")
    added_end = col("added_end")
    matches_df = staged(_score_matches(docs, min_length), "matches")
    # Small enough to broadcast: one row per encoding and length band, a few hundred at most.
    cutoffs_df = broadcast(_compute_fdr_cutoffs(matches_df, false_discovery_rate))
    is_random = col("grade") < coalesce("cutoff", lit(_GRID_STEPS * _GRID_POWERS))

    match_window = Window.partitionBy("row", "kind").orderBy("turn")
    candidate_window = Window.partitionBy("row", "kind", "turn", "alphabet").orderBy(
        "piece"
    )
    position_window = Window.partitionBy("row").orderBy(
        start, array_position(lit(SECRET_KINDS), kind), end.desc()
    )
    preceding_window = position_window.rowsBetween(Window.unboundedPreceding, -1)
    merged_span_window = Window.partitionBy("row", "added_span")
    offset_delta = when(col("piece") == 0, col("gap") + col("match_length"))
    spans_df = (
        matches_df.join(cutoffs_df, _STRATUM_COLUMNS, "left")
        .repartition("row")
        .withColumn(
            "match_start", F.sum(offset_delta).over(match_window) - col("match_length")
        )
        .withColumn(
            "end",
            col("match_start")
            + F.sum(col("skipped") + col("length")).over(candidate_window),
        )
        .withColumn("start", end - col("length"))
        .withColumn("place", row_number().over(position_window))
        .withColumn(
            "known_until",
            F.max(when(col("known"), end).otherwise(0)).over(position_window),
        )
        .withColumn("added_end", when(is_random & (end > col("known_until")), end))
        .withColumn(
            "opens",
            added_end.isNotNull()
            & (start >= coalesce(F.max(added_end).over(preceding_window), lit(0))),
        )
        .withColumn("added_span", count_if("opens").over(position_window))
        .withColumn(
            "end",
            when(col("opens"), F.max(added_end).over(merged_span_window)).otherwise(
                end
            ),
        )
    )
    is_reported = col("known") | col("opens")
    spans = array_sort(
        collect_list(when(is_reported, struct("place", "kind", "start", "end")))
    )
    spans = transform(spans, lambda span: span.dropFields("place"))
    return spans_df.groupBy("row", "doc_id").agg(spans.alias("spans")).drop("row")


def _score_matches(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one scored row per candidate token in each match, or one row of nulls for a text with no matches.

    ``gap`` is the distance from the previous match of the same kind, and ``skipped`` is the distance from the previous
    candidate in the same alphabet.
    """
    kind = col("kind")
    match = col("match")
    text = col("text")
    patterns = KNOWN_PATTERNS | {RANDOM_KIND: rf"[\w+/-]{{{min_length},}}"}

    def extract_matches(name: str, can_match: Column) -> Column:
        return regexp_extract_all(
            when(can_match, text).otherwise(""), lit(patterns[name]), 0
        ).alias(name)

    # Run each regex only on texts that pass a much cheaper prefilter for something every match must contain.
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
    )
    extracted_df = texts_df.select("*", extract_matches(RANDOM_KIND, lit(True))).select(
        "*",
        extract_matches("assign", text.contains(":") | text.contains("=")),
        extract_matches("access", text.contains("AKIA")),
        extract_matches(
            "hex", (size(RANDOM_KIND) > 0) | lit(min_length > MIN_HEX_LENGTH)
        ),
    )
    all_matches = concat(
        *(
            _with_gaps(name, col(name), text, pattern)
            for name, pattern in patterns.items()
        )
    )
    matches_df = extracted_df.select(
        "row", "doc_id", posexplode_outer(all_matches).alias("turn", "found")
    )
    matches_df = matches_df.select("row", "doc_id", "turn", "found.*").withColumn(
        "match_length", length(match)
    )
    candidates_df = matches_df.select(
        "*",
        posexplode(_extract_candidate_tokens(kind, match, min_length)).alias(
            "piece", "part"
        ),
    ).withColumns(
        {
            "alphabet": col("part.kind"),
            "match": col("part.match"),
            "skipped": col("part.gap"),
        }
    )
    scored_df = with_randomness_score(
        candidates_df.drop("part"), when(kind == RANDOM_KIND, match)
    )

    value_length = length(regexp_extract(match, KNOWN_PATTERNS["assign"], 2))
    p_value_bin = floor(
        -_GRID_STEPS * log10(greatest("p_value", lit(10.0**-_GRID_POWERS)))
    )
    return scored_df.withColumns(
        {
            "length": length(match),
            "known": when(
                kind == "assign", value_length >= MIN_ASSIGNED_LENGTH
            ).otherwise(kind != RANDOM_KIND),
            "band": floor(log2(length(match) / min_length)),
            "grade": when(col("p_value").isNotNull(), p_value_bin),
        }
    ).drop("match")


def _extract_candidate_tokens(kind: Column, match: Column, min_length: int) -> Column:
    """Return the full match and, for a token that matches no alphabet, its maximal runs in each alphabet.

    Runs shorter than ``min_length`` are skipped.
    """
    char_classes = {
        name: f"[{re.escape(alphabet)}]" for name, alphabet in ENCODINGS.items()
    }
    runs = []
    for name, char_class in char_classes.items():
        pattern = f"{char_class}{{{min_length},}}"
        runs.append(
            _with_gaps(name, regexp_extract_all(match, lit(pattern), 0), match, pattern)
        )
    full_match = array(struct(kind, match, lit(0).alias("gap")))
    matches_alphabet = match.rlike(
        "^(?:"
        + "|".join(f"{char_class}++" for char_class in char_classes.values())
        + ")$"
    )
    return when(
        (kind == RANDOM_KIND) & ~matches_alphabet, concat(full_match, *runs)
    ).otherwise(full_match)


def _with_gaps(kind: str, matches: Column, text: Column, pattern: str) -> Column:
    """Pair each match with the length of the unmatched text before it. Only texts with a match are rescanned."""
    count = size(matches)
    gaps = when(count > 0, F.slice(split(text, pattern), 1, count)).otherwise(
        array().cast("array<string>")
    )
    return zip_with(
        matches,
        gaps,
        lambda match, gap: struct(
            lit(kind).alias("kind"), match.alias("match"), length(gap).alias("gap")
        ),
    )


def _compute_fdr_cutoffs(
    matches_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return, per stratum, the p-value bin (``grade``) at or above which tokens are rejected as non-random.

    Applies the Benjamini-Hochberg step-up procedure to bin counts to avoid sorting individual p-values.
    """
    tokens_df = (
        matches_df.filter(col("grade").isNotNull())
        .select(*_STRATUM_COLUMNS, "grade", "length", "p_value")
        .distinct()
    )
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    rejected_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("grade"))
    ) / F.sum("count").over(stratum_window)
    critical_value = false_discovery_rate / F.pow(2, "band") * rejected_fraction
    bin_counts_df = (
        tokens_df.groupBy(*_STRATUM_COLUMNS, "grade")
        .count()
        .withColumn("allowed", critical_value)
    )
    significant_df = bin_counts_df.filter(
        F.pow(10, -col("grade") / _GRID_STEPS) <= col("allowed")
    )
    return significant_df.groupBy(*_STRATUM_COLUMNS).agg(F.min("grade").alias("cutoff"))
