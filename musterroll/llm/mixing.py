"""Mix data sources to target weights using hash-based sampling, without sorting documents.

Each source is repeated for as many full passes as fit within its target. To fill the remainder, documents whose
sampling hash (``draw``) is below a threshold are included once more. The threshold is found from a histogram of word
counts by hash, refining only the bucket that contains the target until it holds a single hash value. All budgets use
the same hashes, so the mixture for a smaller budget is a subset of the mixture for any larger one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from musterroll.llm.documents import WORD_PATTERN, pack_rows, text_or_empty
from musterroll.scale.ordering import add_global_row_number
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured
from musterroll.scale.together import union_all

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Sources missing from ``weights`` are excluded from the mixture."""
    _validate_weights(list(weights.values()))
    weight_exprs = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(0.0))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        ranked = add_global_row_number(
            sources, [col("source").asc_nulls_last()], "place"
        )
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_idx]
        ).drop("place")

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and none below 0")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``quotas`` holds the target, number of full passes and hash threshold per budget and source."""

    sized: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def shares(self, budget: float | None = None) -> DataFrame:
        """Return each document's contribution to the mixture.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``copies`` and ``source``.
        """
        df = self._with_copies(self.sized, col("size") > 0, budget)
        sampled_words = col("size") * col("copies")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "copies",
            "source",
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Sample the documents the plan was built from, returning one row per copy with all its columns."""
        df = pack_rows(
            docs,
            _source_key(),
            _sampling_hash(self.seed),
            text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
        )
        df = self._with_copies(
            df.select("draw", "key", "has_words", "row"), col("has_words"), budget
        )
        return df.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(
        self, rows: DataFrame, has_words: Column, budget: float | None
    ) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        n_copies = col("passes") + (col("draw") < col("threshold")).cast("bigint")
        rows = lookup(rows, self.quotas.filter(col("budget") == budget), "key", "inner")
        return rows.withColumn("copies", when(has_words, n_copies).otherwise(0))


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> Mixture:
    """Plan how many times to sample each document so that a word budget is split across sources by weight.

    ``docs`` must also have a ``source`` column. Each budget is a multiple of the total word count. Targets are capped
    at ``max_repeats`` times the source size, and any shortfall is redistributed to the other sources by weight. Each
    source ends up within half a document of its target, and the result is independent of partitioning.

    Null is treated as a separate source. Texts without words have size 0 and are never sampled. Rows with the same ID
    and text are all counted and get the same number of copies. Null IDs are preserved, extra columns are ignored, and
    empty input gives empty output. Long texts are counted in full and never truncated.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "Give at least one budget, none below 0, and allow at least one use of a document"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes, total_words = staged_and_measured(
        docs.select(
            "doc_id", _source_key(), _sampling_hash(seed), word_count.alias("size")
        ),
        "sizes",
        F.sum("size"),
    )
    source = when(col("key") != "", substr("key", lit(2)))
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", source)
    )
    sources = staged(
        weighting(sources).withColumn("most", max_repeats * col("source_size")),
        "sources",
    )

    targets = union_all(
        _compute_targets(sources, budget, total_words or 0) for budget in budgets
    )
    target_words = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    targets = targets.withColumns(
        {
            "passes": floor(target_words / source_size),
            "wanted": target_words % source_size,
        }
    )
    quotas = targets.join(
        _compute_thresholds(doc_sizes, targets), ["budget", "key"], "left"
    ).fillna(0, "threshold")
    quotas = quotas.select(
        "budget", "key", "source", "source_size", "target", "passes", "threshold"
    )
    return Mixture(doc_sizes, staged(quotas, "quotas"), budgets, seed)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _sampling_hash(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("bigint"), text_or_empty())
    return shiftrightunsigned(doc_hash, 64 - SAMPLING_HASH_BITS).alias("draw")


def _compute_targets(sources: DataFrame, budget: float, words: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until the budget is met or all sources are capped."""
    weight, max_words = col("weight"), col("most")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight)))
            .first()
        )
        next_words_per_weight = (
            (budget * words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else -math.inf
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                {
                    "budget": lit(budget),
                    "target": least(max_words, words_per_weight * weight),
                }
            )
        words_per_weight = next_words_per_weight


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each budget and source, find the hash threshold whose sampled word count is closest to ``wanted``."""
    sampling_hash, target_words, bucket_words, preceding_words = map(
        col, ("draw", "wanted", "words", "before")
    )
    candidates = doc_sizes.filter(col("size") > 0).select("draw", "key", "size")
    boundaries = targets.select(
        "budget", "key", "wanted", lit(0).cast("bigint").alias("bucket")
    )
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = candidates.withColumn("bucket", shiftright(sampling_hash, shift))
        histogram = (
            candidates.groupBy("key", "bucket")
            .agg(
                F.sum("size").alias("words"),
                F.min(sampling_hash).alias("lowest"),
                F.max(sampling_hash).alias("highest"),
            )
            .withColumn("within", shiftright("bucket", BUCKET_BITS))
            .withColumn(
                "before",
                F.sum(bucket_words).over(
                    Window.partitionBy("key", "within").orderBy("bucket")
                )
                - bucket_words,
            )
        )
        refined = (
            histogram.join(
                boundaries.withColumnRenamed("bucket", "within"), ["key", "within"]
            )
            .filter(
                (preceding_words <= target_words)
                & (target_words < preceding_words + bucket_words)
            )
            .select(
                "budget",
                "key",
                (target_words - preceding_words).alias("wanted"),
                "bucket",
                "words",
                "lowest",
                "highest",
            )
        )
        refined, n_unresolved = staged_and_measured(
            refined, "boundaries", count_if(expr("lowest < highest"))
        )
        if not n_unresolved:
            break
        boundaries = refined.select("budget", "key", "wanted", "bucket")
        candidates = staged(
            lookup(candidates, boundaries, ["key", "bucket"], "left_semi"),
            "boundary-rows",
        )
    return refined.select(
        "budget",
        "key",
        (col("lowest") + (2 * target_words > bucket_words).cast("bigint")).alias(
            "threshold"
        ),
    )
