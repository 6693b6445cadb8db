"""Toxicity scoring on deobfuscated text.

The classifier has two parts. A lexicon holds the words and prefixes that are far more frequent in texts labelled toxic
than in others. Terms are counted once per distinct context (neighbouring words), so duplicates, boilerplate and
repeated lines do not inflate the counts. Non-toxic words that match a toxic prefix are listed as exceptions. Logistic
regression then maps a text's total and length-normalised term weight to a probability.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    left,
    lit,
    log,
    regexp_extract_all,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from musterroll.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate,
)
from musterroll.llm.documents import text_or_empty
from musterroll.llm.workers import text_function
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured

STEM_LENGTHS = range(3, 9)
# Suffix that marks a term as a whole word rather than a prefix.
WORD_END = " "
# Minimum ratio of a term's frequency in toxic text to its frequency in non-toxic text.
MIN_LIFT = 20
# A word below MIN_LIFT is considered non-toxic once it occurs in this many distinct contexts in non-toxic text.
MIN_NON_TOXIC_COUNT = 2

_RIDGE_PENALTY = 0.1
_TOLERANCE = 1e-9


@dataclass
class ToxicityModel:
    """A toxicity classifier. ``lexicon`` maps terms to weights (0 for exceptions); ``coefficients`` are per feature."""

    characters: CharacterModel
    lexicon: Mapping[str, float]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            self.features(self.characters.restore(texts)) @ self.coefficients
        )

    def features(self, deobfuscated_texts: pa.Array) -> np.ndarray:
        """Return three features per text: an intercept, sqrt(evidence) and sqrt(evidence per 1,000 characters)."""
        text_stats = [
            (self.evidence(text), len(text)) for text in deobfuscated_texts.to_pylist()
        ]
        return np.sqrt(
            [
                (1, weight, 1000 * weight / (length + 100))
                for weight, length in text_stats
            ]
        ).reshape(-1, 3)

    def evidence(self, text: str) -> float:
        """Sum the highest matching term weight of each word in a deobfuscated text, excluding exceptions."""
        weights = {}
        for end, term in self._automaton.iter(text) if self.lexicon else ():
            start = end + 1 - len(term)
            if start == 0 or not text[start - 1].isalpha():
                word_weight = (
                    None
                    if text[end + 1 : end + 2].isalpha()
                    else self.lexicon.get(term + WORD_END)
                )
                max_weight = max(
                    weights.get(start, 0.0),
                    self.lexicon.get(term, 0.0),
                    word_weight or 0.0,
                )
                # Matches are ordered by end position, so a whole word comes after all of its prefixes.
                weights[start] = 0.0 if word_weight == 0 else max_weight
        return sum(weights.values())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.lexicon:
            automaton.add_word(term.removesuffix(WORD_END), term.removesuffix(WORD_END))
        automaton.make_automaton()
        return automaton


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on those in ``labels`` (``doc_id`` and ``toxic``).

    At most ``max_examples`` labels are used, sampled by a hash of the id. The lexicon includes every significant term
    in those texts, along with its exceptions.

    Null labels are ignored, and conflicting labels resolve to toxic. Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    char_model = fit_character_model(docs)
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = staged(
        examples.select(
            "toxic", deobfuscate(spark, col("text"), char_model).alias("text")
        ),
        "examples",
    )

    model = ToxicityModel(char_model, _build_lexicon(examples))
    broadcast_model = spark.sparkContext.broadcast(model)
    features_udf = text_function(
        spark,
        lambda texts: pa.array(broadcast_model.value.features(texts).tolist()),
        "array<double>",
    )
    rows = sorted(examples.select(features_udf("text"), "toxic").collect())
    features = np.array([row[0] for row in rows]).reshape(-1, 3)
    targets = np.array([row[1] for row in rows])
    return replace(
        model, coefficients=tuple(_fit_logistic_regression(features, targets).tolist())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic. The score depends only on the text.

    A null or empty text scores the same as any text with no lexicon match. Duplicate rows get the same score, null ids
    are preserved, other columns are ignored, and empty input gives empty output. Long texts and words are deobfuscated
    and scored without truncation.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = text_function(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return docs.select("doc_id", score_udf(text_or_empty()).alias("score"))


def _build_lexicon(examples: DataFrame) -> dict[str, float]:
    """Return the terms whose log-likelihood ratio is significant for the vocabulary size, weighted by log lift."""
    words, word, toxic, clean = map(col, ("words", "word", "toxic", "clean"))

    def with_context_hash(token: Column, pos: Column) -> Column:
        return struct(
            token.alias("word"),
            F.hash(get(words, pos - 1), get(words, pos + 1)).alias("neighbours"),
        )

    occurrences = examples.select(
        "toxic", regexp_extract_all("text", lit(r"\p{L}+"), 0).alias("words")
    )
    occurrences = occurrences.select(
        "toxic", inline(transform(words, with_context_hash))
    ).distinct()
    word_counts, totals = staged_and_measured(
        occurrences.groupBy(word).agg(
            count_if(toxic).alias("toxic"), count_if(~toxic).alias("clean")
        ),
        "word-uses",
        array(F.count("*"), F.sum(toxic), F.sum(clean)),
    )
    vocab_size, total_toxic, total_clean = totals
    if not (total_toxic and total_clean):
        return {}

    def llr_component(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / (total_toxic + total_clean))
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    llr = llr_component(toxic, total_toxic) + llr_component(clean, total_clean)
    lift = (toxic / total_toxic) / ((clean + 0.5) / total_clean)
    is_non_toxic = (clean >= MIN_NON_TOXIC_COUNT) & (lift < MIN_LIFT)
    toxic_terms = _count_terms_by_label(word_counts.filter(~is_non_toxic)).filter(
        (lift >= MIN_LIFT) & (llr >= math.log(vocab_size))
    )
    toxic_terms = staged(toxic_terms.select("term", log(lift).alias("weight")), "terms")

    exceptions = (
        lookup(
            _explode_stems(word_counts.filter(is_non_toxic)),
            toxic_terms,
            "term",
            "left_semi",
        )
        .select(word)
        .distinct()
    )
    return dict(toxic_terms.collect()) | {
        row.word + WORD_END: 0.0 for row in exceptions.collect()
    }


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into its prefixes (``term``), including the full word, with any ``following`` letter."""
    word_length = F.length("word")
    stem_length = col("cut")
    stem_lengths = explode(array_union(lit(list(STEM_LENGTHS)), array(word_length)))
    stems = words.withColumn("cut", stem_lengths).filter(
        stem_length.between(STEM_LENGTHS.start, word_length)
    )
    return stems.withColumns(
        {
            "term": left("word", stem_length),
            "following": substr("word", stem_length + 1, lit(1)),
        }
    )


def _count_terms_by_label(word_counts: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` occurrences of each whole word and each prefix.

    A prefix's toxic count excludes its most toxic continuation, so "trash" alone does not get "train" flagged.
    """
    toxic = F.sum("toxic")
    clean = F.sum("clean").alias("clean")
    continuations = (
        _explode_stems(word_counts)
        .groupBy("term", "following")
        .agg(toxic.alias("toxic"), clean)
    )
    max_continuation_count = F.max(
        when(col("following") != "", col("toxic")).otherwise(0)
    )
    stems = continuations.groupBy("term").agg(
        (toxic - max_continuation_count).alias("toxic"), clean
    )
    return stems.unionByName(
        word_counts.select(
            concat("word", lit(WORD_END)).alias("term"), "toxic", "clean"
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with step halving, until the loss converges."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + _RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < _TOLERANCE:
            return weights - step
        weights = weights - step
