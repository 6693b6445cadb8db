"""Statistical randomness tests for tokens, implemented as column expressions."""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    position,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

# Alphabets used to encode keys, smallest first. A token's encoding is the first that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def with_randomness_score(df: DataFrame, token: Column) -> DataFrame:
    """Add the token's ``encoding`` and ``p_value``: the probability that a random token is at least as structured.

    Four tests each produce a z-score under the token's encoding: a chi-squared test on symbol frequencies; a
    chi-squared test on character classes, which still has power when a token is too short to repeat a symbol; a runs
    test on character classes; and a serial correlation test. The sum of their squares is treated as chi-squared with
    four degrees of freedom. Both columns are null if the token is null, matches no alphabet, or does not mix at least
    two of digits, uppercase and lowercase letters, since that indicates a number or a word.
    """
    token_column = col("_token")
    alphabet = col("_encoding.alphabet")
    symbol_indices = transform(
        split(token_column, ""), lambda symbol: position(symbol, alphabet) - 1
    )
    z_scores = [
        _symbol_score(token_column),
        _class_score(token_column),
        _runs_score(token_column),
        _serial_score(),
    ]
    half_statistic = col("_statistic") / 2
    return (
        df.withColumn("_token", token)
        .withColumn("_encoding", _detect_encoding(token_column))
        .withColumn("_symbols", when(alphabet.isNotNull(), symbol_indices))
        .withColumn(
            "_statistic",
            when(alphabet.isNotNull(), sum(F.pow(z_score, 2) for z_score in z_scores)),
        )
        .withColumns(
            {
                "encoding": col("_encoding.name"),
                "p_value": exp(-half_statistic) * (1 + half_statistic),
            }
        )
        .drop("_token", "_encoding", "_symbols", "_statistic")
    )


def _detect_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        class_probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet)
            for pattern in CHARACTER_CLASSES
        ]
        fields = {
            "name": name,
            "alphabet": alphabet,
            "shares": class_probs,
            "classes": sum(prob > 0 for prob in class_probs),
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        matches_alphabet = token.rlike(f"^[{re.escape(alphabet)}]++$")
        return when(
            matches_alphabet,
            struct(*(lit(value).alias(field) for field, value in fields.items())),
        )

    has_mixed_classes = (
        sum(token.rlike(pattern).cast("int") for pattern in CHARACTER_CLASSES[:3]) >= 2
    )
    return when(
        has_mixed_classes,
        coalesce(
            *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert chi-squared to a z-score (Wilson and Hilferty, 1931). Counts more uniform than expected score 0."""
    variance = 2 / (9 * dof)
    return greatest((cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance), lit(0.0))


def _symbol_score(token: Column) -> Column:
    alphabet = col("_encoding.alphabet")
    length = F.length(token)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    return _chi_squared_to_z_score(
        _array_sum(squared_counts) * F.length(alphabet) / length - length,
        F.length(alphabet) - 1,
    )


def _class_score(token: Column) -> Column:
    terms = []
    for index, pattern in enumerate(CHARACTER_CLASSES):
        expected = col("_encoding.shares")[index] * F.length(token)
        observed = F.length(token) - F.length(regexp_replace(token, f"{pattern}+", ""))
        terms.append(
            when(expected > 0, F.pow(observed - expected, 2) / expected).otherwise(0.0)
        )
    return _chi_squared_to_z_score(sum(terms), col("_encoding.classes") - 1)


def _runs_score(token: Column) -> Column:
    p_same_pair = col("_encoding.two_alike")
    p_same_triple = col("_encoding.three_alike")
    num_pairs = F.length(token) - 1
    transitions = (
        regexp_count(
            token, lit("|".join(f"{pattern}+" for pattern in CHARACTER_CLASSES))
        )
        - 1
    )
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    return (transitions - num_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_score() -> Column:
    symbols = col("_symbols")
    alphabet_size = F.length("_encoding.alphabet")
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    num_pairs = size(symbols) - 1
    products = zip_with(
        F.slice(symbols, 1, num_pairs),
        F.slice(symbols, 2, num_pairs),
        lambda left, right: (left - mean) * (right - mean),
    )
    return _array_sum(products) / (variance * sqrt(num_pairs))
