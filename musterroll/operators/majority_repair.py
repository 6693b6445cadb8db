"""Suggest corrections by majority vote for approximate functional dependencies, such as town to county."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from musterroll.functions.columns import column
from musterroll.functions.text import ascii_lower, is_not_blank
from musterroll.scale.skew import lookup

MIN_CONFIDENCE = 0.5


def suggest_by_majority(
    df: DataFrame,
    group_key: Column,
    col_name: str,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return rows, as ``row`` structs, whose string ``col_name`` is MISSING or DIFFERENT from their group's mode.

    Each non-blank value counts as one vote, without normalisation. The ``suggested`` value has ``support_count`` of
    the ``vote_count`` votes. Its ``confidence`` is ``support_count / (vote_count + 1)``, smoothed to penalise small
    groups, and must exceed ``min_confidence``. Rows with a null group key are excluded.

    Votes are aggregated map-side and the modes are joined back with a skew-aware lookup, so groups can be any size.
    """
    if min_confidence < 0.5:
        raise ValueError(
            "Below a confidence of 0.5, a value without a majority could be suggested"
        )
    value, votes = col("value"), col("count")
    non_blank_value = when(is_not_blank(column(col_name)), column(col_name)).alias(
        "value"
    )
    keyed_rows = df.select(
        struct("*").alias("row"), group_key.alias("group"), non_blank_value
    ).filter(col("group").isNotNull())
    group_modes = (
        keyed_rows.filter(value.isNotNull())
        .groupBy("group", value)
        .count()
        .groupBy("group")
        .agg(
            max_by(value, votes),
            F.max(votes),
            F.sum(votes),
            F.max(votes) / (F.sum(votes) + 1),
        )
        .toDF("group", "suggested", "support_count", "vote_count", "confidence")
        .filter(col("confidence") > min_confidence)
    )
    mismatches = lookup(keyed_rows, group_modes, "group", "inner", rare=True).filter(
        ~value.eqNullSafe(col("suggested"))
    )
    reason = when(value.isNull(), "MISSING").otherwise("DIFFERENT").alias("reason")
    return mismatches.select(
        "row", "suggested", reason, "support_count", "vote_count", "confidence"
    )


def suggest_counties(
    addresses: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Suggest each town's majority county for cleansed addresses. Towns are matched ignoring ASCII case."""
    locations = addresses.select("address_id", "town_or_city", "region_1")
    suggestions = suggest_by_majority(
        locations, ascii_lower(col("town_or_city")), "region_1", min_confidence
    )
    return suggestions.select("row.*", *suggestions.columns[1:]).withColumnRenamed(
        "suggested", "suggested_county"
    )
