"""Sweep-line sums over date intervals. Only endpoints are processed, so the cost is independent of interval length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from musterroll.functions.columns import any_of, explode_structs, make_struct


def sum_overlapping_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum overlapping intervals per key, returning maximal disjoint intervals over which all sums are constant.

    Intervals run from ``start`` (inclusive) to ``stop`` (exclusive). All other non-key columns are summed, with null
    treated as 0. The result has the same columns and omits the days on which all sums are 0.

    Endpoints are aggregated by day before sorting, so the window sees at most one row per day even for a skewed key.
    """
    amount_cols = [
        name for name in intervals.columns if name not in (*keys, "start", "stop")
    ]
    has_nonzero_amount = any_of(col(name) != 0 for name in amount_cols)
    endpoints = explode_structs(
        [make_struct(day=col("start"), sign=1), make_struct(day=col("stop"), sign=-1)]
    )
    deltas = (
        intervals.filter(col("start") < col("stop"))
        .select(*keys, *amount_cols, endpoints)
        .groupBy(*keys, "day")
        .agg(
            *(
                coalesce(F.sum(col(name) * col("sign")), lit(0)).alias(name)
                for name in amount_cols
            )
        )
        .filter(has_nonzero_amount)
    )
    window = Window.partitionBy(*keys).orderBy("day")
    running_sums = (
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
        for name in amount_cols
    )
    totals = deltas.select(
        *keys,
        col("day").alias("start"),
        lead("day").over(window).alias("stop"),
        *running_sums
    )
    return totals.filter(has_nonzero_amount)
