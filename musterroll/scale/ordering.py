"""Global row numbering and ranking, without the single-task bottleneck of an unpartitioned window.

The table is range-partitioned into sorted blocks and staged, so the blocks stay fixed even if an executor is lost.
A row's position is the total size of all preceding blocks plus its offset within its own. Only the block sizes are
collected to the driver: one number per shuffle partition.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegralType

from musterroll.functions.columns import any_of, column, case_when
from musterroll.scale.staging import staged

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1
_SKETCH_ERROR = 0.0001

# An inclusive (first, last) range of row numbers.
RowRange = tuple[int, int]


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, which numbers all rows from 1 in the given order.

    Ties are broken by input partition, so that a large number of duplicates can span several blocks.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    blocks = staged(
        sorted_df.withColumns({"_block": spark_partition_id(), output_col: offset}),
        "numbered",
    )
    block_sizes = Counter(dict(blocks.groupBy("_block").count().collect()))
    return blocks.withColumn(
        output_col, _prefix_sum_at(block_sizes, col("_block")) + col(output_col) + 1
    ).drop("_block")


def select_row_ranges(
    df: DataFrame,
    order_by: Sequence[str],
    row_ranges: Sequence[RowRange],
    row_count: int,
    output_col: str,
) -> DataFrame:
    """Return the rows whose row number (ascending, nulls last) is in ``row_ranges``. ``df`` has ``row_count`` rows.

    If the first sort column is an integer, a full sort is avoided. A quantile sketch gives value bounds for each
    range, one scan counts the rows below those bounds, and only the rows within them are numbered.
    """
    sort_cols = [column(key).asc_nulls_last() for key in order_by]
    in_row_ranges = any_of(
        col(output_col).between(first, last) for first, last in row_ranges
    )
    if not isinstance(df.schema[order_by[0]].dataType, IntegralType):
        return add_global_row_number(df, sort_cols, output_col).filter(in_row_ranges)

    df = df.withColumn(
        "_lead", coalesce(column(order_by[0]).cast("double"), lit(math.inf))
    )
    bounds = _estimate_value_bounds(df, row_ranges, row_count)
    in_bounds = [col("_lead").between(low, high) for low, high in bounds]
    skipped_counts = (
        df.filter(~any_of(in_bounds))
        .agg(*(count_if(col("_lead") < low) for low, _ in bounds))
        .first()
    )
    candidates = add_global_row_number(
        df.filter(any_of(in_bounds)), sort_cols, output_col
    )
    row_number = col(output_col) + case_when(
        zip(in_bounds, skipped_counts, strict=True)
    )
    return (
        candidates.withColumn(output_col, row_number)
        .filter(in_row_ranges)
        .drop("_lead")
    )


def _estimate_value_bounds(
    df: DataFrame, row_ranges: Sequence[RowRange], row_count: int
) -> list[tuple[float, float]]:
    """Return ``_lead`` bounds that enclose each row range, with a margin well above the sketch's error bound."""
    margin = 3 * _SKETCH_ERROR * row_count + 2
    endpoints = [
        endpoint
        for first, last in row_ranges
        for endpoint in (first - margin, last + margin)
    ]
    probabilities = [
        min(max(endpoint / max(row_count, 1), 0.0), 1.0) for endpoint in endpoints
    ]
    quantiles = (
        df.approxQuantile("_lead", probabilities, _SKETCH_ERROR) or probabilities
    )
    infinite_bounds = {0.0: -math.inf, 1.0: math.inf}
    return list(
        batched(
            (
                infinite_bounds.get(p, value)
                for p, value in zip(probabilities, quantiles, strict=True)
            ),
            2,
        )
    )


def add_cumulative_weights(
    counts: DataFrame,
    order_by: Sequence[Column | str],
    weight_col: str,
    series: str | None = None,
) -> DataFrame:
    """Add ``rows_before``, the cumulative weight of all preceding values, and ``rows_total``, the total weight.

    ``series`` names a column of small non-negative integers; if given, each series is ranked independently.
    ``order_by`` must have no ties within a series.
    """
    counts = counts.withColumn("_series", col(series) if series else lit(0))
    order_by = ["_series", *order_by]
    blocks = staged(
        counts.orderBy(*order_by).withColumn("_block", spark_partition_id()), "ranked"
    )
    block_sizes, series_sizes = Counter(), Counter()
    for block_id, series_id, size in (
        blocks.groupBy("_block", "_series").agg(F.sum(weight_col)).collect()
    ):
        block_sizes[block_id] += size
        series_sizes[series_id] += size

    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = (
        _prefix_sum_at(block_sizes, col("_block"))
        + F.sum(weight_col).over(running_window)
        - col(weight_col)
    )
    series_start = _prefix_sum_at(series_sizes, col("_series"))
    series_end = _prefix_sum_at(series_sizes, col("_series") + 1)
    ranked = blocks.withColumns(
        {
            "rows_before": weight_before - series_start,
            "rows_total": series_end - series_start,
        }
    )
    return ranked.drop("_series", "_block")


def _prefix_sum_at(sizes: Counter, index: Column) -> Column:
    prefix_sums = accumulate(
        (sizes[i] for i in range(max(sizes, default=0) + 1)), initial=0
    )
    return expr(f"array({', '.join(f'{total}L' for total in prefix_sums)})")[index]


def top_n_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered in ``output_col``, without shuffling a whole key to one task.

    Each task first keeps only its own top rows. Spark does this for small limits; larger ones need an extra window.
    """

    def take_top_n(df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_origin", spark_partition_id()), key, "_origin"
        ).drop("_origin")
    return take_top_n(df, key)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    This is an aggregate rather than a window, so each task reduces its own rows before the shuffle.
    """
    fields = dict.fromkeys(
        [*order_by, *(name for name in df.columns if name not in keys)]
    )
    latest = df.groupBy(*keys).agg(F.max(struct(*map(column, fields))).alias("_newest"))
    return latest.select(*keys, "_newest.*").select(*map(column, df.columns))
