"""Column expressions for percentages, means and coefficients. All return null on division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, try_divide, when


def percentage(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return 100 * numerator / denominator rounded half up, or null if the denominator is 0.

    Uses decimal division because binary floating point would round a tie such as 1.005 down.
    """
    percent = try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return F.round(percent, decimals).cast("double")


def percent_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return a count as a percentage of the overall or per-partition total. Intended for pre-aggregated rows."""
    return percentage(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def correlation_coefficient(covariance: Column, stddev_product: Column) -> Column:
    """Return the correlation, clamped to [-1, 1] to guard against rounding errors. Null if the denominator is 0."""
    ratio = try_divide(covariance, stddev_product)
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)
