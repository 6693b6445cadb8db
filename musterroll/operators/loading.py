"""Parse raw worker file data into typed rows and enforce key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from musterroll.functions.columns import any_of, sum_of
from musterroll.functions.dates import parse_iso_date
from musterroll.functions.text import NULL_MARKERS
from musterroll.scale.skew import lookup
from musterroll.sources.schemas import WORKER_DATE_COLUMNS

REJECT_REASON_COLUMN = "reject_reason"


def _normalize_nulls(col_name: str) -> Column:
    return when(~col(col_name).isin(*NULL_MARKERS), col(col_name))


def with_reject_reason(df: DataFrame, workers: DataFrame | None = None) -> DataFrame:
    """Add ``reject_reason``: ``bad_date`` if a date fails to parse, else ``no_worker`` if unmatched in ``workers``."""
    date_cols = [name for name in df.columns if name in WORKER_DATE_COLUMNS]
    reason = when(
        any_of(
            _normalize_nulls(name).isNotNull() & parse_iso_date(col(name)).isNull()
            for name in date_cols
        ),
        "bad_date",
    )
    if workers is None:
        return df.withColumn(REJECT_REASON_COLUMN, reason)
    worker_ids = workers.select(
        col("unique_id").alias("_worker"), lit(True).alias("_known")
    )
    joined = lookup(
        df.withColumn("_worker", _normalize_nulls("worker_unique_id")),
        worker_ids,
        "_worker",
        plain=True,
    )
    return joined.select(
        *df.columns,
        reason.when(col("_known").isNull(), "no_worker").alias(REJECT_REASON_COLUMN)
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return rows with no reject reason, parsing dates and converting null markers. Other strings are unchanged."""
    parsed_cols = {
        name: (
            parse_iso_date(col(name))
            if name in WORKER_DATE_COLUMNS
            else _normalize_nulls(name)
        )
        for name in validated.columns
        if name not in ("unique_id", REJECT_REASON_COLUMN)
    }
    return (
        validated.filter(col(REJECT_REASON_COLUMN).isNull())
        .drop(REJECT_REASON_COLUMN)
        .withColumns(parsed_cols)
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rows with a reject reason, preserving their raw values."""
    return validated.filter(col(REJECT_REASON_COLUMN).isNotNull())


def find_invalid_keys(df: DataFrame) -> DataFrame:
    """Return null or duplicate ``unique_id`` values in sorted order."""
    counts = df.groupBy("unique_id").count()
    return counts.filter((col("count") > 1) | col("unique_id").isNull()).orderBy(
        "unique_id"
    )


def summarize_load(table: str, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row that reconciles a file's row counts and profiles the loaded rows."""
    worker_id_col = (
        "worker_unique_id" if "worker_unique_id" in loaded.columns else "unique_id"
    )
    null_count = sum_of(col(name).isNull().cast("int") for name in loaded.columns)
    row_stats = loaded.select(
        col(worker_id_col).alias("worker"),
        null_count.alias("nulls"),
        "effective_from",
        "effective_to",
    )
    reason = col(REJECT_REASON_COLUMN)
    return row_stats.unionByName(rejected.select(reason), allowMissingColumns=True).agg(
        lit(table).alias("table_name"),
        count("*").alias("rows_read"),
        count_if(reason.isNull()).alias("rows_loaded"),
        count_if(reason == "bad_date").alias("bad_date_rows"),
        count_if(reason == "no_worker").alias("no_worker_rows"),
        count_distinct("worker").alias("unique_workers"),
        coalesce(F.sum("nulls"), lit(0)).alias("null_cells"),
        F.min("effective_from").alias("earliest_from"),
        F.max("effective_to").alias("latest_to"),
    )
