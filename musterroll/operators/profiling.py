"""Data profiling for flat tables. Columns are read from the schema; ``tables`` maps table names to DataFrames.

Tables are unpivoted to one row per cell and counted by value, so each table is scanned once regardless of its width,
and partial aggregation collapses heavily skewed values before the shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    call_function,
    ceil,
    coalesce,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    size,
    spark_partition_id,
    split,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from musterroll.functions.columns import (
    column,
    case_when,
    hash_or_null,
    item_at,
    make_struct,
)
from musterroll.functions.ratios import (
    correlation_coefficient,
    percentage,
    percent_of_total,
)
from musterroll.scale.ordering import top_n_per_key, add_cumulative_weights
from musterroll.scale.staging import staged
from musterroll.scale.together import union_all

Tables = Mapping[str, DataFrame]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# A HyperLogLog sketch of 2**15 registers has a standard error of 0.6%.
SKETCH_BITS = 15
MERGE_SALT_BUCKETS = 512


def get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def cells(rows: DataFrame, columns: Sequence[str], dtype: str = "string") -> DataFrame:
    """Unpivot to one row per cell, with the column's zero-based ``position`` in ``columns`` and its ``value``."""
    values = array(*(column(name).cast(dtype) for name in columns)).cast(
        f"array<{dtype}>"
    )
    return rows.select(posexplode(values).alias("position", "value"))


def _column_name(columns: Sequence[str]) -> Column:
    return item_at(columns, F.col("position")).alias("column_name")


def _profile_each_table(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def _aggregate_per_column(
    rows: DataFrame, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with the fields of the aggregate struct from ``agg_fn``, even for an empty table."""
    metrics = rows.agg(
        array(*(agg_fn(column(name)) for name in rows.columns)).alias("measures")
    )
    exploded = metrics.select(posexplode("measures").alias("position", "measure"))
    return exploded.select(_column_name(rows.columns), "measure.*")


def build_table_inventory(tables: Tables) -> DataFrame:
    """Count each table's rows, distinct rows, distinct keys (values of the first column) and columns.

    Keys are counted first. Unique keys rule out duplicate rows, in which case the other columns are never read.
    """

    def count_keys(rows: DataFrame) -> DataFrame:
        distinct_keys = count_distinct(column(rows.columns[0])).alias("distinct_keys")
        return rows.agg(
            F.count("*").alias("row_count"),
            distinct_keys,
            lit(len(rows.columns)).alias("column_count"),
        )

    counts = staged(_profile_each_table(tables, count_keys), "key-counts")
    has_unique_keys = F.col("row_count") == F.col("distinct_keys")
    distinct_count_cases = [
        (
            F.col("table_name") == table,
            tables[table].distinct().agg(F.count("*")).scalar(),
        )
        for (table,) in counts.filter(~has_unique_keys).select("table_name").collect()
    ]
    distinct_rows = case_when(
        [(has_unique_keys, F.col("row_count")), *distinct_count_cases]
    ).alias("distinct_rows")
    return counts.select(
        "table_name", "row_count", distinct_rows, "distinct_keys", "column_count"
    )


def compute_key_coverage(
    tables: Tables, key: str, column_by_table: Mapping[str, str]
) -> DataFrame:
    """Count each child table's rows, distinct parent keys in ``key``, and distinct values of one other column."""
    return union_all(
        tables[table].agg(
            lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct(key).alias("distinct_parents"),
            lit(column_name).alias("column_name"),
            count_distinct(column_name).alias("distinct_values"),
        )
        for table, column_name in column_by_table.items()
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's type, null count, exact distinct count and, for strings, min/mean/median/max length."""
    return _profile_each_table(tables, _profile_table_columns)


def _profile_table_columns(rows: DataFrame) -> DataFrame:
    count, length = F.col("count"), F.col("length")
    length_counts = (
        cells(rows, rows.columns)
        .groupBy("position", "value")
        .count()
        .groupBy("position", F.length("value").alias("length"))
        .agg(F.sum(count).alias("count"), F.count("value").alias("values"))
    )
    # A row of zeros for each column keeps it in the profile even if the table is empty.
    zero_counts = rows.sparkSession.range(0, len(rows.columns), 1, 1).select(
        F.col("id").cast("int").alias("position"),
        lit(0).alias("count"),
        lit(0).alias("values"),
    )
    data_type = item_at([dtype for _, dtype in rows.dtypes], F.col("position"))
    string_length = when(data_type == "string", length)
    total_rows = F.sum(count)
    null_count = F.sum(when(length.isNull(), count))
    return (
        length_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            _column_name(rows.columns),
            (F.col("position") + 1).alias("ordinal_position"),
            data_type.alias("data_type"),
            total_rows.alias("total_rows"),
            null_count.alias("null_count"),
            percentage(null_count, total_rows).alias("null_percentage"),
            F.sum("values").alias("distinct_count"),
            F.min(string_length).alias("min_length"),
            try_divide(F.sum(string_length * count), total_rows - null_count).alias(
                "mean_length"
            ),
            percentile(string_length, 0.5, count).alias("median_length"),
            F.max(string_length).alias("max_length"),
        )
        .drop("position")
    )


def get_top_values(tables: Tables, limit: int = 10) -> DataFrame:
    """Return each string column's most frequent non-null values, with their percentage of its non-null rows."""

    def rank_values(rows: DataFrame) -> DataFrame:
        string_columns = get_string_columns(rows)
        counts = (
            cells(rows, string_columns).dropna().groupBy("position", "value").count()
        )
        totals = counts.groupBy("position").agg(F.sum("count").alias("total"))
        top_values = top_n_per_key(
            counts, "position", [desc("count"), "value"], limit, "value_rank"
        )
        return top_values.join(totals, "position").select(
            _column_name(string_columns),
            "value_rank",
            F.col("value").alias("column_value"),
            F.col("count").alias("value_count"),
            percentage(F.col("count"), F.col("total")).alias("percentage"),
        )

    return _profile_each_table(tables, rank_values)


def count_characters(tables: Tables) -> DataFrame:
    """Count, per string column, the occurrences of each Unicode code point and the values that contain it."""

    def count_code_points(rows: DataFrame) -> DataFrame:
        string_columns = get_string_columns(rows)
        char_arrays = (
            cells(rows, string_columns)
            .filter(F.col("value") != "")
            .select("position", split("value", "").alias("all"))
        )
        # Explode all of a value's characters followed by its distinct characters, to get both counts in one pass.
        exploded_chars = posexplode(concat("all", array_distinct("all"))).alias(
            "index", "character"
        )
        is_occurrence = F.col("index") < F.col("length")
        return (
            char_arrays.withColumn("length", size("all"))
            .select("position", "length", exploded_chars)
            .groupBy("position", F.ascii("character").alias("code_point"))
            .agg(
                count_if(is_occurrence).alias("occurrence_count"),
                count_if(~is_occurrence).alias("value_count"),
            )
            .select(
                _column_name(string_columns),
                "code_point",
                "occurrence_count",
                "value_count",
            )
        )

    return _profile_each_table(tables, count_code_points)


def numeric_summary(rows: DataFrame) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles per column of an all-numeric table.

    Spark's exact percentile holds all of a column's values in one task. Instead, this ranks the distinct values
    across the cluster and interpolates between the two values on either side of each quartile.
    """
    counts = (
        cells(rows, rows.columns, "double")
        .dropna()
        .groupBy("position", "value")
        .count()
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("rows_total") - 1) * probability
        lower, upper = (
            F.max(when(F.col("rows_before") <= round_fn(rank), F.col("value")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(rank - floor(rank))

    quartiles = (
        add_cumulative_weights(counts, ["value"], "count", series="position")
        .groupBy(_column_name(rows.columns))
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )

    def compute_stats(col: Column) -> Column:
        value = col.cast("double")
        return struct(
            F.count(value).alias("value_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        _aggregate_per_column(rows, compute_stats)
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "stddev_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def _count_null_patterns(rows: DataFrame) -> DataFrame:
    """Return one row per combination of null columns, with ``nulls`` (one boolean per column) and ``row_count``."""
    null_flags = {
        f"null{index}": column(name).isNull() for index, name in enumerate(rows.columns)
    }
    counts = rows.groupBy(
        *(flag.alias(name) for name, flag in null_flags.items())
    ).count()
    return counts.select(
        array(*null_flags).alias("nulls"), F.col("count").alias("row_count")
    )


def profile_null_patterns(tables: Tables) -> DataFrame:
    """Return the count and percentage of rows for each combination of null columns."""

    def summarize_patterns(rows: DataFrame) -> DataFrame:
        null_columns = F.filter(
            lit(rows.columns), lambda _, index: F.col("nulls")[index]
        )
        return _count_null_patterns(rows).select(
            array_join(null_columns, ",").alias("missing_columns"),
            size(null_columns).alias("missing_count"),
            "row_count",
        )

    return _profile_each_table(tables, summarize_patterns).withColumn(
        "percentage", percent_of_total("row_count", "table_name")
    )


def compute_null_correlations(rows: DataFrame) -> DataFrame:
    """Compute the nullity correlation of each column pair, excluding columns that are always or never null."""
    null_flags = explode(map_from_arrays(lit(rows.columns), "nulls"))
    null_a, null_b = F.col("null_a"), F.col("null_b")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, F.col("row_count")).otherwise(0))

    both = count_where(null_a & null_b)
    neither = count_where(~null_a & ~null_b).cast("double")
    only_a = count_where(null_a & ~null_b).cast("double")
    only_b = count_where(~null_a & null_b).cast("double")
    denominator = sqrt((both + only_a) * (neither + only_b)) * sqrt(
        (both + only_b) * (neither + only_a)
    )
    return (
        _count_null_patterns(rows)
        .select("*", null_flags.alias("column_a", "null_a"))
        .select("*", null_flags.alias("column_b", "null_b"))
        .filter(F.col("column_a") < F.col("column_b"))
        .groupBy("column_a", "column_b")
        .agg(
            both.alias("both_missing"),
            correlation_coefficient(
                both * neither - only_a * only_b, denominator
            ).alias("correlation"),
        )
        .dropna()
    )


def _with_merge_salt(rows: DataFrame) -> DataFrame:
    """Add the salt column ``lane``. Sketches are merged per salt bucket first, so no single task merges them all."""
    return rows.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)


def estimate_distinct(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count in a single scan."""

    def build_sketch(hash_col: str) -> Column:
        return struct(
            F.count(hash_col).alias("filled"),
            hll_sketch_agg(hash_col, SKETCH_BITS).alias("sketch"),
        )

    def merge_sketches(partial_agg: Column) -> Column:
        non_null_count = coalesce(F.sum(partial_agg["filled"]), lit(0))
        return make_struct(
            non_null_count=non_null_count,
            approx_distinct=hll_sketch_estimate(hll_union_agg(partial_agg["sketch"])),
        )

    def estimate_cardinality(rows: DataFrame) -> DataFrame:
        # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise ignore.
        hashes = rows.select(
            *(
                hash_or_null(column(name)).alias(f"hash{index}")
                for index, name in enumerate(rows.columns)
            )
        )
        partial_sketches = (
            _with_merge_salt(hashes)
            .groupBy("lane")
            .agg(*map(build_sketch, hashes.columns))
        )
        return _aggregate_per_column(
            partial_sketches.drop("lane").toDF(*rows.columns), merge_sketches
        )

    return _profile_each_table(tables, estimate_cardinality)


def compute_group_quartiles(
    rows: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the count, min, max and discrete (nearest-rank) quartiles of ``value_col`` for each group.

    Intended for low-cardinality values, such as days. Their frequency counts are as compact as a sketch but exact,
    and the aggregation of a large group is distributed across many tasks.
    """
    counts = (
        rows.filter(column(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    window = Window.partitionBy(group_col)
    cumulative_fraction = F.sum("count").over(window.orderBy(value_col)) / F.sum(
        "count"
    ).over(window)
    quartiles = {
        name: F.min(when(F.col("reached") >= probability, column(value_col)))
        for name, probability in QUARTILES.items()
    }
    stats = {"min": F.min(value_col), **quartiles, "max": F.max(value_col)}
    return (
        counts.withColumn("reached", cumulative_fraction)
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("value_count"),
            *(expr.alias(f"{name}_{value_col}") for name, expr in stats.items()),
        )
    )


def find_frequent_values(tables: Tables, min_support: float = 0.002) -> DataFrame:
    """Find values that make up at least ``min_support`` of a column's non-null rows, in one scan with no shuffle by value.

    Values below half of ``min_support`` are never reported. Counts come from a frequent-items sketch, with a
    frequency error below one fifth of ``min_support``.
    """
    k = lit(math.ceil(2 / min_support))
    max_items_tracked = lit(math.ceil(20 / min_support))
    sketch = call_function("approx_top_k_accumulate", F.col("value"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = call_function("approx_top_k_estimate", F.col("sketch"), k)

    def find_heavy_hitters(rows: DataFrame) -> DataFrame:
        return (
            _with_merge_salt(cells(rows, rows.columns).dropna())
            .groupBy("position", "lane")
            .agg(F.count("*").alias("filled"), sketch.alias("sketch"))
            .groupBy("position")
            .agg(F.sum("filled").alias("non_null_count"), merged_sketch.alias("sketch"))
            .select("position", "non_null_count", inline(top_k))
            .filter(F.col("count") >= F.col("non_null_count") * (0.75 * min_support))
            .select(
                _column_name(rows.columns),
                F.col("item").alias("column_value"),
                F.col("count").alias("approx_count"),
                "non_null_count",
            )
        )

    return _profile_each_table(tables, find_heavy_hitters)
