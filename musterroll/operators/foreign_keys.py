"""Foreign key discovery based only on column values.

A single inverted index over all tables maps each value to the set of columns that contain it (Kruse, Papenbrock and
Naumann, 2015). Counting the values per column set gives the overlap of all column pairs at once, so each table is
scanned once and no pairwise joins are needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from musterroll.functions.columns import column, item_at, explode_structs, make_struct
from musterroll.functions.ratios import percentage
from musterroll.operators.explore import Relation, join_related
from musterroll.scale.together import create_single_row_df, union_all

MIN_MATCH_PERCENT = 90.0
# Data types eligible as keys. A column can only reference a column of the same type.
KEY_TYPES = ("bigint", "string")

_LINK_COLUMNS = ("child_table", "child_column", "parent_table", "parent_column")

Tables = Mapping[str, DataFrame]


def discover_foreign_keys(
    tables: Tables, min_percent: float = MIN_MATCH_PERCENT
) -> DataFrame:
    """Return one row per column pair where the parent contains at least ``min_percent`` of the child's distinct values.

    A parent must be its table's first column, or be unique and non-null. Values are compared as stored, and nulls
    never match. ``orphan_rows`` counts child rows whose value is missing from the parent. ``is_best`` marks each
    child's candidate with the most matches, breaking ties by lowest parent cardinality.
    """
    columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype in KEY_TYPES
    ]
    first_col_indices = [
        col_idx
        for col_idx, (table, name) in enumerate(columns)
        if name == tables[table].columns[0]
    ]

    def get_column_stat(side: str, metric: Column) -> Column:
        return F.max(when(col("child") == col("parent"), metric)).over(
            Window.partitionBy(side)
        )

    value_count = col("matched_values")
    row_count = col("matched_rows")
    metadata_cols = {
        "child_values": get_column_stat("child", value_count),
        "child_rows": get_column_stat("child", row_count),
        "parent_values": get_column_stat("parent", value_count),
        "is_key": get_column_stat(
            "parent", ~col("both_null") & (row_count == value_count)
        )
        | col("parent").isin(first_col_indices),
    }
    for side in ("child", "parent"):
        metadata_cols[f"{side}_table"] = item_at(
            [table for table, _ in columns], col(side)
        )
        metadata_cols[f"{side}_column"] = item_at(
            [name for _, name in columns], col(side)
        )
    is_covered = (value_count > 0) & (
        value_count * 100
        >= col("child_values") * lit(min_percent).cast("decimal(12,9)")
    )
    candidates = (
        _compute_column_overlaps(tables, columns)
        .withColumns(metadata_cols)
        .filter("is_key AND child != parent")
        .filter(is_covered)
    )

    rank_window = Window.partitionBy("child").orderBy(
        value_count.desc(), "parent_values", "parent_table", "parent_column"
    )
    orphan_count = col("child_rows") - row_count
    return candidates.select(
        *_LINK_COLUMNS,
        "child_values",
        "parent_values",
        value_count,
        "child_rows",
        orphan_count.alias("orphan_rows"),
        percentage(orphan_count, col("child_rows")).alias("orphan_percentage"),
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def build_spanning_relations(
    candidates: DataFrame, tables: Sequence[str]
) -> list[Relation]:
    """Build a spanning tree of the tables reachable from the first, preferring ``is_best`` keys, then most matches."""
    edges = candidates.filter(
        col("child_table").isin(list(tables)) & col("parent_table").isin(list(tables))
    )
    sorted_edges = edges.orderBy(
        desc("is_best"), desc("matched_values"), "orphan_percentage", *_LINK_COLUMNS
    )
    relations = [
        Relation(*row) for row in sorted_edges.select(*_LINK_COLUMNS).collect()
    ]
    visited, spanning_tree = {tables[0]}, []
    while frontier := [
        rel for rel in relations if (rel.table in visited) != (rel.parent in visited)
    ]:
        spanning_tree.append(frontier[0])
        visited |= {frontier[0].table, frontier[0].parent}
    return spanning_tree


def find_unreachable_tables(
    tables: Sequence[str], relations: Sequence[Relation]
) -> list[str]:
    return [
        table
        for table in tables[1:]
        if not any(table in (rel.table, rel.parent) for rel in relations)
    ]


def left_join_tables(tables: Tables, relations: Sequence[Relation]) -> DataFrame:
    """Left-join the tables, starting from the first. Columns of unreachable tables are filled with nulls."""
    unreachable = find_unreachable_tables(list(tables), relations)
    joined_df = join_related(
        {table: df for table, df in tables.items() if table not in unreachable},
        relations,
    )
    fields = [
        (table, f"{table}_{field.name}", field.dataType)
        for table in tables
        for field in tables[table].schema
    ]
    return joined_df.select(
        *(
            lit(None).cast(dtype).alias(name) if table in unreachable else column(name)
            for table, name, dtype in fields
        )
    )


def _compute_column_overlaps(
    tables: Tables, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per pair of overlapping columns, identified by index, including self-pairs.

    ``matched_values`` counts the shared distinct values, ``matched_rows`` counts the child rows containing them, and
    ``both_null`` indicates whether both columns contain a null.
    """
    null_cols = {dtype: lit(None).cast(dtype) for dtype in KEY_TYPES}
    cells = [
        create_single_row_df(
            next(iter(tables.values())).sparkSession,
            explode_structs([make_struct(child=0, **null_cols)]),
        ).limit(0)
    ]
    for table, df in tables.items():
        table_cols = [
            (col_idx, name)
            for col_idx, (col_table, name) in enumerate(columns)
            if col_table == table
        ]
        dtypes = dict(df.dtypes)
        if table_cols:
            structs = (
                make_struct(child=col_idx, **null_cols | {dtypes[name]: column(name)})
                for col_idx, name in table_cols
            )
            cells.append(df.select(explode_structs(structs)))

    is_null = col("bigint").isNull() & col("string").isNull()
    return (
        union_all(cells)
        .groupBy(*KEY_TYPES, "child")
        .count()
        .groupBy(*KEY_TYPES)
        .agg(sort_array(collect_list(struct("child", "count"))).alias("holders"))
        .select(
            is_null.alias("is_null"),
            col("holders.child").alias("columns"),
            inline("holders"),
        )
        .groupBy("is_null", "columns", "child")
        .agg(
            count_if(~col("is_null")).alias("values"),
            expr("sum(if(is_null, 0, count))").alias("rows"),
        )
        .withColumn("parent", explode("columns"))
        .groupBy("child", "parent")
        .agg(
            F.sum("values").alias("matched_values"),
            F.sum("rows").alias("matched_rows"),
            bool_or("is_null").alias("both_null"),
        )
    )
