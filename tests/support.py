"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from musterroll.operators import job_history
from musterroll.scale import sieve, skew
from musterroll.sources.schemas import COLUMNS, get_schema_ddl
from musterroll.sources.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths.

    Disables automatic broadcast joins and partition coalescing, and enables pre-filtering and skewed-key splitting.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_PART_ROWS", 5)
        patch.setattr(sieve, "MIN_SIFTED_BYTES", 0)
        patch.setattr(job_history, "MIN_SWEEP_ROWS", 5)
        yield


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run `action` and return its result and the total size in bytes of the new shuffle files left on disk."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    result = action()
    return result, sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


@contextmanager
def failing_writes(table: str, label: str = "") -> Iterator[None]:
    """Inject a mid-write failure into writes to `table`, and assert that the block raises it.

    If `label` is given, only writes to parts whose label contains it fail.
    """
    original_prepare = Warehouse._prepare

    def prepare_with_fault(
        self: Warehouse,
        name: str,
        rows: DataFrame,
        folder: str,
        part: str = "",
        **options: bool,
    ) -> None:
        if name == table and label in part:
            rows = rows.withColumn(
                "_fault", raise_error("The disk is full").cast("int")
            )
        original_prepare(self, name, rows, folder, part, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="The disk is full"
    ):
        patch.setattr(Warehouse, "_prepare", prepare_with_fault)
        yield


def _as_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    rows = list(rows)
    assert all(row.keys() <= COLUMNS[table].keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}),
    )


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_as_arrow(table, rows), get_schema_ddl(table))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(table, rows), path)


def write_extract(
    extract_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write all twelve tables, each as a directory of Parquet files. Tables missing from `tables` are empty."""
    for table in COLUMNS:
        for i in range(files):
            write_rows(
                extract_dir / f"{table}.parquet" / f"{i}.parquet",
                table,
                tables.get(table, ())[i::files],
            )
    return str(extract_dir)


def read_rows(extract_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(extract_dir) / f"{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors do not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, extract_dir: Path | str) -> None:
    """Assert that column names, types and rows match the result of running the query in DuckDB on the same extract."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(extract_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        cursor = connection.execute(query)
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    expected_dtypes = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"\n   got {df.dtypes}\nwanted {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected)
