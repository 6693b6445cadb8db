"""Check that round trips through CSV files and databases preserve every value."""

import csv
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from musterroll.plans import workforce
from musterroll.sources.csv_files import read_csv, write_csv
from musterroll.sources.extract import Extract
from musterroll.sources.schemas import (
    ADDRESSES,
    COLUMNS,
    COMMUNICATIONS,
    EMPLOYEES,
    WORKER_TABLES,
    WORKERS,
)
from musterroll.sources.warehouse import Warehouse
from tests.small_company import TABLES
from tests.support import configured, sort_rows, collect_sorted_rows


def write_worker_files(directory: Path, line_end="\r\n", **tables) -> str:
    for table in WORKER_TABLES:
        with open(
            directory / f"{table}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(name.title() for name in COLUMNS[table])
            writer.writerows(
                [row.get(name) for name in COLUMNS[table]]
                for row in tables.get(table, ())
            )
    return str(directory)


@pytest.mark.parametrize("table", [WORKERS, ADDRESSES, EMPLOYEES])
def test_csv_round_trip_preserves_values(spark, awkward_dir, output_dir, table):
    df = Extract(spark, awkward_dir)[table]
    write_csv(df, output_dir, upper_case_header=True)
    assert collect_sorted_rows(
        read_csv(spark, output_dir, df.schema)
    ) == collect_sorted_rows(df)


def test_read_csv_rejects_mismatched_columns(spark, output_dir):
    write_csv(spark.range(1).selectExpr("id AS a", "id AS b"), output_dir)
    with pytest.raises(ValueError, match="does not name the columns a, c"):
        read_csv(spark, output_dir, "a long, c long")


def test_read_csv_ignores_header_order_case_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "file.csv").write_text("Code,ID\n007,1\n", encoding="utf-8-sig")
    with configured(spark, {"spark.sql.caseSensitive": "true"}):
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path / "file.csv"), "id long, code string")
        ) == [(1, "007")]


def test_csv_round_trip_preserves_special_characters(spark, output_dir):
    values = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product('a ,"\\\r\n#\0', repeat=length)
        ),
    ]
    df = spark.createDataFrame(
        [(value, value, value) for value in values],
        "first string, middle string, last string",
    )
    write_csv(df, output_dir)
    assert collect_sorted_rows(
        read_csv(spark, output_dir, df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_splits_large_file_into_multiple_partitions(spark, tmp_path, line_end):
    values = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product('a ,"\\\r\n#\0', repeat=length)
        ),
    ]
    rows = [(value, value, value) for value in [*values, "x\n" * 30_000]]
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NOTNULL).writerows(
            [("A", "B", "C"), *rows]
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = read_csv(spark, str(tmp_path / "one.csv"), "a string, b string, c string")
        assert df.select(spark_partition_id()).distinct().count() > 1
        assert collect_sorted_rows(df) == sort_rows(rows)


def test_read_csv_fails_on_malformed_record_in_split_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "one.csv"), "a string, b string").collect()


def test_reports_run_on_loaded_tables(spark, tmp_path, output_dir):
    counts = collect_sorted_rows(
        workforce.worker_load_report_run(
            spark, write_worker_files(tmp_path, **TABLES), output_dir
        )
    )
    assert len(counts) == 13
    assert {
        ("worker_directory", 2, 1),
        ("worker_assignments", 3, 6),
        ("assignment_statistics", 1, 0),
    } < set(counts)
    assert collect_sorted_rows(
        Warehouse(spark, output_dir).read("assignment_statistics")
    ) == [("D1", 2, 3, 30.0, 20, 40, 30.0)]
    assert (
        collect_sorted_rows(
            workforce.worker_load_report_run(spark, output_dir, already_loaded=True)
        )
        == counts
    )
