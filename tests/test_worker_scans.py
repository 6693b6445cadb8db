"""Check how often the load and reports scan the worker tables, and how they handle skewed, null and duplicate keys."""

import pytest
from pyspark.sql.functions import col, expr, lit, md5

from musterroll.operators import integrity, loading
from musterroll.plans.checks import publish_integrity_audit
from musterroll.plans.run import Run
from musterroll.sources.extract import Extract
from musterroll.sources.schemas import (
    ADDRESSES,
    ASSIGNMENTS,
    COMMUNICATIONS,
    WORKER_TABLES,
    WORKERS,
)
from tests.support import configured, sort_rows, collect_sorted_rows, write_extract

pytestmark = pytest.mark.usefixtures("as_if_large")


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.fixture
def workers(spark):
    return spark.range(0, 500, 1, 4).selectExpr(
        "string(id) AS unique_id", "'A' AS first_name", "'B' AS last_name"
    )


@pytest.fixture
def contacts(spark):
    """Return contacts with a skewed join key: half of the rows belong to one worker."""
    worker_id = expr("string(if(id % 2 = 0, 0, id % 500))").alias("worker_unique_id")
    detail_cols = (
        md5(col("id").cast("string")).alias(name)
        for name in ("unique_id", "contact_type", "contact_value")
    )
    return (
        spark.range(0, 4000, 1, 4)
        .select(worker_id, *detail_cols)
        .withColumns({"primary_flag": lit("Y"), "effective_from": lit("2020-01-01")})
    )


def test_child_table_is_scanned_once_and_aqe_splits_skewed_key(
    spark, workers, contacts, capsys
):
    contacts, rows_read = with_row_counter(contacts)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        joined_df = loading.with_reject_reason(contacts, workers)
        assert len(joined_df.collect()) == rows_read.value == 4000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_skewed_key_is_salted_when_aqe_is_disabled(spark, workers, contacts, capsys):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        loading.with_reject_reason(contacts, workers).explain()
    assert "_part" in capsys.readouterr().out


def test_orphan_and_missing_child_checks_share_scan_with_null_and_duplicate_keys(
    spark, tmp_path, output_dir
):
    # Synthetic rows with intentionally invalid keys.
    address_worker_ids = ["whole", "twice", "twice", "unknown", "unknown", None]
    input_dir = write_extract(
        tmp_path / "input",
        {
            WORKERS: [
                {"unique_id": worker_id}
                for worker_id in ("whole", "twice", "twice", "alone", None)
            ],
            ADDRESSES: [
                {"worker_unique_id": worker_id, "address_type": "HOME"}
                for worker_id in address_worker_ids
            ],
            COMMUNICATIONS: [
                {"worker_unique_id": "whole", "contact_type": "EMAIL"},
                {"worker_unique_id": "twice"},
                {},
            ],
            ASSIGNMENTS: [{"worker_unique_id": "whole", "assignment_number": "1"}],
        },
    )
    tables = Extract(spark, input_dir).tables(WORKER_TABLES)
    run = Run.start(spark, input_dir, output_dir)
    addresses_df, rows_read = with_row_counter(tables[ADDRESSES])
    audit_df = publish_integrity_audit(run, tables | {ADDRESSES: addresses_df})

    orphan_counts = collect_sorted_rows(
        audit_df.filter("check_type = 'orphaned'"), "table_name", "record_count"
    )
    assert (
        orphan_counts
        == collect_sorted_rows(integrity.count_orphans(tables))
        == [(ADDRESSES, 3), (ASSIGNMENTS, 0), (COMMUNICATIONS, 1)]
    )
    expected_missing = [("twice", None, None, 1, 0, 0)] * 2 + [
        ("alone", None, None, 0, 0, 0),
        (None, None, None, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        run.warehouse.read("check_missing_children")
    ) == sort_rows(expected_missing)
    assert collect_sorted_rows(integrity.missing_children(tables)) == sort_rows(
        expected_missing
    )
    expected_rows_read = 3 * len(
        address_worker_ids
    )  # One scan each for the date, field and worker key checks.
    assert rows_read.value == expected_rows_read
