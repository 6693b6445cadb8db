"""Tests that Bloom filtering avoids shuffling most rows while keeping join results exact."""

import pytest
from pyspark.sql.functions import col, when

from musterroll.scale import sieve
from musterroll.scale.sieve import BloomFilter, bloom_filtered_lookup
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

# One row in seven has a null key, and a third of the rest have the hot key 0.
ROWS = [(n, None if n % 7 == 0 else 0 if n % 3 == 0 else n - 3000) for n in range(6000)]
KEYS = range(-3000, 3000, 20)


@pytest.fixture
def rows(spark):
    key = (
        when(col("id") % 7 == 0, None)
        .when(col("id") % 3 == 0, 0)
        .otherwise(col("id") - 3000)
    )
    return spark.range(0, len(ROWS), 1, 4).select(
        col("id").alias("sieve_block"), key.alias("key")
    )


@pytest.fixture
def keys(spark):
    return spark.range(KEYS.start, KEYS.stop, KEYS.step, 2).toDF("key")


def collect_block_keys(df):
    return collect_sorted_rows(df, "sieve_block", "key")


def test_no_false_negatives_and_few_false_positives(rows, keys):
    bloom_filter = BloomFilter(keys)
    hits = collect_block_keys(bloom_filter.hits(rows))
    misses = collect_block_keys(bloom_filter.misses(rows))
    assert sort_rows(hits + misses) == ROWS
    assert not any(key in KEYS for _, key in misses)
    assert len({key for _, key in hits if key not in KEYS}) < 0.03 * len(
        {key for _, key in ROWS}
    )


def test_misses_plan_has_no_shuffle_or_python_udf(rows, keys, capsys):
    BloomFilter(keys).misses(rows).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hash" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BLOCKS": 2}, {"MAX_KEYS": 10}],
    ids=["roomy", "full", "given up"],
)
def test_joins_are_exact_regardless_of_filter_saturation(
    rows, keys, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(sieve, name, value)
    bloom_filter = BloomFilter(keys.union(keys.selectExpr("nullif(key, 20)")))
    assert collect_block_keys(bloom_filter.matching(rows)) == [
        row for row in ROWS if row[1] in KEYS
    ]
    assert collect_block_keys(bloom_filter.without(rows)) == [
        row for row in ROWS if row[1] not in KEYS
    ]


def test_bloom_filtered_lookup_adds_lookup_columns(rows, keys):
    joined_df = bloom_filtered_lookup(
        rows, keys.withColumn("twice", col("key") * 2), "key"
    )
    assert collect_sorted_rows(joined_df, "sieve_block", "twice") == [
        (n, 2 * key) for n, key in ROWS if key in KEYS
    ]


def test_different_key_types_preserve_all_matches(rows, keys):
    bloom_filter = BloomFilter(keys.select(col("key").cast("int")))
    assert collect_block_keys(bloom_filter.matching(rows)) == [
        row for row in ROWS if row[1] in KEYS
    ]


def test_empty_filter_matches_no_rows(rows, keys):
    bloom_filter = BloomFilter(keys.limit(0))
    assert (
        bloom_filter.hits(rows).isEmpty()
        and collect_block_keys(bloom_filter.without(rows)) == ROWS
    )
