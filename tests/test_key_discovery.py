"""Tests for inferring unique keys, foreign keys and majority-vote corrections from the data alone."""

import random
from itertools import combinations
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterroll.definitions import load_sql
from musterroll.operators import unique_keys
from musterroll.operators.majority_repair import suggest_counties
from musterroll.plans import discovery
from musterroll.sources.schemas import PERSON_ADDRESSES
from tests.support import (
    assert_matches_sql,
    make_table_df,
    sort_rows,
    read_rows,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def brute_force_keys(rows: list[dict]) -> tuple[list[tuple], int]:
    """Find minimal keys by checking every column set, smallest first, against the agree set of each row pair."""
    columns = list(rows[0])
    codes = pd.DataFrame(
        {
            name: pd.factorize(pd.Series([repr(row[name]) for row in rows]))[0]
            for name in columns
        }
    )
    codes, bits = codes.drop_duplicates().to_numpy(), [
        1 << position for position in range(len(columns))
    ]
    agree_sets = {
        agree_set
        for i, row in enumerate(codes)
        for agree_set in ((codes[:i] == row) @ bits).tolist()
    }
    agree_sets, keys = sorted(agree_sets, key=int.bit_count, reverse=True), []
    for size in range(1, len(columns) + 1):
        for candidate in map(sum, combinations(bits, size)):
            if all(key & ~candidate for key in keys) and all(
                candidate & ~agree_set for agree_set in agree_sets
            ):
                keys.append(candidate)
    return [
        tuple(name for name, bit in zip(columns, bits, strict=True) if key & bit)
        for key in keys
    ], len(codes)


def test_person_table_keys_match_brute_force(spark, small_dir):
    result_df = discovery.unique_key_discovery(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        "bigint",
    ]
    reference = {
        table: brute_force_keys(read_rows(small_dir, table))
        for (table,) in set(collect_sorted_rows(result_df, "table_name"))
    }
    expected = [
        (table, ",".join(key), len(key), total)
        for table, (keys, total) in reference.items()
        for key in keys
    ]
    assert len(reference) == 5 and collect_sorted_rows(result_df) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_finds_wide_composite_keys_with_nulls_blanks_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(unique_keys, "CANDIDATES_PER_PASS", 5)
    rng = random.Random(5)
    columns = ["id", "a.b", "`c`", "first", "hash", "c0", "count"]
    rows = [
        {name: rng.choice([None, "", " ", "a", "A"]) for name in columns}
        for _ in range(60)
    ] * 2
    expected = brute_force_keys(rows)
    assert (
        unique_keys.minimal_keys(spark.createDataFrame(pa.Table.from_pylist(rows)))
        == expected
    )
    assert max(map(len, expected[0])) > 4


@pytest.mark.usefixtures("as_if_large")
def test_single_duplicate_missed_by_sampling_invalidates_key(spark, monkeypatch):
    monkeypatch.setattr(unique_keys, "TRIAL_ROWS", 20)
    rows = [
        {"serial": n, "badge": n if n != 701 else 13, "site": n % 30, "desk": n // 30}
        for n in range(900)
    ]
    expected = brute_force_keys(rows)
    assert (
        unique_keys.minimal_keys(spark.createDataFrame(pa.Table.from_pylist(rows)))
        == expected
    )
    assert ("badge",) not in expected[0] and ("badge", "site") in expected[0]


def test_keys_with_common_column_share_one_shuffle(spark):
    flag_cols = [f"flag{n}" for n in range(30)]
    df = spark.range(10_000).selectExpr(
        "id div 2 AS person", *(f"id % 2 AS {name}" for name in flag_cols)
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: unique_keys.minimal_keys(df)
    )
    assert actual == ([("person", name) for name in flag_cols], 10_000)
    naive_shuffle_bytes = (
        8 * 10_000 * len(flag_cols)
    )  # One 8-byte hash per row and key.
    assert shuffle_bytes < naive_shuffle_bytes


@pytest.mark.usefixtures("as_if_large")
def test_detects_single_duplicates_in_buckets_and_heavy_hitters(spark):
    rows = [
        {
            "person": n // 300 or None,
            **{f"turn{i}": n % 300 for i in range(9)},
            "rate": float("nan"),
        }
        for n in range(6000)
        if n < 300 or n % 300 < 40
    ]
    rows[250]["turn1"], rows[-1]["turn2"] = 251, 0
    expected = brute_force_keys(rows)
    assert (
        unique_keys.minimal_keys(spark.createDataFrame(pa.Table.from_pylist(rows * 2)))
        == expected
    )
    assert ("person", "turn0") in expected[0] and not {
        ("person", "turn1"),
        ("person", "turn2"),
    } & set(expected[0])


@pytest.mark.parametrize(
    ("size", "keys"), [(1000, [("serial",)]), (1001, [("serial", "flag")])]
)
def test_staged_rows_are_scanned_only_twice_with_at_most_one_duplicate_pair(
    spark, monkeypatch, size, keys
):
    rows_read = spark.sparkContext.accumulator(0)
    original_stage = unique_keys.staged_and_measured

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def stage_and_count(df, purpose, measure):
        df, metrics = original_stage(df, purpose, measure)
        return (
            df.mapInArrow(count_rows, df.schema) if purpose == "rows" else df
        ), metrics

    monkeypatch.setattr(unique_keys, "staged_and_measured", stage_and_count)
    df = spark.range(size).selectExpr(
        "nullif(id % 1000, 0) AS serial", "nullif(id % 3, 0) AS flag", "'' AS note"
    )
    assert unique_keys.minimal_keys(df.union(df)) == (keys, size)
    assert rows_read.value == 2 * size


@pytest.mark.parametrize("differences", [1, 64])
def test_keys_are_exact_when_collected_differences_are_capped(
    spark, monkeypatch, differences
):
    monkeypatch.setattr(unique_keys, "DIFFERENCES_PER_CANDIDATE", differences)
    rng = random.Random(8)
    rows = [
        {
            "pair": n // 2,
            "trio": n // 3,
            **{name: rng.choice([None, 1]) for name in "abcd"},
        }
        for n in range(18)
    ]
    assert unique_keys.minimal_keys(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ) == brute_force_keys(rows)


def test_rows_validated_by_pivot_are_excluded_from_batched_hash_matches(spark):
    df = spark.range(100).selectExpr("id AS c0", "id AS c1", "id")
    checked_pivots = {0: unique_keys.HeavyHitters(0, [], 0)}
    assert unique_keys._find_hash_match_groups(
        df, [frozenset([0]), frozenset([1])], 1, 1, checked_pivots
    ).isEmpty()


def test_no_keys_reported_for_fewer_than_two_distinct_rows(spark):
    assert unique_keys.build_key_report(
        {"none": spark.range(0), "copies": spark.range(3).selectExpr("1 AS id")}
    ).isEmpty()


def test_worker_tables_are_joined_on_inferred_foreign_keys(
    spark, sample_dir, output_dir
):
    foreign_keys_df = discovery.foreign_key_discovery(
        spark, sample_dir, output_dir
    ).where("is_best")
    parent_by_child = {
        row[:2]: row[2:4] for row in collect_sorted_rows(foreign_keys_df)
    }
    for child in ("addresses", "assignments", "communications"):
        assert parent_by_child[child, "worker_unique_id"] == ("workers", "unique_id")
    assert parent_by_child["per_addresses", "person_id"] == (
        "per_all_people_f",
        "person_id",
    )
    joined_df = spark.read.parquet(f"{output_dir}/joined_tables")
    assert_matches_sql(joined_df, load_sql("explore_join_related"), sample_dir)


def test_foreign_keys_of_arbitrary_tables_match_hand_computed_results(
    spark, tmp_path, output_dir
):
    tables = {
        "sites": {
            "no": [*range(9), 0],
            "site.code": [*"abcdefghij"],
            "label": [*"abcdefghi", None],
        },
        "visits": {
            "hours": [1.5] * 13,
            "at": [*range(10), 9, 0, None],
            "as_text": [*"012345678", *"0000"],
        },
        "notes": {"size": [0.5, 1.0], "about": ["a", "A"]},
    }
    for table, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{table}.parquet")
    for threshold_pct in (50, 90):
        discovery.foreign_key_discovery(
            spark, str(tmp_path), output_dir, list(tables), list(tables), threshold_pct
        )
    assert sorted(
        tuple(row.values())
        for row in pq.read_table(Path(output_dir, "foreign_keys")).to_pylist()
    ) == [
        ("sites", "label", "sites", "site.code", 9, 10, 9, 9, 0, 0.0, True),
        ("visits", "at", "sites", "no", 10, 9, 9, 12, 2, 16.67, True),
    ]
    joined = pq.read_table(Path(output_dir, "joined_tables"))
    assert (
        joined["sites_no"] == joined["visits_at"]
        and len(joined) == joined["notes_about"].null_count == 12
    )


def test_county_majority_vote_matches_hand_computed_results(spark):
    locations = [("Bath", "Avon")] * 3 + [
        ("BATH", "avon"),
        ("bath", "  "),
        (None, None),
    ]
    locations += [
        ("Tie", "A"),
        ("Tie", "A"),
        ("Tie", "B"),
        ("Tie", None),
        ("Lone", "A"),
        ("Lone", None),
    ]
    rows = [
        {"address_id": n, "town_or_city": town, "region_1": county}
        for n, (town, county) in enumerate(locations)
    ]
    assert collect_sorted_rows(
        suggest_counties(make_table_df(spark, PERSON_ADDRESSES, rows))
    ) == [
        (3, "BATH", "avon", "Avon", "DIFFERENT", 3, 4, 0.6),
        (4, "bath", "  ", "Avon", "MISSING", 3, 4, 0.6),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_injected_county_errors_are_corrected_with_high_precision_and_recall(spark):
    # Synthetic data: 20% of county values are deliberately corrupted, and every tenth town spans two counties.
    rng, ground_truth, rows = random.Random(8), {}, []
    for address_id in range(6000):
        town = rng.choice([1, rng.randrange(300), rng.randrange(300)])
        ground_truth[address_id] = (
            f"County {town % 40 + (town % 10 == 0 and address_id % 2)}"
        )
        corrupted = rng.choice(
            [None, ground_truth[address_id].upper(), f"County {rng.randrange(40)}"]
        )
        county = corrupted if rng.random() < 0.2 else ground_truth[address_id]
        rows.append(
            {
                "address_id": address_id,
                "town_or_city": f"Town {town}",
                "region_1": county,
            }
        )
    suggestions = collect_sorted_rows(
        suggest_counties(make_table_df(spark, PERSON_ADDRESSES, rows)),
        "address_id",
        "suggested_county",
    )
    num_correct = sum(
        ground_truth[address_id] == county for address_id, county in suggestions
    )
    assert num_correct / len(suggestions) > 0.95
    assert (
        num_correct
        / sum(row["region_1"] != ground_truth[row["address_id"]] for row in rows)
        > 0.85
    )
