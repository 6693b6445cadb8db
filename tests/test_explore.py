"""Tests for the ad-hoc exploration tools with non-default arguments."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, floor, lit, xxhash64

from musterroll.operators import explore as tools
from musterroll.operators.explore import Relation
from musterroll.plans import explore, payroll, review, workforce
from musterroll.sources.extract import Extract, MissingInputError
from musterroll.sources.schemas import (
    ADDRESSES,
    COMMUNICATIONS,
    EMPLOYEES,
    JOBS,
    WORKERS,
)
from musterroll.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, read_rows, collect_sorted_rows


def test_bound_parameters_prevent_sql_injection(spark, awkward_dir):
    assert explore.parameterized_query(
        spark, awkward_dir, values={"dept": "DEP100' OR '1' = '1"}
    ).isEmpty()
    statement = "SELECT last_name FROM Workers WHERE last_name = :name"
    result_df = explore.parameterized_query(
        spark, awkward_dir, statement, {"name": "o ' brien"}
    )
    assert set(collect_sorted_rows(result_df)) == {("o ' brien",)}


@pytest.mark.parametrize(
    "statement",
    ["SELECT * FROM workers WHERE sex = :sex", "SELEC 1", "SELECT * FROM nowhere"],
)
def test_invalid_query_or_unbound_parameter_raises(spark, small_dir, statement):
    with pytest.raises(AnalysisException):
        explore.parameterized_query(spark, small_dir, statement)


def test_query_resolves_tables_only_from_input_dir(spark, small_dir, tmp_path):
    spark.range(3).createOrReplaceTempView(WORKERS)
    assert (
        explore.parameterized_query(spark, small_dir, "SELECT * FROM workers").count()
        > 3
    )
    with pytest.raises(MissingInputError, match=WORKERS):
        explore.parameterized_query(spark, str(tmp_path))
    assert spark.table(WORKERS).count() == 3
    assert spark.catalog.dropTempView(WORKERS)


@pytest.mark.parametrize("too_few_at_first", [False, True])
def test_large_sample_is_exact_and_ranks_only_prefiltered_rows(
    spark, monkeypatch, too_few_at_first
):
    assert tools._entrants(5000) < 5500
    if too_few_at_first:
        monkeypatch.setattr(tools, "_entrants", lambda size: size / 3)
    df = spark.range(200_000)
    lowest_hash_df = df.orderBy(xxhash64(lit(1), lit("all"), "id")).limit(5000)
    expected = [(rank, row.id) for rank, row in enumerate(lowest_hash_df.collect(), 1)]
    assert (
        collect_sorted_rows(
            tools.draw_stratified_sample(df, "id", lit("all"), 5000, 1),
            "draw_number",
            "id",
        )
        == expected
    )


def test_table_exploration_supports_arbitrary_schema(spark, tmp_path, output_dir):
    nan, infinity = float("nan"), float("inf")
    values = {"n": [5, 4, 3, 2, 1], "x": [1, 2, 4, nan, 1], "y": [3, 2, 1, 7, infinity]}
    labels = {"g": ["a", "a", "b", "b", None], "h": ["f", "F", "f", "F", "f"]}
    pq.write_table(pa.table(values | labels), tmp_path / "any.parquet")
    options = {
        "identifiers": ["n"],
        "pivot": ["g", "h", "x"],
        "order": ["n"],
        "offset": 1,
        "page_size": 2,
    }
    result_df = explore.table_exploration_run(
        spark, str(tmp_path), output_dir, "any", sample_size=3, **options
    )
    metrics = {row[:3]: row[3] for row in collect_sorted_rows(result_df)}
    assert len(metrics) == 2 * 8 + 2 + 3
    expected = {
        ("numeric", "x", "value_count"): 4,
        ("numeric", "x", "p50"): 1.5,
        ("numeric", "y", "max_value"): 7,
        ("pearson", "x", "y"): -3 / (2 * 14 / 3) ** 0.5,
        ("spearman", "x", "y"): -1,
        ("pivot", "a", "F"): 2,
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected)
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.read("any_pivot").columns == ["row_label", "F", "f (2)"]
    assert collect_sorted_rows(warehouse.read("any_page"), "row_number", "n") == [
        (2, 2),
        (3, 3),
    ]
    assert warehouse.read("any_sample").select("n").distinct().count() == 3


def test_search_terms_are_literal(spark, awkward_dir):
    hits = explore.explore_search(spark, awkward_dir, term="% _ fl", limit=2).collect()
    assert [hit.address_line1 for hit in hits] == ["50% _ FLAT"] * 2
    assert hits[0].total_matches > 2


@pytest.mark.parametrize("extract", ["awkward_dir", "empty_dir"])
def test_samples_have_exact_sizes_and_match_source_rows(spark, request, extract):
    input_dir = request.getfixturevalue(extract)
    employees = {row["employee_id"]: row for row in read_rows(input_dir, EMPLOYEES)}
    strata = {
        employee_id: ("all", str(row["department_id"]).lower())
        for employee_id, row in employees.items()
    }
    sizes = Counter(stratum for pair in strata.values() for stratum in pair)
    sample = collect_sorted_rows(explore.explore_sample(spark, input_dir))
    draws = {
        stratum: range(1, min(size, 5 if stratum == "all" else 3) + 1)
        for stratum, size in sizes.items()
    }
    assert [row[:3] for row in sample] == sorted(
        (name, draw, sizes[name]) for name in draws for draw in draws[name]
    )
    assert len(
        {(stratum, employee_id) for stratum, _, _, employee_id, _ in sample}
    ) == len(sample)
    for stratum, _, _, employee_id, salary in sample:
        assert stratum in strata[employee_id]
        assert salary == employees[employee_id]["salary"]


def test_sampling_is_deterministic_per_seed_and_unbiased(spark):
    def sample_ids(df, seed):
        return set(
            collect_sorted_rows(
                tools.draw_stratified_sample(df, "id", floor(col("id") / 4), 1, seed),
                "id",
            )
        )

    df = spark.range(8000)
    baseline = sample_ids(df, 1)
    assert baseline == sample_ids(df.orderBy(desc("id")).repartition(5), 1)
    assert len(baseline & sample_ids(df, 2)) == pytest.approx(500, abs=80)
    assert list(
        Counter(row_id % 4 for (row_id,) in baseline).values()
    ) == pytest.approx([500] * 4, abs=80)


def test_pagination_with_fewer_rows_than_page_size(spark):
    pages_df = tools.pages(spark.range(3), ["id"], size=5, offset=11)
    assert collect_sorted_rows(pages_df, "slice_name", "row_number") == [
        *(("head", row_number) for row_number in (1, 2, 3)),
        *(("middle", row_number) for row_number in (2, 3)),
        *(("tail", row_number) for row_number in (1, 2, 3)),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "key",
    [
        "id * 7 % 5003",
        "if(id % 3 = 0, 2500, nullif(id % 4000, 14))",
        "string(id % 900)",
    ],
)
def test_pagination_matches_full_sort(spark, key):
    df = spark.range(5000).selectExpr(f"{key} AS key", "id")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is None, row.key, row.id)
    )
    offsets = {"head": 0, "middle": 2500, "offset": 1234, "tail": 4993}
    assert collect_sorted_rows(tools.pages(df, ["key", "id"], size=7, offset=1234)) == [
        (name, index + 1, *sorted_rows[index])
        for name, start in offsets.items()
        for index in range(start, start + 7)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_foreign_keys_are_followed_in_both_directions(spark, awkward_dir):
    joined_df = explore.explore_join_related(
        spark, awkward_dir, tables=[COMMUNICATIONS, ADDRESSES, WORKERS]
    )
    expected_sql = """
        SELECT c.unique_id AS communications_unique_id, w.sex AS workers_sex, a.city AS addresses_city
        FROM communications c
        LEFT JOIN workers w ON w.unique_id = c.worker_unique_id
        LEFT JOIN addresses a ON a.worker_unique_id = w.unique_id"""
    result_df = joined_df.select(
        "communications_unique_id", "workers_sex", "addresses_city"
    )
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_join_rejects_unrelated_table(spark, small_dir):
    tables = Extract(spark, small_dir).tables([EMPLOYEES, JOBS, WORKERS])
    with pytest.raises(ValueError, match=f"No foreign key leads to {WORKERS}"):
        tools.join_related(tables, [Relation(EMPLOYEES, "job_id", JOBS, "job_id")])


def test_group_means(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('a', 2), ('b', 9), ('b', NULL), ('c', NULL), (NULL, 4) AS t (kind, amount)"
    )
    assert [
        tuple(row)
        for row in tools.compute_group_means(df, "kind", "amount", top=3).collect()
    ] == [
        ("b", 1, 9.0),
        (None, 1, 4.0),
        ("a", 2, 1.5),
    ]


def test_pivoted_means(spark):
    df = spark.sql(
        "VALUES ('a', 'F', 1), ('a', 'F', 2), ('a', 'M', 9), ('b', 'Q', 4) AS t (unit, sex, amount)"
    )
    assert collect_sorted_rows(
        tools.pivot_means(df, "unit", "sex", "FM", "amount")
    ) == [("a", 1.5, 9.0), ("b", None, None)]


def test_custom_salary_bands(spark, awkward_dir):
    salary_count = sum(
        row["salary"] is not None for row in read_rows(awkward_dir, EMPLOYEES)
    )
    counts_df = payroll.salary_band_counts(
        spark, awkward_dir, edges=[-10, 10**12], labels=["any", "none"]
    )
    assert collect_sorted_rows(counts_df) == [("any", 1, salary_count), ("none", 2, 0)]


def test_addresses_as_of_filters_to_given_persons(spark, sample_dir):
    addresses_df = workforce.addresses_as_of(spark, sample_dir)
    subset_df = addresses_df.filter("person_id % 2 = 0")
    assert collect_sorted_rows(
        workforce.addresses_as_of(spark, sample_dir, persons=subset_df.union(subset_df))
    ) == collect_sorted_rows(subset_df)


def test_suggested_numbers_can_be_masked(spark, awkward_dir):
    issues_df = review.consolidated_issues(spark, awkward_dir, mask_suggestions=True)
    suggestions = {
        text.partition(" Suggested: ")[2]
        for (text,) in collect_sorted_rows(issues_df, "issue_description")
    }
    assert {suggestion[1:] for suggestion in suggestions if suggestion} == {"*" * 9}


def test_input_columns_are_preserved_on_name_collision(spark, tmp_path, output_dir):
    columns = [
        "row_number",
        "Stratum",
        "draw_number",
        "stratum_size",
        "_lead",
        "_block",
        "key",
        "row",
    ]
    pq.write_table(
        pa.table({name: [30, 10, 20] for name in columns}), tmp_path / "any.parquet"
    )
    options = {
        "identifiers": columns,
        "pivot": columns[:3],
        "order": ["stratum"],
        "page_size": 2,
    }
    explore.table_exploration_run(spark, str(tmp_path), output_dir, "any", **options)
    warehouse = Warehouse(spark, output_dir)
    assert collect_sorted_rows(warehouse.read("any_page"), *columns, "row_number_") == [
        (*[10] * 8, 1),
        (*[20] * 8, 2),
    ]
    assert collect_sorted_rows(
        warehouse.read("any_sample"), *columns, "stratum_size_"
    ) == [(*[n] * 8, 3) for n in (10, 20, 30)]
