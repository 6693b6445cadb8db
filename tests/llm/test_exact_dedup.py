from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import unhex

from musterroll.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, large_table_paths, collect_sorted_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        canonical = min(
            members,
            key=lambda member: (-len(member[1]), member[0] is None, member[0] or 0),
        )
        for member in members:
            yield member[0], canonical[0], len(members), member == canonical, sha256(
                normalized_text.encode()
            ).hexdigest()


def test_edge_cases_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ab c"),
        (21, "a  b\nc"),
        (22, " a b c"),
        (23, "AB C"),
        (24, "ab c"),
        (None, "One"),
    ]
    result = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), DigestIndex(spark)
    )
    assert collect_sorted_rows(result) == sort_rows(reference_exact_dedup(rows))


def test_skewed_duplicate_group_is_not_split(spark, as_if_large):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i}") for i in range(600)]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows), DigestIndex(spark))
    ) == sort_rows(reference_exact_dedup(rows))


def test_incremental_batch_is_deduplicated_against_index_idempotently(spark, tmp_path):
    find_exact_duplicates(
        make_documents_df(spark, [(5, "old text"), (6, "other")]),
        DigestIndex(spark, tmp_path / "it's", buckets=4),
    )
    new_batch = make_documents_df(spark, [(1, "old   text"), (2, "new"), (3, "new ")])
    for _ in range(2):
        index = DigestIndex(spark, tmp_path / "it's", buckets=16)
        result = collect_sorted_rows(
            find_exact_duplicates(new_batch, index),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
        assert result == [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
        assert index.buckets == 4
        assert collect_sorted_rows(spark.read.parquet(index.location), "keep_id") == [
            (3,),
            (5,),
            (6,),
        ]
    assert not spark.catalog.listTables(pattern="digest_index*")


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, buckets=4)
    find_exact_duplicates(
        make_documents_df(spark, [(i, str(i)) for i in range(200)]), index
    )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index.opened() as table:
        plan = get_executed_plan(
            index.unseen(
                table, spark.range(9).select(unhex(F.hex("id")).alias("digest"))
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_drop_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs, DigestIndex(spark))
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        3,
        4,
        5,
        6,
        8,
        10,
        11,
        12,
        12,
    ]


def test_drop_duplicates_keeps_same_rows_with_large_table_prefilter(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, *((100 + i, f"text {i % 400}") for i in range(600))],
        )
    )
    baseline = collect_sorted_rows(drop_exact_duplicates(docs, DigestIndex(spark)))
    with large_table_paths(spark):
        assert (
            collect_sorted_rows(drop_exact_duplicates(docs, DigestIndex(spark)))
            == baseline
        )
    assert len(baseline) == 410


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(
            make_documents_df(spark, []), DigestIndex(spark)
        ).collect()
        == []
    )
    assert (
        drop_exact_duplicates(
            make_documents_df(spark, []), DigestIndex(spark)
        ).collect()
        == []
    )
