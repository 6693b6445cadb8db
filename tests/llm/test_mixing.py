from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from musterroll.llm import mixing
from musterroll.llm.jobs import source_mixture
from musterroll.llm.mixing import plan_mixture, weights_by_name, round_robin_weights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, source=pa.string())


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(shares_df, targets):
    by_source = defaultdict(list)
    for row in shares_df.collect():
        by_source[row.source].append(row)
        assert row.taken == row.size * row.copies <= 3 * row.size
    assert {
        source: rows[0].target for source, rows in by_source.items()
    } == pytest.approx(targets)
    for source, rows in by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 0.5
        )


def test_redistributes_shortfall_from_small_sources(spark):
    sizes = {"B": 700, "a": 100, "é": 10, None: 190}
    rows = [
        (doc_id, "word", source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    shares_df = plan_mixture(
        make_documents_with_source(spark, rows), round_robin_weights([1, 2, 3])
    ).shares()
    assert_meets_targets(shares_df, {"B": 335, "a": 300, "é": 30, None: 335})


def test_job_meets_source_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_meets_targets(source_mixture(spark, sample_dir), reference_targets(rows))


def test_plans_and_samples_edge_case_rows(spark):
    rows = [
        (doc_id, text, "blank" if doc_id in (1, 2) else ["", None][(doc_id or 0) % 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(make_documents_with_source(spark, rows))
    mixture = plan_mixture(docs, round_robin_weights([1, 2, 3]))
    assert_meets_targets(mixture.shares(), reference_targets(rows))
    assert collect_sorted_rows(mixture.shares(), "doc_id", "size") == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sampled_df = mixture.take(docs)
    assert sampled_df.columns == docs.columns
    planned_copies = collect_sorted_rows(mixture.shares(), "doc_id", "copies")
    assert collect_sorted_rows(sampled_df, "doc_id") == [
        (doc_id,) for doc_id, copies in planned_copies for _ in range(copies)
    ]


def test_samples_are_nested_and_independent_of_partitioning_and_bucket_width(
    spark, as_if_large, monkeypatch
):
    docs = make_documents_with_source(
        spark, [(i, "w " * (1 + i % 5), "abc"[min(i % 6, 2)]) for i in range(900)]
    )
    weighting = weights_by_name({"a": 1, "c": 3})
    mixture = plan_mixture(docs, weighting, budgets=[0.2, 1.0])
    assert_meets_targets(mixture.shares(0.2), {"a": 135, "b": 0, "c": 405})
    small_sample, large_sample = (
        dict(collect_sorted_rows(mixture.shares(budget), "doc_id", "copies"))
        for budget in (0.2, 1.0)
    )
    assert all(small_sample[doc_id] <= large_sample[doc_id] for doc_id in large_sample)

    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    assert (
        dict(
            collect_sorted_rows(
                plan_mixture(docs.repartition(7), weighting).shares(),
                "doc_id",
                "copies",
            )
        )
        == large_sample
    )


def test_oversized_budget_is_capped_at_max_repeats(spark):
    docs = make_documents_with_source(spark, [(1, "a b", "x"), (2, "c", "y")])
    mixture = plan_mixture(docs, round_robin_weights([1]), budgets=[9], max_repeats=2)
    assert collect_sorted_rows(mixture.shares(), "doc_id", "copies") == [(1, 2), (2, 2)]


def test_handles_empty_input(spark):
    docs = make_documents_with_source(spark, [])
    mixture = plan_mixture(docs, round_robin_weights([1, 2, 3]))
    assert mixture.shares().collect() == mixture.take(docs).collect() == []


def test_threshold_sampling_matches_sort_based_reference(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rows = [
        (i, "word " * (1 + i * 7 % 23), ["a", "a", "b", None][i % 4])
        for i in range(400)
    ]
    mixture = plan_mixture(
        make_documents_with_source(spark, rows), round_robin_weights([1, 2, 3])
    )
    expected = []
    sampling_keys = dict(collect_sorted_rows(mixture.sized, "doc_id", "draw"))
    for source, target in reference_targets(rows).items():
        source_docs = sorted(
            (sampling_keys[doc_id], doc_id, len(split_words(text)))
            for doc_id, text, doc_source in rows
            if doc_source == source
        )
        full_passes, remaining_words = divmod(
            int(target + 0.5), sum(size for *_, size in source_docs)
        )
        for _, doc_id, size in source_docs:
            expected.append((doc_id, full_passes + (2 * remaining_words > size)))
            remaining_words -= size
    assert collect_sorted_rows(mixture.shares(), "doc_id", "copies") == sorted(expected)
