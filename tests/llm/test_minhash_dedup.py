import random
import string
from itertools import combinations

import numpy as np
import pytest

from musterroll.llm import minhash_dedup
from musterroll.llm.minhash_dedup import drop_duplicates, find_duplicates
from musterroll.llm.minhash_lists import InvertedIndex, MinHash, merge_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_dedup(rows: list[tuple], threshold_percent: int = 85) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words((text or "").translate(LOWER))
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[start : start + 5])
                    for start in range(max(len(words) - 4, 1))
                    if words
                },
            )
        )
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if component_ids[id_a] != component_ids[id_b] and 100 * len(
            set_a & set_b
        ) >= threshold_percent * len(set_a | set_b):
            min_label, max_label = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_edge_cases_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, apply_random_edits(generate_prose(10, 60_000), 300, 1)),
        (22, generate_prose(13, 25) + " more"),
        (22, ""),
    ]
    assert collect_sorted_rows(
        find_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == brute_force_dedup(rows)


def test_threshold_is_inclusive_and_matches_cluster_transitively(spark):
    at_threshold = [(1, numbered_words(0, 24)), (2, numbered_words(0, 21))]
    below_threshold = [(3, numbered_words(100, 123)), (4, numbered_words(100, 120))]
    chain = [
        (50 - step, numbered_words(200 + 5 * step, 300 + 5 * step))
        for step in range(30)
    ]
    result = collect_sorted_rows(
        find_duplicates(
            make_documents_df(spark, at_threshold + below_threshold + chain)
        ),
        "doc_id",
        "component_id",
    )
    assert result == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        *((doc_id, 21) for doc_id in range(21, 51)),
    ]


@pytest.mark.parametrize("percent", [75, 85])
def test_oversized_blocks_match_brute_force(spark, as_if_large, monkeypatch, percent):
    monkeypatch.setattr(minhash_dedup, "CHUNK_DOCUMENTS", 12)
    rng = random.Random(percent)
    texts = [
        apply_random_edits(generate_prose(seed % 2, 120), rng.randrange(6), seed)
        for seed in range(160)
    ]
    texts += [
        apply_random_edits(text, 1, seed) for seed, text in enumerate(texts[:60], 500)
    ]
    texts += [
        f"{generate_prose(7, 80)} {generate_prose(seed, seed % 30)}"
        for seed in range(100, 190)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert collect_sorted_rows(
        find_duplicates(make_documents_df(spark, rows), MinHash(percent))
    ) == brute_force_dedup(rows, percent)


def test_drop_duplicates_keeps_all_columns(spark):
    rows = [
        (1, generate_prose(1, 90)),
        (1, generate_prose(1, 90)),
        (2, generate_prose(1, 91)),
        (None, generate_prose(1, 90)),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated = drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [(None,), (1,), (3,)]


def test_empty_input_returns_empty_result_with_expected_schema(spark):
    result = find_duplicates(make_documents_df(spark, []))
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert result.isEmpty()


@pytest.mark.parametrize("union", [20, 400, 3000])
def test_collisions_follow_binomial_distribution_assumed_by_threshold(union):
    minhash = MinHash()
    rng = np.random.default_rng(union)
    collision_counts = []
    for _ in range(1500):
        shingles = rng.integers(0, 2**64, union, np.uint64)
        collision_counts.append(
            (
                minhash.signature(shingles)
                == minhash.signature(shingles[: union * 85 // 100])
            ).sum()
        )
    assert np.mean(collision_counts) == pytest.approx(128 * 0.85, abs=0.4)
    assert np.var(collision_counts) == pytest.approx(128 * 0.85 * 0.15, rel=0.15)
    assert min(collision_counts) > minhash.least_collisions > 64


def test_prefix_filtering_matches_exhaustive_collision_count():
    signatures = np.random.default_rng(0).choice(
        3, (200, 16), p=[0.7, 0.2, 0.1]
    ) * 16 + np.arange(16)
    index = InvertedIndex(signatures, 11)
    candidate_mask = np.ones(200, bool)
    for i, signature in enumerate(signatures):
        expected = np.flatnonzero((signatures == signature).sum(axis=1) >= 11)
        assert index.matches(i, candidate_mask).tolist() == expected.tolist()


def test_large_near_duplicate_cluster_needs_one_index_lookup(monkeypatch):
    lookup_calls = []
    original_matches = InvertedIndex.matches
    monkeypatch.setattr(
        InvertedIndex,
        "matches",
        lambda *args: lookup_calls.append(1) or original_matches(*args),
    )
    shingles = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    shingle_sets = [
        np.append(shingles[:100], unique_shingle) for unique_shingle in shingles[100:]
    ]
    assert not merge_groups(
        shingle_sets, np.arange(300), np.zeros(300), MinHash()
    ).any()
    assert len(lookup_calls) == 1


def test_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError, match="too few"):
        MinHash(percent=50, coordinates=8)
