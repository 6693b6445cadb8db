import random
from itertools import combinations

import pyarrow as pa
import pytest

from musterroll.llm import jaccard_join, jaccard_tiles
from musterroll.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def extract_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_jaccard_components(rows, similarity=SimilarityConfig()):
    shingle_sets = [
        (doc_id, extract_shingles(text, similarity.width)) for doc_id, text in rows
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(set_a & set_b)
        if (
            100 * overlap >= similarity.percent * (len(set_a) + len(set_b) - overlap)
            and component_ids[id_a] != component_ids[id_b]
        ):
            min_label, max_label = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def generate_near_duplicates(count, seed):
    """Generate documents by making small edits to earlier ones, so many pairs are near the threshold and form chains."""
    rng = random.Random(seed)
    texts = [
        generate_prose(seed + i, num_words).split()
        for i, num_words in enumerate([3, 8, 19, 22, 60, 70, 250])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randrange(len(words) // 6 + 2)] = generate_prose(
            rng.random(), rng.randrange(4)
        ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(100, 10_000), count), map(" ".join, texts), strict=True)
    )


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, "Él y yo"),
        (22, "él y yo"),
        (23, numbered_words(0, 4 + 48)),
        (24, numbered_words(0, 4 + 64)),
        (25, numbered_words(1000, 4 + 48)),
        (26, numbered_words(1000, 4 + 65)),
        (27, f"{generate_prose(1, 3000)} {generate_prose(10, 60_000)}"),
        (-5, generate_prose(13, 25)),
    ]
    result = collect_sorted_rows(
        find_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert result == brute_force_jaccard_components(rows)
    assert {(24, 64, 23), (26, 65, 26), (20, 1, 4), (22, 1, 22), (2, 0, 2)} <= set(
        result
    )


@pytest.mark.parametrize(
    ("similarity", "chunk"), [(SimilarityConfig(), 4), (SimilarityConfig(85, 2), 1000)]
)
def test_components_match_brute_force_regardless_of_chunk_size(
    spark, monkeypatch, similarity, chunk
):
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCUMENTS", chunk)
    rows = generate_near_duplicates(400, seed=chunk) + [
        (20_000 + i, f"{generate_prose(0, 50)} {i % 7}") for i in range(200)
    ]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows), similarity)
    ) == brute_force_jaccard_components(rows, similarity)


def test_prefiltering_keys_and_texts_preserves_components(spark, as_if_large):
    rows = generate_near_duplicates(120, seed=3) + [
        (20_000 + i, generate_prose(500 + i, 40)) for i in range(120)
    ]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_jaccard_components(rows)


def test_similar_pairs_include_all_distinct_set_matches_and_one_pair_per_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CHUNK_DOCUMENTS", 8)
    rows = [*EDGE_CASE_ROWS, *generate_near_duplicates(200, seed=1)]
    canonical_ids, expected = {}, set()
    for doc_id, text in sorted(
        row for row in rows if row[0] is not None and split_words(row[1])
    ):
        if (
            canonical_id := canonical_ids.setdefault(
                frozenset(extract_shingles(text, 5)), doc_id
            )
        ) != doc_id:
            expected.add((canonical_id, doc_id, 1.0))
    for (set_a, id_a), (set_b, id_b) in combinations(canonical_ids.items(), 2):
        if (
            jaccard := len(set_a & set_b)
            / (len(set_a) + len(set_b) - len(set_a & set_b))
        ) >= 0.75:
            expected.add((id_a, id_b, jaccard))
    assert collect_sorted_rows(
        find_similar_pairs(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == sorted(expected)


def test_signatures_prune_candidates_and_each_near_duplicate_needs_one_intersection(
    monkeypatch,
):
    overlap_calls = []
    original_overlap = jaccard_tiles._overlap
    monkeypatch.setattr(
        jaccard_tiles,
        "_overlap",
        lambda *args: overlap_calls.append(args) or original_overlap(*args),
    )
    texts = [f"{generate_prose(0, 100)} {i}" for i in range(200)]
    texts += [f"{generate_prose(0, 60)} {generate_prose(i, 40)}" for i in range(1, 200)]
    roots = jaccard_tiles.Tile(
        jaccard_tiles.members_from_texts(pa.array(texts), SimilarityConfig()),
        SimilarityConfig(),
    ).roots()
    assert roots.tolist() == [0] * 200 + list(range(200, 399))
    assert len(overlap_calls) == 199


def test_drop_duplicates_keeps_one_document_per_component_and_all_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        None,
        1,
        2,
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


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
