import random
import re
import string
from collections import Counter, defaultdict
from contextlib import nullcontext

import pyarrow as pa
import pytest

from musterroll.llm import collocations
from musterroll.llm.collocations import PhraseRules, score_phrases, top_collocations
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows, measure_shuffle_bytes

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_collocations(
    rows: list[tuple], rules: PhraseRules, top_k: int
) -> list[tuple]:
    """Return the top collocations per language by counting n-grams of each length independently."""
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(re.findall(r"[^\x20\x09]+", segment), rules.max_words)
            )
    result = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        candidates = {
            ngram
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= rules.min_count
        }
        subsumed = {
            subphrase
            for ngram in candidates
            for subphrase in extract_ngrams(ngram, len(ngram) - 1)
            if 100 * counts[ngram] >= 80 * counts[subphrase]
        }
        scored = []
        for ngram in candidates - subsumed:
            splits = [
                (counts[ngram[:i]], counts[ngram[i:]]) for i in range(1, len(ngram))
            ]
            score, _, split_counts = min(
                (2_000_000 * counts[ngram] // sum(split_counts), i, split_counts)
                for i, split_counts in enumerate(splits)
            )
            scored.append(
                (" ".join(ngram), counts[ngram], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sort_rows(result)


def extract_ngrams(words, max_n: int) -> list[tuple]:
    return [
        tuple(words[start : start + n])
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    ]


CORPUS = [
    *(
        (doc_id, text, [None, "en", "und", ""][i % 4])
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS * 2)
    ),
    *(
        (
            seed,
            f"{generate_prose(seed, 30)}, New\tYork  City {generate_prose(seed, 9)}! new york\nÉ ｚ; 🙂 é\x0bha ha ha ha ha",
            "fr",
        )
        for seed in range(9)
    ),
    (50, "city", "fr"),
    (51, "..., !", "de"),
]


@pytest.mark.parametrize(
    ("rules", "top"),
    [(PhraseRules(4, 3), 2000), (PhraseRules(3, 1), 40), (PhraseRules(5, 9), 9)],
)
def test_collocations_match_brute_force(spark, as_if_large, rules, top):
    docs = with_conflicting_columns(make_documents_df(spark, CORPUS, lang=pa.string()))
    assert collect_sorted_rows(
        top_collocations(docs, rules, top)
    ) == brute_force_collocations(CORPUS, rules, top)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MAX_FILTER_CELLS", 1)
    rules = PhraseRules(min_count=5)
    result = top_collocations(make_documents_df(spark, CORPUS, lang=pa.string()), rules)
    assert collect_sorted_rows(result) == brute_force_collocations(CORPUS, rules, 2000)


def test_rare_ngrams_of_frequent_bigrams_are_not_shuffled_as_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(collocations, "freeing_shuffles", nullcontext)
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(50)]
    rules = PhraseRules(min_count=20)
    rows = [(i, " ".join(rng.choices(vocabulary, k=1000)), "en") for i in range(100)]
    docs = make_documents_df(spark, rows, lang=pa.string()).coalesce(1)
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(top_collocations(docs, rules))
    )
    assert result == brute_force_collocations(rows, rules, 2000)
    max_shuffle_bytes = 24 * 100 * 1000  # Three 8-byte hashes per word.
    assert shuffle_bytes < max_shuffle_bytes


@pytest.mark.parametrize("max_words", [2, 3, 6])
def test_finds_phrase_at_min_count_among_null_short_and_duplicate_rows(
    spark, max_words
):
    texts = [
        None,
        "",
        "a",
        "a b",
        "b c",
        "a b c d",
        "c d e",
        "a b. c d e",
        "x b c d e f",
    ]
    rows = [(1, text, lang) for text in texts for lang in (None, "und", "en")]
    rules = PhraseRules(max_words, 2)
    result = top_collocations(
        make_documents_df(spark, rows, lang=pa.string()).repartition(len(rows)), rules
    )
    assert collect_sorted_rows(result) == brute_force_collocations(rows, rules, 2000)


def test_collocations_match_hand_computed_example(spark):
    rows = [(1, "Ice cream cone. " * 4 + "ice cream, ice, hot dog; hot dog", None)]
    assert collect_sorted_rows(
        top_collocations(
            make_documents_df(spark, rows, lang=pa.string()), PhraseRules(min_count=2)
        )
    ) == [
        ("und", 1, "hot dog", 2, 2, 2, 19, 1_000_000),
        ("und", 2, "ice cream cone", 4, 6, 4, 19, 800_000),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**61 + 1
    left_count = 2**62 + 3
    right_count = 2**62 + 5
    rows = [
        ("en", [], 2**63 - 1),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    counts = table(
        spark,
        rows,
        pa.schema(
            {"lang": pa.string(), "words": pa.list_(pa.string()), "count": pa.int64()}
        ),
    )
    assert (
        collect_sorted_rows(score_phrases(counts), "score")
        == [(2_000_000 * phrase_count // (left_count + right_count),)]
        == [(499_999,)]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en")], [(1, "one", "en")]]
)
def test_no_candidates_returns_empty_result_with_expected_schema(spark, rows):
    result = top_collocations(make_documents_df(spark, rows, lang=pa.string()))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert result.isEmpty()
