"""Tests for secret scanning. All keys, passwords and tokens are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from musterroll.llm.jobs import document_secrets
from musterroll.llm.randomness import ENCODINGS, with_randomness_score
from musterroll.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def reference_secret_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def collect_spans(df):
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans]) for row in df.collect()
    )


def test_known_patterns_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (
            20,
            f"🙂é API_KEY' : \"{generate_fake_key(1, 'hex', 40)}\" 🙂 AKIA{'Z' * 12} AKIA{'Z' * 11} {'a' * 31}",
        ),
        (
            21,
            "token=token: abcdefghij passwd=short Secret = longenough ſecret=longenough",
        ),
        (22, "AKIA" + "0" * 40),
        (22, "AKIA" + "0" * 40),
        (None, "password=abcdefgh\n" * 20_000),
    ]
    result = find_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
    assert collect_spans(result) == sort_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("min_length", [32, 33])
def test_min_random_token_length_does_not_suppress_known_patterns(spark, min_length):
    rows = [
        (1, f"x {generate_fake_key(1, 'hex', 32)}."),
        (2, "Token:abcdefgh"),
        (3, "PASSWD=abcdefgh"),
    ]
    result = find_secrets(make_documents_df(spark, rows), min_length)
    assert collect_spans(result) == [
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    ]


def test_job_matches_brute_force(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        spans = reference_secret_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert collect_sorted_rows(document_secrets(spark, sample_dir)) == sort_rows(
        expected
    )


def test_detects_standalone_keys_and_ignores_long_identifiers(spark):
    keys = [
        generate_fake_key(seed, list(ENCODINGS)[seed % 8], 24 + seed % 8)
        for seed in range(400)
    ]
    identifiers = [
        generate_prose(seed, 8).title().replace(" ", "") for seed in range(200)
    ]
    identifiers += [
        f"{generate_prose(seed, 6).replace(' ', '_')}_2024" for seed in range(200)
    ]
    identifiers += [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1a1a1a1a1a1a1a1a1a1a1a1",
        "123456789012345678901234",
    ]
    spans_by_doc = dict(
        collect_spans(
            find_secrets(
                make_documents_df(
                    spark, enumerate(f"é {token}." for token in keys + identifiers)
                )
            )
        )
    )
    assert sum(
        spans_by_doc[doc_id] == [("random", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert sum(
        bool(spans_by_doc[len(keys) + i]) for i in range(len(identifiers))
    ) <= 0.01 * len(identifiers)


def test_detects_keys_embedded_in_tokens_with_no_matching_encoding(spark):
    first_key = generate_fake_key(1, "base62", 32)
    second_key = generate_fake_key(2, "base62", 28)
    key_with_plus = f"{first_key[:15]}+{second_key[:15]}"
    cases = [
        (f"é /api-v2/{first_key}/a-b", [f"v2/{first_key}/a"]),
        (
            f"sk_live_{key_with_plus} and {second_key} and sk_{key_with_plus}",
            [f"sk_live_{key_with_plus}", second_key, key_with_plus],
        ),
        (f"/{'folder_' * 12}{first_key}{'/folder' * 12}", [first_key]),
        (f"/usr/local-share/some_folder/{first_key[:10]}", []),
    ]
    spans_by_doc = dict(
        collect_spans(
            find_secrets(make_documents_df(spark, enumerate(text for text, _ in cases)))
        )
    )
    for doc_id, (text, keys) in enumerate(cases):
        assert [
            (kind, text[start:end]) for kind, start, end in spans_by_doc[doc_id]
        ] == [("random", key) for key in keys]


def test_p_values_of_random_tokens_are_near_uniform(spark):
    tokens = [
        generate_fake_key(seed, list(ENCODINGS)[seed % 8], 40) for seed in range(2000)
    ]
    scored_df = with_randomness_score(
        make_documents_df(spark, enumerate(tokens)), col("text")
    )
    p_values = [
        p_value
        for (p_value,) in collect_sorted_rows(scored_df, "p_value")
        if p_value is not None
    ]
    assert 0.003 < sum(p_value < 0.03 for p_value in p_values) / len(tokens) < 0.05
    assert {
        encoding for (encoding,) in collect_sorted_rows(scored_df, "encoding")
    } >= ENCODINGS.keys()


def test_borderline_token_is_ignored_only_among_identifiers(spark):
    tokens = [generate_fake_key(seed, "base62", 30) for seed in range(1500)]
    scored_df = with_randomness_score(
        make_documents_df(spark, enumerate(tokens)), col("text")
    )
    borderline_token = (
        scored_df.filter(col("p_value").between(0.001, 0.008)).first().text
    )
    identifiers = [
        generate_prose(seed, 12).title().replace(" ", "")[:30] for seed in range(100)
    ]
    for other_tokens, should_report in ((tokens[:100], True), (identifiers, False)):
        spans_by_doc = dict(
            collect_spans(
                find_secrets(
                    make_documents_df(
                        spark, enumerate([borderline_token, *other_tokens])
                    )
                )
            )
        )
        assert bool(spans_by_doc[0]) == should_report


def test_handles_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def battery_by_hand(token):
    """Return the token's encoding and p-value using a pure-Python version of the randomness tests."""

    def classify_char(char):
        return char.isdigit(), char.isupper(), char.islower()

    def chi_squared_z_score(observed, expected_probs):
        chi_squared = sum(
            (observed[category] - length * prob) ** 2 / (length * prob)
            for category, prob in expected_probs.items()
        )
        variance = 2 / (9 * (len(expected_probs) - 1))
        return max(
            (math.cbrt(chi_squared / (len(expected_probs) - 1)) - 1 + variance)
            / variance**0.5,
            0,
        )

    encoding, alphabet = next(
        (encoding, alphabet)
        for encoding, alphabet in ENCODINGS.items()
        if set(token) <= set(alphabet)
    )
    length, alphabet_size = len(token), len(alphabet)
    class_probs = {
        char_class: count / alphabet_size
        for char_class, count in Counter(map(classify_char, alphabet)).items()
    }
    sum_p2, sum_p3 = (
        sum(prob**power for prob in class_probs.values()) for power in (2, 3)
    )
    n_transitions = sum(
        classify_char(left) != classify_char(right) for left, right in pairwise(token)
    )
    centred = [alphabet.index(char) - (alphabet_size - 1) / 2 for char in token]
    z_scores = [
        chi_squared_z_score(Counter(token), dict.fromkeys(alphabet, 1 / alphabet_size)),
        chi_squared_z_score(Counter(map(classify_char, token)), class_probs),
        (n_transitions - (length - 1) * (1 - sum_p2))
        / (
            (length - 1) * sum_p2 * (1 - sum_p2)
            + 2 * (length - 2) * (sum_p3 - sum_p2**2)
        )
        ** 0.5,
        sum(left * right for left, right in pairwise(centred))
        * 12
        / (alphabet_size**2 - 1)
        / (length - 1) ** 0.5,
    ]
    half_chi_squared = sum(score**2 for score in z_scores) / 2
    return encoding, math.exp(-half_chi_squared) * (1 + half_chi_squared)


def test_randomness_scores_and_benjamini_hochberg_match_brute_force(spark):
    rng = random.Random(9)
    tokens = [
        "".join(rng.choices(alphabet[:: 1 + 3 * (i % 3 == 0)], k=rng.randint(20, 90)))
        + alphabet[10]
        + "2"
        for alphabet in ENCODINGS.values()
        for i in range(30)
    ]
    docs = make_documents_df(spark, enumerate(tokens))
    expected_scores = list(map(battery_by_hand, tokens))
    actual_scores = collect_sorted_rows(
        with_randomness_score(docs, col("text")), "doc_id", "encoding", "p_value"
    )
    assert [row[1:] for row in actual_scores] == [
        (encoding, pytest.approx(p_value, 1e-9, 0))
        for encoding, p_value in expected_scores
    ]

    strata, expected_ids = defaultdict(list), set()
    for doc_id, (encoding, p_value) in enumerate(expected_scores):
        quantized_p_value = 10 ** (math.ceil(20 * math.log10(max(p_value, 1e-20))) / 20)
        strata[encoding, int(math.log2(len(tokens[doc_id]) / 20))].append(
            (quantized_p_value, doc_id)
        )
    for (_, length_bucket), ranked in strata.items():
        ranked.sort()
        significant_ranks = [
            rank
            for rank, (p_value, _) in enumerate(ranked, 1)
            if p_value <= 0.01 / 2**length_bucket * rank / len(ranked)
        ]
        expected_ids |= {
            doc_id
            for _, doc_id in ranked[max(significant_ranks, default=0) :]
            if not reference_secret_spans(tokens[doc_id])
        }
    flagged_ids = {
        row.doc_id
        for row in find_secrets(docs).collect()
        if any(span.kind == "random" for span in row.spans)
    }
    assert flagged_ids == expected_ids and 100 < len(flagged_ids) < 200
