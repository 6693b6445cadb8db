import base64
import json
import random
import re
from collections import Counter

import numpy as np
import zstandard

from musterroll.llm import quality
from musterroll.llm.jobs import document_quality
from musterroll.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    learn_bands,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_noise(n_words):
    return " ".join(
        base64.b85encode(random.Random(seed).randbytes(24)).decode()
        for seed in range(n_words)
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    random_rows = [
        (100 + n, "".join(rng.choices(["a ", "A ", "é\n", "\n", " ", "#|"], k=n * 5)))
        for n in range(80)
    ]
    rows = EDGE_CASE_ROWS + random_rows
    result = assess_quality(with_conflicting_columns(make_documents_df(spark, rows)))
    assert collect_sorted_rows(result, *METRIC_COLUMNS) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )


def test_job_matches_brute_force_and_keeps_clean_documents(spark, sample_dir):
    result = document_quality(spark, sample_dir)
    docs = read_rows(sample_dir, "documents")
    assert collect_sorted_rows(result, *METRIC_COLUMNS) == sort_rows(
        reference_quality_metrics(row["doc_id"], row["text"]) for row in docs
    )
    clean_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    assert all(
        kept
        for doc_id, kept in collect_sorted_rows(
            result.filter("NOT base_failed"), "doc_id", "kept"
        )
        if doc_id in clean_ids
    )


def test_each_rule_reports_its_rejection_reason(spark):
    boilerplate = " ".join(f"item {i} is in stock at the usual" for i in range(300))
    passage = " ".join(f"w{i}" for i in range(15))
    cases = [
        (generate_prose(1, 19), "too_few_words"),
        (generate_prose(1, 20), None),
        (f"{passage} {generate_prose(2, 70)} {passage}", None),
        (f"{passage} {generate_prose(2, 69)} {passage}", "repeated_words"),
        (boilerplate, "repetitive"),
        (generate_noise(200), "incompressible"),
        (f"{generate_prose(3, 1500)} {boilerplate}", "repetitive_chunks"),
        (f"{generate_prose(4, 2000)} {generate_noise(400)}", "incompressible_chunks"),
        (generate_prose(5, 30_000), None),
    ]
    result = assess_quality(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_rows(result, "doc_id", "reason", "kept") == [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]


def add_symbol_noise(text):
    """Append symbols to every word to create synthetic low-quality text."""
    return " ".join(f"{word}#####" for word in text.split())


def test_learns_thresholds_per_script(spark):
    to_cyrillic = {
        codepoint: codepoint - ord("a") + 0x430
        for codepoint in range(ord("a"), ord("z") + 1)
    }
    clean_texts = [generate_prose(seed, 650) for seed in range(120)] + [
        generate_prose(seed, 350).translate(to_cyrillic) for seed in range(60)
    ]
    noisy_texts = [
        add_symbol_noise(generate_prose(200 + seed, 380)) for seed in range(8)
    ] + [add_symbol_noise(generate_prose(300, 260).translate(to_cyrillic))]
    docs = make_documents_df(spark, enumerate(clean_texts + noisy_texts))
    expected = [None] * len(clean_texts) + ["repetitive"] * len(noisy_texts)
    assert collect_sorted_rows(assess_quality(docs), "doc_id", "reason") == list(
        enumerate(expected)
    )
    assert drop_low_quality(docs).count() == len(clean_texts)


def test_duplicates_do_not_skew_learned_thresholds(spark):
    texts = [generate_prose(seed, 650) for seed in range(80)]
    texts += [texts[0]] * 200 + [f"{texts[1]} {i}" for i in range(200)]
    assert drop_low_quality(make_documents_df(spark, enumerate(texts))).count() == len(
        texts
    )


def test_thresholds_vary_smoothly_with_sample_size():
    bands = [
        quality._smooth_bands({24: np.array([[0.45], [sample_size]])}, QualityRules())[
            0
        ]
        for sample_size in range(1, 101)
    ]
    lengths, lower_bounds, upper_bounds = np.array(bands).T
    assert (
        np.allclose(bands[0][1:], QualityRules().limits(lengths[0]), atol=0.001)
        and lower_bounds[-1] > 0.44
    )
    assert all(
        0 <= step < 0.01 for step in [*np.diff(lower_bounds), *-np.diff(upper_bounds)]
    )


def test_filtering_with_saved_thresholds_matches_brute_force(spark, sample_dir):
    rules = QualityRules()
    docs = read_rows(sample_dir, "documents")
    saved_bands = json.loads(
        json.dumps(learn_bands(spark.read.parquet(f"{sample_dir}/documents.parquet")))
    )

    def is_ratio_in_bounds(content, learned_bands=()):
        lower_bound, upper_bound = rules.limits(len(content), learned_bands)
        return (
            lower_bound
            <= len(zstandard.compress(content, 3)) / len(content)
            <= upper_bound
        )

    def passes_quality_rules(text):
        content = (text or "").encode()
        chunks = [
            content[: start + 2048][-2048:]
            for start in range(0, len(content), 2048)
            if len(content) >= 2048
        ]
        within_outlier_limit = 100 * sum(
            not is_ratio_in_bounds(chunk) for chunk in chunks
        ) <= 30 * len(chunks)
        return bool(
            not reference_quality_metrics(0, text)[-1]
            and is_ratio_in_bounds(content, saved_bands["LATIN"])
            and within_outlier_limit
        )

    expected = sort_rows(
        (row["doc_id"], passes_quality_rules(row["text"])) for row in docs
    )
    for bands in (saved_bands, None):
        assert (
            collect_sorted_rows(
                document_quality(spark, sample_dir, bands=bands), "doc_id", "kept"
            )
            == expected
        )


def test_thresholds_are_configurable(spark):
    docs = make_documents_df(
        spark, [(1, generate_prose(1, 10)), (2, generate_prose(2, 500))]
    )
    rules = QualityRules(min_words=5, bands=((100, 0.5, 2.0), (1000, 0.9, 1.0)))
    assert collect_sorted_rows(assess_quality(docs, rules), "doc_id", "reason") == [
        (1, None),
        (2, "repetitive"),
    ]


def test_filtering_preserves_columns_and_computes_metrics_once(spark, monkeypatch):
    rows_processed = spark.sparkContext.accumulator(0)
    original_text_function = quality.text_function

    def counting_text_function(spark, func, *args):
        return original_text_function(
            spark, lambda texts: rows_processed.add(len(texts)) or func(texts), *args
        )

    monkeypatch.setattr(quality, "text_function", counting_text_function)
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (6,),
        (7,),
        (8,),
        (8,),
        (10,),
        (12,),
        (12,),
    ]
    assert rows_processed.value == len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []
    assert drop_low_quality(make_documents_df(spark, [(1, None)])).collect() == []
