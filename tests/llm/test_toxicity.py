"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import math
import random
import shutil
from itertools import groupby, product
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterroll.llm.deobfuscation import LEETSPEAK, SEPARATORS, get_candidate_decodings
from musterroll.llm.jobs import document_toxicity
from musterroll.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "10$3r": "loser",
    "w0rth1e$$": "worthless",
    "f00l": "fool",
    "i d i o t": "idiot",
    "s.t.u.p.1.d": "stupid",
    "Stuuuupiiid": "stupid",
    "fooooool": "fool",
    "loseee3r": "loser",
    "!.d.1.o.t": "idiot",
    "wort-hless": "worthless",
}


def make_labels_df(spark, rows):
    return table(spark, rows, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}))


def build_lattice(span):
    runs = ["".join(run) for _, run in groupby(span)]
    candidate_chars = [set(LEETSPEAK.get(run[0], run[0])) for run in runs]
    is_spelled_out = len(span) >= 5 and all(
        (char in SEPARATORS) == i % 2 for i, char in enumerate(span)
    )
    for i, run in enumerate(runs):
        repeats_previous = i > 0 and bool(candidate_chars[i] & candidate_chars[i - 1])
        yield get_candidate_decodings(
            run, 0 < i < len(runs) - 1, is_spelled_out, repeats_previous
        )


def min_path_cost(char_model, span, target=None):
    """Return the minimum lattice path cost by dynamic programming, restricted to paths decoding to `target` if given."""
    state_costs = {(0, target and target + " "): 0.0}
    for candidates in [*build_lattice(span), {" ": 0.0}]:
        next_costs = {}
        for ((context, remaining), cost), (decoding, edit_cost) in product(
            state_costs.items(), candidates.items()
        ):
            if remaining is None or remaining.startswith(decoding):
                next_context, surprisal = char_model.read(context, decoding)
                state = next_context, remaining and remaining[len(decoding) :]
                next_costs[state] = min(
                    next_costs.get(state, math.inf), cost + edit_cost + surprisal
                )
        state_costs = next_costs
    return min(state_costs.values())


def generate_prose_with_words(seed, words):
    return " ".join(
        f"{generate_prose(seed * 10 + i, 25)} {word}" for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (
            seed,
            generate_prose_with_words(seed, random.Random(seed).choices(INSULTS, k=3)),
        )
        for seed in range(60)
    ]
    docs = make_documents_df(
        spark,
        toxic_rows + [(seed, generate_prose(seed, 80)) for seed in range(60, 400)],
    )
    labels = make_labels_df(
        spark,
        [
            *((seed, int(seed < 60)) for seed in range(400)),
            (0, 0),
            (None, 1),
            (70, None),
        ],
    )
    return fit_toxicity(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )


def test_deobfuscates_words_and_only_lowercases_plain_text(model):
    obfuscated_texts = pa.array([f"Kalo {word}!\nren" for word in OBFUSCATIONS])
    assert model.characters.restore(obfuscated_texts).to_pylist() == [
        f"kalo {word}!\nren" for word in OBFUSCATIONS.values()
    ]
    plain_texts = ["", "Kalo, REN!! 2024 | 3.14 $15", generate_prose(1, 200)]
    assert model.characters.restore(pa.array(plain_texts)).to_pylist() == [
        text.lower() for text in plain_texts
    ]


@pytest.mark.parametrize(
    "span", [*map(str.lower, OBFUSCATIONS), "k4l0-r3n", "1 1 a", "aaa1111b"]
)
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_path_cost(path):
        return (
            sum(edit_cost for _, edit_cost in path)
            + model.characters.read(0, "".join(decoding for decoding, _ in path) + " ")[
                1
            ]
        )

    best_path = min(
        product(*(candidates.items() for candidates in build_lattice(span))),
        key=compute_path_cost,
    )
    assert model.characters.best_readings([span]) == [
        "".join(decoding for decoding, _ in best_path)
    ]


def test_batch_decoding_is_optimal_for_long_alphanumeric_spans(model):
    rng = random.Random(0)
    spans = [f"a{rng.randbytes(size).hex()}" for size in [*range(60), 3000]] + [
        "é1日本語ooo" + "x" * 900 + "0" * 9
    ]
    for span, decoded in zip(spans, model.characters.best_readings(spans), strict=True):
        assert min_path_cost(model.characters, span, decoded) == pytest.approx(
            min_path_cost(model.characters, span), 1e-12
        )


def test_deobfuscates_words_regardless_of_surrounding_text(model):
    rng = random.Random(1)
    lines = [
        "дураааак",
        "χαζοοοο",
        *("".join(rng.choices("aaoяя日 .-!|²", k=7)) for _ in range(5000)),
    ]
    assert model.characters.restore(pa.array(lines)).to_pylist() == list(
        map(model.characters.restore_words, lines)
    )


def test_scores_match_per_word_reference(spark, model):
    def reference_score(text):
        text, total_weight = model.characters.restore_words(text.lower()), 0
        for word in (
            "".join(run) + " " for is_word, run in groupby(text, str.isalpha) if is_word
        ):
            if model.lexicon.get(word) != 0:
                total_weight += max(
                    model.lexicon.get(word[:end], 0) for end in range(len(word) + 1)
                )
        bias, total_coef, density_coef = model.coefficients
        return 1 / (
            1
            + math.exp(
                -bias
                - (total_coef + density_coef * (1000 / (len(text) + 100)) ** 0.5)
                * total_weight**0.5
            )
        )

    words = [*INSULTS, *OBFUSCATIONS, "idiots", "idiom", "xfool", "Fool's"]
    texts = [
        generate_prose_with_words(seed, random.Random(seed).choices(words, k=seed % 4))
        for seed in range(40)
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference_score, texts))
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    labels = read_rows(small_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (crc32(str(row["doc_id"]).encode()) % 3 == 1)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert flipped_labels != labels
    assert collect_sorted_rows(
        document_toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(document_toxicity(spark, small_dir))


def test_obfuscated_and_plain_insults_score_equally(model):
    obfuscated_scores = model.scores(
        pa.array([generate_prose_with_words(900, [word] * 3) for word in OBFUSCATIONS])
    )
    assert obfuscated_scores == pytest.approx(
        model.scores(
            pa.array(
                [generate_prose_with_words(900, [w] * 3) for w in OBFUSCATIONS.values()]
            )
        )
    )
    assert obfuscated_scores.min() >= 0.7


def test_flags_inflected_insults_but_not_benign_words_with_shared_prefix(model):
    benign_scores = model.scores(
        pa.array(
            [
                generate_prose_with_words(901, [word] * 3)
                for word in ("idiom", "student", "lost", "worthy")
            ]
        )
    )
    inflected_scores = model.scores(
        pa.array(
            [
                generate_prose_with_words(901, [word] * 3)
                for word in ("idiots", "worthlessness")
            ]
        )
    )
    assert benign_scores.max() < 0.1 and inflected_scores.min() >= 0.7


def test_benign_word_is_exempt_from_toxic_prefix_match(spark):
    toxic_words = ["dunce", "dunderhead", "dungheap", "dunghill"]
    rows = [
        (
            seed,
            generate_prose_with_words(
                seed, random.Random(seed).choices(toxic_words, k=3)
            ),
        )
        for seed in range(60)
    ]
    rows += [
        (seed, generate_prose_with_words(seed, ["dune"] * 3)) for seed in range(60, 300)
    ]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(seed, int(seed < 60)) for seed in range(300)]),
    )
    benign_score, unseen_score = fitted_model.scores(
        pa.array(
            [
                generate_prose_with_words(900, [word] * 3)
                for word in ("dune", "dunbrain")
            ]
        )
    )
    assert benign_score < 0.1 and unseen_score >= 0.7


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_prose(20, 50_000)} {' '.join(INSULTS * 4)}"),
    ]
    scores = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(make_documents_df(spark, rows)), model)
    )
    assert len(scores) == len(rows)
    assert all(
        0.7 <= score <= 1 if doc_id == 20 else 0 <= score < 0.1
        for doc_id, score in scores
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}
    scored_rows = document_toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id]["toxic"])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        predictions_and_labels.count((1, 1))
        >= 0.6 * sum(toxic for _, toxic in predictions_and_labels)
        > 0
    )
    assert predictions_and_labels.count((1, 0)) <= 0.02 * len(predictions_and_labels)


def test_handles_empty_input(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, [(1, "1d10t"), (2, None)]), model)
    ) == [(1, 0.5), (2, 0.5)]
