"""Test fuzzy person matching against brute-force comparison, and the risk model against a holdout set."""

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nullif

from musterroll.operators import matching, risk
from musterroll.plans import discovery
from musterroll.plans.findings import ExtractFindings
from musterroll.scale import edit_distance
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import PEOPLE
from tests.support import make_table_df, read_rows, collect_sorted_rows


def reference_edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_pairs(people):
    versions = sorted(
        people,
        key=lambda row: (
            row.get("effective_start_date") or date.min,
            row["last_update_date"],
        ),
    )
    people_by_birth_date = defaultdict(list)
    for person_id, row in sorted({row["person_id"]: row for row in versions}.items()):
        name_parts = [
            (row[column] or "").strip(" ").lower()
            for column in ("first_name", "last_name")
        ]
        if all(name_parts) and (row["date_of_birth"] or date.min) > date(1900, 1, 1):
            people_by_birth_date[row["date_of_birth"]].append(
                (person_id, " ".join(name_parts))
            )
    return sorted(
        (id_a, id_b, birth_date, distance)
        for birth_date, candidates in people_by_birth_date.items()
        for (id_a, name_a), (id_b, name_b) in combinations(candidates, 2)
        if abs(len(name_a) - len(name_b)) <= 2
        and (distance := reference_edit_distance(name_a, name_b)) <= 2
    )


@pytest.fixture(scope="module")
def crowd():
    """Synthetic people who share a birth date, with names generated by applying random edits to a few base names."""
    rng, alphabet = random.Random(4), "abcé井𠂯"

    def apply_random_edits(word):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = [(1, 1), (2, 3), (5, 8), (9, 20)]
    base_names = [
        ["".join(rng.choices(alphabet, k=length)) for length in pair]
        for pair in lengths
    ]
    people = []
    for person_id in range(300):
        first_name, last_name = map(apply_random_edits, rng.choice(base_names))
        date_fields = {
            "date_of_birth": date(1980, 5, 5),
            "last_update_date": datetime(2020, 1, 1),
        }
        people.append(
            {
                "person_id": person_id,
                "first_name": first_name,
                "last_name": last_name,
                **date_fields,
            }
        )
    return people, brute_force_pairs(people)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("crowded_bucket", [48, 10_000])
def test_finds_all_similar_pairs_in_large_block(
    spark, crowd, monkeypatch, crowded_bucket
):
    people, expected = crowd
    monkeypatch.setattr(edit_distance, "CROWDED_BUCKET", crowded_bucket)
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert (
        collect_sorted_rows(
            matching.find_similar_people(make_table_df(spark, PEOPLE, people))
        )
        == expected
    )


def test_large_block_with_long_common_prefix_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = []
    original_compare = edit_distance._compare_within_buckets

    def count_and_compare(entries_df):
        pair_counts_df = entries_df.groupBy("bucket").agg(
            (count("*") * count_if("original")).alias("pairs")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("pairs")).first()[0] or 0)
        return original_compare(entries_df)

    monkeypatch.setattr(edit_distance, "_compare_within_buckets", count_and_compare)
    text_expr = "concat(repeat(sha2('shared', 256), 5), substr(md5(string(id div 2)), 1, 12), id % 2)"
    assert (
        edit_distance.find_similar_pairs(
            spark.range(4000).selectExpr("1 AS block", f"{text_expr} AS text")
        ).count()
        == 2000
    )
    assert len(comparison_counts) == 2
    assert sum(comparison_counts) < 50 * 4000


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_person_pairs_match_brute_force(spark, request, extract):
    input_dir = request.getfixturevalue(extract)
    expected = brute_force_pairs(read_rows(input_dir, PEOPLE))
    assert (
        collect_sorted_rows(discovery.similar_person_pairs(spark, input_dir))
        == expected
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_risk_model_beats_person_type_baseline_on_holdout(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    types_df = ExtractFindings(Extract(spark, input_dir), EXTRACT_DATE).reviewed.select(
        "person_id", "person_types"
    )
    scored = types_df.join(
        discovery.issue_risk_model(spark, input_dir), "person_id", "left"
    ).toPandas()
    assert scored.risk_score.between(0, 1).all()
    assert scored.is_holdout.equals(scored.person_id % 5 == 0)

    train = scored[~scored.is_holdout]
    holdout = scored[scored.is_holdout]
    baseline = holdout.person_types.map(
        train.groupby("person_types").has_issue.mean()
    ).fillna(train.has_issue.mean())
    assert holdout.risk_score.mean() == pytest.approx(
        holdout.has_issue.mean(), abs=0.02
    )
    assert (
        compute_roc_auc(holdout.has_issue, holdout.risk_score)
        > compute_roc_auc(holdout.has_issue, baseline) + 0.05
    )


def generate_risk_records(spark, num_rows, label_expr):
    features = dict.fromkeys(risk.FEATURES, nullif(col("id") % 3, lit(0)))
    return spark.range(num_rows).withColumns(
        {"person_id": col("id"), "has_issue": expr(label_expr), **features}
    )


def test_holdout_labels_do_not_leak_into_scores(spark):
    scores_a, scores_b = (
        dict(
            collect_sorted_rows(
                risk.score_risk(generate_risk_records(spark, 300, label_expr)),
                "person_id",
                "risk_score",
            )
        )
        for label_expr in ("id % 3 = 1 OR id % 5 = 0", "id % 3 = 1 AND id % 5 > 0")
    )
    assert scores_a == pytest.approx(scores_b)
    assert scores_a[10] > 0.8 > 0.2 > scores_a[5]


@pytest.mark.parametrize("size", [0, 1, 50])
def test_risk_model_handles_single_class_or_empty_training_set(spark, size):
    scores = collect_sorted_rows(
        risk.score_risk(generate_risk_records(spark, size, "false")), "risk_score"
    )
    assert len(scores) == size
    assert all(0 <= score <= 0.5 for (score,) in scores)


def test_risk_model_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(risk, "DIVERGENCE_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        risk.score_risk(generate_risk_records(spark, 300, "id % 3 = 1 OR id % 7 = 0"))
