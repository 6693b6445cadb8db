"""Language identification tests. All sentences, pages and URLs defined here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import regexp_replace

from musterroll.llm.language_id import fit_language_model, identify_languages
from musterroll.sources.extract import Extract
from tests.llm.corpus import make_documents_df, table, with_conflicting_columns
from tests.support import read_rows, collect_sorted_rows

SENTENCES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund und läuft durch die Straße nach Hause",
    "en": "The quick brown fox jumps over the lazy dog and then walks through the street to his house",
    "fr": "Le renard brun rapide saute par-dessus le chien paresseux et rentre à la maison après la rue",
}


def make_pages_df(spark, rows):
    return table(
        spark,
        rows,
        pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}),
    )


def make_html_page(text, declared_lang=None):
    return f"<html{f' lang={declared_lang!r}' if declared_lang else ''}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((1, text, language) for language, text in SENTENCES.items()),
        (2, None, "de"),
        (3, "unlabelled", None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows, lang=pa.string()))
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    site_languages = {
        "https://a.baguette.example/": "fr",
        "https://b.baguette.example/": "en",
        "http://x.brot.example/": "de",
    }
    rows = [
        (0, url, make_html_page(SENTENCES[language], language))
        for url, language in site_languages.items()
        for _ in range(30)
    ]
    rows += [
        (0, f"https://site{i}.test/", make_html_page(SENTENCES["en"], "en"))
        for i in range(60)
    ]
    hidden_markup = (
        f"<script>{SENTENCES['en'] * 9}</script><!-- {SENTENCES['en'] * 9} -->"
    )
    cases = [
        (
            "https://a.baguette.example/1",
            make_html_page(SENTENCES["de"] * 2000, "en") + hidden_markup,
            "de",
        ),
        ("https://new.test/", make_html_page("", "DE-at"), "de"),
        (
            "https://new2.test/",
            '<meta content="fr" http-equiv="Content-Language">',
            "fr",
        ),
        ("https://A.baguette.example/2", make_html_page("42"), "fr"),
        ("https://b.baguette.example/2", None, "en"),
        ("https://new.brot.example:8080/", "", "de"),
        ("https://unseen.fr/", "", "fr"),
        (None, None, "en"),
    ]
    rows += [(i, url, markup) for i, (url, markup, _) in enumerate(cases, 1)]
    result = identify_languages(
        with_conflicting_columns(make_pages_df(spark, [*rows, (None, "junk", "<<")])),
        model,
    ).collect()
    assert len(result) == len(rows) + 1 and all(
        1 / 3 <= row.confidence <= 1 for row in result
    )
    assert [row.language for row in sorted(row for row in result if row.page_id)] == [
        case[2] for case in cases
    ]


def test_language_declared_by_every_page_is_discounted(spark, model):
    rows = [
        (0, f"https://{language}.example/", make_html_page(text, "en"))
        for language, text in SENTENCES.items()
    ] * 60
    result = identify_languages(
        make_pages_df(
            spark, [*rows, (1, "https://unseen.de/", make_html_page("", "en"))]
        ),
        model,
    )
    assert collect_sorted_rows(
        result.filter("page_id = 1"), "language", "text_language", "declared_language"
    ) == [("de", None, "en")]


def test_accuracy_without_declared_language(spark, sample_dir):
    extract = Extract(spark, sample_dir)
    untagged_pages = extract["pages"].withColumn(
        "html", regexp_replace("html", ' lang="\\w+"', "")
    )
    result = identify_languages(
        untagged_pages, fit_language_model(extract["documents"])
    )
    ground_truth = {
        (row["page_id"], re.search('lang="(\\w+)"', row["html"])[1])
        for row in read_rows(sample_dir, "pages")
    }
    assert len(
        ground_truth & set(collect_sorted_rows(result, "page_id", "language"))
    ) >= 0.95 * len(ground_truth)


def test_decodes_html_character_references_of_any_length(spark, model):
    zero_padded_refs = "".join(
        f"&#{'0' * 5000}{ord(char)};" for char in SENTENCES["fr"]
    )
    rows = [
        (
            1,
            None,
            make_html_page(
                f"&#{'9' * 5000}; &#{'0' * 5000} &#x{'f' * 5000}; {SENTENCES['en']}"
            ),
        ),
        (2, None, zero_padded_refs),
    ]
    result = identify_languages(make_pages_df(spark, rows), model)
    assert collect_sorted_rows(result, "page_id", "text_language") == [
        (1, "en"),
        (2, "fr"),
    ]


def test_posteriors_match_per_page_reference(spark, model):
    rng = random.Random(2)
    words = ["", *" ".join(SENTENCES.values()).split()]
    hosts = rng.choices(
        ["a.one.fr", "b.one.fr", "a.two.fr", "a.one.test", "c.three.test"], k=60
    )
    texts = rng.choices(words, k=60)
    declared_langs = rng.choices([None, "de", "en", "fr", "xx"], k=60)
    text_posteriors = np.array([model.posterior(text) for text in texts])

    def sum_posteriors(mask):
        return text_posteriors[list(mask)].sum(axis=0)

    expected = []
    for i, (host, text_posterior, tag) in enumerate(
        zip(hosts, text_posteriors, declared_langs, strict=True)
    ):
        prior = (text_posteriors.sum(axis=0) + 1) / (text_posteriors.sum() + 3)
        if host.endswith(".fr"):
            prior = 0.2 * prior + [0, 0, 0.8]
        level_totals = [
            sum_posteriors(
                other.split(".")[-depth:] == host.split(".")[-depth:] for other in hosts
            )
            for depth in (1, 2, 3)
        ]
        for sibling_counts in -np.diff([*level_totals, text_posterior], axis=0):
            prior = (sibling_counts + 10 * prior) / (sibling_counts.sum() + 10)
        joint = prior * (text_posterior if text_posterior.any() else 1)
        if tag:
            tag_prior = np.where(np.array(model.languages) == tag, 0.9, 0.1 / 3)
            joint *= (
                sum_posteriors(other == tag for other in declared_langs)
                + 10 * tag_prior
            ) / (sum_posteriors(map(bool, declared_langs)) + 10)
        expected.append(
            (
                i,
                model.languages[joint.argmax()],
                pytest.approx(joint.max() / joint.sum()),
            )
        )

    rows = [
        (i, f"http://{hosts[i]}/", make_html_page(texts[i], declared_langs[i]))
        for i in range(60)
    ]
    assert (
        collect_sorted_rows(
            identify_languages(make_pages_df(spark, rows), model),
            "page_id",
            "language",
            "confidence",
        )
        == expected
    )


def test_handles_empty_inputs_and_ties(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    null_page = make_pages_df(spark, [(1, None, None)])
    assert collect_sorted_rows(identify_languages(null_page, model), "language") == [
        ("de",)
    ]
    untrained_model = fit_language_model(make_documents_df(spark, [], lang=pa.string()))
    assert collect_sorted_rows(
        identify_languages(null_page, untrained_model), "language"
    ) == [("und",)]
