"""URL filter tests. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.ml.fpm import FPGrowth

from musterroll.llm.jobs import DOCUMENT_PATH_PATTERN, URL_RULES, url_verdicts
from musterroll.llm.url_filters import (
    filter_urls,
    label_urls,
    mine_url_rules,
    parse_rule_list,
    tokenize_url,
)
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support import sort_rows, read_rows, collect_sorted_rows


def make_pages_df(spark, rows):
    return table(spark, rows, pa.schema({"page_id": pa.int64(), "url": pa.string()}))


def make_labels_df(spark, rows):
    return table(
        spark,
        rows,
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}),
    )


def reference_url_verdict(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in (
            re.fullmatch(r"(\w+) ([^/]+)(.*)", rule).groups() for rule in URL_RULES
        )
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, None))[1:]


def collect_verdicts(result_df):
    rows = result_df.collect()
    assert {row.verdict for row in rows} <= {"allow", "block"}
    return sort_rows(
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    )


def make_examples_df(spark, rows):
    return table(spark, rows, pa.schema({"url": pa.string(), "label": pa.string()}))


def expand_rules(rules_df):
    rows = rules_df.select("twins", "label", "confidence", "support").collect()
    return sorted(
        (sorted(antecedent), *rest)
        for groups, *rest in rows
        for antecedent in itertools.product(*groups)
    )


def brute_force_mine_rules(labelled_df, longest=None):
    def iter_itemsets(tokens):
        sizes = range(1, (longest or len(tokens)) + 1)
        return (
            itemset
            for size in sizes
            for itemset in itertools.combinations(sorted(tokens), size)
        )

    baskets = labelled_df.select(tokenize_url(), "label").collect()
    counts = Counter(
        (itemset, label)
        for tokens, label in baskets
        for itemset in iter_itemsets(tokens)
    )
    confidences = {
        (itemset, label): n / (counts[itemset, "allow"] + counts[itemset, "block"])
        for (itemset, label), n in counts.items()
    }
    return sorted(
        (list(tokens), label, confidence, counts[tokens, label] / len(baskets))
        for (tokens, label), confidence in confidences.items()
        if confidence >= 0.95 and counts[tokens, label] >= max(5, 0.01 * len(baskets))
        if not any(
            subset != tokens and confidences[subset, label] >= confidence
            for subset in iter_itemsets(tokens)
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Labelled URLs that block only "free" combined with "spins", and one long URL making up a third of the rows."""
    combinations = [
        (host, word) for host in ("free", "daily") for word in ("spins", "books")
    ]
    rows = [
        (
            f"https://{host}.site{i}.example/{word}/",
            "block" if (host, word) == ("free", "spins") else "allow",
        )
        for host, word in combinations
        for i in range(20)
    ]
    rows += [
        (f"https://farm.test/{generate_prose(1, 300).replace(' ', '-')}", "block")
    ] * 40 + [(None, "allow"), ("x", None)]
    return table(spark, rows, pa.schema({"url": pa.string(), "label": pa.string()}))


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "HTTP://WWW.Example.COM/en/É?x=/es/#y",
        "http://awww.example.com/en/1",
        "http://a.b.www.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://É.net/es/\nx",
        "http://a.net?to=http://b.com/",
        "http://net/fr/",
        f"http://{'a.' * 5000}net/fr/{'long/' * 20_000}",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[5])]
    result_df = filter_urls(
        with_conflicting_columns(make_pages_df(spark, rows)),
        parse_rule_list(spark, URL_RULES),
    )
    assert collect_verdicts(result_df) == sort_rows(
        reference_url_verdict(*row) for row in rows
    )


def test_url_verdicts_job_matches_brute_force(spark, sample_dir, as_if_large):
    expected = sort_rows(
        reference_url_verdict(row["page_id"], row["url"])
        for row in read_rows(sample_dir, "pages")
    )
    assert collect_verdicts(url_verdicts(spark, sample_dir)) == expected


def test_mined_rules_are_minimal_with_correct_support_and_confidence(labelled):
    baskets = [
        (set(tokens), label)
        for tokens, label in labelled.select(tokenize_url(), "label").collect()
        if label
    ]
    rules = mine_url_rules(labelled).collect()
    for rule in rules:
        labels = [label for tokens, label in baskets if tokens >= set(rule.antecedent)]
        assert rule.support == pytest.approx(labels.count(rule.label) / len(baskets))
        assert (
            rule.confidence == pytest.approx(labels.count(rule.label) / len(labels))
            and rule.confidence >= 0.95
        )
        assert not any(set(other.antecedent) < set(rule.antecedent) for other in rules)
    assert (["host:free", "path:spins"], "block") in [
        (rule.antecedent, rule.label) for rule in rules
    ]


@pytest.mark.parametrize("words", ["aa bb cc", "aa bb cc dd ee ff gg hh ii"])
def test_mined_rules_match_brute_force_on_short_and_long_urls(spark, words):
    rng, rows = random.Random(0), []
    for _ in range(160):
        path = "/".join(word for word in words.split() if rng.random() < 0.75)
        blocked = path.startswith("aa/bb/cc") != (rng.random() < 0.03)
        rows.append(
            (
                f"http://test/{path.replace('bb', 'bb/twin')}",
                "block" if blocked else "allow",
            )
        )
    examples_df = make_examples_df(spark, rows)
    assert expand_rules(mine_url_rules(examples_df)) == brute_force_mine_rules(
        examples_df
    )


def test_urls_with_forty_frequent_tokens_are_mined_by_fp_growth(spark, monkeypatch):
    models, original_fit = [], FPGrowth.fit
    monkeypatch.setattr(
        FPGrowth, "fit", lambda *args: models.append(original_fit(*args)) or models[-1]
    )
    words = ["".join(letters) for letters in itertools.product("abcdefgh", "vwxyz")]
    rows = [
        (
            f"http://test/{'/'.join(words[:depth])}/{suffix}",
            "block" if depth > 30 and suffix == "free/spins" else "allow",
        )
        for depth in [*range(41), *[40] * 5]
        for suffix in ("free/spins", "free", "spins")
    ]
    examples_df = make_examples_df(spark, rows)
    # Each path word implies all earlier ones, so a rule with two of them, and hence any four-token rule, is redundant.
    assert (
        expand_rules(mine_url_rules(examples_df))
        == brute_force_mine_rules(examples_df, longest=3)
        != []
    )
    assert not models[0].associationRules.isEmpty()


def test_equivalent_tokens_share_one_rule_and_match_interchangeably(spark):
    groups = [[first + second for second in "abcdefghijkl"] for first in "wxyz"]
    rows = [
        (
            "http://test/"
            + "/".join(
                word for group in groups if group is not omitted_group for word in group
            ),
            label,
        )
        for omitted_group, label in [
            (None, "block"),
            *((group, "allow") for group in groups),
        ]
    ]
    examples_df = make_examples_df(spark, rows * 10)
    (rule,) = mine_url_rules(examples_df).collect()
    assert rule.twins == [[f"path:{word}" for word in group] for group in groups]
    pages_df = make_pages_df(
        spark, enumerate(["http://new/wl/xb/yc/zd", "http://new/wa/wb/xa/ya"])
    )
    assert collect_sorted_rows(
        filter_urls(pages_df, parse_rule_list(spark, []), examples_df),
        "page_id",
        "verdict",
    ) == [
        (0, "block"),
        (1, "allow"),
    ]


def test_common_tokens_do_not_mask_multi_token_rules(spark):
    rows = [
        (f"https://{host}.site{i}.example/aa/bb/cc/dd/ee/ff/gg/hh/{word}/", label)
        for host, word, label in map(
            str.split, ["free spins block", "free books allow", "daily spins allow"]
        )
        for i in range(20)
    ]
    rules = (
        mine_url_rules(make_examples_df(spark, rows))
        .filter("label = 'block'")
        .collect()
    )
    assert [rule.antecedent for rule in rules] == [["host:free", "path:spins"]]


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark, labelled):
    urls = [
        "http://free.new.org/spins",
        "http://free.new.org/tea",
        "http://new.org/spins",
        "http://free.ok.org/spins",
    ]
    result_df = filter_urls(
        make_pages_df(spark, enumerate(urls)),
        parse_rule_list(spark, ["allow OK.org/"]),
        labelled,
    )
    assert collect_sorted_rows(
        result_df, "page_id", "rule", "verdict", "mined_rule"
    ) == [
        (0, None, "block", "host:free & path:spins"),
        (1, None, "allow", None),
        (2, None, "allow", None),
        (3, "ok.org/", "allow", None),
    ]


def test_page_inherits_strictest_label_of_referenced_document(spark):
    labels = [
        (1, 1, 0),
        (2, 0, None),
        (3, 1, 0),
        (3, 1, 1),
        (4, None, None),
        (5, None, 0),
        (None, 0, 1),
    ]
    paths = ["1", "1", "en/2.html?page=1", "3/", "4", "5#3", "6", "1/about", "9" * 30]
    pages_df = with_conflicting_columns(
        make_pages_df(
            spark, [*enumerate(f"http://a.test/{path}" for path in paths), (9, None)]
        )
    )
    result_df = label_urls(
        pages_df,
        with_conflicting_columns(make_labels_df(spark, labels)),
        DOCUMENT_PATH_PATTERN,
    )
    expected = [
        ("1", "allow"),
        ("1", "allow"),
        ("en/2.html?page=1", "block"),
        ("3/", "block"),
        ("5#3", "allow"),
    ]
    assert collect_sorted_rows(result_df) == sort_rows(
        (f"http://a.test/{path}", label) for path, label in expected
    )


def test_labels_prevent_blocking_listed_path_on_other_hosts(spark, as_if_large):
    url_prefixes = ["listed.test/en", "clean.test/en", "junk.test/fr"]
    pages_df = make_pages_df(
        spark, [(i, f"http://{url_prefixes[i % 3]}/{i}") for i in range(90)]
    )
    labels_df = make_labels_df(spark, [(i, int(i % 3 < 2), 0) for i in range(45)])
    result_df = filter_urls(
        pages_df,
        parse_rule_list(spark, ["block listed.test/en/"]),
        label_urls(pages_df, labels_df, DOCUMENT_PATH_PATTERN),
    )
    expected = {
        ("listed.test", "block"),
        ("clean.test", "allow"),
        ("junk.test", "block"),
    }
    assert set(collect_sorted_rows(result_df, "host", "verdict")) == expected


def test_empty_pages_and_rule_list_return_no_rows(spark):
    empty_labels_df = label_urls(
        make_pages_df(spark, []), make_labels_df(spark, []), DOCUMENT_PATH_PATTERN
    )
    assert (
        filter_urls(
            make_pages_df(spark, []), parse_rule_list(spark, []), empty_labels_df
        ).collect()
        == []
    )
    assert (
        filter_urls(make_pages_df(spark, []), parse_rule_list(spark, [])).collect()
        == []
    )


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="deny"):
        parse_rule_list(spark, ["deny example.com/"])
