"""URL filtering with an allow/block list, falling back to association rules mined from labelled URLs.

FP-growth finds the token itemsets associated with a label. An itemset becomes a rule if it has enough support and
confidence and predicts better than all of its subsets. Tokens that occur in exactly the same URLs are equivalent (the
``twins`` column) and count as one. URLs are matched through an inverted index keyed by each rule's rarest token.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    arrays_zip,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from musterroll.functions.columns import make_struct
from musterroll.functions.text import ascii_lower
from musterroll.llm.urls import (
    extract_host,
    extract_host_suffix,
    extract_path,
    extract_query,
)
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured
from musterroll.scale.together import create_single_row_df, union_all

ALLOW, BLOCK = "allow", "block"

_LISTED_RULES_SCHEMA = "array<struct<verdict string, host string, path string>>"
_MINED_RULES_SCHEMA = (
    "array<struct<antecedent array<string>, label string, confidence double, support double, token string, "
    "twins array<array<string>>>>"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining thresholds. A rule must hold for a ``min_support`` fraction of labelled URLs, and at least ``min_count``.

    FP-growth enumerates every subset of a frequent basket, so a conditional database with a basket of more than
    ``basket_size`` tokens is first split into its own conditional databases. This affects performance, not results.
    """

    min_support: float = 0.01
    min_count: int = 5
    min_confidence: float = 0.95
    basket_size: int = 8


def parse_rule_list(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    """Parse a short list of rules like ``block example.com/ads/`` into ``verdict``, ``host`` and ``path`` columns."""
    records = []
    for rule in rules:
        verdict, _, target = rule.partition(" ")
        host, _, path = target.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule is 'allow' or 'block', a space, a host and a path, unlike {rule!r}"
            )
        records.append(make_struct(verdict=verdict, host=host, path=f"/{path}"))
    return create_single_row_df(
        spark, inline(array(*records).cast(_LISTED_RULES_SCHEMA))
    )


def apply_rule_list(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if unmatched).

    ``rules`` can be any size. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, then the longer host, then block over allow. The result also has a ``row`` id.
    """
    host, verdict = col("host"), col("verdict")
    row_id = monotonically_increasing_id().alias("row")
    urls = staged(
        pages.select(
            row_id,
            "page_id",
            "url",
            extract_host().alias("host"),
            extract_path().alias("path"),
        ),
        "urls",
    )
    rules, max_depth = staged_and_measured(
        rules.select(
            ascii_lower(host).alias("domain"), col("path").alias("prefix"), verdict
        ).dropna(),
        "url-rules",
        F.max(size(split("domain", r"\."))),
    )
    domains = array_distinct(
        array(
            *(substring_index(host, ".", -depth - 1) for depth in range(max_depth or 1))
        )
    )
    candidates = lookup(
        urls.select("row", "path", explode(domains).alias("domain")),
        rules,
        "domain",
        "inner",
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        length(rule), length("domain"), verdict == BLOCK, rule.alias("rule"), verdict
    )
    best_matches = (
        candidates.filter(startswith("path", "prefix"))
        .groupBy("row")
        .agg(F.max(precedence).alias("best"))
    )
    return staged(
        urls.join(
            best_matches.select("row", "best.rule", "best.verdict"), "row", "left"
        ),
        "listed-urls",
    )


def tokenize_url() -> Column:
    """Tokenize ``url`` into its suffix, domain, host and path words, and query parameter names."""

    def extract_tokens(prefix: str, text: Column, pattern: str) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 1),
            lambda word: concat(lit(prefix), word),
        )

    return array_distinct(
        concat(
            extract_tokens("suffix:", extract_host_suffix(extract_host(), 1), "(.+)"),
            extract_tokens("domain:", extract_host_suffix(extract_host(), 2), "(.+)"),
            extract_tokens("host:", extract_host(), r"(?<!\p{L})(\p{L}++)(?!$)"),
            extract_tokens("path:", lower(extract_path()), r"(\p{L}{2,})"),
            extract_tokens("query:", lower(extract_query()), "[?&]([^=&]+)"),
        )
    )


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules that predict ``label`` from ``url``. Rows not labelled allow or block are ignored.

    Each rule has ``antecedent`` tokens, ``label``, ``confidence``, ``support``, its index key ``token``, and ``twins``:
    the equivalent tokens for each antecedent token, any one of which counts as a match.
    """
    label = col("label")
    baskets = labelled_urls.filter(label.isin(ALLOW, BLOCK)).select(
        monotonically_increasing_id().alias("row"),
        label.alias("truth"),
        tokenize_url().alias("tokens"),
    )
    baskets, total = staged_and_measured(baskets, "baskets", count("*"))
    min_count = max(config.min_count, config.min_support * total, 1)
    if total < min_count:
        return create_single_row_df(
            labelled_urls.sparkSession, inline(array().cast(_MINED_RULES_SCHEMA))
        )

    occurrences = baskets.select("row", "truth", explode_outer("tokens").alias("token"))
    frequent_tokens = _find_frequent_tokens(occurrences.dropna(), min_count)
    # Items are (frequency, token) structs, so the rarest token of an itemset sorts first.
    items = array_sort(
        collect_list(when(col("uses").isNotNull(), struct("uses", "token")))
    ).alias("items")
    baskets = (
        lookup(occurrences, frequent_tokens.drop("twins"), "token")
        .groupBy("row", "truth")
        .agg(items)
    )
    baskets = staged(baskets.select("items", "truth"), "frequent-baskets")
    rules = _mine_frequent_itemsets(baskets, min_count, config).filter(
        col("confidence") >= config.min_confidence
    )
    antecedent = array_sort("items").getField("token")
    rule_cols = (
        "label",
        "confidence",
        (col("right") / total).alias("support"),
        antecedent[0].alias("token"),
    )
    rules = staged(
        rules.select(antecedent.alias("antecedent"), *rule_cols), "counted-rules"
    )
    return staged(
        _with_equivalent_tokens(_drop_redundant_rules(rules), frequent_tokens),
        "mined-rules",
    )


def _find_frequent_tokens(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Return one ``token`` per group of equivalent frequent tokens (``twins``), by a 128-bit digest of their rows."""
    digest = struct(*(bit_xor(xxhash64(lit(seed), "row")) for seed in range(2)))
    tokens = (
        occurrences.groupBy("token")
        .agg(count("*").alias("uses"), digest.alias("rows"))
        .filter(col("uses") >= min_count)
    )
    groups = tokens.groupBy("uses", "rows").agg(
        F.min("token").alias("token"), collect_list("token").alias("twins")
    )
    return staged(groups.drop("rows"), "url-tokens")


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: float, config: MiningConfig
) -> DataFrame:
    """Return frequent itemsets (``items``) with their ``label``, support count (``right``) and ``confidence``.

    A conditional database is keyed by a label and an item ``prefix``, and holds the remaining items of the baskets with
    that prefix. Each label starts with one. Databases with long baskets are split until all are suitable for FP-growth.
    """
    db_key = ["label", "prefix"]
    items = col("items")
    correct = col("right")
    incorrect = col("wrong")
    pending = baskets.withColumn("label", explode(lit([ALLOW, BLOCK])))
    pending = pending.select(
        items, "label", (col("truth") == col("label")).alias("agrees")
    )
    purities = pending.groupBy(items, "label").agg(
        avg(col("agrees").cast("int")).alias("purity")
    )
    pending = lookup(pending, purities, ["items", "label"], "inner", rare=True)
    pending = pending.withColumns(
        {"prefix": F.slice(items, 1, 0), "prefix_wrong": lit(None).cast("bigint")}
    )

    itemsets, databases = [], []
    while True:
        candidates = staged(
            _prune_items(pending, min_count, config.min_confidence), "useful-items"
        )
        error_counts = candidates.groupBy(*db_key).agg(
            map_from_entries(collect_list(struct("item", incorrect))).alias("wrongs")
        )
        pending = lookup(pending, error_counts, db_key, "inner").withColumn(
            "items", array_intersect(items, map_keys("wrongs"))
        )
        pending = pending.withColumn(
            "wrongs", transform(items, lambda item: col("wrongs")[item])
        )
        is_long = size(items) > config.basket_size
        pending, n_long_baskets = staged_and_measured(
            pending.filter(size(items) > 0), "databases", count_if(is_long)
        )
        if not n_long_baskets:
            return union_all(
                [
                    *itemsets,
                    _run_fp_growth(
                        union_all([*databases, pending]),
                        min_count,
                        config.min_confidence,
                    ),
                ]
            )

        split_keys = staged(pending.filter(is_long).select(*db_key).distinct(), "split")
        databases.append(lookup(pending, split_keys, db_key, "left_anti"))
        new_prefix = array_append("prefix", col("item"))
        confidence = (correct / (correct + incorrect)).alias("confidence")
        itemsets.append(
            candidates.join(split_keys, db_key).select(
                new_prefix.alias("items"), "label", correct, confidence
            )
        )
        child_cols = {"prefix": new_prefix, "prefix_wrong": col("wrongs")[col("place")]}
        child_cols["items"] = F.slice(items, col("place") + 2, size(items))
        pending = lookup(pending, split_keys, db_key, "left_semi").select(
            "*", posexplode(items).alias("place", "item")
        )
        pending = (
            pending.withColumns(child_cols)
            .filter(col("prefix_wrong") > 0)
            .drop("wrongs", "place", "item")
        )


def _prune_items(
    databases: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Return each ``item`` that can appear in a non-redundant rule, with its counts per conditional database.

    An item is pruned if it is infrequent, or if it does not reduce the prefix's error count, since any extension then
    predicts at least as well without it. A rule's confidence is also bounded by the purest basket that contains it.
    """
    label_matches = col("agrees")
    errors = col("wrong")
    prefix_errors = col("prefix_wrong")
    grouped = databases.withColumn("item", explode("items")).groupBy(
        "label", "prefix", prefix_errors, "item"
    )
    count_exprs = count_if(label_matches).alias("right"), count_if(
        ~label_matches
    ).alias("wrong")
    counts = grouped.agg(*count_exprs, F.max("purity").alias("best"))
    return counts.filter(
        (col("right") >= min_count)
        & (col("best") >= min_confidence)
        & ~errors.eqNullSafe(prefix_errors)
    )


def _run_fp_growth(
    databases: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Mine all conditional databases in one run. Items are tagged with their database key; a null item is the label."""
    with_label = when(col("agrees"), array_append("items", None)).otherwise(
        col("items")
    )
    tagged_items = transform(
        with_label, lambda item: struct("label", "prefix", item.alias("item"))
    )
    total = databases.count()
    n_partitions = int(databases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_support = (min_count - 0.5) / max(total, min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, minConfidence=min_confidence, numPartitions=n_partitions
    )
    consequent = col("consequent")[0]
    support_count = F.round(col("support") * total).cast("bigint")
    rules = fp_growth.fit(
        databases.select(tagged_items.alias("items"))
    ).associationRules
    rules = rules.filter(consequent.item.isNull() & (support_count >= min_count))
    items = concat(consequent.prefix, "antecedent.item").alias("items")
    return rules.select(
        items,
        consequent.label.alias("label"),
        support_count.alias("right"),
        "confidence",
    )


def _with_equivalent_tokens(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.select(
        struct("*").alias("rule"), explode("antecedent").alias("token")
    )
    groups = array_sort(
        collect_list(struct("token", array_sort("twins").alias("twins")))
    ).alias("listed")
    rules = (
        lookup(rule_tokens, frequent_tokens, "token", "inner")
        .groupBy("rule")
        .agg(groups)
        .select("rule.*", "listed")
    )
    return rules.withColumns(
        {"antecedent": col("listed.token"), "twins": col("listed.twins")}
    ).drop("listed")


def _map_to_rule_tokens(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return, per ``row``, the rule ``tokens`` that its ``url`` contains directly or through an equivalent token."""
    token_groups = rules.select(inline(arrays_zip("antecedent", "twins"))).distinct()
    token_mapping = token_groups.select("antecedent", explode("twins").alias("twin"))
    matched = lookup(
        urls.select("row", explode(tokenize_url()).alias("twin")),
        token_mapping,
        "twin",
        "inner",
    )
    return matched.groupBy("row").agg(collect_set("antecedent").alias("tokens"))


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its antecedent predicts the same label with equal or higher confidence."""
    supersets = rules.select("antecedent", "label", "confidence").toDF(
        "tokens", "own_label", "own_confidence"
    )
    redundant = _match_rules(supersets, rules).filter(
        (size("antecedent") < size("tokens"))
        & (col("label") == col("own_label"))
        & (col("confidence") >= col("own_confidence"))
    )
    redundant = redundant.select(col("tokens").alias("antecedent"), "label").distinct()
    return staged(
        rules.join(redundant, ["antecedent", "label"], "left_anti"), "shortest-rules"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose antecedent is a subset of the basket's ``tokens``."""
    candidates = lookup(
        baskets.withColumn("token", explode("tokens")), rules, "token", "inner"
    )
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0)


def label_urls(pages: DataFrame, labels: DataFrame, document_pattern: str) -> DataFrame:
    """Return ``url`` and ``label`` for pages whose path references a labelled document: block if toxic or low quality.

    The id is the first capture group of ``document_pattern``. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    Pages with no such id, or with only null labels, are dropped. Conflicting labels resolve to block.
    """
    should_block = greatest(
        col("toxic").cast("boolean"), ~col("quality").cast("boolean")
    )
    doc_labels = (
        labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(should_block).alias("bad"))
        .dropna()
    )
    url_doc_ids = pages.select(
        "url",
        regexp_extract(extract_path(), document_pattern, 1)
        .try_cast("bigint")
        .alias("doc_id"),
    )
    labelled_urls = lookup(url_doc_ids.dropna(), doc_labels, "doc_id", "inner")
    return labelled_urls.select(
        "url", when(col("bad"), BLOCK).otherwise(ALLOW).alias("label")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled_urls: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the listed ``rule``, the ``verdict``, and any ``mined_rule`` applied.

    If no listed rule matches, the highest-confidence mined rule applies. Ties and unmatched URLs default to allow.
    Rules are mined from the list's verdicts on these pages and from the remaining ``labelled_urls``. The list alone
    is a biased sample: without labels, a path that it blocks on one site is likely to be blocked on all sites.

    A null or malformed URL has an empty host and path, and is allowed. Duplicate rows get the same verdict and are
    counted separately in mining. Null ids are preserved, other columns are ignored, and empty input gives empty output.
    Long URLs keep all their tokens.
    """
    list_results = apply_rule_list(pages, rules)
    examples = list_results.filter(col("rule").isNotNull()).select(
        "url", col("verdict").alias("label")
    )
    if labelled_urls is not None:
        extra_examples = lookup(
            labelled_urls.select("url", "label"),
            examples.select("url").distinct(),
            "url",
            "left_anti",
        )
        examples = examples.unionByName(extra_examples)
    mined_rules = mine_url_rules(examples, config)
    unmatched = _map_to_rule_tokens(
        list_results.filter(col("rule").isNull()), mined_rules
    )
    precedence = struct(
        "confidence", col("label") == ALLOW, "support", "antecedent", "label"
    )
    best_matches = (
        _match_rules(unmatched, mined_rules)
        .groupBy("row")
        .agg(F.max(precedence).alias("best"))
    )
    return list_results.join(best_matches, "row", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "best.label", lit(ALLOW)).alias("verdict"),
        array_join("best.antecedent", " & ").alias("mined_rule"),
    )
