"""Corpus processing jobs that read the ``documents``, ``labels``, ``pages`` and ``embeddings`` input tables."""

import os
from collections.abc import Mapping, Sequence
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from musterroll.llm import (
    collocations,
    exact_dedup,
    jaccard_join,
    language_id,
    minhash_dedup,
    mixing,
    quality,
    secret_scan,
    sentence_pieces,
    token_counts,
    toxicity,
    url_filters,
    vector_codes,
)
from musterroll.llm.documents import text_or_empty
from musterroll.sources.extract import Extract

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)
# Captures the document ID at the end of a URL path, e.g. /en/212, /en/212/ or /en/212.html.
DOCUMENT_PATH_PATTERN = r"/([0-9]+)(?:/|\.html?)?\z"


def vocabulary_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / name


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str | None = None,
    by_word: bool = False,
    cache_dir: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``context_length``.

    Set ``cache_dir`` to cache the counts across runs. ``by_word`` is always enabled for the default vocabulary.
    """
    counter = token_counts.TokenCounter.load(
        tokenizer or vocabulary_path(WORD_VOCABULARY), by_word or not tokenizer
    )
    cache = token_counts.CountCache(spark, cache_dir)
    counts = token_counts.count_tokens(
        Extract(spark, input_dir)["documents"], counter, cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > context_length)


def document_pieces(
    spark: SparkSession, input_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and check that the round trip is lossless."""
    piece_model = sentence_pieces.PieceModel.load(
        model or vocabulary_path(PIECE_VOCABULARY)
    )
    return sentence_pieces.encode_documents(
        Extract(spark, input_dir)["documents"], piece_model
    )


def source_mixture(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    budget: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """Compute the words each document contributes to a mixture, assigning ``weights`` round-robin to sorted sources."""
    docs = Extract(spark, input_dir)["documents"]
    return mixing.plan_mixture(
        docs, mixing.round_robin_weights(weights), [budget], max_repeats
    ).shares()


def document_secrets(
    spark: SparkSession, input_dir: str, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the spans that match known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = Extract(spark, input_dir)["documents"]
    return secret_scan.find_secrets(
        docs, false_discovery_rate=false_discovery_rate
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(secret_scan.RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def near_copies(
    spark: SparkSession, input_dir: str, percent: int = 75, width: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents by word shingle similarity, including transitive matches."""
    config = jaccard_join.SimilarityConfig(percent, width)
    return jaccard_join.find_near_duplicates(
        Extract(spark, input_dir)["documents"], config
    )


def similar_documents(
    spark: SparkSession, input_dir: str, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return pairs of similar documents with the Jaccard similarity of their word shingles."""
    return jaccard_join.find_similar_pairs(
        Extract(spark, input_dir)["documents"],
        jaccard_join.SimilarityConfig(percent, width),
    )


def document_toxicity(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    max_examples: int = 20_000,
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation.

    Documents that score at or above ``threshold`` are predicted toxic.
    """
    extract = Extract(spark, input_dir)
    held_out = crc32(text_or_empty("doc_id").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(
        extract["documents"], extract["labels"].filter(~held_out), max_examples
    )
    predicted = (col("score") >= threshold).cast("int")
    scores = toxicity.score_toxicity(extract["documents"], model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of each web page using a model trained on the labelled documents."""
    extract = Extract(spark, input_dir)
    return language_id.identify_languages(
        extract["pages"], language_id.fit_language_model(extract["documents"])
    )


def exact_copies(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and select one document to keep per group.

    Set ``index_dir`` to also deduplicate against all previous batches and add this batch to the index.
    """
    return exact_dedup.find_exact_duplicates(
        Extract(spark, input_dir)["documents"],
        exact_dedup.DigestIndex(spark, index_dir),
    )


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: Sequence[str] = URL_RULES,
    document_pattern: str = DOCUMENT_PATH_PATTERN,
) -> DataFrame:
    """Allow or block each page URL using explicit rules or a filter learned from the rule decisions and labels.

    A page inherits the labels of the document whose ID ``document_pattern`` extracts from its URL path.
    """
    extract = Extract(spark, input_dir)
    labelled_urls = url_filters.label_urls(
        extract["pages"], extract["labels"], document_pattern
    )
    return url_filters.filter_urls(
        extract["pages"], url_filters.parse_rule_list(spark, rules), labelled_urls
    )


def document_quality(
    spark: SparkSession,
    input_dir: str,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    bands: Mapping[str, quality.Bands] | None = None,
) -> DataFrame:
    """Assess the quality of each document by length, repetition and compression ratio.

    Pass ``bands`` learned on a large corpus with ``quality.learn_bands`` to apply the same thresholds to a small batch.
    """
    rules = quality.QualityRules(min_words, max_repeat_percent)
    return quality.assess_quality(Extract(spark, input_dir)["documents"], rules, bands)


def embedding_codes(
    spark: SparkSession,
    input_dir: str,
    parts: int = 8,
    entries: int = 16,
    scale: int = 4096,
    iterations: int = 6,
) -> DataFrame:
    """Quantize each embedding to a compact code and report the quantization error per vector and per label."""
    vectors = Extract(spark, input_dir)["embeddings"]
    codebooks = vector_codes.fit_codebooks(
        vectors, vector_codes.QuantizerConfig(parts, entries, scale), iterations
    )
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    codes = vector_codes.encode_vectors(vectors, codebooks, "label")
    return vector_codes.with_group_error(codes, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def language_collocations(
    spark: SparkSession,
    input_dir: str,
    max_words: int = 4,
    min_count: int = 30,
    top: int = 2000,
) -> DataFrame:
    """Return the top collocations per language: frequent phrases with the strongest word association."""
    rules = collocations.PhraseRules(max_words, min_count)
    return collocations.top_collocations(
        Extract(spark, input_dir)["documents"], rules, top
    )


def minhash_duplicates(
    spark: SparkSession,
    input_dir: str,
    percent: int = 85,
    width: int = 5,
    coordinates: int = 128,
) -> DataFrame:
    """Cluster near-duplicates with MinHash, verify matches by exact Jaccard similarity, and keep one per cluster."""
    minhash = minhash_dedup.MinHash(percent, width, coordinates)
    return minhash_dedup.find_duplicates(
        Extract(spark, input_dir)["documents"], minhash
    )
