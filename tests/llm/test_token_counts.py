import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from musterroll.llm.jobs import WORD_VOCABULARY, document_token_counts, vocabulary_path
from musterroll.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.support import sort_rows, read_rows, collect_sorted_rows


def reference_token_counts(vocabulary_name, rows):
    path = str(vocabulary_path(vocabulary_name))
    texts = [text or "" for _, text in rows]
    if vocabulary_name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return sort_rows(
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded, strict=True)
    )


@pytest.fixture
def counter():
    return TokenCounter.load(vocabulary_path(WORD_VOCABULARY), by_word=True)


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        (WORD_VOCABULARY, True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, name, by_word):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a<|endoftext|>b <|ENDOFTEXT|> it 's ́x"),
        (21, "a b"),
        (22, " a \n b"),
    ]
    counter = TokenCounter.load(vocabulary_path(name), by_word)
    result = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        counter,
        CountCache(spark),
    )
    assert collect_sorted_rows(result) == reference_token_counts(name, rows)


def test_job_matches_reference_tokenizer(spark, small_dir, as_if_large):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (*row, row[2] > 2048) for row in reference_token_counts(WORD_VOCABULARY, rows)
    ]
    assert collect_sorted_rows(document_token_counts(spark, small_dir)) == expected


def test_only_distinct_misses_are_added_to_the_cache(spark, counter, tmp_path):
    cache = CountCache(spark, tmp_path)
    count_tokens(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (2, " a\n b"), (3, "c")]),
        counter,
        cache,
    )
    assert cache.entries(counter.digest).count() == 2
    second_run_df = count_tokens(
        make_documents_df(spark, [(4, "c"), (5, "d e f")]),
        counter,
        CountCache(spark, tmp_path),
    )
    assert collect_sorted_rows(second_run_df) == [(4, 1, 1), (5, 5, 3)]
    assert cache.entries(counter.digest).count() == 3


def test_reuses_cached_counts_only_for_same_tokenizer(spark, counter):
    docs = make_documents_df(spark, [(1, "a b")])
    valid_cache = CountCache(spark)
    tampered_cache = CountCache(spark)
    count_tokens(docs, counter, valid_cache)
    for _ in range(2):
        tampered_cache.append(
            valid_cache.entries(counter.digest).withColumn(
                "n_tokens", lit(99).cast("bigint")
            )
        )
    assert collect_sorted_rows(
        count_tokens(docs, counter, tampered_cache), "n_tokens"
    ) == [(99,)]
    other_counter = TokenCounter.load(vocabulary_path("byte_bpe_50k.json"))
    assert collect_sorted_rows(
        count_tokens(docs, other_counter, tampered_cache), "n_tokens"
    ) == [(2,)]


def test_by_word_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TokenCounter.load(vocabulary_path("byte_bpe_50k.json"), by_word=True)


def test_handles_empty_input(spark, counter):
    assert (
        count_tokens(make_documents_df(spark, []), counter, CountCache(spark)).collect()
        == []
    )
