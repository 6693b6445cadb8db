"""Token counting with a cache keyed by content digest, so no text is tokenized twice within or across runs."""

import hashlib
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from musterroll.llm.documents import ROW_KEY, row_key, text_or_empty
from musterroll.llm.workers import sum_segments, slice_by_bytes, text_function
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured, temporary_folder
from musterroll.sources import files

# Limits on each worker's word cache: entry count and word length. Uncached words are tokenized on demand.
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 32

_ENCODE_BATCH_BYTES = 1 << 16
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_PROBE_TEXT = " Two  words,\tthen\n\nit's 12 more. "
_CACHE_KEY = ["tokenizer_digest", "content_digest"]
_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


@dataclass
class TokenCounter:
    """Counts tokens with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary, adding no special tokens.

    Set ``by_word`` if the tokenizer discards whitespace and never merges across it. Texts that differ only in
    whitespace then share a cache entry, and a text's count is the sum of its per-word counts, most of them cached.
    """

    content: bytes = field(repr=False)
    suffix: str
    by_word: bool = False

    @classmethod
    def load(cls, path: str | Path, by_word: bool = False) -> "TokenCounter":
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"A tokenizer file ends in .json or .model, unlike {path}")
        content = path.read_bytes()
        if by_word:
            total, *per_word = (
                cls(content, path.suffix)
                .count(pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()]))
                .to_pylist()
            )
            if total != sum(per_word):
                raise ValueError(
                    f"{path} encodes white space, so it cannot count by word"
                )
        return cls(content, path.suffix, by_word)

    @property
    def digest(self) -> str:
        """A hash of everything besides the text that affects a count: vocabulary, library version and normalisation."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        version = f"{library.__name__} {library.__version__} by_word={self.by_word}"
        return hashlib.sha256(version.encode() + self.content).hexdigest()[:32]

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace in ``by_word`` mode, where it cannot affect the token count."""
        return (
            trim(regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "))
            if self.by_word
            else text
        )

    def count(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return pa.array(self._encoded_lengths(texts), pa.int64())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        counts = self._word_counts(dict_encoded.dictionary)
        return pa.array(
            sum_segments(
                counts[dict_encoded.indices.to_numpy()], words.offsets.to_numpy()
            )
        )

    def _word_counts(self, words: pa.Array) -> np.ndarray:
        word_cache = self._remembered
        counts = np.array(
            [word_cache.get(word, -1) for word in words.to_numpy(zero_copy_only=False)],
            np.int64,
        )
        new_words = words.filter(counts < 0)
        counts[counts < 0] = lengths = self._encoded_lengths(new_words)
        if len(word_cache) < WORD_CACHE_SIZE:
            new_entries = zip(new_words.to_pylist(), lengths, strict=True)
            word_cache.update(
                (word, length)
                for word, length in new_entries
                if len(word) <= MAX_CACHED_WORD_LENGTH
            )
        return counts

    def _encoded_lengths(self, texts: pa.Array) -> list[int]:
        batches = (
            texts[chunk].to_pylist()
            for chunk in slice_by_bytes(texts, _ENCODE_BATCH_BYTES)
        )
        return [len(tokens) for batch in batches for tokens in self._encode(batch)]

    @cached_property
    def _remembered(self) -> dict[str, int]:
        return {}

    @cached_property
    def _encode(self):
        """A function that encodes a list of texts. Single-threaded, because Spark already runs one task per core."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )


class CountCache:
    """Token counts keyed by tokenizer and content digest, stored as Parquet and partitioned by tokenizer.

    Each entry is valid on its own, so partial appends and duplicate entries are safe.
    If ``folder`` is omitted, an empty cache is created in the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or temporary_folder(spark, "token-counts"))
        file_system, hadoop_path = files.resolve_hadoop_path(spark, self.folder)
        file_system.mkdirs(hadoop_path)

    def entries(self, tokenizer_digest: str) -> DataFrame:
        all_entries = self.spark.read.schema(_CACHE_SCHEMA).parquet(self.folder)
        return all_entries.filter(col("tokenizer_digest") == tokenizer_digest)

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").partitionBy("tokenizer_digest").parquet(
            self.folder
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, cache: CountCache
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each untruncated text, tokenizing only cache misses.

    Misses are detected from digests alone, and one representative row is tokenized per missing digest. With few
    misses no text is shuffled, and with none the texts are scanned only once.

    A null or empty text has zero bytes and zero tokens. Duplicate rows and null ids are counted like any other row.
    Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_digest = counter.digest
    digests = docs.select(
        "doc_id",
        *row_key(),
        lit(tokenizer_digest).alias("tokenizer_digest"),
        unhex(sha2(counter.normalised(text_or_empty()), 256)).alias("content_digest"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )
    digests = staged(digests, "digests")
    unique_keys = digests.groupBy(*_CACHE_KEY).agg(
        F.min(struct(*ROW_KEY)).alias("chosen")
    )
    misses = unique_keys.join(
        cache.entries(tokenizer_digest), _CACHE_KEY, "left_anti"
    ).select(*_CACHE_KEY, "chosen.*")
    misses, miss_count = staged_and_measured(misses, "misses", F.count("*"))
    if miss_count:
        cache.append(_tokenize_cache_misses(docs, misses, counter))

    matched_entries = cache.entries(tokenizer_digest).join(
        unique_keys, _CACHE_KEY, "left_semi"
    )
    counts = matched_entries.groupBy(*_CACHE_KEY).agg(
        F.min("n_tokens").alias("n_tokens")
    )
    return lookup(digests, counts, _CACHE_KEY, "inner").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _tokenize_cache_misses(
    docs: DataFrame, misses: DataFrame, counter: TokenCounter
) -> DataFrame:
    spark = docs.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(counter.content, counter.suffix, counter.by_word)
    )
    count_udf = text_function(
        spark,
        lambda texts: broadcast_counter.value.count(texts),
        "bigint",
        max_bytes=8 << 20,
    )
    uncached_docs = docs.select(*row_key(), text_or_empty().alias("text")).join(
        misses, ROW_KEY
    )
    return uncached_docs.select(
        *_CACHE_KEY, count_udf("text").alias("n_tokens")
    ).distinct()
