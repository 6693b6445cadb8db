"""Vectorised 64-bit hashing of words and word n-grams."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterroll.llm.workers import get_utf8_buffers

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the offsets that delimit each text's words."""
    content, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(is_space(content), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read each word in 8-byte chunks, and hash each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_starts = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    raw_chunks = np.ndarray(len(content), "<u8", np.pad(content, (0, 8)), strides=(1,))[
        chunk_starts
    ]
    word_chunks = raw_chunks << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        _mix_bits(_mix_bits(word_chunks) + remaining), first_chunk
    ), np.searchsorted(starts, offsets)


def hash_word_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for shift in range(1, ngram_size):
        ngram_hashes = ngram_hashes * _GOLDEN + word_hashes[shift : shift + num_ngrams]
    return _mix_bits(ngram_hashes)


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text, after lowercasing ASCII letters.

    A text with fewer than ``ngram_size`` words has a single shingle of all its words. A text with no words has none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    ngram_hashes = hash_word_ngrams(word_hashes, ngram_size)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < ngram_size:
            shingle_sets.append(
                hash_word_ngrams(word_hashes[start:stop], max(stop - start, 1))
            )
        else:
            shingles = np.sort(ngram_hashes[start : stop - ngram_size + 1])
            shingle_sets.append(
                shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
            )
    return shingle_sets
