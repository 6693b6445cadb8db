"""Per-task phrase counting: tokenize texts into words and build the sliding window that starts at each word."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterroll.llm.word_hashes import hash_word_ngrams, hash_words
from musterroll.llm.workers import get_utf8_buffers

# Phrases never span a phrase delimiter. Word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Pads truncated windows. Words are never empty, so this cannot collide with a real word.
PADDING = ""

# Offsets of a key's six-bit fields. Each field sets one bit in the Bloom filter block selected by the key's high bits.
BIT_FIELDS = (0, 6, 12, 18)
CELL_SHIFT = 24

_LETTER, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _BREAK
            if byte in PHRASE_DELIMITERS
            else _BLANK if byte in WORD_DELIMITERS else _LETTER
        )
        for byte in range(256)
    ],
    np.int8,
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit keys. Lookups may return false positives, but never false negatives."""

    cells: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        blocks = self.cells[(keys >> CELL_SHIFT) & (len(self.cells) - 1)]
        is_member = np.uint64(1)
        for shift in BIT_FIELDS:
            is_member = is_member & (blocks >> ((keys >> shift) & 63))
        return is_member.astype(bool)


class Words(NamedTuple):
    """The words in a batch of texts, in order. ``keys`` are hashes of each word combined with its text's language."""

    spellings: pa.DictionaryArray
    languages: pa.DictionaryArray
    keys: np.ndarray
    # For each word except the last, True if no phrase delimiter or text boundary separates it from the next word.
    joined: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Words":
        """Tokenize a batch with ``text``, ``lang`` and ``lang_hash`` columns."""
        terminated_texts = pc.binary_join_element_wise(
            pc.ascii_lower(batch["text"].cast(pa.string())), "", "."
        )
        content, offsets = get_utf8_buffers(terminated_texts)
        byte_classes = _BYTE_CLASSES.take(content)
        is_letter = byte_classes == _LETTER
        boundaries = np.flatnonzero(np.diff(is_letter, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = (
            np.cumulative_sum(ends - starts, include_initial=True).astype(np.int32),
            content[is_letter],
        )
        tokens = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, buffers)
        ).dictionary_encode()

        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            starts.searchsorted(np.flatnonzero(byte_classes == _BREAK))
        ] = True
        row_indices = np.repeat(
            np.arange(len(batch)), np.diff(starts.searchsorted(offsets))
        )
        hashes = hash_words(tokens.dictionary)[0][tokens.indices.to_numpy()]
        keys = hashes ^ batch["lang_hash"].to_numpy().view(np.uint64)[row_indices]
        return cls(
            tokens,
            batch["lang"].dictionary_encode().take(row_indices),
            keys,
            ~is_segment_start[1:-1],
        )

    def key_counts(self) -> pa.RecordBatch:
        """Count unigrams and bigrams by ``key``."""
        return _count_keys(
            np.concatenate((self.keys, hash_word_ngrams(self.keys, 2)[self.joined]))
        )

    def triple_counts(self, frequent_keys: BloomFilter) -> pa.RecordBatch:
        """Count trigrams by ``key``, keeping only those with both bigrams in ``frequent_keys``."""
        bigram_mask = self._frequent_pairs(frequent_keys)
        return _count_keys(
            hash_word_ngrams(self.keys, 3)[bigram_mask[:-1] & bigram_mask[1:]]
        )

    def window_counts(self, width: int, frequent_keys: BloomFilter) -> pa.Table:
        """Count each sliding ``window`` of words per language. The words are joined with spaces for the shuffle.

        A window is truncated and padded at the end of its segment, or at its first unigram, bigram or trigram that is
        not in ``frequent_keys``.
        """
        vocabulary = pa.concat_arrays([self.spellings.dictionary, pa.array([PADDING])])
        padding_id = len(vocabulary) - 1
        num_words = len(self.keys)
        lead_columns = [f"lead{lead}" for lead in range(width)]
        word_ids = np.pad(self.spellings.indices.to_numpy(), (0, width))
        bigram_mask = self._frequent_pairs(frequent_keys)
        trigram_mask = bigram_mask[:-1] & bigram_mask[1:]
        trigram_mask[trigram_mask] = frequent_keys.holds(
            hash_word_ngrams(self.keys, 3)[trigram_mask]
        )
        bigram_mask = np.pad(bigram_mask, (0, width))
        trigram_mask = np.pad(trigram_mask, (0, width))
        columns = {"lang": self.languages.indices}
        is_active = frequent_keys.holds(self.keys)
        for lead, name in enumerate(lead_columns):
            columns[name] = np.where(
                is_active, word_ids[lead : lead + num_words], padding_id
            )
            is_active &= (
                trigram_mask[lead - 1 : lead - 1 + num_words]
                if lead
                else bigram_mask[:num_words]
            )
        counts = (
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
        windows = pc.binary_join_element_wise(
            *(vocabulary.take(counts[name]) for name in lead_columns), " "
        )
        languages = self.languages.dictionary.take(counts["lang"])
        return pa.table(
            {"lang": languages, "window": windows, "count": counts["count_all"]}
        )

    def _frequent_pairs(self, frequent_keys: BloomFilter) -> np.ndarray:
        return self.joined & frequent_keys.holds(hash_word_ngrams(self.keys, 2))


def _count_keys(keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    return pa.record_batch({"key": keys.view(np.int64), "count": counts})
