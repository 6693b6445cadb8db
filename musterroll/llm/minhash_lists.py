"""Task-local steps of MinHash deduplication: computing signatures and merging the posting lists of a tile."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import shake_128
from itertools import accumulate

import numpy as np

# Permute shingles in batches so that the working array fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash for matching texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``coordinates`` is the signature length. ``miss_chance`` bounds the false negative probability for a pair exactly at
    the threshold; pairs above it are missed far less often. Longer signatures produce more postings but fewer false
    positive candidates.
    """

    percent: int = 85
    width: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and self.width > 0 and 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "The similarity lies from 1 to 100 percent, a chance below 1, and a shingle has words"
            )
        if not self.least_collisions:
            raise ValueError(
                f"{self.coordinates} coordinates are too few to find pairs of {self.percent} percent"
            )

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair. A coordinate's collision probability is the Jaccard similarity."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers that each define a permutation of the 32-bit integers. Deterministic across machines."""
        return (
            np.frombuffer(shake_128(b"minhash").digest(4 * self.coordinates), "<u4")[
                :, None
            ]
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per coordinate, combining its index with the shingle that its permutation ranks first.

        Keys use the shingle's full hash, because the permuted minimum is small and would collide by chance between
        unrelated texts. An empty set has an empty signature.
        """
        if not len(shingles):
            return np.empty(0, np.int64)
        batches = (
            shingles[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        )
        min_shingles = np.column_stack(
            [batch[self._first_places(batch)] for batch in batches]
        )
        coordinates = np.arange(self.coordinates)
        return (
            min_shingles[coordinates, self._first_places(min_shingles)].view(np.int64)
            ^ coordinates
        )

    def _first_places(self, shingles: np.ndarray) -> np.ndarray:
        return (self._multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)


class InvertedIndex:
    """Inverted index from each key to the row indices of the signatures that contain it."""

    def __init__(self, signatures: np.ndarray, min_collisions: int):
        self.least_collisions = min_collisions
        _, list_ids, self.lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self.lists = list_ids.reshape(signatures.shape).astype(np.int32)
        self.ends = np.cumsum(self.lengths)
        self.postings = np.argsort(self.lists, axis=None) // signatures.shape[1]

    def matches(self, query_idx: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of signatures selected by ``mask`` that reach the collision threshold with the query.

        Uses prefix filtering (Li, Lu and Lu, 2008). A match can be absent from only a few posting lists, so it must
        appear in one of the shortest. Only those are merged; the longer lists are then probed for each candidate.
        """
        query_lists = self.lists[query_idx]
        prefix, suffix = np.split(
            np.argsort(self.lengths[query_lists]),
            [len(query_lists) - self.least_collisions + 1],
        )
        lengths = self.lengths[query_lists[prefix]]
        offsets = np.repeat(
            self.ends[query_lists[prefix]] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        collisions = np.bincount(self.postings[offsets], minlength=len(mask))
        candidates = np.flatnonzero(mask & (collisions > 0))
        collisions = collisions[candidates] + (
            self.lists[candidates][:, suffix] == query_lists[suffix]
        ).sum(axis=1)
        return candidates[collisions >= self.least_collisions]


class ShingleBitsets:
    """Shingle sets encoded as bitsets and indexed by position, with one bit per shingle found in multiple sets."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs > 1
        set_indices = np.repeat(np.arange(len(shingle_sets)), self.sizes)[
            is_shared[shingle_ids]
        ]
        bit_indices = (np.cumsum(is_shared) - 1)[
            shingle_ids[is_shared[shingle_ids]]
        ].astype(np.uint64)
        self.bits = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits, (set_indices, bit_indices // 64), 1 << (bit_indices % 64)
        )

    def linked(
        self, query_idx: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity with the query set is at least ``percent``."""
        overlap = np.bitwise_count(self.bits[candidates] & self.bits[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= percent * (self.sizes[query_idx] + self.sizes[candidates] - overlap)
        ]


def merge_groups(
    shingle_sets: Sequence[np.ndarray],
    group_ids: np.ndarray,
    chunk_ids: np.ndarray,
    minhash: MinHash,
) -> np.ndarray:
    """Merge the groups of matching sets under their lowest group ID and return the resulting group ID of each set.

    If ``chunk_ids`` holds two chunks in ascending order, only cross-chunk pairs are compared. Sets already in the same
    group are skipped, so a large cluster of near-duplicates is resolved by querying its first member.
    """
    index = InvertedIndex(
        np.array([minhash.signature(shingles) for shingles in shingle_sets]),
        minhash.least_collisions,
    )
    bitsets = ShingleBitsets(shingle_sets)
    group_ids = group_ids.copy()
    positions = np.arange(len(shingle_sets))
    second_chunk_start = chunk_ids.searchsorted(chunk_ids[-1])
    for query_idx in range(second_chunk_start or len(shingle_sets)):
        candidate_mask = (positions >= max(query_idx, second_chunk_start)) & (
            group_ids != group_ids[query_idx]
        )
        if candidate_mask.any():
            matches = bitsets.linked(
                query_idx, index.matches(query_idx, candidate_mask), minhash.percent
            )
            if len(matches):
                ids_to_merge = group_ids[np.append(matches, query_idx)]
                group_ids[np.isin(group_ids, ids_to_merge)] = ids_to_merge.min()
    return group_ids
