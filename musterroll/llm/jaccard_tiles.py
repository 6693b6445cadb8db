"""Task-local steps of the Jaccard join: generating blocking keys for a batch and comparing the documents in a tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from musterroll.llm.word_hashes import build_shingle_sets

# Each size band covers the set sizes from one power of 2 ** BAND_BITS up to the next.
BAND_BITS = 2
# Number of leading hash bits used to index the shingle frequency sketch.
SKETCH_BITS = 22
# Minimum bits per shingle for bitmaps that are shuffled (coarse) and bitmaps that are built locally (fine).
COARSE_BITS, FINE_BITS = 2, 8

POSTING_COLUMNS = {
    "doc_id": "bigint",
    "n_shingles": "bigint",
    "signature": "binary",
    "key": "bigint",
    "home": "boolean",
    "shared": "boolean",
    "follower": "bigint",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    percent: int = 75
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "The similarity lies from 1 to 100 percent, and a shingle has at least one word"
            )

    def least_overlap(self, size, other):
        """Return the minimum overlap required for sets of these sizes to match. Accepts scalars or arrays."""
        return -(-self.percent * (size + other) // (100 + self.percent))

    def prefixes(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield (band, probe prefix length, index prefix length) for each band that may hold a match up to this size.

        The probe prefix must overlap the index prefix of any such match. The set's own index prefix must be overlapped
        by any match of equal or greater size, and is empty outside the set's own band.
        """
        min_size = -(-self.percent * size // 100)
        own_band = _size_band(size)
        for band in range(_size_band(min_size), own_band + 1):
            band_min_size = max(min_size, 1 << BAND_BITS * band)
            index_length = (
                size - self.least_overlap(size, size) + 1 if band == own_band else 0
            )
            yield band, size - self.least_overlap(size, band_min_size) + 1, index_length


def _size_band(size: int) -> int:
    return (size.bit_length() - 1) // BAND_BITS


def sketch_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - SKETCH_BITS)).view(np.int64)


def postings(
    ids: pa.Array,
    shingle_sets: Sequence[np.ndarray],
    frequency_ranks: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Table:
    """Build the postings for a batch of documents.

    There are three row types. Each has a ``doc_id`` and leaves the other types' columns null:

    - ``n_shingles`` and ``signature``: one row per document.
    - ``key``: one row per distinct blocking key in the batch. ``doc_id`` is the key's representative document,
      ``home`` indicates that the key is in its index prefix, and ``shared`` that it represents other documents.
    - ``follower``: one row per representative and document it represents.
    """
    keys = [np.empty(0, np.uint64)]
    in_index_prefix = [np.empty(0, bool)]
    doc_indices = [np.empty(0, np.int64)]
    for doc_index, (doc_id, shingles) in enumerate(
        zip(ids.to_pylist(), shingle_sets, strict=True)
    ):
        if doc_id is not None and len(shingles):
            rarest_first = shingles[
                np.argsort(frequency_ranks[sketch_cells(shingles)], kind="stable")
            ]
            for band, probe_length, index_length in similarity.prefixes(len(shingles)):
                keys.append(rarest_first[:probe_length] + np.uint64(band))
                in_index_prefix.append(np.arange(probe_length) < index_length)
                doc_indices.append(np.full(probe_length, doc_index))
    keys, in_index_prefix, doc_indices = map(
        np.concatenate, (keys, in_index_prefix, doc_indices)
    )

    order = np.lexsort(
        (ids.fill_null(0).to_numpy()[doc_indices], ~in_index_prefix, keys)
    )
    _, key_starts, key_counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    representatives = np.repeat(doc_indices[order[key_starts]], key_counts)
    followers = doc_indices[order]
    representatives, followers = np.divmod(
        np.unique(
            (representatives * len(ids) + followers)[representatives != followers]
        ),
        len(ids),
    )
    doc_order = np.argsort(order[key_starts])
    selected = order[key_starts][doc_order]
    columns_by_type = [
        {
            "doc_id": ids,
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "signature": pa.array(map(signature, shingle_sets), pa.binary()),
        },
        {
            "doc_id": ids.take(doc_indices[selected]),
            "key": keys[selected].view(np.int64),
            "home": in_index_prefix[selected],
            "shared": key_counts[doc_order] > 1,
        },
        {"doc_id": ids.take(representatives), "follower": ids.take(followers)},
    ]
    return pa.concat_tables(
        map(pa.table, columns_by_type), promote_options="default"
    ).select(list(POSTING_COLUMNS))


def bitmap(shingles: np.ndarray, bits_per_shingle: int) -> np.ndarray:
    """Build a bitmap of the shingle hashes. The width is a power of two, so it can be folded to any narrower bitmap."""
    bits = np.zeros(
        max(256, 1 << (bits_per_shingle * len(shingles)).bit_length()), bool
    )
    bits[shingles.view(np.int64) & (len(bits) - 1)] = True
    return np.packbits(bits).view(np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    """Serialize the set size and a coarse bitmap, to be shuffled instead of the text during candidate filtering."""
    return np.uint64(len(shingles)).tobytes() + bitmap(shingles, COARSE_BITS).tobytes()


class TileMember(NamedTuple):
    """A document in a tile. ``shingles`` is None if it was built from a signature."""

    size: int
    bitmap: np.ndarray
    shingles: np.ndarray | None = None


def members_from_signatures(
    signatures: pa.Array, similarity: SimilarityConfig
) -> list[TileMember]:
    unpacked = (np.frombuffer(packed, np.uint64) for packed in signatures.to_pylist())
    return [TileMember(int(words[0]), words[1:]) for words in unpacked]


def members_from_texts(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[TileMember]:
    shingle_sets = build_shingle_sets(texts, similarity.width)
    return [
        TileMember(len(shingles), bitmap(shingles, FINE_BITS), shingles)
        for shingles in shingle_sets
    ]


class Tile:
    """A group of documents compared with each other in one task, identified by their indices.

    Members without shingles are treated as matching unless their bitmaps rule it out.
    """

    def __init__(self, members: Sequence[TileMember], similarity: SimilarityConfig):
        self.members = members
        self.similarity = similarity
        self.sizes = np.array([member.size for member in members])
        self._widths = np.array([len(member.bitmap) for member in members])
        self._folded: dict[int, np.ndarray] = {}

    def _bitmaps(self, width: int) -> np.ndarray:
        """Return one row per member: its bitmap folded to ``width``, or zeros if the bitmap is narrower."""
        if width not in self._folded:
            self._folded[width] = np.zeros((len(self.members), width), np.uint64)
            for row, member in zip(self._folded[width], self.members, strict=True):
                if len(member.bitmap) >= width:
                    np.bitwise_or.reduce(member.bitmap.reshape(-1, width), out=row)
        return self._folded[width]

    def partners(
        self, one: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (index, shingle overlap) for each member in ``candidate_mask`` that matches member ``one``.

        Each bit that differs between two bitmaps implies a shingle present in only one set, which gives an upper bound
        on the overlap. Only pairs that can still reach the threshold are intersected.
        """
        sizes, (size, _, shingles) = self.sizes, self.members[one]
        min_overlap = np.maximum(self.similarity.least_overlap(size, sizes), 1)
        candidates = np.flatnonzero(
            candidate_mask & (np.minimum(sizes, size) >= min_overlap)
        )
        bitmaps = self._bitmaps(self._widths[candidates].min(initial=self._widths[one]))
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[one]).sum(
            axis=1, dtype=np.int64
        )
        upper_bounds = (size + sizes[candidates] - hamming_distances) // 2
        for i in np.flatnonzero(upper_bounds >= min_overlap[candidates]):
            other = candidates[i]
            overlap = (
                upper_bounds[i]
                if shingles is None
                else _overlap(shingles, self.members[other].shingles)
            )
            if overlap >= min_overlap[other]:
                yield other, overlap

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield the indices of each matching pair, with its Jaccard similarity."""
        indices = np.arange(len(self.members))
        for i in indices:
            for j, overlap in self.partners(i, indices > i):
                yield i, j, overlap / (self.sizes[i] + self.sizes[j] - overlap)

    def roots(self) -> np.ndarray:
        """Return the smallest index in each member's connected component. Already connected pairs are not compared."""
        roots = np.full(len(self.members), -1)
        for root in range(len(self.members)):
            if roots[root] < 0:
                roots[root], stack = root, [root]
                while stack and (roots < 0).any():
                    for neighbor, _ in self.partners(stack.pop(), roots < 0):
                        roots[neighbor] = root
                        stack.append(neighbor)
        return roots


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    return np.count_nonzero(one.take(one.searchsorted(other), mode="clip") == other)
