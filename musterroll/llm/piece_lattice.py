"""Segment text into SentencePiece vocabulary pieces using a suffix array and a single pass over a lattice.

The text is indexed with a suffix array. A binary search for each piece finds the range of suffixes that start with it,
and therefore all its occurrences. These form the lattice edges, which are sorted by position and relaxed left to right.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Number of symbols per suffix array. Longer texts are indexed in overlapping windows so that no edge is lost.
WINDOW_SYMBOLS = 1 << 19
# Relaxation is vectorized across words, one position at a time, while each position has at least this many edges.
MIN_EDGE_BATCH_SIZE = 32
# Number of slots (a prime) in the hash table that caches whether two pieces may be adjacent.
PAIR_CACHE_SIZE = 4_194_301


class Edges(NamedTuple):
    """Piece occurrences, sorted by ``places``: the end offset of each occurrence within its word."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    places: np.ndarray

    def one_by_one(self, first: int = 0) -> Iterator[tuple[int, int, int]]:
        return zip(*(memoryview(values[first:]) for values in self[:3]), strict=True)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` symbols, using prefix doubling."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        keys = (
            keys * (keys.max() + 1) + np.pad(keys, (0, prefix_length))[prefix_length:]
        )
        prefix_length *= 2
    return np.argsort(keys)


class Lattice:
    """Finds the best segmentation of a text. ``pieces`` and ``scores`` are keyed by id and exclude special tokens.

    An out-of-vocabulary character gets its own edge with the id ``unknown_id``.
    """

    def __init__(
        self, pieces: Mapping[int, str], scores: Mapping[int, float], unknown_id: int
    ):
        self.unknown = unknown_id
        self.pieces = {**pieces, unknown_id: ""}
        self.scores = {**scores, unknown_id: min(scores.values()) - 10}
        self.lengths = np.array(
            [
                len(self.pieces.get(piece_id) or " ")
                for piece_id in range(max(self.pieces) + 1)
            ]
        )
        self.depth = int(self.lengths.max())
        self._priorities = {
            piece: scores[piece_id] for piece_id, piece in pieces.items()
        }
        self._may_follow = lru_cache(1 << 16)(self._stay_apart)
        self._verdicts = np.full(PAIR_CACHE_SIZE, -1)

        # Encode characters as big-endian 16-bit ids starting at 1, so that sequences can be compared as byte strings.
        alphabet = np.unique(to_code_points("".join(pieces.values())))
        self._symbol_of = np.zeros(0x110000, ">u2")
        self._symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._ids = np.array(
            sorted(
                pieces, key=lambda piece_id: (-len(pieces[piece_id]), pieces[piece_id])
            )
        )
        encoded_pieces = np.zeros((len(pieces), self.depth), ">u2")
        piece_mask = np.arange(self.depth) < self.lengths[self._ids, None]
        encoded_pieces[piece_mask] = self.symbols(
            to_code_points("".join(map(pieces.get, self._ids)))
        )
        self._first_match = encoded_pieces.view(f"S{2 * self.depth}").flatten()
        encoded_pieces[~piece_mask] = 0xFFFF
        self._last_match = encoded_pieces.view(f"S{2 * self.depth}").flatten()

    def symbols(self, points: np.ndarray) -> np.ndarray:
        """Map code points to symbol ids. No piece contains symbol 0, so it acts as a word boundary."""
        return self._symbol_of[points]

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every piece occurrence, longest pieces first."""
        suffixes = build_suffix_array(symbols, self.depth)
        padded = np.pad(symbols, (0, self.depth))
        prefixes = np.ndarray(
            len(symbols), self._first_match.dtype, padded, strides=(2,)
        )[suffixes]
        lower_bounds = prefixes.searchsorted(self._first_match)
        counts = prefixes.searchsorted(self._last_match, side="right") - lower_bounds
        starts = suffixes[
            np.repeat(lower_bounds - (np.cumsum(counts) - counts), counts)
            + np.arange(counts.sum())
        ]
        piece_ids = np.repeat(self._ids, counts)

        is_unknown = symbols != 0
        is_unknown[starts[self.lengths[piece_ids] == 1]] = False
        return np.append(starts, np.flatnonzero(is_unknown)), np.append(
            piece_ids, np.full(is_unknown.sum(), self.unknown)
        )

    def edges(self, symbols: np.ndarray) -> Iterator[Edges]:
        """Yield the edges that end in each window, in topological order: an edge follows all that end at its start."""
        for offset in range(0, len(symbols), WINDOW_SYMBOLS):
            window_start = max(offset - self.depth, 0)
            window = symbols[window_start : offset + WINDOW_SYMBOLS]
            positions = np.arange(len(window) + 1)
            is_resolved = (positions <= offset - window_start) | np.append(
                True, window == 0
            )
            word_offsets = positions - np.maximum.accumulate(positions * is_resolved)

            starts, piece_ids = self.occurrences(window)
            word_offsets = word_offsets.astype(np.min_scalar_type(word_offsets.max()))[
                starts + self.lengths[piece_ids]
            ]
            order = np.argsort(word_offsets, kind="stable")[
                np.count_nonzero(word_offsets == 0) :
            ]
            starts = starts[order] + window_start
            piece_ids = piece_ids[order]
            yield Edges(
                starts, starts + self.lengths[piece_ids], piece_ids, word_offsets[order]
            )

    def path(self, symbols: np.ndarray, is_bpe: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of each token in the segmentation."""
        last_piece = np.where(np.append(0, symbols) == 0, self.unknown, -1)
        (self._relax_merges if is_bpe else self._relax_scores)(
            self.edges(symbols), last_piece
        )
        backpointers, boundaries = memoryview(
            np.arange(len(last_piece)) - self.lengths[last_piece]
        ), [position := len(symbols)]
        while position:
            boundaries.append(position := backpointers[position])
        boundaries = np.array(boundaries)[::-1]
        return boundaries[:-1], last_piece[boundaries[1:]]

    def _relax_scores(self, windows: Iterable[Edges], last_piece: np.ndarray) -> None:
        """Fill ``last_piece`` for a unigram model with the final piece of the highest-scoring path to each position."""
        best_scores = memoryview(np.where(last_piece < 0, -math.inf, 0.0))
        scores = self.scores
        for edges in windows:
            for start, end, piece_id in edges.one_by_one():
                if best_scores[start] + scores[piece_id] > best_scores[end]:
                    last_piece[end], best_scores[end] = (
                        piece_id,
                        best_scores[start] + scores[piece_id],
                    )

    def _relax_merges(self, windows: Iterable[Edges], last_piece: np.ndarray) -> None:
        """Fill ``last_piece`` for a BPE model, whose scores are merge priorities and are not additive.

        A path is the BPE segmentation if and only if BPE leaves every adjacent pair on it unchanged (Berglund and
        van der Merwe, 2023). So exactly one edge into each position can follow the piece that ends at its start.
        """
        last_piece_view = memoryview(last_piece)
        for edges in windows:
            counts = np.append(np.bincount(edges.places)[1:], 0)
            batch_offsets = np.cumulative_sum(
                counts[: np.argmax(counts < MIN_EDGE_BATCH_SIZE)], include_initial=True
            )
            for batch_start, batch_end in pairwise(batch_offsets):
                starts, ends, piece_ids = (
                    values[batch_start:batch_end] for values in edges[:3]
                )
                is_valid = self._all_may_follow(last_piece[starts], piece_ids)
                last_piece[ends[is_valid]] = piece_ids[is_valid]
            for start, end, piece_id in edges.one_by_one(batch_offsets[-1]):
                if last_piece_view[end] < 0 and self._may_follow(
                    last_piece_view[start], piece_id
                ):
                    last_piece_view[end] = piece_id

    def _all_may_follow(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that may be adjacent. Each cache slot holds its latest ``2 * key + is_valid``."""
        pair_keys = left_ids * len(self.lengths) + right_ids
        entries = self._verdicts[pair_keys % PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != pair_keys
        new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
        new_entries = 2 * new_keys + np.array(
            [
                self._may_follow(*divmod(key, len(self.lengths)))
                for key in new_keys.tolist()
            ],
            int,
        )
        self._verdicts[new_keys % PAIR_CACHE_SIZE], entries[is_miss] = (
            new_entries,
            new_entries[inverse],
        )
        return (entries & 1).astype(bool)

    def _stay_apart(self, first: int, second: int) -> bool:
        expected = [
            piece for piece in (self.pieces[first], self.pieces[second]) if piece
        ]
        parts = list("".join(expected))
        get_priority = self._priorities.get
        while priorities := [
            get_priority(left + right, -math.inf) for left, right in pairwise(parts)
        ]:
            best_index = priorities.index(max(priorities))
            if priorities[best_index] == -math.inf:
                break
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return parts == expected
