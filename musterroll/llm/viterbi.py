"""Batched Viterbi decoding: find the lowest-cost paths through many lattices under a character model.

All lattices advance in lockstep. Where a lattice has only one candidate per position for a full model context, all
paths converge on the same state, so the remainder is decoded in parallel as an independent segment. A long key or
digest therefore takes few steps, and its path is still optimal.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The model predicts each symbol from the previous three in the same word. Symbol 0 marks the end of a word.
NGRAM_ORDER = 4
NUM_SYMBOLS = 32

_NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)


class Readings(NamedTuple):
    """Candidate readings: their padded ``symbols``, unpadded ``lengths`` and channel costs (``changes``)."""

    symbols: np.ndarray
    lengths: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, symbols: Sequence[bytes], channel_costs: Sequence[float]) -> "Readings":
        lengths = np.array([len(seq) for seq in symbols])
        padded = np.frombuffer(
            b"".join(seq.ljust(lengths.max(), b"\0") for seq in symbols), np.uint8
        )
        return cls(
            np.array(padded.reshape(len(symbols), -1).T, np.int64, order="C"),
            lengths,
            np.array(channel_costs),
        )


def find_best_paths(
    costs: np.ndarray,
    readings: Readings,
    offsets: np.ndarray,
    counts: np.ndarray,
    is_end: np.ndarray,
) -> np.ndarray:
    """Return the index of the best reading at each position of the concatenated lattices.

    Each position has ``counts`` candidate readings, starting at index ``offsets``. The last position of a lattice,
    marked by ``is_end``, has the end-of-word reading as its only candidate.
    """
    forced_readings = np.where(counts == 1, offsets, -1)
    is_forced = np.ones(len(offsets), bool)
    contexts = np.zeros(len(offsets), np.int64)
    for lag in range(NGRAM_ORDER - 1, 0, -1):
        previous = np.roll(forced_readings, lag)
        is_forced &= previous >= 0
        contexts, _ = _compute_transitions(costs, readings, contexts, previous)
    starts = np.flatnonzero(is_forced | np.roll(is_end, 1))
    stops = np.append(starts[1:], len(offsets))

    # Order paths by segment, longest first, so finished segments can be sliced off the end.
    longest_first = np.argsort(starts - stops, kind="stable")
    starts, lengths = starts[longest_first], (stops - starts)[longest_first]
    segments = np.arange(len(starts))
    contexts = contexts[starts]
    path_costs = np.zeros(len(starts))
    backpointers = []
    for step, num_active in enumerate((-lengths).searchsorted(-np.arange(lengths[0]))):
        positions = starts[segments[: segments.searchsorted(num_active)]] + step
        num_candidates = counts[positions]
        parents = np.repeat(np.arange(len(positions)), num_candidates)
        reading_ids = (offsets[positions] + num_candidates - np.cumsum(num_candidates))[
            parents
        ] + np.arange(len(parents))
        contexts, step_costs = _compute_transitions(
            costs, readings, contexts[parents], reading_ids
        )
        segments = segments[parents]
        path_costs = path_costs[parents] + step_costs
        best = _select_best_per_state(segments * _NUM_CONTEXTS + contexts, path_costs)
        segments = segments[best]
        contexts = contexts[best]
        path_costs = path_costs[best]
        backpointers.append((num_active, parents[best], reading_ids[best]))

    # Backtrack from the single surviving path at the end of each segment.
    best_readings = np.empty(len(offsets), np.int64)
    paths = np.empty(0, np.int64)
    for step, (num_active, parents, reading_ids) in reversed(
        list(enumerate(backpointers))
    ):
        paths = np.append(
            paths,
            np.arange(len(reading_ids) - num_active + len(paths), len(reading_ids)),
        )
        best_readings[starts[:num_active] + step], paths = (
            reading_ids[paths],
            parents[paths],
        )
    return best_readings


def _compute_transitions(
    costs: np.ndarray, readings: Readings, contexts: np.ndarray, reading_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the context after each reading, and the reading's combined channel and model cost."""
    contexts = contexts.copy()
    total_costs = readings.changes[reading_ids]
    lengths = readings.lengths[reading_ids]
    active = np.flatnonzero(lengths)
    for position in range(lengths.max()):
        symbols = readings.symbols[position][reading_ids[active]]
        ngram_ids = contexts[active] * NUM_SYMBOLS + symbols
        total_costs[active] += costs[ngram_ids] * (ngram_ids > 0)
        contexts[active] = (ngram_ids & (_NUM_CONTEXTS - 1)) * (symbols > 0)
        active = active[lengths[active] > position + 1]
    return contexts, total_costs


def _select_best_per_state(states: np.ndarray, path_costs: np.ndarray) -> np.ndarray:
    """Return the index of each state's lowest-cost path, in ascending state order. Ties go to the first path."""
    order = np.argsort(states, kind="stable")
    groups = np.cumsum(np.diff(states[order], prepend=-1) != 0) - 1
    path_costs = path_costs[order]
    min_costs = np.full(groups[-1] + 1, np.inf)
    np.minimum.at(min_costs, groups, path_costs)
    best = np.flatnonzero(path_costs == min_costs[groups])
    return order[best[np.diff(groups[best], prepend=-1) != 0]]
