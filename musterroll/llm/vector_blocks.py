"""Per-task vector compression: Hilbert ordering, bounding boxes, candidate pruning and exact integer distances."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of consecutive points along the Hilbert curve in each block.
BLOCK_POINTS = 256

_KEY_BITS = 63


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below ``2 ** bits`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = -((axis >> level) & 1) & low_mask
            swap_mask = (axes[0] ^ axis) & low_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            index = (index << 1) | parity
    return index


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over the hypercube from ``low`` to ``high``. Out-of-range points are clipped to its bounds."""

    low: float
    high: float

    def keys(self, points: np.ndarray) -> np.ndarray:
        points = points[:, :_KEY_BITS]
        bits = min(_KEY_BITS // points.shape[1], 16)
        cells = (points - self.low) * ((1 << bits) / max(self.high - self.low, 1))
        return hilbert_index(cells.clip(0, (1 << bits) - 1), bits)


def compute_bounding_boxes(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index of each block of points, and the min and max corners of its bounding box."""
    starts = np.arange(0, len(points), BLOCK_POINTS)
    return (
        starts,
        np.minimum.reduceat(points, starts),
        np.maximum.reduceat(points, starts),
    )


def find_candidate_entries(
    lows: np.ndarray, highs: np.ndarray, codebook: np.ndarray
) -> Iterator[np.ndarray]:
    """Return, per box, the sorted indexes of the codebook entries that can be nearest (or tied) for a point in it.

    The entry with the smallest farthest-corner distance gives an upper bound. Another entry is kept if its minimum
    distance to the box is within that bound, and it is at least as close as that entry at its most favourable corner.
    """
    to_low = (lows[:, None] - codebook) ** 2
    to_high = (highs[:, None] - codebook) ** 2
    min_dist = ((codebook.clip(lows[:, None], highs[:, None]) - codebook) ** 2).sum(
        axis=2
    )
    max_dist = np.maximum(to_low, to_high).sum(axis=2)
    best_idx = np.arange(len(lows)), max_dist.argmin(axis=1), None
    min_dist_diff = np.minimum(
        to_low - to_low[best_idx], to_high - to_high[best_idx]
    ).sum(axis=2)
    return map(np.flatnonzero, (min_dist <= max_dist[best_idx]) & (min_dist_diff <= 0))


def find_nearest_candidates(
    points: np.ndarray, codebook: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the codebook index of the nearest candidate for each point. Ties go to the first candidate."""
    vectors = codebook[candidates]
    return candidates[
        ((vectors * vectors).sum(axis=1) - 2 * (points @ vectors.T)).argmin(axis=1)
    ]


def find_nearest_entries(
    points: np.ndarray, codebook: np.ndarray, curve: HilbertCurve
) -> np.ndarray:
    """Return the index of each point's nearest entry, searching in Hilbert-ordered blocks. Input need not be sorted."""
    order = np.argsort(curve.keys(points))
    points, nearest = points[order], np.empty(len(points), np.int64)
    starts, lows, highs = compute_bounding_boxes(points)
    for start, candidates in zip(
        starts, find_candidate_entries(lows, highs, codebook), strict=True
    ):
        block = slice(start, start + BLOCK_POINTS)
        nearest[order[block]] = (
            candidates
            if len(candidates) == 1
            else find_nearest_candidates(points[block], codebook, candidates)
        )
    return nearest
