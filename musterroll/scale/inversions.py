"""Count the concordant and discordant row pairs of two columns within a single task.

Columns are passed as ranks: non-negative integers in value order, with ties sharing a rank. Gaps are allowed.
"""

import numpy as np

# Up to this many cells per row, a contingency table is faster than sorting.
CELLS_PER_ROW = 2


def count_untied_pairs(ranks: np.ndarray) -> int:
    """Count the pairs whose ranks differ."""
    return _count_cross_group_pairs(np.bincount(ranks))


def compute_concordance(xs: np.ndarray, ys: np.ndarray) -> int:
    """Return concordant minus discordant pairs in O(n log n) (Knight, 1966), or O(n) for low-cardinality columns."""
    if xs.max(initial=0) < ys.max(initial=0):
        xs, ys = ys, xs
    height, width = (int(ranks.max(initial=0)) + 1 for ranks in (xs, ys))
    if width == 1:
        return 0
    cell_ids = xs * width + ys
    if height * width <= CELLS_PER_ROW * len(cell_ids):
        table = np.bincount(cell_ids, minlength=height * width).reshape(height, width)
        lower_x_counts = table.cumsum(axis=0) - table
        prefix_sums = lower_x_counts.cumsum(axis=1)
        return int(
            np.vdot(table, 2 * prefix_sums - lower_x_counts - prefix_sums[:, -1:])
        )
    cell_ids, counts = np.unique(cell_ids, return_counts=True)
    untied_in_both = (
        count_untied_pairs(xs)
        + count_untied_pairs(ys)
        - _count_cross_group_pairs(counts)
    )
    return untied_in_both - 2 * _count_inversions(
        (cell_ids % width).astype(np.min_scalar_type(width)), counts
    )


def _count_cross_group_pairs(group_sizes: np.ndarray) -> int:
    """Count the pairs of rows that belong to different groups."""
    return (int(group_sizes.sum()) ** 2 - int(group_sizes @ group_sizes)) // 2


def _count_inversions(ranks: np.ndarray, counts: np.ndarray) -> int:
    """Count the pairs in which the greater rank comes first. Each pair is counted at its highest differing bit."""
    total = 0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit) & 1 == 1
        high_bits = ranks >> bit >> 1
        ones = counts * is_set
        zeros = counts - ones
        cumulative_ones = np.cumsum(ones)
        run_starts = np.flatnonzero(np.append(True, high_bits[1:] != high_bits[:-1]))
        total += int(
            zeros @ cumulative_ones
            - np.add.reduceat(zeros, run_starts)
            @ (cumulative_ones[run_starts] - ones[run_starts])
        )
        order = np.argsort(is_set, kind="stable")
        ranks, counts = ranks[order], counts[order]
    return total
