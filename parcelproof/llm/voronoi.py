"""Set similarity join for one region within a task, using recursive Voronoi partitioning.

A few members are chosen as pivots and compared with all the others. Each remaining member is
assigned to the cell of its nearest pivot. By the triangle inequality, it can match a member of
another cell only if

- that cell's pivot is at most twice the distance threshold further away than its nearest pivot, and
- its distance to each pivot is within the threshold of that cell's distance range for the pivot.

Members in that window are replicated to the cell as *outer* members, which are compared with the
cell's own *inner* members but not with each other. Cells are joined recursively until every inner
member has been a pivot (Jacox and Samet, "Metric space similarity joins", 2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from parcelproof.llm.batches import parent_indices

# Tolerance that widens the windows by more than the floating-point error of a distance.
_EPSILON = 1e-9


def max_link_distance(min_similarity: Fraction) -> float:
    """Return the maximum Jaccard distance between two matching sets."""
    return float(1 - min_similarity) + _EPSILON


class BitSets:
    """Bitsets for a slice of a batch's sets, with one bit per value found in at least two sets."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray, members: slice):
        bounds = bounds[members.start : members.stop + 1]
        member_values = values[bounds[0] : bounds[-1]]
        _, value_ids, counts = np.unique(
            member_values, return_inverse=True, return_counts=True
        )
        is_shared = counts[value_ids] > 1
        word, bit = np.divmod(np.cumsum(counts > 1)[value_ids[is_shared]], 64)
        self._bits = np.zeros((len(bounds) - 1, word.max(initial=0) + 1), np.uint64)
        np.add.at(
            self._bits,
            (parent_indices(bounds)[is_shared], word),
            1 << bit.astype(np.uint64),
        )

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return intersection sizes between different sets. ``left`` should be the smaller side."""
        right_bits = self._bits[right]
        counts = [
            np.bitwise_count(right_bits & bits).sum(axis=1) for bits in self._bits[left]
        ]
        return np.array(counts, np.int64)


def find_links(
    sets: BitSets,
    sizes: np.ndarray,
    is_outer: np.ndarray,
    min_similarity: Fraction,
    num_pivots: int,
) -> np.ndarray:
    """Return the adjacency matrix of matching sets, excluding self-pairs and outer-outer pairs."""
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    pending = (
        [(np.flatnonzero(~is_outer), np.flatnonzero(is_outer))]
        if not is_outer.all()
        else []
    )
    while pending:
        inner, outer = pending.pop()
        pivots = inner[:num_pivots]
        members = np.concatenate([inner, outer])
        intersection = sets.common(pivots, members)
        union = sizes[pivots, None] + sizes[members] - intersection
        adjacency[pivots[:, None], members] = (
            min_similarity.denominator * intersection
            >= min_similarity.numerator * union
        )
        if len(inner) > num_pivots:
            rest, distances = (
                members[num_pivots:],
                (1 - intersection / union)[:, num_pivots:],
            )
            cells = _assign_cells(
                distances, len(inner) - num_pivots, max_link_distance(min_similarity)
            )
            pending += [
                (rest[inner_mask], rest[outer_mask]) for inner_mask, outer_mask in cells
            ]
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _assign_cells(
    distances: np.ndarray, num_inner: int, max_distance: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the inner and outer membership masks for each pivot's cell.

    Only the first ``num_inner`` members are assigned a cell. A member is replicated only to cells
    with a lower index than its own, so no pair is compared twice.
    """
    cell_ids = distances.argmin(axis=0)
    cell_ids[num_inner:] = len(distances)
    near_boundary = distances <= distances.min(axis=0) + 2 * max_distance
    cells = []
    for cell in np.unique(cell_ids[:num_inner]):
        inner_mask = cell_ids == cell
        lower_bound = distances[:, inner_mask].min(axis=1, keepdims=True) - max_distance
        upper_bound = distances[:, inner_mask].max(axis=1, keepdims=True) + max_distance
        in_range = ((lower_bound <= distances) & (distances <= upper_bound)).all(axis=0)
        cells.append((inner_mask, (cell_ids > cell) & near_boundary[cell] & in_range))
    return cells
