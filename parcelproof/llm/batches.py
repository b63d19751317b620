"""Helpers for converting between Arrow batches and NumPy arrays within a task.

Variable-length lists are stored as a flat array of values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return is_boundary.nonzero()[0]


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_slices(texts: pa.Array, slice_bytes: int = 2**19) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, sized so that their word arrays fit in cache."""
    start_bytes = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        texts[start:end]
        for start, end in pairwise(run_offsets(start_bytes // slice_bytes))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign key-sorted batches to group boundaries, yielding each batch with its group slices.

    With many small groups, this is much cheaper than having Spark send each group separately.
    """

    def get_group_slices(batch: pa.RecordBatch) -> list[slice]:
        offsets = run_offsets(batch[key].to_numpy(zero_copy_only=False))
        return [slice(start, end) for start, end in pairwise(offsets.tolist())]

    pending_rows = None
    for batch in filter(len, batches):
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        *complete_groups, last_group = get_group_slices(rows)
        if complete_groups:
            yield rows[: last_group.start], complete_groups
        pending_rows = rows[last_group]
    if pending_rows is not None:
        yield pending_rows, get_group_slices(pending_rows)
