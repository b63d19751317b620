"""Double-precision cosine similarity of embeddings within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from parcelproof.llm.batches import from_list_array


class UnitVectors:
    """An L2-normalized column of finite, non-zero vectors, which may differ in dimension."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray):
        values, self._bounds = from_list_array(vectors)
        starts = self._bounds[:-1]
        self._lengths = np.diff(self._bounds)
        values = values.astype(np.float64)
        # Scale by the largest absolute component first so squaring cannot overflow or underflow.
        values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), self._lengths)
        norms = np.sqrt(np.add.reduceat(values**2, starts))
        self._values = values / np.repeat(norms, self._lengths)

    def cosines(self, rows: slice) -> np.ndarray:
        """Return pairwise cosine similarities for a slice of vectors with the same dimension."""
        values = self._values[self._bounds[rows.start] : self._bounds[rows.stop]]
        matrix = values.reshape(rows.stop - rows.start, -1)
        return matrix @ matrix.T

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group vectors by dimension and yield each group's row indices and matrix."""
        for dim in np.unique(self._lengths):
            rows = np.flatnonzero(self._lengths == dim)
            yield rows, self._values[self._bounds[rows, None] + np.arange(dim)]
