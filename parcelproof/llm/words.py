"""Vectorized tokenization of texts into UTF-8 byte spans, with 64-bit word hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelproof.llm.batches import sizes_to_offsets, positions_in_list

WHITESPACE = string.whitespace.encode()
LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
PUNCTUATION = string.punctuation.encode()

# Spark SQL regex literal that matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_classes(*classes: bytes) -> bytes:
    """Build a translation table that maps each byte to its 1-based class id, or 0 if unlisted."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated string or binary values and their offsets. Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> Words:
        """Tokenize texts into maximal runs of bytes of the same class (see ``byte_classes``)."""
        data, text_bounds = utf8_bytes(texts)
        class_ids = np.frombuffer(data.translate(class_table), np.uint8)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = class_ids[1:] != class_ids[:-1]
        is_edge[text_bounds] = True
        edges = np.flatnonzero(is_edge)
        words = np.flatnonzero(class_ids[edges[:-1]] != 0)
        starts = edges[words]
        return cls(
            data + bytes(8),
            starts,
            edges[words + 1],
            np.searchsorted(starts, text_bounds),
        )

    def hashes(self) -> np.ndarray:
        """Hash each full word, regardless of length, by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        bounds = sizes_to_offsets(chunk_counts)
        starts = np.repeat(self.starts, chunk_counts) + 8 * positions_in_list(bounds)
        remaining = np.repeat(self.ends, chunk_counts) - starts
        values = (
            self._read(starts, remaining) + remaining.view(np.uint64) * GOLDEN_GAMMA
        )
        return np.diff(np.cumsum(mix64(values))[bounds[1:] - 1], prepend=np.uint64(0))

    def heads(self) -> np.ndarray:
        """Return each word's first 8 bytes as a little-endian integer."""
        return self._read(self.starts, self.ends - self.starts)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return sliding_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]
