"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every word has a fixed, sparse index vector with a few +1 and -1 entries, determined by its hash.
Its word vector is the sum of the index vectors of its context words. This needs one pass over the
corpus and only additions, so each task computes partial sums and Spark aggregates them.

Tokenization is case-sensitive, and a run of punctuation counts as a word. Words are hashed to table
rows (the hashing trick), so the table has a fixed size and no word is out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.functions import summarize
from parcelproof.llm.batches import parent_indices, iter_text_slices
from parcelproof.llm.words import LETTERS, PUNCTUATION, Words, byte_classes

_WORD_BYTES = byte_classes(LETTERS, PUNCTUATION)
_DIMENSION_BITS = 6
DIMENSIONS = 2**_DIMENSION_BITS
_INDEX_SIGNS = (1, -1, 1, -1)

# Long texts are pooled in batches of this many words.
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of unit vectors, indexed by the top ``row_bits`` bits of a word's hash."""

    table: np.ndarray
    row_bits: int

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, concatenated with its mean absolute difference.

        Differences are taken between words two positions apart, so they are zero where a word
        repeats, with or without a separator. A text with no words yields all zeros.
        """
        words = Words.of(texts, _WORD_BYTES)
        rows = _row_indices(words.hashes(), self.row_bits)
        sums, diff_sums = np.zeros((2, len(texts), DIMENSIONS))
        for text_index, (first, end) in enumerate(pairwise(words.bounds.tolist())):
            for start in range(first, end, _WORDS_PER_BATCH):
                vectors = self.table.take(
                    rows[start : min(start + _WORDS_PER_BATCH + 2, end)], 0
                )
                sums[text_index] += np.einsum("ij->j", vectors[:_WORDS_PER_BATCH])
                vectors[:-2] = vectors[:-2] - vectors[2:]
                diff_sums[text_index] += np.einsum(
                    "ij->j", np.abs(vectors[:_WORDS_PER_BATCH])
                )
        return (
            np.hstack([sums, diff_sums]) / np.maximum(np.diff(words.bounds), 1)[:, None]
        )


def build_word_vectors(
    docs: DataFrame, window: int = 2, row_bits: int = 15
) -> WordVectors:
    """Build word vectors from each full ``text``, with ``window`` context words on either side.

    Only the aggregated table (8 MB by default) is collected to the driver. The sums are integers,
    so the result is independent of partitioning. Null and empty texts are ignored, and unused rows
    are zero.
    """
    columns = ["contexts", *(f"sum_{dimension}" for dimension in range(DIMENSIONS))]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2**row_bits, len(columns)), np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch[0]):
                _add_contexts(table, Words.of(texts, _WORD_BYTES), window, row_bits)
        used_rows = np.flatnonzero(table[:, 0])
        yield pa.record_batch([used_rows, *table[used_rows].T], names=["row", *columns])

    schema = ", ".join(f"{column} bigint" for column in ["row", *columns])
    partials = docs.select("text").mapInArrow(sum_contexts, schema)
    totals = summarize(
        partials, ["row"], **{name: f"sum({name})" for name in columns}
    ).toArrow()
    table = np.zeros((2**row_bits, len(columns)))
    table[totals["row"].to_numpy()] = np.column_stack(
        [totals[name] for name in columns]
    )

    # Center the vectors: subtracting the mean context leaves what distinguishes each word.
    context_counts, sums = table[:, :1], table[:, 1:]
    sums -= context_counts * sums.sum(axis=0) / max(context_counts.sum(), 1)
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return WordVectors((sums / norms).astype(np.float32), row_bits)


def _row_indices(hashes: np.ndarray, row_bits: int) -> np.ndarray:
    return (hashes >> (64 - row_bits)).view(np.int64)


def _add_contexts(table: np.ndarray, words: Words, window: int, row_bits: int) -> None:
    """Accumulate context word counts in column 0 and their index vectors in the other columns."""
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)
    flat_table = table.reshape(-1)
    row_starts = _row_indices(hashes, row_bits) * table.shape[1]
    entries = [(np.zeros_like(row_starts), 1)] + [
        (1 + ((hashes.view(np.int64) >> n * _DIMENSION_BITS) & (DIMENSIONS - 1)), sign)
        for n, sign in enumerate(_INDEX_SIGNS)
    ]
    for offset in range(1, window + 1):
        same_text_mask = (text_indices[offset:] == text_indices[:-offset]).astype(
            np.int64
        )
        for column, sign in entries:
            increments = sign * same_text_mask
            np.add.at(flat_table, row_starts[:-offset] + column[offset:], increments)
            np.add.at(flat_table, row_starts[offset:] + column[:-offset], increments)
