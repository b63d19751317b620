"""Order-preserving packing of documents into training sequences using dynamic programming.

A sequence is a window over the concatenated token stream. Its cost is its padding, plus a penalty
if it splits a document. The minimum cost at a cut builds on the cheapest cut within the preceding
window, which a monotonic queue provides in constant time.

The stream is range-partitioned into contiguous ranges of similar size (the ``stretch`` column), and
each is solved exactly. A range holds hundreds of sequences, and only the last is ended early.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.functions import derive, project
from parcelproof.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    positions_in_list,
    iter_text_slices,
    to_list_array,
)
from parcelproof.llm.ordering import KeyRanges, nulls_first
from parcelproof.llm.tokens import ChunkEncoder, load_tokenizer

SEQUENCE_SCHEMA = (
    "sequence_id bigint, length bigint, token_ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# Ranges with more tokens than this are packed in batches to bound task memory.
_MAX_TOKENS_AT_ONCE = 2**22


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids, and cut penalties measured in padding tokens.

    Cuts between documents are free, and cuts between sentences cost ``sentence_penalty``. A
    sentence can also be cut every ``stride`` tokens, at a cost of ``mid_sentence_penalty``.
    """

    end_id: int
    length: int = 2048
    pad_id: int = 0
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    stride: int = 64

    def __post_init__(self):
        if not 1 <= self.stride <= self.length:
            raise ValueError("the stride must be from 1 to the length of a sequence")


class _Document(NamedTuple):
    stretch: int
    doc_id: int | None
    ids: np.ndarray
    sentence_starts: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    order: str = "doc_id",
    stretch_bytes: int = 2**21,
) -> DataFrame:
    """Pack ``doc_id`` and ``text`` rows into sequences, sorted by the integer expression ``order``.

    Returns one row per sequence. ``sequence_id`` is monotonically increasing but not consecutive.
    ``token_ids`` holds ``length`` ids as little-endian unsigned 32-bit integers, padded to
    ``config.length`` unless ``length`` is a power of two. Each entry in ``pieces`` has its
    ``doc_id``, ``length``, ``start`` within the document's ``doc_tokens`` tokens, and ``offset``
    within the sequence.

    The end token is appended to every document, so null or empty text yields only that token. No
    tokens are dropped, regardless of text or sentence length. The sort is ascending with nulls
    first. Ties are broken by a hash of id and text, and are distributed across tasks like other
    rows. Duplicate rows are each packed. Other columns are ignored, empty input yields no
    sequences, and the result is independent of input partitioning.
    """
    # Each Python worker unpickles the broadcast once, so its tasks share the encoding cache.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_file), {})
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, ChunkEncoder(*encoder_state.value))
        for range_id, range_docs in groupby(
            documents, lambda document: document.stretch
        ):
            next_id = range_id << 32
            for doc_batch in _batch_documents(range_docs):
                sequences = _build_sequence_batch(doc_batch, config, next_id)
                next_id += len(sequences)
                yield sequences

    sort_key = f"array({nulls_first(order)}, xxhash64(BIGINT(doc_id), text))"
    keyed_docs = project(docs, "text", place=sort_key, doc_id="BIGINT(doc_id)")
    weight = "ifnull(octet_length(text), 0) + 4"
    key_ranges = KeyRanges.balanced(keyed_docs, "place", weight, stretch_bytes)
    partitioned = derive(keyed_docs, stretch=key_ranges.number("place")).repartition(
        "stretch"
    )
    ordered = partitioned.sortWithinPartitions("stretch", "place").drop("place")
    return ordered.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and slice of ``token_ids``."""
    piece_token_ids = "substring(token_ids, 4 * piece.offset + 1, 4 * piece.length)"
    pieces = derive(sequences, piece="explode(pieces)")
    return project(pieces, "piece.*", "sequence_id", token_ids=piece_token_ids)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the cuts from the first position to the last that minimise padding plus penalties.

    Positions must be ascending, with gaps of at most ``length``. Total padding is the total window
    length minus a fixed token count, so each window can simply be charged its full length.
    """
    predecessors = [0]
    # Monotonic queue of reachable cuts as (cost, position, index), ascending in cost and position.
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > length:
            queue.popleft()
        cost, _, predecessor = queue[0]
        cost += length + penalties[index]
        predecessors.append(predecessor)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: ChunkEncoder
) -> Iterator[_Document]:
    for batch in batches:
        slices = iter_text_slices(batch["text"], slice_bytes=2**21)
        encodings = (encoding for texts in slices for encoding in encoder.encode(texts))
        keys = zip(batch["stretch"].to_pylist(), batch["doc_id"].to_pylist())
        yield from (
            _Document(*key, *encoding) for key, encoding in zip(keys, encodings)
        )


def _batch_documents(documents: Iterable[_Document]) -> Iterator[list[_Document]]:
    batch, num_tokens = [], 0
    for document in documents:
        if num_tokens >= _MAX_TOKENS_AT_ONCE:
            yield batch
            batch, num_tokens = [], 0
        batch.append(document)
        num_tokens += len(document.ids) + 1
    yield batch


def _candidate_cuts(
    documents: Sequence[_Document], doc_bounds: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return every position where a sequence can end, and the penalty for each."""
    sentence_starts = [
        doc.sentence_starts + offset for doc, offset in zip(documents, doc_bounds)
    ]
    sentence_bounds = np.unique(np.concatenate([doc_bounds, *sentence_starts]))
    cut_offsets = sizes_to_offsets((np.diff(sentence_bounds) - 1) // config.stride)
    mid_sentence_cuts = (
        sentence_bounds[parent_indices(cut_offsets)]
        + (positions_in_list(cut_offsets) + 1) * config.stride
    )

    positions = np.sort(np.concatenate([sentence_bounds, mid_sentence_cuts]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = (
        config.mid_sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _build_sequence_batch(
    documents: Sequence[_Document], config: PackingConfig, first_id: int
) -> pa.RecordBatch:
    end_token = np.array([config.end_id], np.uint32)
    stream = np.concatenate(
        [ids for doc in documents for ids in (doc.ids, end_token)], dtype="<u4"
    )
    doc_bounds = sizes_to_offsets([len(doc.ids) + 1 for doc in documents])
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(documents, doc_bounds, config), config.length
        )
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    piece_starts = piece_bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_starts, "right") - 1
        for bounds in (doc_bounds, cuts)
    )
    pieces = pa.record_batch(
        {
            "doc_id": pa.array([doc.doc_id for doc in documents], pa.int64()).take(
                doc_idx
            ),
            "start": piece_starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "offset": piece_starts - cuts[sequence_idx],
        }
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(cuts) - 1),
            "length": np.diff(cuts),
            "token_ids": [
                _pad_token_ids(ids, config) for ids in np.split(stream, cuts[1:-1])
            ],
            "pieces": to_list_array(
                pieces.to_struct_array(), np.searchsorted(piece_bounds, cuts)
            ),
        }
    )


def _pad_token_ids(ids: np.ndarray, config: PackingConfig) -> bytes:
    pad_length = 0 if len(ids).bit_count() == 1 else config.length - len(ids)
    return ids.tobytes() + config.pad_id.to_bytes(4, "little") * pad_length
