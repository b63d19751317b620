"""Find the word shingles each text shares with other texts, by ascending document frequency.

Shingles are counted across all distinct texts without exploding to one row per shingle. Texts are
hash-partitioned into *blocks*. Each block pre-aggregates its counts and sends one array to each
*counter*, the reducer for a hash range, so even a shingle present in every text is shuffled only
once per block. Counters return totals (``answers``) for shared shingles only.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelproof.functions import derive, summarize
from parcelproof.llm.batches import (
    sizes_to_offsets,
    from_list_array,
    parent_indices,
    positions_in_list,
    run_offsets,
    iter_text_slices,
    to_list_array,
)
from parcelproof.llm.words import GOLDEN_GAMMA, WHITESPACE, Words, byte_classes, mix64
from parcelproof.session import get_shuffle_partitions

_WORD_BYTES = byte_classes(bytes(byte for byte in range(256) if byte not in WHITESPACE))
_BLOCK_BYTES = 12 * 2**20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, and their offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width``
    words has one shingle, and a text with no words has none.
    """
    sets = []
    for text_slice in iter_text_slices(texts):
        words = Words.of(pc.ascii_lower(text_slice), _WORD_BYTES)
        # Zero-pad after each text, which also completes the shingle of a text that is too short.
        padded = np.zeros(words.bounds[-1] + width * len(text_slice), np.uint64)
        padded[np.arange(words.bounds[-1]) + width * parent_indices(words.bounds)] = (
            words.hashes()
        )
        hashes = np.zeros_like(padded)
        for shift in range(width):
            hashes = hashes * GOLDEN_GAMMA + np.roll(padded, -shift)
        hashes = mix64(hashes)
        for i, (first, end) in enumerate(pairwise(words.bounds.tolist())):
            start = first + width * i
            count = max(end - first - width + 1, min(end - first, 1))
            sets.append(_sorted_counts(hashes[start : start + count])[0])
    return np.concatenate([np.empty(0, np.uint64), *sets]), sizes_to_offsets(
        [len(s) for s in sets]
    )


def find_shared_shingles(
    texts: DataFrame, text_bytes: int, width: int, least: Fraction
) -> DataFrame:
    """Return one row per text ``digest``, with its ``n_shingles`` and its ``shared`` shingles.

    All lists use the same global ordering, by document frequency. A text whose fraction of shared
    shingles is below ``least`` gets an empty list. Counters identify shingles by 32 hash bits, so
    collisions can mark a few unique shingles as shared, but there are no false negatives.
    ``text_bytes`` is the total size of the distinct texts.
    """
    blocks = max(
        ceil(text_bytes / _BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
    )

    def count_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        hashes, _ = shingle_sets(block["text"].combine_chunks(), width)
        return _partition_shingle_counts(
            key[0].as_py(), *_sorted_counts(hashes), counters=blocks
        )

    def select_shingles(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _select_shared(block, answers, width, least)

    texts_by_block = _deduplicate_into_blocks(texts, blocks).groupBy("block")
    messages = texts_by_block.applyInArrow(
        count_shingles,
        "sender bigint, counter bigint, first bigint, tags array<int>, counts array<int>",
    )
    answers = messages.groupBy("counter").applyInArrow(
        _aggregate_shingle_counts,
        "sender bigint, numbers array<int>, counts array<bigint>",
    )
    return texts_by_block.cogroup(answers.groupBy("sender")).applyInArrow(
        select_shingles, "digest binary, n_shingles bigint, shared array<bigint>"
    )


def _deduplicate_into_blocks(texts: DataFrame, blocks: int) -> DataFrame:
    """Deduplicate texts and partition them by ``block`` in a single shuffle.

    A heavily duplicated text arrives from every map task. Spark drops the duplicates as they stream
    out of its sort, so a block's memory use does not grow with the number of tasks.
    """
    deduped = texts.mapInArrow(_deduplicate_partition, texts.schema)
    partitioned = derive(
        deduped, block=f"pmod(xxhash64(digest), {blocks})"
    ).repartition("block")
    return summarize(partitioned, ["block", "digest"], text="first(text)")


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition so that duplicates do not skew their target block."""
    seen = set()
    for batch in batches:
        rows = {digest: row for row, digest in enumerate(batch["digest"].to_pylist())}
        yield batch.take(
            pa.array([rows[digest] for digest in rows.keys() - seen], pa.int64())
        )
        seen.update(rows)


def _sorted_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_hashes = np.sort(hashes)
    offsets = run_offsets(sorted_hashes)
    return sorted_hashes[offsets[:-1]], offsets[1:] - offsets[:-1]


def _partition_shingle_counts(
    sender: int, hashes: np.ndarray, counts: np.ndarray, counters: int
) -> pa.Table:
    """Range-partition sorted hashes across counters by their high bits, emitting the low bits."""
    counter_ids = ((hashes >> 32) * np.uint64(counters) >> 32).view(np.int64)
    offsets = run_offsets(counter_ids)
    return pa.table(
        {
            "sender": np.full(len(offsets) - 1, sender),
            "counter": counter_ids[offsets[:-1]],
            "first": offsets[:-1],
            "tags": to_list_array(hashes.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _aggregate_shingle_counts(messages: pa.Table) -> pa.Table:
    """Return the block-local indices and document frequencies of each block's shared shingles."""
    counts, offsets = from_list_array(messages["counts"])
    tag_ids = (
        pc.list_flatten(messages["tags"]).combine_chunks().dictionary_encode().indices
    )
    doc_freqs = np.bincount(tag_ids, counts).astype(np.int64)[tag_ids]
    indices = messages["first"].to_numpy()[parent_indices(offsets)] + positions_in_list(
        offsets
    )
    shared = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared, offsets)
    answers = {
        "sender": messages["sender"],
        "numbers": to_list_array(indices[shared].astype(np.int32), shared_offsets),
        "counts": to_list_array(doc_freqs[shared], shared_offsets),
    }
    return pa.table(answers).filter(np.diff(shared_offsets) > 0)


def _select_shared(
    block: pa.Table, answers: pa.Table, width: int, least: Fraction
) -> pa.Table:
    hashes, offsets = shingle_sets(block["text"].combine_chunks(), width)
    shared_hashes = _sorted_counts(hashes)[0][from_list_array(answers["numbers"])[0]]
    match_indices = (
        pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    )
    counts = np.append(from_list_array(answers["counts"])[0], 1)[match_indices]

    text_indices = parent_indices(offsets)
    sizes = np.diff(offsets)
    num_shared = np.bincount(text_indices[counts > 1], minlength=len(sizes))
    is_candidate = num_shared * least.denominator >= sizes * least.numerator
    selected = np.flatnonzero((counts > 1) & is_candidate[text_indices])
    # The sort is stable, so shingles with equal document frequency stay in hash order.
    selected = selected[np.lexsort((counts[selected], text_indices[selected]))]
    lists = to_list_array(
        hashes[selected].view(np.int64), sizes_to_offsets(num_shared * is_candidate)
    )
    return pa.table({"digest": block["digest"], "n_shingles": sizes, "shared": lists})
