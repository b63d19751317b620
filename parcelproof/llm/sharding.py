"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each source block to each target
follow a multivariate hypergeometric distribution. It is therefore enough to sample that matrix,
permute each block, route its rows according to the sampled counts, and permute each target
(Gustedt, "Efficient sampling of random permutations", 2008).

Blocks are the input partitions. Targets are *segments*, contiguous slot ranges within a shard,
so no task has to hold an entire shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from parcelproof.functions import derive, summarize
from parcelproof.llm.rows import pack_row_struct, unpack_row_struct
from parcelproof.session import get_shuffle_partitions
from parcelproof.sources.folders import materialize

# ``monotonically_increasing_id`` stores the partition ID above this many bits of row position.
_POSITION_BITS = 33
_SEGMENTS_PER_PARTITION = 8


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, and all permutations are equally likely. The result is
    deterministic for a given seed and input partitions. Column values are never inspected, so
    nulls, long texts and duplicates are treated like any other row. Existing ``shard`` and ``slot``
    columns are replaced. With fewer rows than shards, the trailing shards are empty. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted = pack_row_struct(
        df, draw=f"xxhash64({seed}, 'source', monotonically_increasing_id())"
    )
    permuted = permuted.sortWithinPartitions("draw").drop("draw")
    # Materialize so that task retries cannot change the block sizes the matrix is sampled for.
    blocks = materialize(derive(permuted, serial="monotonically_increasing_id()"))
    sizes = dict(
        summarize(
            blocks, [f"shiftright(serial, {_POSITION_BITS})"], n="count(*)"
        ).collect()
    )
    block_sizes = np.array(
        [sizes.get(block, 0) for block in range(max(sizes, default=0) + 1)]
    )

    num_rows = int(block_sizes.sum())
    min_segments = max(
        len(sizes), _SEGMENTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    num_parts = ceil(min_segments / num_shards)
    segment_sizes = [
        _even_split(size, num_parts) for size in _even_split(num_rows, num_shards)
    ]
    matrix = CommunicationMatrix(block_sizes, np.concatenate(segment_sizes), seed)

    @arrow_udf("bigint")
    def assign_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment_ends = lru_cache(maxsize=1)(lambda block: np.cumsum(matrix.row(block)))
        for row_ids in batches:
            block_ids, positions = np.divmod(row_ids.to_numpy(), 2**_POSITION_BITS)
            segments = np.empty_like(positions)
            for block in np.unique(block_ids):
                mask = block_ids == block
                segments[mask] = np.searchsorted(
                    segment_ends(block), positions[mask], side="right"
                )
            yield pa.array(segments)

    assigned = derive(
        blocks.withColumn("segment", assign_segments("serial")),
        shard=f"INT(segment div {num_parts})",
        part=f"segment % {num_parts}",
        shard_size=f"{num_rows // num_shards}L + INT(shard < {num_rows % num_shards})",
        first_slot=f"part * (shard_size div {num_parts}) + least(part, shard_size % {num_parts})",
    )
    window_spec = (
        f"PARTITION BY segment ORDER BY xxhash64({seed}, 'target', serial), serial"
    )
    slot_expr = f"first_slot + row_number() OVER ({window_spec}) - 1"
    return unpack_row_struct(assigned, shard="shard", slot=slot_expr)


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random count matrix with fixed row and column sums, computed one row at a time."""

    block_sizes: np.ndarray
    segment_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that ``block`` sends to each segment.

        Repeatedly bisects the block range, splitting the slots between the halves and descending
        into the one containing ``block``. Each split has its own seed, so all tasks agree on it.
        """
        low = 0
        high = len(self.block_sizes)
        slots = self.segment_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed % 2**64, low, high])
            lower_slots = draw_hypergeometric(
                rng, slots, self.block_sizes[low:middle].sum()
            )
            if block < middle:
                high, slots = middle, lower_slots
            else:
                low, slots = middle, slots - lower_slots
        return slots


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``size`` items, without replacement.

    NumPy's sampler is limited to a billion items. This selects each item with equal probability,
    then removes any surplus or draws any shortfall the same way. Every step treats all items
    alike, so the sample stays uniform.
    """
    sampled = np.zeros_like(population)
    while shortfall := size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _even_split(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
