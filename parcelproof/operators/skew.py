"""Detection of hot keys, which have too many rows for a single task.

Skew detection only affects how work is distributed. It never changes query results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelproof.functions import derive, one_of
from parcelproof.session import get_shuffle_partitions

# Session config: the minimum row count for a key to be considered hot.
HOT_KEY_ROWS = "spark.parcelproof.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 2_000

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_MIN_SAMPLE_HITS = 20

# A hot key must also have at least the average partition's row count divided by this value.
_PARTITION_SIZE_DIVISOR = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys in a set of key columns. Falsy if there are none."""

    columns: Sequence[str]
    hashes: frozenset[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key. Never evaluates to null."""
        return one_of(_key_hash(self.columns), sorted(self.hashes))


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find hot keys by sampling only the key columns in one scan. Streams report no hot keys.

    Any omitted key fills less than a quarter of an average shuffle partition, so there are at most
    four hot keys per partition.
    """
    if df.isStreaming:
        return HotKeys(columns, frozenset())
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    min_hits = min(_MIN_SAMPLE_HITS, threshold)
    sample = df.selectExpr(f"{_key_hash(columns)} AS key_hash").sample(
        min_hits / threshold, 0
    )
    max_keys = _PARTITION_SIZE_DIVISOR * get_shuffle_partitions(df.sparkSession)
    frequent_keys = sample.rollup("key_hash").count().filter(f"count >= {min_hits}")
    counts = dict(frequent_keys.orderBy("count", ascending=False).take(max_keys + 1))
    total = counts.pop(None, 0)
    return HotKeys(
        columns,
        frozenset(key for key, count in counts.items() if count * max_keys >= total),
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``_serial`` id so that even exact duplicates can be spread across partitions.

    Each partition is sorted first, so a retried task assigns the same ids even if its input arrives
    in a different order. Shuffling by the id therefore never drops or duplicates rows.
    """
    sort_exprs = [
        f"STRING({name})" if "map<" in dtype else name for name, dtype in df.dtypes
    ]
    ordered = df.sortWithinPartitions(*map(expr, [_key_hash(sort_exprs), *sort_exprs]))
    return derive(ordered, _serial="monotonically_increasing_id()")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _key_hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
