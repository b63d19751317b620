"""Deterministic, weighted range partitioning.

Spark's built-in range partitioning resamples on every execution and weights all rows equally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelproof.functions import project
from parcelproof.sources.folders import materialize

_MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 16


def nulls_first(key: str) -> str:
    """Return SQL that casts ``key`` to BIGINT and replaces null with the minimum value."""
    return f"coalesce(BIGINT({key}), {-(2**63)}L)"


def count_at_most(value: str, sorted_array: str, max_length: int) -> str:
    """Return SQL that counts the elements <= ``value`` using binary search.

    The array must be in ascending order and have at most ``max_length`` elements.
    """
    steps = ", ".join(str(2**power) for power in range(max_length.bit_length(), -1, -1))
    can_advance = f"get({sorted_array}, found + step - 1) <= {value}"
    return f"aggregate(array({steps}), 0, (found, step) -> IF({can_advance}, found + step, found))"


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries for integer keys or lexicographically ordered integer arrays.

    Range 0 holds keys below ``cuts[0]``, where range 1 starts, and so on. Equal keys fall in the
    same range, so add a tiebreaker to potentially hot keys to avoid skew.
    """

    cuts: tuple[int | list[int], ...]
    key_type: str

    @classmethod
    def balanced(
        cls, df: DataFrame, key: str, weight: str, range_weight: int
    ) -> KeyRanges:
        """Compute ranges of about ``range_weight`` each, or larger if there would be over 131,072.

        Rows are sampled by key hash with probability proportional to weight, and every sixteenth
        sampled key becomes a boundary. A single task sorts the sample (at most about two million
        keys) and returns the boundaries.
        """
        weights = materialize(project(df, key=key, weight=weight))
        total_weight = weights.selectExpr("coalesce(sum(weight), 0)").first()[0]
        stride = (
            max(range_weight, total_weight // _MAX_RANGES, _SAMPLES_PER_RANGE)
            // _SAMPLES_PER_RANGE
        )
        sampled = weights.filter(f"pmod(xxhash64(key), {stride}) < weight")
        is_boundary = f"(mark, n) -> n > 0 AND n % {_SAMPLES_PER_RANGE} = 0"
        boundaries = sampled.selectExpr(
            f"filter(sort_array(collect_set(key)), {is_boundary})"
        ).first()[0]
        return cls(tuple(boundaries), dict(weights.dtypes)["key"])

    def number(self, key: str) -> str:
        """Return SQL for the index of the range containing ``key``."""
        # A JSON literal keeps the boundaries in a single plan node, and Spark parses it only once.
        boundaries = f"from_json('{list(self.cuts)}', 'array<{self.key_type}>')"
        return count_at_most(key, boundaries, len(self.cuts))
