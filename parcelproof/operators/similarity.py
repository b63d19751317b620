"""Fuzzy join on strings with an edit distance of exactly one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from parcelproof.functions import derive, project
from parcelproof.operators.joins import apply_bloom_filter, fits_broadcast
from parcelproof.sources.folders import materialize


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all string pairs that differ by one inserted, deleted or substituted code point.

    Each input has one column of distinct strings. The join key hashes the prefix and suffix around
    a gap of zero or one characters. Two different strings are one edit apart if and only if they
    share such a prefix and suffix, so common prefixes alone produce no false candidates.
    ``right`` gets one key per character and ``left`` three, so put the larger table on the right.
    """
    (left_col,), (right_col,) = left.columns, right.columns

    def hash_around_gap(column: str, gap: int) -> str:
        return f"xxhash64(left({column}, cut), substring({column}, cut + {gap + 1}))"

    def explode_positions(df: DataFrame, column: str) -> DataFrame:
        return derive(df, cut=f"explode(sequence(0, length({column})))")

    deletion_hash = (
        f"xxhash64(concat(left({left_col}, cut), substring({left_col}, cut + 2)))"
    )
    left_key = f"explode(array({hash_around_gap(left_col, 1)}, {hash_around_gap(left_col, 0)}, {deletion_hash}))"
    right_key = f"IF(cut < length({right_col}), {hash_around_gap(right_col, 1)}, xxhash64({right_col}))"
    left_hashes = materialize(
        project(explode_positions(left, left_col), left_col, pattern=left_key)
    )
    right_hashes = project(
        explode_positions(right, right_col), right_col, pattern=right_key
    )
    # Spark's estimates ignore the explode fan-out, so choose the join by the materialized size.
    if fits_broadcast(left_hashes):
        pairs = right_hashes.join(broadcast(left_hashes), "pattern")
    else:
        candidates = apply_bloom_filter(right_hashes, left_hashes.selectExpr("pattern"))
        pairs = candidates.join(left_hashes.hint("merge"), "pattern")
    return (
        pairs.filter(f"levenshtein({left_col}, {right_col}, 1) = 1")
        .selectExpr(left_col, right_col)
        .distinct()
    )
