"""Skew-resistant joins that spread a hot key's rows across tasks.

Adaptive query execution cannot split a skewed join whose other side comes directly from an
aggregation, as most do here. Hot keys are therefore salted, and only their matching rows on the
other side are replicated for every salt. Join keys have the same names and types on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from parcelproof.functions import derive, project, summarize
from parcelproof.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    find_hot_keys,
    with_row_id,
)
from parcelproof.session import get_shuffle_partitions

# Session config: the maximum in-memory size, in bytes, of a dimension table to broadcast.
DIMENSION_BROADCAST_BYTES = "spark.parcelproof.dimensionBroadcastBytes"
_DEFAULT_DIMENSION_BROADCAST_BYTES = 256 * 2**20

# Skip measuring a table whose on-disk size is at least this many times smaller than that limit.
_FILE_TO_MEMORY_RATIO = 64

# Use more salts than partitions so that a hot key's rows are distributed evenly.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 2**15

# Maximum Bloom filter size in 64-bit words. The false positive rate is 4% at 20 million keys.
_BLOOM_WORDS = 2_500_000


def key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys`` and an optional extra condition, keeping the left side's key columns."""
    if not where and not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in aliases.items()
    ]
    condition = " AND ".join([*predicates, f"({where})"] if where else predicates)
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table of any size that has few rows per key.

    ``how`` is left, inner, left_semi or left_anti. ``probe`` is an optional DataFrame to sample
    instead of ``rows``; it should be cheaper to read and have the same hot keys.
    """
    if fits_broadcast(lookup):
        return key_join(rows, lookup, keys, how)
    hot_keys = find_hot_keys(rows if probe is None else probe, keys)
    rows, lookup, salt_cols = _salt_hot_keys(rows, lookup, hot_keys, "_salt")
    return key_join(rows, lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    where: str | None = None,
    stored_bytes: int | None = None,
) -> DataFrame:
    """Left join to a dimension table, broadcasting it if it fits and salting hot keys otherwise.

    The in-memory size is measured unless the on-disk size is far below the limit. Pass
    ``stored_bytes`` when Spark's file-based estimate does not account for row fan-out.
    """
    conf = rows.sparkSession.conf
    limit = int(
        conf.get(DIMENSION_BROADCAST_BYTES, str(_DEFAULT_DIMENSION_BROADCAST_BYTES))
    )
    worst_case_bytes = (
        stored_bytes or estimate_size_bytes(dimension)
    ) * _FILE_TO_MEMORY_RATIO
    if worst_case_bytes <= limit or _estimate_size_bytes(dimension) <= limit:
        return key_join(rows, broadcast(dimension), keys, "left", where)
    rows, dimension, salt_cols = _salt_hot_keys(
        rows, dimension, find_hot_keys(rows, keys), "_salt"
    )
    return key_join(
        rows, dimension.hint("merge"), [*keys, *salt_cols], "left", where
    ).drop(*salt_cols)


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], where: str
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys."""
    if fits_broadcast(left) or fits_broadcast(right):
        return key_join(left, right, keys, "inner", where)
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    left, right, left_salt = _salt_hot_keys(left, right, left_hot_keys, "_first_salt")
    right, left, right_salt = _salt_hot_keys(
        right, left, right_hot_keys, "_second_salt"
    )
    return key_join(left, right, [*keys, *left_salt, *right_salt], "inner", where).drop(
        *left_salt, *right_salt
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``.

    ``keys_df`` should be a materialized table of distinct keys that matches few rows.
    """
    candidates = rows if fits_broadcast(keys_df) else apply_bloom_filter(rows, keys_df)
    matched = lookup_join(candidates, keys_df, keys_df.columns, "left_semi", probe=rows)
    return matched.selectExpr(*rows.columns)


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, shuffling only the possible matches."""

    def exact_anti_join(df: DataFrame) -> DataFrame:
        return df.join(keys_df, keys_df.columns, "left_anti").selectExpr(*rows.columns)

    if fits_broadcast(keys_df):
        return exact_anti_join(rows)
    candidates, unmatched = bloom_split(rows, keys_df)
    return unmatched.union(exact_anti_join(candidates))


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus false positives, without shuffling them.

    Use this as a prefilter for an exact join when the keys are too large to broadcast. The Bloom
    filter has a bounded size and can always be broadcast; more keys only add false positives.
    """
    return bloom_split(rows, keys_df)[0]


def bloom_split(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter.

    Rows with the same key always end up in the same output.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word = f"pmod(shiftright({key_hash}, 18), {_BLOOM_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, INT(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom = summarize(
        project(keys_df, _word=word, _bits=mask), ["_word"], _bits="bit_or(_bits)"
    )
    broadcast_bloom = broadcast(bloom)
    might_match = expr(f"_word = {word} AND (~_bits & ({mask})) = 0")
    return rows.join(broadcast_bloom, might_match, "left_semi"), rows.join(
        broadcast_bloom, might_match, "left_anti"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size by scanning: eight bytes per field plus its size as a string."""
    values = ", ".join(f"STRING({column})" for column in rows.columns)
    row_size = f"{8 * len(rows.columns)} + octet_length(concat_ws('', {values}))"
    return rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def _salt_hot_keys(
    rows: DataFrame, partners: DataFrame, hot_keys: HotKeys, salt: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows`` and replicate their matches in ``partners`` for every salt.

    Returns both sides and the salt column names to join on. Without hot keys, both sides are
    unchanged and the list is empty.
    """
    if not hot_keys:
        return rows, partners, []
    num_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS
    )
    non_skewed = derive(rows.filter(f"NOT {hot_keys.condition}"), **{salt: "0"})
    skewed = with_row_id(rows.filter(hot_keys.condition))
    salted = derive(skewed, **{salt: f"pmod(hash(_serial), {num_salts})"})
    all_salts = {
        salt: f"explode(sequence(0, IF({hot_keys.condition}, {num_salts - 1}, 0)))"
    }
    return (
        non_skewed.unionByName(salted.drop("_serial")),
        derive(partners, **all_salts),
        [salt],
    )
