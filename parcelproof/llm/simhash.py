"""SimHash fingerprinting and near-duplicate search using only DataFrame functions.

Each term adds its weight at the set bits of its hash and subtracts it at the others. The
fingerprint sets the bits with a positive total (Charikar, 2002). The normalized Hamming distance
between two fingerprints estimates the angle between the texts' weighted term frequency vectors.

Near duplicates are found with permuted block tables (Manku, Jain and Das Sarma, 2007). The bits are
split into blocks, so fingerprints within a small Hamming distance must match on most blocks. Each
combination of matching blocks is the join key of one table, so self-joining the tables finds every
pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from parcelproof.functions import case, derive, project, summarize
from parcelproof.llm.rows import pack_row_struct, quote_identifier, unpack_row_struct
from parcelproof.llm.words import WORD_PATTERN
from parcelproof.operators.joins import lookup_join, pair_join
from parcelproof.sources.folders import materialize

BITS = 64


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    width: int = 5,
    weight: str = "INT(sqrt(octet_length(term)))",
) -> DataFrame:
    """Return each row's ``keys`` and the 64-bit SimHash ``fingerprint`` of its full ``text``.

    Terms are lowercased shingles of ``width`` words, or all the words of a shorter text. Each
    occurrence is weighted by ``weight``, an integer SQL expression over ``term``. The default
    favours longer terms, which tend to be rarer. Weights are pre-aggregated before the shuffle.

    Tied bits are 0, so a null or blank text has fingerprint 0. Keys may be null or duplicated, and
    each input row yields one output row. Other columns are ignored. Empty input produces empty
    output.
    """
    words_expr = f"regexp_extract_all(lower(ifnull(text, '')), {WORD_PATTERN}, 0)"
    aliases = {f"key_{i}": quote_identifier(key) for i, key in enumerate(keys)}
    tokenized = project(docs, **aliases, version="xxhash64(text)", words=words_expr)
    starts = derive(
        tokenized, start=f"explode(sequence(1, greatest(size(words) - {width - 1}, 1)))"
    )
    group_cols = [*aliases, "version"]
    term_expr = f"concat_ws(' ', slice(words, start, {width}))"
    terms = project(starts, *group_cols, "start", term=term_expr)
    hashed_terms = derive(terms, bits="xxhash64(term)", weight=weight)

    bit_sums = {
        f"for_{n}": f"sum((shiftright(bits, {n}) & 1) * weight)" for n in range(BITS)
    }
    # Exact duplicates aggregate together, which changes no bit's majority, and are re-expanded below.
    totals = summarize(
        hashed_terms,
        group_cols,
        copies="count_if(start = 1)",
        total="sum(weight)",
        **bit_sums,
    )
    msb_first = f"array({', '.join(reversed(bit_sums))})"
    simhash_expr = f"aggregate({msb_first}, 0L, (won, n) -> shiftleft(won, 1) | INT(2 * n > total))"
    expanded = derive(
        derive(totals, fingerprint=simhash_expr), copy="explode(sequence(1, copies))"
    )
    return project(
        expanded, *(f"{name} AS {key}" for name, key in aliases.items()), "fingerprint"
    )


def estimate_cosine(a: str, b: str) -> str:
    """Return SQL estimating cosine similarity, from 1 if equal to 0 if unrelated or opposite."""
    return f"greatest(round(cos(pi() * bit_count({a} ^ {b}) / {BITS}), 12), 0D)"


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return ``fingerprint`` pairs ``a`` < ``b`` with a Hamming ``distance`` of 1 to ``radius``.

    Fingerprints are deduplicated to avoid join fan-out, and nulls are dropped. Increasing
    ``blocks`` creates more tables with fewer false positives in each. Skewed join keys are salted.
    """
    masks = table_masks(radius, blocks)
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    tables = project(
        derive(
            distinct, mask=f"explode(array({', '.join(f'{mask}L' for mask in masks)}))"
        ),
        "mask",
        prefix="fingerprint & mask",
        a="fingerprint",
    )
    first_matching_mask = case(
        (f"((a ^ b) & {mask}L) = 0", f"{mask}L") for mask in masks
    )
    condition = (
        f"a < b AND bit_count(a ^ b) <= {radius} AND mask = {first_matching_mask}"
    )
    pairs = pair_join(
        tables, tables.toDF("mask", "prefix", "b"), ["mask", "prefix"], condition
    )
    return project(pairs, "a", "b", distance="bit_count(a ^ b)")


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add or replace ``n_near``, the number of other rows within Hamming distance ``radius``.

    Rows with identical fingerprints count as neighbours. A null fingerprint has none.
    """
    packed = materialize(pack_row_struct(fingerprints, fingerprint="fingerprint"))
    counts = materialize(summarize(packed, ["fingerprint"], near="count(*)"))
    pairs = find_near_pairs(counts, radius, blocks)
    edges = materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (fingerprint, other)")
    )
    neighbours = lookup_join(
        edges, counts.toDF("other", "near"), ["other"], "inner"
    ).drop("other")
    totals = summarize(
        counts.unionByName(neighbours), ["fingerprint"], near="sum(near)"
    )
    return unpack_row_struct(
        lookup_join(packed, totals, ["fingerprint"]), n_near="ifnull(near - 1, 0)"
    )


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed bitmask per table, selecting the bits that form its permuted prefix.

    The join only compares prefixes for equality, so masking is equivalent to permuting the bits.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    values = [*(2**bit for bit in range(BITS - 1)), -(2 ** (BITS - 1))]
    block_masks = [
        sum(values[BITS * n // blocks : BITS * (n + 1) // blocks])
        for n in range(blocks)
    ]
    return [
        sum(prefix_masks) for prefix_masks in combinations(block_masks, blocks - radius)
    ]
