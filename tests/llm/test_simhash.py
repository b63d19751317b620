"""Test SimHash against a Python reference, and the block tables against an all-pairs search."""

import random
from collections import Counter
from itertools import combinations
from math import isqrt

import pytest
from xxhash import xxh64_intdigest

from parcelproof.llm import simhash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_df,
    generate_text,
    with_conflicting_columns,
)

# The seed used by Spark's xxhash64.
SEED = 42


def to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words, votes = (text or "").lower().encode().split(), [0] * 64
    for start in range(max(len(words) - 4, 1)):
        shingle = b" ".join(words[start : start + 5])
        bits, weight = xxh64_intdigest(shingle, SEED), isqrt(len(shingle))
        votes = [
            vote + (weight if bits >> n & 1 else -weight)
            for n, vote in enumerate(votes)
        ]
    return to_int64(sum(2**n for n, vote in enumerate(votes) if vote > 0))


@pytest.fixture(scope="module")
def fingerprints():
    rng = random.Random(1)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(4))]
    flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(500))
    return [
        to_int64(rng.choice(centres) ^ sum(2**bit for bit in bits)) for bits in flips
    ]


def test_fingerprints_match_reference_for_edge_case_and_duplicate_rows(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "echo " * 50,
        generate_text(rng, 3),
        generate_text(rng, 1200),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id")]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "words start term weight version fingerprint"
    )
    actual_df = simhash.fingerprint_texts(docs, keys=["doc_id", "term"])
    expected = Counter(
        (doc_id, "decoy", reference_simhash(text)) for doc_id, text in rows
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert_native_plan(actual_df)


def test_cosine_estimate_tracks_text_overlap(spark):
    rng = random.Random(3)
    texts = [[generate_text(rng, 1) for _ in range(80)] for _ in range(30)]
    rows = [
        (n, k, " ".join(texts[n][k : k + 40]))
        for n in range(30)
        for k in (0, 2, 20, 40)
    ]
    simhash_df = simhash.fingerprint_texts(
        make_df(spark, "n int, k int, text string", rows), ["n", "k"]
    )
    pairs_df = simhash_df.join(
        simhash_df.filter("k = 0").selectExpr("n", "fingerprint AS own"), "n"
    )
    similarity_df = pairs_df.selectExpr(
        "k", f"{simhash.estimate_cosine('own', 'fingerprint')} AS likeness"
    )
    means = dict(similarity_df.groupBy("k").avg("likeness").collect())
    assert means[0] == 1 and means == pytest.approx(
        {0: 1, 2: 0.95, 20: 0.5, 40: 0.05}, abs=0.1
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (3, 6), (5, 7)])
def test_block_tables_find_each_near_pair_once(
    spark, as_if_large, fingerprints, radius, blocks
):
    df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    actual_df = simhash.find_near_pairs(df, radius, blocks)
    pairs = (
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        pair for pair in pairs if pair[2] <= radius
    ]
    assert_native_plan(actual_df)


def test_neighbour_counts_include_exact_duplicates(spark, fingerprints):
    df = make_df(spark, "fingerprint bigint", zip([*fingerprints, None]))
    df = with_conflicting_columns(df, "near n_near")
    match_counts = {
        a: sum(hamming_distance(a, b) <= 3 for b in fingerprints) for a in fingerprints
    }
    expected = [(a, "decoy", match_counts[a] - 1) for a in fingerprints]
    actual = simhash.count_neighbours(df).collect()
    assert Counter(map(tuple, actual)) == Counter([*expected, (None, "decoy", 0)])


def test_accepts_empty_input_and_rejects_too_few_blocks(spark):
    assert simhash.count_neighbours(
        simhash.fingerprint_texts(make_df(spark, DOCS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError):
        simhash.table_masks(radius=3, blocks=3)
