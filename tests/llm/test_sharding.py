"""Test that shuffling into shards gives exact shard sizes and a uniformly random order."""

from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest

from parcelproof.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
)


def assert_exact_shards(rows, num_shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    observed = Counter(
        tuple(draw_hypergeometric(rng, population, 4)) for _ in range(6000)
    )
    for sample, count in observed.items():
        expected = 6000 * np.prod(list(map(comb, population, sample))) / comb(9, 4)
        assert sum(sample) == 4 and abs(count - expected) < 4 * expected**0.5


@pytest.mark.parametrize("scale", [1, 10**11], ids=["few rows", "trillions"])
def test_separately_sampled_matrix_rows_match_marginal_totals(scale):
    blocks = np.array([7, 0, 1, 30, 12]) * scale
    segments = np.array([20, 0, 15, 15]) * scale
    matrix = np.array(
        [CommunicationMatrix(blocks, segments, seed=-3).row(n) for n in range(5)]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == blocks).all() and (
        matrix.sum(axis=0) == segments
    ).all()


def test_skewed_partitions_produce_balanced_random_shards(spark):
    df = spark.range(0, 9000, 1, 1).union(spark.range(9000, 10_007, 1, 5))
    sharded = sorted(shuffle_into_shards(df, 7).collect())
    assert [row.id for row in sharded] == list(range(10_007))
    assert_exact_shards(sharded, 7)

    ids, shards, slots = np.array(sharded).T
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.04
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 7, abs=0.015)
    assert np.mean(np.diff(ids[np.lexsort((slots, shards))]) > 0) == pytest.approx(
        0.5, abs=0.015
    )
    assert sharded == sorted(shuffle_into_shards(df, 7).collect())
    assert sharded != sorted(shuffle_into_shards(df, 7, seed=1).collect())


@pytest.mark.parametrize("shards", [3, 40])
def test_preserves_edge_case_and_duplicate_rows(spark, shards):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), *[(9, "again")] * 5]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, input_rows),
        "row serial draw segment Shard slot a.b",
    )
    sharded_df = shuffle_into_shards(docs, shards)
    assert (
        sharded_df.columns
        == "doc_id text row serial draw segment a.b shard slot".split()
    )
    rows = sharded_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*row, "decoy") for row in input_rows
    )
    assert_exact_shards(rows, shards)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(make_df(spark, DOCS_SCHEMA, []), 4).collect() == []
    with pytest.raises(ValueError):
        shuffle_into_shards(spark.range(1), 0)
