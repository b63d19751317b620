"""Test apportionment against a sequential reference and source mixes against their targets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from parcelproof.llm.mixing import (
    MixConfig,
    apportion,
    extract_excerpts,
    mix_sources,
    select_whole_documents,
)
from parcelproof.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_df,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
RECIPE = MixConfig(budget=1.2, max_epochs=2, shards=4, block_words=8, min_blocks=1)


def reference_apportionment(votes: dict, house_size: int) -> Counter:
    seats = Counter()
    for _ in range(house_size):
        seats[
            min(votes, key=lambda p: (-Fraction(votes[p]) / (2 * seats[p] + 1), p))
        ] += 1
    return seats


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["large"] * 200 + ["medium"] * 70 + ["small"] * 12
    return make_df(
        spark,
        DOCS_SCHEMA,
        [(n, generate_text(rng, n % 9 + 1), s) for n, s in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("large", 3), ("medium", 2), ("small", 2), ("absent", 9)],
    )


@pytest.fixture(scope="module")
def mix(docs, weights):
    return materialize(mix_sources(docs, weights, RECIPE))


def test_apportionment_matches_sainte_lague_reference(spark):
    rng = random.Random(2)
    cases = [
        (
            {p: rng.choice([1, 3, 3, 5, 40, 900]) for p in "abcdefg"[: n % 7 + 1]},
            n * n // 8,
        )
        for n in range(50)
    ]
    rows = [
        (n, size, *party_votes)
        for n, (votes, size) in enumerate(cases)
        for party_votes in votes.items()
    ]
    actual = apportion(
        make_df(spark, "house int, house_size int, party string, votes double", rows)
    )
    expected = [reference_apportionment(*case) for case in cases]
    assert sorted(map(tuple, actual.collect())) == [
        (*row, expected[row[0]][row[2]]) for row in rows
    ]


def test_redistributes_source_shortfall_by_weight(mix):
    sizes = dict(mix.groupBy("source").sum("size").collect())
    remaining_budget = 1.2 * sum(sizes.values()) - 2 * sizes["small"]
    expected = {
        "large": remaining_budget * 3 / 5,
        "medium": remaining_budget * 2 / 5,
        "small": 2 * sizes["small"],
    }
    for row in mix.groupBy("source", "source_size", "target").sum("taken").collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        assert abs(row["sum(taken)"] - row.target) <= RECIPE.block_words


def test_cumulative_shard_totals_match_reference_apportionment(mix):
    rows = mix.collect()
    targets = {row.source: row.target for row in rows}
    max_words = {row.source: 2 * row.source_size for row in rows}
    num_blocks = round(sum(targets.values()) / 8)
    sampled_words = Counter()
    for shard in range(RECIPE.shards):
        for row in rows:
            sampled_words[row.source] += sum(
                excerpt.words for excerpt in row.excerpts if excerpt.shard == shard
            )
        allocation = reference_apportionment(
            targets, num_blocks * (shard + 1) // RECIPE.shards
        )
        assert sampled_words == {
            source: min(8 * allocation[source], max_words[source]) for source in targets
        }


def test_exhausts_source_before_repeating_documents(mix):
    epochs = defaultdict(list)
    for row in mix.collect():
        epochs[row.source].append(row.taken / row.size)
    for source, full_epochs in {
        "large": {0, 1},
        "medium": {1, 2},
        "small": {2},
    }.items():
        assert sum(doc_epochs not in full_epochs for doc_epochs in epochs[source]) <= 1


def test_excerpts_reconstruct_texts_and_whole_document_counts_are_rounded(mix):
    reconstructed = defaultdict(str)
    for excerpt in extract_excerpts(mix).orderBy("shard").collect():
        reconstructed[excerpt.doc_id, excerpt.epoch] += excerpt.text
    doc_counts = Counter(row.doc_id for row in select_whole_documents(mix).collect())
    for row in mix.collect():
        epoch_texts = [reconstructed[row.doc_id, epoch] for epoch in range(2)]
        assert all(row.text.startswith(text) for text in epoch_texts)
        assert sum(len(text.split()) for text in epoch_texts) == row.taken
        assert abs(doc_counts[row.doc_id] - row.taken / row.size) <= 0.5


def test_sampling_depends_on_seed_but_not_partitioning(docs, weights, mix):
    def collect_word_counts(df):
        return dict(df.select("doc_id", "taken").collect())

    repartitioned = mix_sources(docs.repartition(3), weights, RECIPE)
    reseeded = mix_sources(docs, weights, MixConfig(**vars(RECIPE) | {"seed": 1}))
    assert (
        collect_word_counts(mix)
        == collect_word_counts(repartitioned)
        != collect_word_counts(reseeded)
    )
    assert_native_plan(repartitioned)


def test_handles_edge_case_rows_sources_and_weights(spark):
    rows = [
        (n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    ]
    rows += [(None, "a b", "x")] * 2
    rows += [(1, "a", "unweighed"), (2, "a", "negative"), (3, "", "bare")]
    weights = [
        (None, 1),
        ("x", 0.5),
        ("x", 0.5),
        ("x", None),
        ("negative", -1),
        ("bare", 1),
    ]
    mixed = mix_sources(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "size start lot draw epoch shard weight"
        ),
        make_df(spark, WEIGHTS_SCHEMA, weights),
        MixConfig(budget=9, max_epochs=2, shards=3),
    )
    actual = mixed.collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.size == len((row.text or "").encode().split()) and row.shard == "decoy"
        )
        assert row.taken == (2 * row.size if row.source in (None, "x") else 0)
    assert select_whole_documents(mixed).count() == 2 * 7


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "large")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, weights, rows):
    actual = mix_sources(make_df(spark, DOCS_SCHEMA, rows), weights).collect()
    assert list(map(tuple, actual)) == [(*row, 0, 0, 0, 0, []) for row in rows]
