"""Test that the metric-space similarity join exactly matches a brute-force comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from parcelproof.llm import jaccard_join, shingles
from parcelproof.llm.batches import sizes_to_offsets
from parcelproof.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicates,
)
from parcelproof.llm.voronoi import BitSets, find_links
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    words,
)
from tests.support import brute_force


def brute_force_near_duplicates(rows, config: JaccardJoin) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(tokens) - config.width + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + config.width]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if not x.isdisjoint(y) and Fraction(len(x & y), len(x | y)) >= config.similarity
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected = Counter()
    for component in brute_force.components(range(len(rows)), edges):
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        expected.update(
            (rows[n][0], len(shingle_sets[n]), component_id, degrees[n])
            for n in component
        )
    return expected


def assert_matches_brute_force(docs, rows, config=JaccardJoin()):
    assert Counter(
        map(tuple, near_duplicates(docs, config).collect())
    ) == brute_force_near_duplicates(rows, config)


def make_numbered_text(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(rng, original: list[str], num_edits: int) -> str:
    replacements = {
        rng.randrange(len(original)): words(rng, 1)[0] for _ in range(num_edits)
    }
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(original)
    )


@pytest.fixture
def compared_regions(monkeypatch):
    """Record the row count of each region the join assigns to a task, keyed by region name."""
    sizes, compare = {}, jaccard_join._compare

    def compare_spy(regions, config):
        sizes.update(regions.groupBy("region").count().collect())
        return compare(regions, config)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    return sizes


@pytest.fixture(scope="module")
def arcs():
    """Return overlapping circular ranges with no rare elements, spanning all Jaccard distances."""
    rng, circle = random.Random(2), [*range(120)] * 2
    spans = ((rng.randrange(120), rng.randint(50, 70)) for _ in range(600))
    return [circle[start : start + size] for start, size in spans]


@pytest.mark.parametrize("pivots", [1, 4, 9])
@pytest.mark.parametrize("similarity", [Fraction(n, 20) for n in (10, 15, 19, 20)])
def test_window_pruning_reduces_comparisons_without_missing_edges(
    arcs, similarity, pivots
):
    sizes = np.array([len(arc) for arc in arcs])
    is_replica = np.arange(len(arcs)) % 5 == 0
    bitsets = Mock(
        wraps=BitSets(
            np.concatenate(arcs), sizes_to_offsets(sizes), slice(0, len(arcs))
        )
    )
    adjacency = find_links(bitsets, sizes, is_replica, similarity, pivots)

    incidence = np.array([np.isin(range(120), arc) for arc in arcs], int)
    intersection = incidence @ incidence.T
    union = sizes[:, None] + sizes - intersection
    expected = intersection * similarity.denominator >= union * similarity.numerator
    expected &= ~np.outer(is_replica, is_replica) & ~np.eye(len(arcs), dtype=bool)
    assert (adjacency == expected).all()
    num_comparisons = sum(
        len(left) * len(right) for (left, right), _ in bitsets.common.call_args_list
    )
    # A single pivot produces a single Voronoi cell, so nothing can be pruned.
    assert pivots == 1 or num_comparisons < (1.3 - similarity) * len(arcs) ** 2 / 2


def test_handles_edge_cases_thresholds_transitive_matches_and_shared_prefixes(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "one two", "One\t\x0btwo ", "É", "é"),
        *(make_numbered_text(0, size, "at") for size in (7, 8)),
        *(make_numbered_text(0, size, "below") for size in (78, 103)),
        *(make_numbered_text(start, start + 50, "chain") for start in range(0, 60, 5)),
        *(f"{make_numbered_text(0, 40, 'twin')} {suffix}" for suffix in "abc"),
        *(
            f"{make_numbered_text(0, 20, 'far')} {make_numbered_text(0, 5, suffix)}"
            for suffix in "abc"
        ),
        *(
            f"{make_numbered_text(0, 20, 'via')} {make_numbered_text(0, n, suffix)}"
            for suffix, n in zip("def", (5, 5, 0))
        ),
        *(
            f"{make_numbered_text(0, 9000, 'long')} {make_numbered_text(n, 2 * n, 'tail')}"
            for n in (9, 90, 9000)
        ),
    ]
    rows = [
        *enumerate(texts, -3),
        (None, "one"),
        (None, "unnamed"),
        (5, "same id"),
        (5, "same id"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "digest node block component_id"
        ),
        rows,
    )


def test_splits_near_duplicate_clusters_across_tasks(
    spark, as_if_large, compared_regions
):
    rng = random.Random(1)
    boilerplate = " ".join(words(rng, 30))
    originals = [words(rng, 90) for _ in range(12)]
    texts = [
        apply_random_edits(rng, originals[0], rng.randint(0, 4)) for _ in range(200)
    ]
    texts += [
        apply_random_edits(rng, original, rng.randint(0, 3))
        for original in originals * 6
    ]
    texts += [
        f"{boilerplate} {' '.join(words(rng, rng.randint(2, 40)))}" for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    assert_matches_brute_force(
        make_df(spark, DOCS_SCHEMA, rows), rows, JaccardJoin(chunk_size=12)
    )
    assert max(compared_regions.values()) <= 40


def test_finds_edges_across_cell_boundaries_in_large_regions(
    spark, arcs, compared_regions
):
    rows = [(n, " ".join(map(str, arc))) for n, arc in enumerate(arcs)]
    config = JaccardJoin(similarity=0.95, width=2, chunk_size=40)
    assert_matches_brute_force(make_df(spark, DOCS_SCHEMA, rows), rows, config)
    assert any(re.fullmatch(r"\d+/0x1", name) for name in compared_regions)


def test_does_not_compare_long_document_with_short_texts_it_contains(
    spark, compared_regions
):
    short_texts = [make_numbered_text(0, 60, f"story{n}x") for n in range(80)]
    rows = list(
        enumerate([*short_texts, " ".join(short_texts), " ".join(short_texts[1:])])
    )
    assert_matches_brute_force(make_df(spark, DOCS_SCHEMA, rows), rows)
    assert list(compared_regions.values()) == [2]


@pytest.mark.parametrize("similarity", [Fraction(3, 4), Fraction(1, 20)])
def test_finds_edges_across_size_buckets(spark, similarity):
    sizes = [2, 3, 4, 5, 23, 24, 31, 32, 41, 42, 191, 192, 255, 256, 340, 341]
    rows = [(size, make_numbered_text(0, size)) for size in sizes]
    assert_matches_brute_force(
        make_df(spark, DOCS_SCHEMA, rows), rows, JaccardJoin(similarity, width=1)
    )


def test_block_deduplicates_text_repeated_across_partitions(spark, monkeypatch):
    block_row_count = spark.sparkContext.accumulator(0)
    select_shared = shingles._select_shared

    def select_shared_spy(block, *args):
        block_row_count.add(len(block))
        return select_shared(block, *args)

    monkeypatch.setattr(shingles, "_select_shared", select_shared_spy)
    duplicates = spark.range(0, 600, 1, 12).selectExpr(
        "'over and over' AS text", "X'01' AS digest"
    )
    (row,) = shingles.find_shared_shingles(duplicates, 13, 1, Fraction(1)).collect()
    assert (row.n_shingles, row.shared, block_row_count.value) == (2, [], 1)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, make_numbered_text(0, 40)),
        (1, make_numbered_text(0, 41)),
        (3, None),
        (4, None),
        (5, "b"),
        (5, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (None, "c")]), "key copy"
    )
    actual = Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert actual == Counter(
        (*row, "decoy", "decoy") for row in [*rows[1:5], (None, "c")]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    assert_matches_brute_force(make_df(spark, DOCS_SCHEMA, rows), rows)
