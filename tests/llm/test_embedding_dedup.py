"""Test NN-descent deduplication against a brute-force all-pairs comparison."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from parcelproof.llm.embedding_dedup import find_near_duplicate_vectors
from parcelproof.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from parcelproof.llm.regions import find_component_roots
from parcelproof.sources.folders import materialize
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import brute_force

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clusters(seed: int, *cluster_specs: tuple[int, float]) -> np.ndarray:
    """Generate a Gaussian cluster around a random centre for each (size, noise) pair."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=32) + rng.normal(0, noise, (n, 32))
        for n, noise in cluster_specs
    ]
    return rng.permutation(np.vstack(clusters))


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def make_rotated_vector(degrees: float, axis: int) -> np.ndarray:
    """Return the first basis vector rotated by `degrees` towards `axis`."""
    angle = np.radians(degrees)
    return np.cos(angle) * np.eye(32)[0] + np.sin(angle) * np.eye(32)[axis]


def generate_near_threshold_pairs(seed: int, count: int) -> np.ndarray:
    """Return `count` random unit vectors, then a match for each just above the cosine threshold."""
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(count, 32, 2))).Q
    return np.vstack([axes[..., 0], axes @ [0.9501, (1 - 0.9501**2) ** 0.5]])


def materialize_nodes(spark, vectors: np.ndarray):
    return materialize(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())).toDF(
            "node", "vector"
        )
    )


def count_mismatched_rows(spark, vectors: np.ndarray, *options) -> int:
    """Count vectors whose degree or connected component differs from the brute-force result."""
    adjacency = brute_force_adjacency(vectors)
    expected = zip(
        range(len(vectors)), adjacency.sum(axis=1), find_component_roots(adjacency)
    )
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = sorted(
        row[:3] for row in find_near_duplicate_vectors(df, *options).collect()
    )
    return sum(a != b for a, b in zip(actual, expected, strict=True))


def test_matches_brute_force_for_pairs_clusters_and_neighbour_list_overflow(
    spark, as_if_large
):
    cluster_specs = (
        [(1, 0)] * 200
        + [(2, 0.22)] * 50
        + [(12, 0.1), (40, 0), (90, 0.02), (120, 0.17)]
    )
    vectors = generate_clusters(1, *cluster_specs)
    adjacency = brute_force_adjacency(vectors)
    components = brute_force.components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), min(c), n == min(c), 1) for c in components for n in c
    ]

    config = NNDescentConfig(neighbours=4, max_neighbours=16, bucket_size=128)
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = find_near_duplicate_vectors(df, config, tile_size=20)
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_merges_outlier_and_clusters_connected_by_single_edges(spark):
    rng = np.random.default_rng(3)
    large_cluster = [
        make_rotated_vector(4, 1),
        make_rotated_vector(4, 2),
        *make_rotated_vector(0, 1) + rng.normal(0, 0.001, (5000, 32)),
    ]
    small_cluster = [
        make_rotated_vector(22, 2),
        *make_rotated_vector(26, 2) + rng.normal(0, 0.001, (1000, 32)),
    ]
    vectors = np.array([*large_cluster, *small_cluster, make_rotated_vector(22, 1)])
    assert (
        brute_force_adjacency(vectors)[: len(large_cluster), len(large_cluster) :].sum()
        == 2
    )
    assert count_mismatched_rows(spark, vectors) == 0


def test_finds_all_boundary_edges_of_wide_cluster(spark, as_if_large):
    ring = [make_rotated_vector(degrees, 1) for degrees in np.arange(0, 360, 0.5)]
    outliers = [
        0.9501 * ring[24 * n] + (1 - 0.9501**2) ** 0.5 * np.eye(32)[n]
        for n in range(2, 30)
    ]
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, tables=1, bucket_size=32, max_rounds=0
    )
    assert (
        count_mismatched_rows(
            spark, np.array([*ring, *outliers, *outliers[:5]]), config, 100
        )
        == 0
    )


def test_nn_descent_recovers_from_poor_initialization_and_reports_true_recall(
    spark, caplog
):
    vectors = generate_clusters(2, *[(25, 0.15)] * 16)
    expected = brute_force_adjacency(vectors)
    nodes = materialize(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())).toDF(
            "node", "vector"
        )
    )
    weak_config = NNDescentConfig(neighbours=4, tables=1, bucket_size=4)

    initial = build_neighbour_graph(nodes, replace(weak_config, max_rounds=0))
    refined = build_neighbour_graph(nodes, weak_config)
    assert (
        initial.recall < 0.7 < 0.98 <= refined.recall
        and caplog.text.count("recall is only") == 1
    )
    for graph in (initial, refined):
        actual = np.zeros_like(expected)
        for edge in graph.edges.filter("cosine >= 0.95").collect():
            actual[edge.node, edge.neighbour] = True
        has_neighbours = expected.any(axis=1)
        assert not (actual & ~expected).any()
        recall_per_node = actual[has_neighbours].sum(axis=1) / expected[
            has_neighbours
        ].sum(axis=1)
        assert graph.recall == pytest.approx(recall_per_node.mean())
    assert actual.sum(axis=1).max() == 24


def test_dense_cluster_does_not_inflate_recall_estimate(spark):
    nodes = materialize_nodes(
        spark,
        np.vstack(
            [generate_near_threshold_pairs(4, 40), generate_clusters(5, (2000, 0.01))]
        ),
    )
    graph = build_neighbour_graph(
        nodes, NNDescentConfig(tables=1, audit_size=20, max_rounds=0)
    )
    edge_count = graph.edges.filter("node < 80 AND cosine >= 0.95").count()
    assert edge_count < 80 and graph.recall == pytest.approx(edge_count / 80)


def test_audit_without_edges_expands_sample_or_reports_unknown_recall(spark):
    nodes = materialize_nodes(
        spark,
        np.vstack(
            [
                generate_near_threshold_pairs(4, 20),
                generate_clusters(6, *[(1, 0)] * 2000),
            ]
        ),
    )
    weak_config = NNDescentConfig(tables=1, audit_size=5, max_rounds=0)
    graph = build_neighbour_graph(nodes, weak_config)
    edge_count = graph.edges.filter("cosine >= 0.95").count()
    assert edge_count < 40 and graph.recall == pytest.approx(edge_count / 40)
    assert (
        build_neighbour_graph(nodes, replace(weak_config, max_audit_size=5)).recall
        is None
    )


def test_unknown_recall_is_null(spark):
    df = make_df(spark, VECTORS_SCHEMA, enumerate(np.eye(8).tolist()))
    actual = find_near_duplicate_vectors(
        df, NNDescentConfig(audit_size=2, max_audit_size=4)
    )
    assert sorted(map(tuple, actual.collect())) == [
        (n, 0, n, True, None) for n in range(8)
    ]


def test_finds_near_threshold_pairs_with_many_hyperplanes(spark):
    graph = build_neighbour_graph(
        materialize_nodes(spark, generate_near_threshold_pairs(7, 2000)),
        NNDescentConfig(bucket_size=4, max_rounds=0),
    )
    assert graph.edges.filter("cosine >= 0.95").count() >= 0.995 * 4000


def test_finds_pairs_across_splits_of_oversized_bucket(spark):
    # The vectors are so similar that few hyperplanes separate them, but only the pairs match.
    vectors = np.hstack(
        [np.ones((1200, 1)), 0.01 * generate_near_threshold_pairs(8, 600)]
    )
    config = NNDescentConfig(
        threshold=1 - 1e-5, neighbours=1, tables=1, bucket_size=64, max_rounds=1
    )
    graph = build_neighbour_graph(materialize_nodes(spark, vectors), config)
    assert graph.edges.filter(f"cosine >= {config.threshold}D").count() >= 0.99 * 1200


def test_handles_edge_case_vectors_ids_and_threshold_boundary(spark):
    invalid = [None, [], [0, -0.0], [1, None], [1, float("nan")], [1, float("-inf")]]
    above, below = (
        [c, sign * (1 - c * c) ** 0.5] for c, sign in ((0.950001, 1), (0.949999, -1))
    )
    rows = [
        *enumerate(invalid * 2, 100),
        (1, [1e200, 0]),
        (2, [1e-200, 0]),
        (3, above),
        (4, below),
    ]
    rows += [
        (5, [1, 0, 0]),
        (5, [1, 0, 0]),
        (None, [2, 0, 0]),
        (5, [0, 1, 0]),
        (6, [1] * 5000),
    ]
    expected = [(n, 0, n, True) for n in (4, 5, 6, *range(100, 112))]
    expected += [(n, 2, 1, n == 1) for n in (1, 2, 3)] + [
        (n, 2, 5, n == 5) for n in (5, 5, None)
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, VECTORS_SCHEMA, rows), "digest node x kept"
        )
    )
    assert Counter(row[:4] for row in actual.collect()) == Counter(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [1.0])]], ids=["no rows", "one vector"]
)
def test_handles_input_without_pairs(spark, rows):
    actual = find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, rows)).collect()
    assert sorted(row[:4] for row in actual) == [(n, 0, n, True) for n, _ in rows]
