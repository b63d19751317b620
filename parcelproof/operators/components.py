"""Connected components by iterative graph contraction, using joins and aggregations.

Each node picks as its parent the node with the lowest pseudo-random rank within two hops, and its
leader is its parent's parent. The edges between different leaders form the next, smaller graph.
Stars and cliques collapse in one iteration, and long chains shrink geometrically (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Each iteration is materialized, so the
query plan does not grow and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelproof.functions import project, summarize
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    Each component is identified by one of its nodes.
    """
    levels = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        levels.append(materialize(_elect_leaders(edges, seed=len(levels))))
        edges = _deduplicate_edges(_contract_edges(edges, levels[-1]))

    if not levels:
        return project(edges, node="a", component="b")
    components = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        joined = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = project(joined, "node", component="coalesce(component, leader)")
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = project(
        edges.filter("a != b"), a="least(a, b)", b="greatest(a, b)"
    )
    return materialize(canonical_edges.distinct())


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leaders = lookup_join(edges, leaders.toDF("a", "leader_a"), ["a"])
    with_leaders = lookup_join(
        with_leaders, leaders.toDF("b", "leader_b"), ["b"], probe=edges
    )
    return project(with_leaders, a="leader_a", b="leader_b")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    ranks = [
        f"struct(xxhash64({seed}, {col}) AS rank, {col} AS id)"
        for col in adjacency.columns
    ]
    one_hop_min = summarize(
        adjacency, ["neighbour"], best=f"min(least({', '.join(ranks)}))"
    )
    two_hop_candidates = lookup_join(adjacency, one_hop_min, ["neighbour"])
    parents = materialize(
        summarize(two_hop_candidates, ["node"], choice="min(best).id")
    )
    # Pointer jumping joins only nodes, and saves iterations over the much larger edge table.
    return lookup_join(parents, parents.toDF("choice", "leader"), ["choice"]).select(
        "node", "leader"
    )
