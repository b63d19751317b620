"""Shared similarity join helpers for tiling large regions and labelling connected components.

A *region* is a set of nodes self-joined by a single task. For each node, the task emits its link
count and a representative of its component, never the matching pairs themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, summarize
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize


def split_into_tiles(members: DataFrame, chunk: str, partners: str) -> DataFrame:
    """Split each ``region`` into one tile per pair of chunks to spread it across tasks.

    ``chunk`` gives a row's chunk index and ``partners`` the array of chunks to compare it with.
    ``side`` is 0 in diagonal tiles, and otherwise -1 for the lower chunk or 1 for the higher.
    """
    exploded = derive(derive(members, chunk=chunk), partner=f"explode({partners})")
    return project(
        exploded,
        *members.drop("region").columns,
        region="concat(region, '/', least(chunk, partner), 'x', greatest(chunk, partner))",
        side="INT(sign(chunk - partner))",
    )


def tile_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a mask of a tile's pairs, excluding self-pairs. Each pair is in exactly one tile."""
    return (sides[:, None] == -sides) & ~np.eye(len(sides), dtype=bool)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def with_component_id(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` within each ``component``."""
    nodes = materialize(nodes)
    component_ids = summarize(nodes, ["component"], component_id="min(first_id)")
    return lookup_join(nodes, component_ids, ["component"])
