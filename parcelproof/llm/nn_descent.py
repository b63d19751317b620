"""Approximate k-nearest-neighbour graph built with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely a neighbour, so each round runs a local join over every node's
forward and reverse neighbours, and each node keeps its top candidates. Neighbour lists are
initialised from random-hyperplane LSH buckets, which converges much faster than a random start.

A *link* is a pair with cosine similarity at or above the threshold. A neighbour list containing
only links is *saturated*: more links may exist, so its capacity is doubled. For nodes still
saturated at maximum capacity, the caller must run an exact search. Only the remaining,
*unsaturated* nodes count towards convergence, so large near-duplicate clusters cannot dominate it.
After each round, recall is estimated on a sample of them against a brute-force search, and new LSH
buckets are added while it is below the target.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, pi
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, stack, summarize
from parcelproof.llm.batches import sizes_to_offsets, to_list_array, rebatch_by_key
from parcelproof.llm.regions import find_component_roots, split_into_tiles
from parcelproof.llm.vectors import UnitVectors
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize

_RECALL_BLOCK_ROWS = 512
_RECALL_NODES_PER_SCAN = 8000

# Above this many hyperplanes, hash tables are added to compensate for the smaller buckets.
_BASE_PLANES = 4


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters and the cosine similarity ``threshold`` that defines a link.

    Neighbour list capacity starts at ``neighbours`` and grows to ``max_neighbours``.
    ``bucket_size`` is the approximate maximum size of an LSH bucket. Small inputs use ``tables``
    hash tables; larger ones use enough to keep the same collision probability at the threshold.

    The recall sample starts with ``audit_size`` nodes and grows until ``audit_linked`` of them have
    a link or it reaches ``max_audit_size``. The search stops once recall reaches ``min_recall`` and
    the fraction of new links among unsaturated nodes is at most ``min_gain``, or after
    ``max_rounds``.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    tables: int = 8
    bucket_size: int = 256
    audit_size: int = 1000
    min_recall: float = 0.98
    min_gain: float = 0.002
    max_rounds: int = 12
    seed: int = 0
    audit_linked: int = 200
    max_audit_size: int = 64_000

    def tables_for(self, num_planes: int) -> int:
        """Return the number of hash tables needed with ``num_planes`` hyperplanes per table."""
        collision_prob = 1 - acos(self.threshold) / pi
        max_miss_prob = (1 - collision_prob**_BASE_PLANES) ** self.tables
        num_tables = self.tables
        while (1 - collision_prob**num_planes) ** num_tables > max_miss_prob:
            num_tables += 1
        return num_tables


@dataclass(frozen=True)
class NeighbourGraph:
    """Directed ``edges`` from ``node`` to ``neighbour``; neighbour list entries have a ``cosine``.

    Edges flagged ``spans`` connect nodes in the same component. They preserve the connectivity of
    every link found, including links that did not fit in any neighbour list. ``recall`` is the
    estimated fraction of an unsaturated node's links to other unsaturated nodes that are in its
    list. It is None if the sample had no such link and did not cover all nodes.
    """

    edges: DataFrame
    recall: float | None
    rounds: int


def build_neighbour_graph(
    nodes: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Build the graph from materialized rows with an integer ``node`` and a valid ``vector``."""
    num_nodes = nodes.count()
    buckets = _assign_lsh_buckets(nodes, num_nodes, config, 0)
    candidates = _local_joins(
        _build_bucket_groups(buckets), derive(nodes, floor="-2D"), config
    )
    edges = _merge_top_edges(derive(candidates, found_in="0"), config)
    estimator = _RecallEstimator(nodes, config)
    recall = estimator.recall(edges)

    rounds = 0
    for rounds in range(1, config.max_rounds + 1):
        groups = _build_neighbour_groups(edges, config, rounds)
        # Dense clusters saturate within sub-buckets. Other nodes still need comparing across them.
        if rounds == 1:
            groups = groups.unionByName(
                _build_cross_part_groups(
                    _drop_saturated_nodes(buckets, edges, config), config
                )
            )
        if recall is None or recall < config.min_recall:
            buckets = _assign_lsh_buckets(
                _drop_saturated_nodes(nodes, edges, config), num_nodes, config, rounds
            )
            groups = stack(
                [
                    groups,
                    _build_bucket_groups(buckets),
                    _build_cross_part_groups(buckets, config),
                ]
            )
        candidates = _local_joins(
            groups, _with_min_cosine(nodes, edges, config), config
        )
        new_edges = derive(candidates, found_in=str(rounds))
        edges = _merge_top_edges(edges.drop("links").unionByName(new_edges), config)
        recall = estimator.recall(edges)
        below_min_recall = recall is not None and recall < config.min_recall
        if (
            not below_min_recall
            and _new_link_ratio(edges, config, rounds) <= config.min_gain
        ):
            break
    if recall is None:
        logging.getLogger(__name__).warning(
            "recall is unknown, as the audit met no link"
        )
    elif recall < config.min_recall:
        logging.getLogger(__name__).warning(
            "recall is only %.3f after %d rounds", recall, rounds
        )
    return NeighbourGraph(edges, recall, rounds)


def _assign_lsh_buckets(
    nodes: DataFrame, num_nodes: int, config: NNDescentConfig, round_number: int
) -> DataFrame:
    """Assign each node a ``bucket`` per hash table using random-hyperplane LSH.

    Nodes in oversized buckets also get a pseudorandom salt, ``part``, which selects a sub-bucket.
    """
    num_planes = (num_nodes // config.bucket_size).bit_length()
    num_tables = config.tables_for(num_planes)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in UnitVectors(batch["vector"]).by_length():
                dim = matrix.shape[1]
                rng = np.random.default_rng([config.seed % 2**64, round_number, dim])
                for table in range(num_tables):
                    sign_bits = matrix @ rng.standard_normal((dim, num_planes)) > 0
                    codes = sign_bits @ 2 ** np.arange(num_planes) * num_tables + table
                    columns = [batch["node"].take(rows), np.full(len(rows), dim), codes]
                    yield pa.record_batch(columns, names=["node", "length", "code"])

    hashed = materialize(
        nodes.mapInArrow(hash_vectors, "node bigint, length bigint, code bigint")
    )
    part_counts = summarize(
        hashed, ["length", "code"], parts=f"ceil(count(*) / {config.bucket_size})"
    )
    with_counts = lookup_join(
        hashed, materialize(part_counts.where("parts > 2")), ["length", "code"]
    )
    salt = f"pmod(xxhash64({config.seed}, {round_number}, code, node), parts)"
    return project(
        with_counts,
        "node",
        bucket=f"concat_ws('/', {round_number}, length, code)",
        part=salt,
    )


def _build_bucket_groups(buckets: DataFrame) -> DataFrame:
    """Build one comparison group per bucket, or per sub-bucket if the bucket is oversized."""
    return project(buckets, "node", group="concat_ws('/', bucket, part)")


def _build_cross_part_groups(buckets: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build bounded-size groups that cover every pair of nodes in an oversized bucket."""
    oversized = project(buckets.where("part IS NOT NULL"), "node", region="bucket")
    num_chunks = f"INT(greatest(ceil(count(*) / {config.bucket_size}), 2))"
    chunk_counts = materialize(summarize(oversized, ["region"], chunks=num_chunks))
    tiles = split_into_tiles(
        lookup_join(oversized, chunk_counts, ["region"], "inner"),
        chunk="pmod(hash(node), chunks)",
        partners="sequence(0, chunks - 1)",
    )
    # All pairs in a group are compared, so off-diagonal tiles already cover pairs within a chunk.
    return project(tiles.where("side != 0"), "node", group="region")


def _find_saturated_nodes(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    return edges.where(f"links >= {config.max_neighbours}").select("node").distinct()


def _drop_saturated_nodes(
    df: DataFrame, edges: DataFrame, config: NNDescentConfig
) -> DataFrame:
    return df.join(_find_saturated_nodes(edges, config), "node", "left_anti")


def _build_neighbour_groups(
    edges: DataFrame, config: NNDescentConfig, round_number: int
) -> DataFrame:
    """Build a group for each node that gained an incoming or outgoing edge in the previous round.

    Reverse neighbours of hub nodes are resampled every round. Lists saturated at maximum capacity
    are skipped, since the caller has to search their components anyway.
    """
    unsaturated_edges = edges.where(
        f"cosine IS NOT NULL AND links < {config.max_neighbours}"
    )
    sample_key = f"xxhash64({config.seed}, {round_number}, node, neighbour)"
    ranked = derive(
        unsaturated_edges,
        rank=f"row_number() OVER (PARTITION BY neighbour ORDER BY {sample_key})",
    )
    symmetric_edges = ranked.where(f"rank <= {config.max_neighbours}").selectExpr(
        "found_in", "stack(2, node, neighbour, neighbour, node) AS (centre, node)"
    )
    neighbourhoods = summarize(
        symmetric_edges, ["centre"], members="collect_set(node)", latest="max(found_in)"
    )
    changed = neighbourhoods.where(f"latest = {round_number - 1}")
    return project(
        changed, node="explode(array_append(members, centre))", group="STRING(centre)"
    )


def _with_min_cosine(
    nodes: DataFrame, edges: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Add ``floor``, the minimum cosine similarity needed to enter a node's neighbour list."""
    is_full = f"count(cosine) >= {_neighbour_capacity('max(links)', config)}"
    min_cosines = summarize(edges, ["node"], floor=f"IF({is_full}, min(cosine), NULL)")
    return nodes.join(min_cosines, "node", "left").fillna({"floor": -2.0})


def _local_joins(
    groups: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges to each node's nearest neighbours and component root, per group."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, slices in rebatch_by_key(batches, "group"):
            vectors, min_cosines = (
                UnitVectors(members["vector"]),
                members["floor"].to_numpy(),
            )
            pairs = [
                _find_nearest_pairs(vectors.cosines(s), min_cosines[s], s.start, config)
                for s in slices
            ]
            node_idx, neighbour_idx, cosines = map(np.concatenate, zip(*pairs))
            yield pa.record_batch(
                {
                    "node": members["node"].take(node_idx),
                    "neighbour": members["node"].take(neighbour_idx),
                    "cosine": pa.array(cosines, from_pandas=True),
                    "spans": np.isnan(cosines),
                }
            )

    members = (
        groups.join(nodes, "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
    )
    schema = "node bigint, neighbour bigint, cosine double, spans boolean"
    return members.mapInArrow(generate_candidates, schema)


def _find_nearest_pairs(
    cosines: np.ndarray, min_cosines: np.ndarray, offset: int, config: NNDescentConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return index pairs, shifted by ``offset``, and their cosines (NaN for spanning edges)."""
    np.fill_diagonal(cosines, -np.inf)
    adjacency = cosines >= config.threshold
    k = adjacency.sum(axis=1).clip(config.neighbours, config.max_neighbours)
    node_idx = np.arange(len(cosines))
    top_idx = np.argsort(-cosines, axis=1)[:, : k.max()]
    top_cosines = cosines[node_idx[:, None], top_idx]
    selected = (np.arange(top_idx.shape[1]) < k[:, None]) & (
        top_cosines >= min_cosines[:, None]
    )

    roots = find_component_roots(adjacency)
    non_roots = node_idx[roots != node_idx]
    return (
        np.concatenate([selected.nonzero()[0], non_roots]) + offset,
        np.concatenate([top_idx[selected], roots[non_roots]]) + offset,
        np.concatenate([top_cosines[selected], np.full(len(non_roots), np.nan)]),
    )


def _neighbour_capacity(link_count: str, config: NNDescentConfig) -> str:
    """Return SQL for list capacity, doubled until it exceeds the link count or hits the maximum."""
    doublings = (
        f"length(trim(LEADING '0' FROM bin({link_count} div {config.neighbours})))"
    )
    return (
        f"least(shiftleft({config.neighbours}L, {doublings}), {config.max_neighbours})"
    )


def _merge_top_edges(candidates: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Deduplicate candidates, keep each node's top and spanning edges, and count its ``links``."""
    deduplicated = summarize(
        candidates.repartition("node"),
        ["node", "neighbour"],
        cosine="max(cosine)",
        spans="bool_or(spans)",
        found_in="min(found_in)",
    )
    ranked = derive(
        deduplicated,
        rank="row_number() OVER (PARTITION BY node ORDER BY cosine DESC, neighbour)",
        links=f"count_if(cosine >= {config.threshold}D) OVER (PARTITION BY node)",
    )
    edges = project(
        ranked,
        *("node", "neighbour", "spans", "found_in"),
        cosine=f"IF(rank <= {_neighbour_capacity('links', config)}, cosine, NULL)",
        links=f"least(links, {config.max_neighbours})",
    )
    return materialize(edges.where("spans OR cosine IS NOT NULL"))


def _new_link_ratio(
    edges: DataFrame, config: NNDescentConfig, round_number: int
) -> float:
    """Return the fraction of unsaturated nodes' links first found in the given round."""
    links = edges.where(
        f"cosine >= {config.threshold}D AND links < {config.max_neighbours}"
    )
    return links.selectExpr(f"ifnull(avg(INT(found_in = {round_number})), 0D)").first()[
        0
    ]


class _RecallEstimator:
    """Estimates recall on a random sample of unsaturated nodes, grown while too few have links."""

    def __init__(self, nodes: DataFrame, config: NNDescentConfig):
        self._undrawn = derive(nodes, draw=f"xxhash64({config.seed}, node)")
        self._nodes, self._descent = nodes, config
        self._true_links: list[DataFrame] = []
        self._size, self._has_all = 0, False

    def recall(self, edges: DataFrame) -> float | None:
        """Return mean recall. With no links, return 1 if all nodes were sampled, otherwise None."""
        config = self._descent
        node_recalls = self._shares(edges)
        while (
            len(node_recalls) < config.audit_linked
            and self._size < config.max_audit_size
            and not self._has_all
        ):
            if self._widen(edges):
                node_recalls = self._shares(edges)
        if node_recalls:
            return fmean(node_recalls)
        return 1.0 if self._has_all else None

    def _widen(self, edges: DataFrame) -> bool:
        """Sample another batch of nodes and return whether it has any links."""
        config = self._descent
        increment = min(_RECALL_NODES_PER_SCAN, config.max_audit_size - self._size)
        batch_size = increment if self._size else config.audit_size
        sampled = (
            _drop_saturated_nodes(self._undrawn, edges, config)
            .orderBy("draw")
            .limit(batch_size + 1)
            .toArrow()
        )
        batch, self._has_all = sampled[:batch_size], len(sampled) <= batch_size
        if not len(batch):
            return False
        self._size += len(batch)
        self._undrawn = self._undrawn.where(f"draw > {batch['draw'][-1].as_py()}L")
        links = materialize(
            _true_links(
                batch, _drop_saturated_nodes(self._nodes, edges, config), config
            )
        )
        if links.isEmpty():
            return False
        self._true_links.append(links)
        return True

    def _shares(self, edges: DataFrame) -> list[float]:
        """Return per-node recall over the sample's ground-truth links between unsaturated nodes."""
        if not self._true_links:
            return []
        saturated = _find_saturated_nodes(edges, self._descent).toDF("neighbour")
        expected = _drop_saturated_nodes(stack(self._true_links), edges, self._descent)
        expected = expected.join(saturated, "neighbour", "left_anti")
        links = edges.where(f"cosine >= {self._descent.threshold}D")
        joined = expected.join(links, ["node", "neighbour"], "left")
        node_recalls = summarize(joined, ["node"], share="count(cosine) / count(*)")
        return [row.share for row in node_recalls.collect()]


def _true_links(
    sample: pa.Table, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Find every linked ``neighbour`` of each sampled ``node`` with a brute-force scan.

    Nodes with enough links to saturate are excluded.
    """
    queries = {
        matrix.shape[1]: (sample["node"].to_numpy()[rows], matrix)
        for rows, matrix in UnitVectors(sample["vector"]).by_length()
    }

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _RECALL_BLOCK_ROWS
        running_counts = dict.fromkeys(queries, 0)
        for block in (
            batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
        ):
            for rows, matrix in UnitVectors(block["vector"]).by_length():
                if (dim := matrix.shape[1]) in queries:
                    (query_ids, query_vectors), candidate_ids = (
                        queries[dim],
                        block["node"].to_numpy()[rows],
                    )
                    query_idx, candidate_idx = (
                        query_vectors @ matrix.T >= config.threshold
                    ).nonzero()
                    is_link = query_ids[query_idx] != candidate_ids[candidate_idx]
                    link_counts = np.bincount(
                        query_idx[is_link], minlength=len(query_ids)
                    )
                    running_counts[dim] += link_counts
                    # Saturated nodes are dropped later, so only emit their link counts.
                    is_unsaturated = running_counts[dim] < config.max_neighbours
                    neighbour_ids = candidate_ids[
                        candidate_idx[is_link & is_unsaturated[query_idx]]
                    ]
                    columns = [
                        query_ids,
                        link_counts,
                        to_list_array(
                            neighbour_ids,
                            sizes_to_offsets(link_counts * is_unsaturated),
                        ),
                    ]
                    yield pa.record_batch(columns, ["node", "links", "listed"]).filter(
                        link_counts > 0
                    )

    by_block = nodes.mapInArrow(
        find_links, "node bigint, links bigint, listed array<bigint>"
    )
    by_node = summarize(
        by_block, ["node"], links="sum(links)", listed="collect_set(listed)"
    )
    unsaturated = by_node.where(f"links < {config.max_neighbours}")
    return project(unsaturated, "node", neighbour="explode(flatten(listed))")
