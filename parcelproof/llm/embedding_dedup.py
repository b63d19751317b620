"""Clustering of near-duplicate embeddings, based on the links found by NN-descent.

If a neighbour list is saturated at its maximum length, the links of its whole component are counted
exactly instead, without materializing the pairs. Vectors within half the threshold angle of the
component's centroid are all linked to each other, so only the rest need a tiled comparison.

Saturated lists can also miss links that leave such a dense component (``cloud`` in column names).
To recover them, the component is covered with balls, and each ball is compared with every external
vector within its radius plus the threshold angle of its centre. By the triangle inequality, no
other vector can be linked to its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, stack, summarize
from parcelproof.llm.batches import rebatch_by_key
from parcelproof.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from parcelproof.llm.regions import tile_pair_mask, split_into_tiles, with_component_id
from parcelproof.llm.vectors import UnitVectors
from parcelproof.operators.components import connected_components
from parcelproof.operators.joins import lookup_join
from parcelproof.operators.ranking import add_row_number
from parcelproof.sources.folders import materialize

_IS_VALID = (
    "forall(embedding, x -> (abs(x) < DOUBLE('Infinity')) IS TRUE) "
    "AND exists(embedding, x -> x != 0)"
)

# Margin above a cosine's rounding error, used to shrink component cores and expand balls.
_EPSILON = 1e-9

# Approximate number of centres per scan of the nodes, and rows compared with them per block.
_CENTRES_PER_SCAN = 4096
_SCAN_BLOCK_ROWS = 512


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    tile_size: int = 1024,
) -> DataFrame:
    """Return one row per input vector (``vec_id``, ``embedding``) with its near-duplicate cluster.

    ``n_links`` counts the other rows found at or above the threshold, with no false positives.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that row.
    ``audited_recall`` is the same on all rows. It excludes saturated vectors, whose links are
    exact, and is null if links are too rare for the audit to sample one.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Exact duplicates, including repeated rows,
    are searched once and all linked to each other. Rows that share an id are evaluated separately.
    A null id is linked as usual but is never chosen as a component id. Other columns are ignored,
    and empty input yields empty output.
    """
    digest = (
        f"IF({_IS_VALID}, concat_ws(' ', xxhash64(embedding), hash(embedding)), NULL)"
    )
    vectors = project(embeddings.select("vec_id", "embedding"), "*", digest=digest)
    row_digests = materialize(vectors.drop("embedding"))
    distinct_vectors = summarize(
        vectors.filter("digest IS NOT NULL"),
        ["digest"],
        vector="first(embedding)",
        copies="count(*)",
        first_id="min(vec_id)",
    )
    nodes = materialize(add_row_number(distinct_vectors, [], "digest", "node"))

    graph = build_neighbour_graph(nodes.select("node", "vector"), config)
    spanning_edges = project(graph.edges.filter("spans"), a="node", b="neighbour")
    components = materialize(connected_components(spanning_edges))
    saturated = (
        graph.edges.filter(f"links >= {config.max_neighbours}")
        .select("node")
        .distinct()
    )
    dense_components = materialize(
        components.join(saturated, "node").select("component").distinct()
    )

    links = graph.edges.filter(f"cosine >= {config.threshold}D")
    weighted_links = lookup_join(
        links, project(nodes, "copies", neighbour="node"), ["neighbour"]
    )
    counts = summarize(weighted_links, ["node"], links="sum(copies)")
    if not dense_components.isEmpty():
        members = nodes.join(
            lookup_join(components, dense_components, ["component"], "left_semi"),
            "node",
        )
        dense_nodes = materialize(_with_centres(materialize(members)))
        exact_counts = _count_links(dense_nodes, config.threshold, tile_size)
        internal_counts = summarize(
            counts.unionByName(exact_counts), ["node"], links="max(links)"
        )

        labelled_nodes = _with_components(nodes, components, dense_components)
        cross_counts = materialize(
            _count_cross_component_links(
                dense_nodes, labelled_nodes, config.threshold, tile_size
            )
        )
        all_counts = internal_counts.unionByName(cross_counts.select("node", "links"))
        counts = summarize(all_counts, ["node"], links="sum(links)")
        components = _merge_components(
            components, project(cross_counts, a="component", b="cloud")
        )

    clusters = project(
        nodes.drop("vector")
        .join(counts, "node", "left")
        .join(components, "node", "left"),
        *("digest", "first_id"),
        n_links="copies - 1 + ifnull(links, 0)",
        component="ifnull(component, node)",
    )
    result = project(
        lookup_join(row_digests, with_component_id(clusters), ["digest"]),
        "vec_id",
        n_links="ifnull(n_links, 0)",
        component_id="ifnull(component_id, vec_id)",
    )
    recall = "DOUBLE(NULL)" if graph.recall is None else f"{graph.recall}D"
    return derive(result, kept="vec_id <=> component_id", audited_recall=recall)


def _count_links(dense_nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Count each node's links within its component, weighted by each neighbour's ``copies``."""
    in_core = f"(to_centre >= {cos(acos(threshold) / 2) + _EPSILON}D) IS TRUE"
    flagged = project(
        dense_nodes, "component", "node", "vector", "copies", in_core=in_core
    )
    sizes = summarize(
        flagged,
        ["component"],
        core_copies="sum(IF(in_core, copies, 0))",
        core_chunks=f"INT(ceil(count_if(in_core) / {tile_size}))",
        rim_chunks=f"INT(ceil(count_if(NOT in_core) / {tile_size}))",
    )
    with_sizes = lookup_join(flagged, materialize(sizes), ["component"])
    core_counts = project(
        with_sizes.filter("in_core"), "node", links="core_copies - copies"
    )
    tiles = split_into_tiles(
        derive(with_sizes.filter("rim_chunks > 0"), region="STRING(component)"),
        chunk=(
            "IF(in_core, rim_chunks + pmod(hash(node), core_chunks), pmod(hash(node), rim_chunks))"
        ),
        partners="sequence(0, IF(in_core, rim_chunks, rim_chunks + core_chunks) - 1)",
    )
    tile_counts = _count_links_in_tiles(tiles, threshold, ["node"])
    return summarize(core_counts.unionByName(tile_counts), ["node"], links="sum(links)")


def _count_cross_component_links(
    dense_nodes: DataFrame, nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return partial ``links`` counts between dense and other components, for both endpoints."""
    ball_members = materialize(_assign_ball_regions(dense_nodes, threshold, tile_size))
    radius = f"acos(greatest(min(to_centre) - {_EPSILON}D, -1D))"
    n_chunks = f"INT(ceil(count(*) / {tile_size}))"
    balls = materialize(
        summarize(
            ball_members,
            ["region"],
            cloud="first(component)",
            centre="first(centre)",
            reach=f"cos(least({radius} + {acos(threshold)}D, pi())) - {_EPSILON}D",
            inner_chunks=n_chunks,
        )
    )
    candidates = _find_candidate_regions(nodes, balls)
    sizes = summarize(candidates, ["region"], outer_chunks=n_chunks)
    candidate_regions = sizes.join(
        balls.select("region", "cloud", "inner_chunks"), "region"
    )
    inner_nodes = derive(ball_members.select(candidates.columns), inside="true")
    region_nodes = inner_nodes.unionByName(derive(candidates, inside="false"))
    tiles = split_into_tiles(
        lookup_join(region_nodes, materialize(candidate_regions), ["region"], "inner"),
        chunk="IF(inside, -1 - pmod(hash(node), inner_chunks), pmod(hash(node), outer_chunks))",
        partners="IF(inside, sequence(0, outer_chunks - 1), sequence(-inner_chunks, -1))",
    )
    return _count_links_in_tiles(
        tiles, threshold, ["node", "component", "cloud"]
    ).filter("links > 0")


def _assign_ball_regions(
    dense_nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Assign each node to a ``region`` whose ``centre`` is within twice the threshold angle of it.

    The component's centroid is used where possible. The remaining nodes use leader clustering.
    """
    min_cosine = cos(2 * acos(max(threshold, 0)))
    is_central = f"(to_centre >= {min_cosine}D) IS TRUE"
    central = derive(
        dense_nodes.filter(is_central), region="concat('mean of ', component)"
    )
    outliers = dense_nodes.filter(f"NOT ({is_central})")
    if outliers.isEmpty():
        return central
    sizes = materialize(
        summarize(outliers, ["component"], chunks=f"ceil(count(*) / {tile_size})")
    )
    chunk_key = "concat(component, '/', pmod(hash(node), chunks))"
    chunked = project(
        lookup_join(outliers, sizes, ["component"]),
        *dense_nodes.columns,
        region=chunk_key,
    )

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in rebatch_by_key(batches, "region"):
            vectors = UnitVectors(rows["vector"])
            assignments = [
                _select_leaders(vectors.cosines(group), min_cosine, group.start)
                for group in groups
            ]
            leaders, cosines = map(np.concatenate, zip(*assignments))
            leader_columns = {
                "centre": rows["vector"].take(leaders).cast(rows["centre"].type),
                "to_centre": cosines,
                "region": rows["node"].take(leaders).cast(rows["region"].type),
            }
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | leader_columns
            )

    ordered = chunked.repartition("region").sortWithinPartitions("region", "node")
    return central.unionByName(ordered.mapInArrow(assign_leaders, ordered.schema))


def _select_leaders(
    cosines: np.ndarray, min_cosine: float, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pick leaders greedily. Return each member's leader index (plus ``offset``) and cosine."""
    members = np.arange(len(cosines))
    leaders = np.full(len(cosines), -1)
    for member in members:
        if leaders[member] < 0:
            leaders[(leaders < 0) & (cosines[member] >= min_cosine)] = leaders[
                member
            ] = member
    return leaders + offset, cosines[leaders, members]


def _find_candidate_regions(nodes: DataFrame, balls: DataFrame) -> DataFrame:
    """Pair each node with the ``region`` of every ball in another component that it may link to.

    Between two dense components, only the higher id probes the lower, so no pair is counted twice.
    """
    columns = ["component", "node", "vector", "copies"]
    schema = project(nodes, *columns, region="STRING(NULL)").schema

    def scan_nodes(ball_batch: pa.Table) -> DataFrame:
        centres_by_dim = {
            m.shape[1]: (rows, m)
            for rows, m in UnitVectors(ball_batch["centre"]).by_length()
        }
        regions = ball_batch["region"].combine_chunks()
        ball_components = ball_batch["cloud"].to_numpy()
        min_cosines = ball_batch["reach"].to_numpy()

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            step = _SCAN_BLOCK_ROWS
            for block in (
                b[n : n + step] for b in batches for n in range(0, len(b), step)
            ):
                components = block["component"].to_numpy()
                is_dense = block["in_cloud"].to_numpy(zero_copy_only=False)
                for rows, matrix in UnitVectors(block["vector"]).by_length():
                    if matrix.shape[1] in centres_by_dim:
                        ball_indices, centres = centres_by_dim[matrix.shape[1]]
                        source = components[rows, None]
                        target = ball_components[ball_indices]
                        is_eligible = np.where(
                            is_dense[rows, None], source > target, source != target
                        )
                        row, ball = (
                            is_eligible
                            & (matrix @ centres.T >= min_cosines[ball_indices])
                        ).nonzero()
                        candidates = block.select(columns).take(rows[row])
                        yield candidates.append_column(
                            "region", regions.take(ball_indices[ball])
                        )

        return materialize(nodes.mapInArrow(find_candidates, schema))

    n_scans = ceil(balls.count() / _CENTRES_PER_SCAN)
    ball_batches = (
        balls.filter(f"pmod(hash(region), {n_scans}) = {n}").toArrow()
        for n in range(n_scans)
    )
    return stack(map(scan_nodes, filter(len, ball_batches)))


def _count_links_in_tiles(
    tiles: DataFrame, threshold: float, columns: list[str]
) -> DataFrame:
    """Return each row's ``columns`` and its ``links`` count in its tile, weighted by ``copies``."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in rebatch_by_key(batches, "region"):
            vectors = UnitVectors(rows["vector"])
            copies, sides = rows["copies"].to_numpy(), rows["side"].to_numpy()
            link_counts = [
                ((vectors.cosines(tile) >= threshold) & tile_pair_mask(sides[tile]))
                @ copies[tile]
                for tile in groups
            ]
            yield rows.select(columns).append_column(
                "links", pa.array(np.concatenate(link_counts))
            )

    ordered = tiles.repartition("region").sortWithinPartitions("region")
    return ordered.mapInArrow(
        count_links, project(tiles, *columns, links="BIGINT(NULL)").schema
    )


def _with_components(
    nodes: DataFrame, components: DataFrame, dense_components: DataFrame
) -> DataFrame:
    """Add each node's ``component`` (its own id if unlinked) and the ``in_cloud`` flag."""
    flagged = lookup_join(
        components, derive(dense_components, in_cloud="true"), ["component"]
    )
    return project(
        nodes.join(flagged, "node", "left"),
        *("node", "vector", "copies"),
        component="ifnull(component, node)",
        in_cloud="in_cloud IS TRUE",
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components that are connected by an edge (``a``, ``b``)."""
    merges = materialize(connected_components(edges)).toDF("component", "merged")
    relabelled = project(
        lookup_join(components, merges, ["component"]),
        "node",
        component="ifnull(merged, component)",
    )
    newly_linked = merges.toDF("node", "component").join(
        components, "node", "left_anti"
    )
    return relabelled.unionByName(newly_linked)


def _with_centres(members: DataFrame) -> DataFrame:
    """Add each node's component centroid (``centre``) and its cosine to it (``to_centre``)."""

    def dot(a: str, b: str) -> str:
        return f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (total, term) -> total + term)"

    max_abs = "DOUBLE(greatest(array_max(vector), -array_min(vector)))"
    scaled_expr = (
        f"transform(array({max_abs}), top -> transform(vector, x -> x / top))[0]"
    )
    scaled = derive(members, scaled=scaled_expr)
    coordinates = scaled.selectExpr("component", "posexplode(scaled) AS (axis, value)")
    centres = summarize(
        summarize(coordinates, ["component", "axis"], value="avg(value)"),
        ["component"],
        centre="sort_array(collect_list(struct(axis, value))).value",
    )
    norm_product = f"sqrt({dot('scaled', 'scaled')} * {dot('centre', 'centre')})"
    return project(
        lookup_join(scaled, materialize(centres), ["component"]),
        *("component", "node", "vector", "copies", "centre"),
        to_centre=f"try_divide({dot('scaled', 'centre')}, {norm_product})",
    )
