"""Exact similarity join on word shingles, using the Jaccard distance as a metric.

Pivots partition a region into Voronoi cells. By the triangle inequality, a text can link to one in
another cell only if its distance to that cell's pivot exceeds the distance to its own pivot by at
most twice the link distance. Texts in that window are replicated to the boundary between the cells.
Spark splits regions that are too large for one task, and tasks then recurse (see ``voronoi``).

Unrelated texts are all at distance 1 from each other, so they fall in every pivot's window. The
recursion therefore starts from candidate blocks instead of the whole corpus. Linked texts must
share one of their rarest shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006) and be of
similar size. All texts in a size bucket that share such a shingle join the block of their smallest
node id, so a long text is not sent to every short text it quotes. No step can lose a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from parcelproof.functions import derive, project, stack, summarize
from parcelproof.llm.batches import from_list_array, rebatch_by_key
from parcelproof.llm.ordering import nulls_first
from parcelproof.llm.regions import (
    tile_pair_mask,
    find_component_roots,
    split_into_tiles,
    with_component_id,
)
from parcelproof.llm.rows import pack_row_struct, unpack_row_struct
from parcelproof.llm.shingles import find_shared_shingles
from parcelproof.llm.voronoi import BitSets, find_links, max_link_distance
from parcelproof.operators.components import connected_components
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import materialize

_MEMBER_COLUMNS = (
    "region",
    "side",
    "node",
    "weight",
    "n_shingles",
    "shared",
    "earlier",
)

# Estimated task cost of a group of texts. A long text counts as several.
_REGION_COST = "sum(1 + size(shared) div 1024)"


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Texts link if their ``width``-word shingle sets reach ``similarity``.

    The other fields only affect performance: ``pivots`` is the number of pivots per region, and
    each task handles at most two chunks of about ``chunk_size`` texts.
    """

    similarity: Fraction = Fraction(3, 4)
    width: int = 5
    pivots: int = 4
    chunk_size: int = 1024

    def __post_init__(self):
        object.__setattr__(
            self, "similarity", Fraction(self.similarity).limit_denominator(10**6)
        )
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")


def near_duplicates(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return one row per input document (``doc_id``, ``text``) with its near-duplicate cluster.

    ``n_shingles`` is the size of its shingle set, ``n_links`` the number of other rows linked to
    it, and ``component_id`` the smallest id in its connected component, including its own. Full
    texts are compared using 64-bit shingle hashes, and the threshold is inclusive.

    Null or blank texts have no shingles or links. Repeated rows are ordinary duplicates, and rows
    that share an id are evaluated separately. A null id is linked as usual but is never chosen as
    a component id. Other columns are ignored, and empty input yields empty output.
    """
    digest = "unhex(md5(ifnull(text, '')))"
    row_digests = materialize(
        project(docs, "doc_id", digest=digest, bytes="octet_length(text)")
    )
    digest_stats = summarize(
        row_digests,
        ["digest"],
        copies="count(*)",
        first_id="min(doc_id)",
        bytes="max(bytes)",
    )
    total_bytes = digest_stats.selectExpr("ifnull(sum(bytes), 0)").first()[0]
    hashed_docs = project(docs, "text", digest=digest)
    shared_shingles = find_shared_shingles(
        hashed_docs, total_bytes, join.width, join.similarity
    )

    # Texts with the same signature differ only in shingles that no other text has, so they are
    # equidistant from every other text.
    signature = "IF(size(shared) > 0, concat_ws(' ', n_shingles, xxhash64(shared), hash(shared)), NULL)"
    is_group_linked = _meets_threshold(
        join.similarity, "size(shared)", "2 * n_shingles - size(shared)"
    )
    shingle_sets = materialize(
        derive(
            shared_shingles,
            node="monotonically_increasing_id()",
            shape=signature,
            twins_link=is_group_linked,
        )
    )
    texts = materialize(
        shingle_sets.drop("shared").join(digest_stats.drop("bytes"), "digest")
    )
    candidates = texts.filter("shape IS NOT NULL")
    representatives = summarize(
        candidates, ["shape"], node="min(node)", weight="sum(copies)"
    )

    regions = _split_large_regions(
        _build_initial_regions(
            shingle_sets.filter("shape IS NOT NULL"), representatives, join
        ),
        join,
    )
    region_links = materialize(_compare(regions, join))
    linked_nodes = summarize(region_links, ["node"], links="sum(links)").join(
        connected_components(project(region_links, a="node", b="root")), "node"
    )
    signature_links = representatives.join(
        linked_nodes, "node", "left"
    ).withColumnRenamed("node", "first_twin")
    candidate_links = lookup_join(candidates, signature_links, ["shape"])
    clusters = project(
        candidate_links.unionByName(
            texts.filter("shape IS NULL"), allowMissingColumns=True
        ),
        *("digest", "n_shingles", "first_id"),
        n_links="ifnull(IF(twins_link, weight, NULL), copies) - 1 + ifnull(links, 0)",
        component="coalesce(component, IF(twins_link, first_twin, NULL), node)",
    )
    return project(
        lookup_join(row_digests, with_component_id(clusters), ["digest"]),
        *("doc_id", "n_shingles"),
        component_id="IF(n_shingles = 0, doc_id, component_id)",
        n_links="IF(n_shingles = 0, 0, n_links)",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Null counts as one id.
    """
    representatives = near_duplicates(docs, join).filter("doc_id <=> component_id")
    rows = pack_row_struct(docs, key=nulls_first("doc_id"))
    matched_rows = rows.join(
        project(representatives, key=nulls_first("doc_id")), "key", "left_semi"
    )
    ranked = derive(
        matched_rows, copy="row_number() OVER (PARTITION BY key ORDER BY row.text)"
    )
    return unpack_row_struct(ranked.filter("copy = 1"))


def _meets_threshold(similarity: Fraction, intersection: str, union: str) -> str:
    return f"{similarity.denominator}L * {intersection} >= {similarity.numerator}L * ({union})"


def _size_bucket(n_shingles: str) -> str:
    """Return SQL for a size bucket that increases by one for each eightfold growth in set size."""
    return f"length(bin({n_shingles})) div 3"


def _build_initial_regions(
    shingle_sets: DataFrame, representatives: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Build regions by prefix filtering, with one weighted representative per signature. A pair
    only counts in the first region it shares, so each member lists its ``earlier`` regions.
    """
    threshold = join.similarity
    min_overlap = f"({threshold.numerator} * n_shingles + {threshold.denominator - 1}) div {threshold.denominator}"
    prefix_shingles = (
        f"explode(slice(shared, 1, INT(size(shared) - {min_overlap}) + 1))"
    )
    # A pair is compared in the bucket of its smaller text, which has at least min_overlap shingles.
    size_buckets = (
        f"explode(sequence({_size_bucket(min_overlap)}, {_size_bucket('n_shingles')}))"
    )
    bucketed = derive(
        project(shingle_sets, "node", "n_shingles", shingle=prefix_shingles),
        size_class=size_buckets,
    )
    postings = project(bucketed, "node", clue="xxhash64(shingle, size_class)")
    posting_stats = summarize(postings, ["clue"], host="min(node)", texts="count(*)")
    shared_postings = lookup_join(
        postings, posting_stats.filter("texts > 1"), ["clue"], "inner"
    )
    node_regions = summarize(
        shared_postings, ["node"], hosts="sort_array(collect_set(host))"
    )
    members = materialize(
        node_regions.join(representatives.drop("shape"), "node").join(
            shingle_sets.select("node", "n_shingles", "shared"), "node"
        )
    )
    exploded = members.selectExpr("*", "posexplode(hosts) AS (place, host)")
    regions = derive(exploded, region="STRING(host)", earlier="slice(hosts, 1, place)")
    return regions.drop("hosts", "place", "host")


def _split_large_regions(regions: DataFrame, join: JaccardJoin) -> DataFrame:
    """Split each oversized region into Voronoi cells and the boundaries between them.

    A dense cluster of near duplicates can skew a cell for any choice of pivots, so cells are
    further split into chunks.
    """
    large_regions = summarize(regions, ["region"], load=_REGION_COST).filter(
        f"load > {join.chunk_size}"
    )
    large_regions = materialize(large_regions)
    if large_regions.isEmpty():
        return derive(regions, side="0")
    with_load = lookup_join(regions, large_regions, ["region"])
    with_cells = materialize(_assign_cells(with_load.filter("load IS NOT NULL"), join))

    n_chunks = f"INT(ceil({_REGION_COST} / {join.chunk_size}))"
    cell_chunks = summarize(with_cells, ["region", "home"], chunks=n_chunks)
    region_chunks = summarize(
        cell_chunks, ["region"], chunks="map_from_entries(collect_list((home, chunks)))"
    )
    to_chunk_ids = f"cell -> sequence(cell, cell + {join.pivots} * (chunks[cell] - 1), {join.pivots})"
    tiles = split_into_tiles(
        lookup_join(with_cells, materialize(region_chunks), ["region"]),
        chunk=f"home + {join.pivots} * pmod(hash(node), chunks[home])",
        partners=f"flatten(transform(array_intersect(window, map_keys(chunks)), {to_chunk_ids}))",
    )
    small_regions = derive(with_load.filter("load IS NULL"), side="0")
    return small_regions.select(*_MEMBER_COLUMNS).unionByName(
        tiles.select(*_MEMBER_COLUMNS)
    )


def _assign_cells(regions: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add each member's nearest cell (``home``) and the cells it may link to (``window``)."""
    rank = (
        "row_number() OVER (PARTITION BY region ORDER BY xxhash64(region, node), node)"
    )
    sampled = derive(regions, rank=rank).filter(f"rank <= {join.pivots}")
    pivots = summarize(sampled, ["region"], pivots="collect_list(shared)")
    overlap = "size(array_intersect(shared, pivot))"
    distance = (
        f"2 - (n_shingles + size(pivot)) / (n_shingles + size(pivot) - {overlap})"
    )
    with_distances = derive(
        lookup_join(regions, materialize(pivots), ["region"]),
        distances=f"transform(pivots, pivot -> {distance})",
    )
    in_window = f"distances[cell] <= distances[home] + {2 * max_link_distance(join.similarity)}D"
    return project(
        derive(
            with_distances,
            home="INT(array_position(distances, array_min(distances))) - 1",
        ),
        *regions.columns,
        "home",
        window=f"filter(sequence(0, size(distances) - 1), cell -> {in_window})",
    )


def _compare(regions: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each linked member's weighted ``links`` count and component ``root`` per region."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, groups in rebatch_by_key(batches, "region"):
            nodes, weights, sizes, sides = (
                members[column].to_numpy()
                for column in ("node", "weight", "n_shingles", "side")
            )
            shared_shingles = from_list_array(members["shared"])
            earlier_regions = from_list_array(members["earlier"])
            link_counts = np.zeros_like(nodes)
            roots = nodes.copy()
            for group in groups:
                shingle_sets = BitSets(*shared_shingles, group)
                is_replica = sides[group] > 0
                adjacency = find_links(
                    shingle_sets, sizes[group], is_replica, join.similarity, join.pivots
                )
                indices = np.arange(len(adjacency))
                is_first_region = (
                    BitSets(*earlier_regions, group).common(indices, indices) == 0
                )
                adjacency &= tile_pair_mask(sides[group]) & is_first_region
                link_counts[group] = adjacency @ weights[group]
                roots[group] = nodes[group][find_component_roots(adjacency)]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)

    # A region's first members become its pivots, so sort by hash to pick them pseudo-randomly.
    ordered = regions.repartition("region").sortWithinPartitions(
        "region", xxhash64("node")
    )
    return ordered.mapInArrow(compare_batches, "node bigint, root bigint, links bigint")
