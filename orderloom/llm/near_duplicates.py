"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets,
one per signature band. Each bucket's most connected member is its centre, and buckets with the same
centre form a candidate pool. Any two members of a pool are either compared on their full shingle
sets or connected transitively, without ever materialising all pairs:

1. Compare each member with the centre. This resolves a large cluster of near-duplicates with one
   comparison per document.
2. In pools that still span several components, bound each member's similarity using its private
   (unshared) shingles. This prunes distinct texts that share a template without comparing them.
3. Compare the remaining members outside the pool's largest component with all members.

Large pools are split into tiles to bound task size, and each tile emits only a spanning forest of
the edges it finds.
"""

import functools
import hashlib
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lookup_indices, to_list_array, lengths_to_offsets
from orderloom.llm.corpus import get_document_texts
from orderloom.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    rows_per_band,
    build_shingle_sets,
    compute_signatures,
)
from orderloom.llm.tasks import LARGE_CHUNK_BYTES, Columns, map_chunks, map_groups
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize

_EDGE_SCHEMA = "node long, neighbour long"
_EDGES_PER_TASK = 2_000_000
# Minimum weight of a document in shingles, so that the row count of a tile is bounded too.
_MIN_WEIGHT = 1000
_COLUMN_BATCH_SIZE = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_false_negative_rate: float = 1e-5,
    block_shingles: int = 200_000,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Every edge is verified on the full sets. A pair exactly at the threshold shares no bucket with
    probability at most `max_false_negative_rate`, and more similar pairs are missed far less often.
    Each task compares two blocks of about `block_shingles` shingles.

    Returns per `doc_id`: `n_shingles` (set size), `component_id` (smallest id in the group) and
    `kept` (whether it is the group's representative). A text with fewer than `shingle_words` words
    is one shingle. A null or blank text has an empty set and forms its own group. See
    `deduplicate_by_doc_id` for how rows map to documents.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1")
    texts = get_document_texts(docs)
    hash_chunk = functools.partial(
        _compute_lsh_buckets,
        shingle_words,
        rows_per_band(threshold, max_false_negative_rate),
    )
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    hashed_docs = materialize(
        map_chunks(texts, hash_chunk, schema, LARGE_CHUNK_BYTES // 2)
    )
    canonical_ids = (
        hashed_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    doc_nodes = materialize(
        join_summary(hashed_docs, canonical_ids, ["digest"], "left").select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node")
        )
    )
    distinct_docs = hashed_docs.join(
        doc_nodes.filter("doc_id != node"), "doc_id", "left_anti"
    )
    members = materialize(_find_shared_buckets(distinct_docs))
    pools = materialize(_build_candidate_pools(members))
    discard(hashed_docs, members)
    candidates = materialize(_get_member_texts(texts, pools))

    min_similarity = Fraction(threshold).limit_denominator(10**6)
    verify = functools.partial(_verify_candidates, shingle_words, min_similarity)
    find_edges = functools.partial(
        _find_verified_edges, candidates, verify, block_shingles
    )
    initial_columns = {
        "root": F.col("doc_id"),
        "probe": F.col("doc_id") == F.col("pool"),
    }
    roots = _find_connected_components(find_edges(pools.withColumns(initial_columns)))
    unresolved_pools = materialize(_find_unresolved_pools(pools, roots))
    # The bound holds only if shingles are counted over every text a member may still be compared with.
    private_counts = materialize(
        _count_private_shingles(
            _get_member_texts(candidates, unresolved_pools), shingle_words
        )
    )
    pruned_pools = materialize(
        _prune_candidates(unresolved_pools, private_counts, min_similarity)
    )
    roots = _find_connected_components(find_edges(pruned_pools).union(roots))
    discard(pools, unresolved_pools, private_counts, pruned_pools, candidates)

    component = F.coalesce("root", "node")
    return join_summary(doc_nodes, roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[children], nodes[parents[children]]


def _compute_lsh_buckets(
    shingle_words: int, band_rows: int, chunk: pa.RecordBatch
) -> Columns:
    sets = build_shingle_sets(chunk["text"], shingle_words)
    digests = [hashlib.sha256(elements).digest()[:16] for elements in sets.each()]
    keys = compute_band_keys(compute_signatures(sets), band_rows).view(np.int64)
    non_empty = sets.sizes > 0
    buckets = to_list_array(
        lengths_to_offsets(non_empty * keys.shape[1]), keys[non_empty].ravel()
    )
    return chunk["doc_id"], sets.sizes, digests, buckets


def _find_shared_buckets(hashed_docs: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with multiple documents, with its size as `count`."""
    members = hashed_docs.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    return join_summary(members, shared_buckets, ["bucket"])


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Merge buckets into one `pool` per centre, the bucket member with the most LSH collisions."""
    collision_counts = members.groupBy("doc_id").agg(
        F.sum(F.col("count") - 1).alias("mates")
    )
    centre = F.max_by("doc_id", F.struct("mates", "doc_id"))
    centres = (
        members.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(centre.alias("pool"))
    )
    pool_members = join_summary(members, centres, ["bucket"])
    return pool_members.select("pool", "doc_id", "n_shingles").distinct()


def _find_unresolved_pools(pools: DataFrame, roots: DataFrame) -> DataFrame:
    """Return pools that span several components, marking members outside the largest as probes."""
    members = pools.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("root", F.coalesce("root", "doc_id"))
    # In a pool of two, the other member has already been compared with the centre.
    is_unresolved = (F.count("*") > 1) & (F.sum("count") > 2)
    largest_root = F.max_by("root", F.struct("count", "root"))
    unresolved_pools = (
        members.groupBy("pool", "root")
        .count()
        .groupBy("pool")
        .agg(F.when(is_unresolved, largest_root).alias("largest"))
        .dropna()
    )
    is_probe = F.col("root") != F.col("largest")
    return join_summary(members, unresolved_pools, ["pool"]).withColumn(
        "probe", is_probe
    )


def _get_member_texts(texts: DataFrame, pools: DataFrame) -> DataFrame:
    """Filter `texts` to documents that belong to a pool."""
    # Membership grows with the corpus, so force a sort-merge join to avoid broadcasting either side.
    member_ids = pools.select("doc_id").distinct().hint("merge")
    return texts.join(member_ids, "doc_id", "left_semi")


def _count_private_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each `doc_id` as `private`, omitting documents with none."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(chunk["text"], shingle_words)
        shingles, first_indices, counts = np.unique(
            sets.elements, return_index=True, return_counts=True
        )
        return shingles, chunk["doc_id"].take(sets.rows[first_indices]), counts

    return (
        map_chunks(
            texts, count_doc_frequencies, "shingle long, doc_id long, holders long"
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.max("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def _prune_candidates(
    pools: DataFrame, private_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop pool members and probes that cannot produce a new edge.

    Private shingles count towards every union but no intersection. In a matching pair, the document
    with fewer of them would also meet the threshold against one with equally many; such a document
    is an anchor. Every missing edge therefore has both an anchor and a probe, so each pool probes
    with whichever set is smaller.
    """
    size = F.col("n_shingles")
    num_private = F.zeroifnull("private")

    def meets_threshold(union_size: Column) -> Column:
        return (
            size - num_private
        ) * threshold.denominator >= union_size * threshold.numerator

    members = pools.join(private_counts, "doc_id", "left").filter(meets_threshold(size))
    members = members.withColumn("anchor", meets_threshold(size + num_private))
    num_anchors = F.count_if("anchor")
    num_probes = F.count_if("probe")
    use_anchors = F.when(F.least(num_anchors, num_probes) > 0, num_anchors < num_probes)
    probe_strategies = (
        members.groupBy("pool").agg(use_anchors.alias("by_anchors")).dropna()
    )
    is_probe = F.when(F.col("by_anchors"), F.col("anchor")).otherwise(F.col("probe"))
    return join_summary(members, probe_strategies, ["pool"]).withColumn(
        "probe", is_probe
    )


def _find_verified_edges(
    texts: DataFrame,
    verify: Callable[[pa.RecordBatch], Columns],
    block_shingles: int,
    pools: DataFrame,
) -> DataFrame:
    """Compare each pool's probes with all its members and return edges between matches' roots."""
    is_probe = F.col("probe")
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)) / block_shingles
    grid_sizes = pools.groupBy("pool").agg(
        F.ceil(F.sum(F.when(is_probe, weight))).alias("rows"),
        F.ceil(F.sum(weight)).alias("columns"),
    )
    # Tiles form a grid in row-major order. Each member is replicated to every tile in its column,
    # and each probe is also replicated across its row, the only tiles where it acts as a probe.
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    tile = F.col("tile")
    row_start = F.pmod(F.xxhash64("doc_id"), num_rows) * num_columns
    row_end = row_start + num_columns - 1
    column_tiles = F.sequence(
        F.pmod(F.xxhash64("doc_id", "pool"), num_columns),
        num_rows * num_columns - 1,
        num_columns,
    )
    tiles = F.when(
        is_probe, F.array_union(column_tiles, F.sequence(row_start, row_end))
    ).otherwise(column_tiles)
    tile_members = (
        join_summary(pools, grid_sizes, ["pool"])
        .withColumn("tile", F.explode(tiles))
        .withColumn("probe", is_probe & tile.between(row_start, row_end))
        .join(texts.hint("merge"), "doc_id")
        .select("pool", "tile", "root", "text", "probe")
    )
    return materialize(map_groups(tile_members, ["pool", "tile"], verify, _EDGE_SCHEMA))


def _verify_candidates(
    shingle_words: int, threshold: Fraction, tile: pa.RecordBatch
) -> Columns:
    sets = build_shingle_sets(tile["text"], shingle_words)
    roots = tile["root"].to_numpy()
    probe_mask = tile["probe"].to_numpy(zero_copy_only=False)
    intersections = _intersection_sizes(sets, probe_mask)
    unions = sets.sizes[probe_mask, None] + sets.sizes - intersections
    left, right = np.nonzero(
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    return union_find(roots[probe_mask][left], roots[right])


def _intersection_sizes(sets: ShingleSets, probe_mask: np.ndarray) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying incidence matrices."""
    rows = sets.rows
    columns = lookup_indices(sets.elements, sets.elements[probe_mask[rows]])
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = lengths_to_offsets(is_shared)[columns[is_shared[columns]]]

    intersections = np.zeros((probe_mask.sum(), len(probe_mask)), np.int64)
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(probe_mask), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[probe_mask] @ incidence.T).astype(np.int64)
    return intersections


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its `root`: run union-find per partition, then merge globally."""

    def contract_edges(partition: pa.RecordBatch) -> Columns:
        return union_find(
            partition["node"].to_numpy(), partition["neighbour"].to_numpy()
        )

    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    partitioned_edges = edges.withColumn(
        "part", F.pmod(F.xxhash64("node", "neighbour"), F.lit(num_partitions))
    )
    return connected_components(
        map_groups(partitioned_edges, ["part"], contract_edges, _EDGE_SCHEMA)
    )
