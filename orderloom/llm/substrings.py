"""Passages that repeat anywhere in a corpus, found with prefix-partitioned suffix trees.

The suffix tree over the words of all documents is never built whole. As in ERA (Mansour and others,
2011), prefixes of varying length split the suffixes into groups that fit in memory, and each task
builds its groups' subtrees from the top down, reading an ever longer range of words for the
suffixes that still share a node. An internal node as deep as the window is a repeat, and its leaves
are the occurrences. Occurrences that overlap in a document join into maximal repeated passages.

Two things keep the shuffle near the size of the text. A suffix travels as one 64-bit hash per
range, not as words. And a suffix is not sent at all if its window holds a phrase that occurs only
once, because it would end in a shallow leaf.
"""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    flatten_ranges,
    merge_ranges,
    mix,
    lengths_to_offsets,
    to_range_list_array,
    run_offsets,
    segment_sums,
    window_hashes,
    window_argmin,
)
from orderloom.llm.corpus import get_document_texts
from orderloom.llm.prefixes import FrequentPrefixes, find_frequent_prefixes
from orderloom.llm.tasks import (
    BLOCK_SCHEMA,
    LARGE_CHUNK_BYTES,
    RANGES_TYPE,
    Columns,
    Layout,
    pack_blocks,
    unpack_blocks,
    map_chunks,
    map_groups,
    estimate_num_partitions,
)
from orderloom.llm.tokens import Tokens, split_words
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize

_FIRST_DEPTH, _DEPTH_GROWTH = 2, 3
_POSITION_LAYOUT = (np.int64, np.int32)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, group_suffixes: int = 500_000
) -> DataFrame:
    """Remove each word under `window` consecutive words that also occur anywhere else.

    Words lie between ASCII white space and compare exactly. Every occurrence goes, the first and
    those within one document included, and windows are judged on the input. A task holds about
    `group_suffixes` suffixes at a time.

    Returns per `doc_id`: `n_words`, `n_removed`, the removed `passages` as ranges of word numbers,
    and the remaining `text`. A null text is empty, and a text shorter than the window is unchanged.
    Rows are documents as `one_row_per_id` describes, so a repeated row does not erase itself.
    """
    if window < 1:
        raise ValueError("The window must have at least one word")
    texts = get_document_texts(docs)
    stretches = _find_candidate_spans(texts, window)
    passages = materialize(_find_repeated_passages(stretches, window, group_suffixes))
    discard(stretches)
    schema = f"doc_id long, n_words long, n_removed long, passages {RANGES_TYPE}, text string"
    # Lists of ranges grow with the corpus and are far larger in memory than on disk, so they must
    # not be broadcast on the strength of their file size.
    return map_chunks(
        texts.join(passages.hint("merge"), "doc_id", "left"), _remove_passages, schema
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """The stretches of text whose windows may repeat, each with the `start` of its first window.

    Equal windows have the same least phrase. A window is in doubt if that phrase is the least of
    some window at another place too.
    """
    phrase = (window + 2) // 3

    def least_phrases(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        starts = words.window_starts(window)
        phrases = window_hashes(words.hashes(), phrase)
        least = window_argmin(phrases, window - phrase + 1)[starts]
        offsets = run_offsets(words.rows[starts], phrases[least])
        first, last = offsets[:-1], offsets[1:] - 1
        doc_ids = chunk["doc_id"].to_numpy()[words.rows[starts[first]]]
        places = 1 + (least[first] != least[last])
        positions = words.positions[starts[first]]
        return phrases[least[first]], places, doc_ids, positions, np.diff(offsets)

    def extract(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        rows, starts, ends = merge_ranges(*flatten_ranges(chunk["windows"]))
        origins = words.offsets[rows]
        stretches = words.spanning(
            origins + starts, origins + ends + window - 1
        ).strings()
        return chunk["doc_id"].take(rows), starts, ends - starts, stretches

    schema = "phrase long, places int, doc_id long, start int, windows int"
    phrases = materialize(map_chunks(texts, least_phrases, schema))
    repeated = (
        phrases.groupBy("phrase").agg(F.sum("places").alias("n")).filter(F.col("n") > 1)
    )
    windows = F.struct("start", (F.col("start") + F.col("windows")).alias("end"))
    doubtful = materialize(
        join_summary(phrases, repeated, ["phrase"], "left_semi")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(windows)).alias("windows"))
    )
    discard(phrases)
    schema = "doc_id long, start int, windows int, text string"
    in_doubt = texts.join(doubtful.hint("merge"), "doc_id")
    stretches = materialize(map_chunks(in_doubt, extract, schema))
    discard(doubtful)
    return stretches


def _find_repeated_passages(
    stretches: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    suffixes = stretches.agg(F.sum("windows")).first()[0] or 0
    groups = estimate_num_partitions(stretches.sparkSession, suffixes, group_suffixes)
    depths = _depths(window)
    frequent = find_frequent_prefixes(
        stretches,
        lambda each: _hash_suffix_edges(split_words(each), depths),
        len(depths),
        suffixes,
        groups,
    )
    dealing = functools.partial(_partition_suffixes, depths, frequent, groups)
    dealt = map_chunks(stretches, dealing, BLOCK_SCHEMA, LARGE_CHUNK_BYTES // 2)
    leaves = map_groups(
        dealt,
        ["part"],
        functools.partial(_find_deepest_leaves, depths, groups),
        BLOCK_SCHEMA,
    )
    schema = f"doc_id long, passages {RANGES_TYPE}"
    return map_groups(
        leaves, ["part"], functools.partial(_merge_overlaps, window), schema
    )


def _depths(window: int) -> list[int]:
    """The depths, in words, at which the tree may branch."""
    depths = [min(_FIRST_DEPTH, window)]
    while depths[-1] < window:
        depths.append(min(depths[-1] * _DEPTH_GROWTH, window))
    return depths


def _hash_suffix_edges(words: Tokens, depths: Sequence[int]) -> list[np.ndarray]:
    """For every suffix that fills a window, the hashes of its words from each depth to the next."""
    hashes = words.hashes()
    starts = words.window_starts(depths[-1])
    return [
        window_hashes(hashes, b - a)[starts + a] for a, b in zip([0, *depths], depths)
    ]


def _suffix_layout(depths: Sequence[int]) -> Layout:
    return (*_POSITION_LAYOUT, np.uint8, *[np.uint64] * len(depths))


def _partition_suffixes(
    depths: Sequence[int],
    frequent: FrequentPrefixes,
    groups: int,
    chunk: pa.RecordBatch,
) -> Columns:
    words = split_words(chunk["text"])
    edges, starts = _hash_suffix_edges(words, depths), words.window_starts(depths[-1])
    doc_ids = chunk["doc_id"].to_numpy()[words.rows[starts]]
    positions = chunk["start"].to_numpy()[words.rows[starts]] + words.positions[starts]
    # No prefix can split a window that is frequent as a whole. It is known to be a deep node, so
    # its leaves are scattered without their edges, and each counts for two wherever it lands.
    keys, _, whole = frequent.route(edges)
    edges = [edge * ~whole for edge in edges]
    keys[whole] = mix(
        mix(doc_ids[whole].view(np.uint64)) + positions[whole].view(np.uint64)
    )
    return pack_blocks(
        keys % groups, [doc_ids, positions, 1 + whole, *edges], _suffix_layout(depths)
    )


def _find_deepest_leaves(
    depths: Sequence[int], parts: int, blocks: pa.RecordBatch
) -> Columns:
    """Build a group's subtrees, and deal the leaves of the deepest internal nodes by document."""
    doc_ids, positions, weights, *edges = unpack_blocks(
        blocks["block"], _suffix_layout(depths)
    )
    leaves = np.arange(len(doc_ids))
    nodes = np.zeros(len(doc_ids), np.int64)
    for edge in edges:
        _, branches = np.unique(edge[leaves], return_inverse=True)
        _, nodes = np.unique(nodes << 32 | branches, return_inverse=True)
        internal = np.bincount(nodes, weights[leaves])[nodes] > 1
        leaves, nodes = leaves[internal], nodes[internal]
    places = doc_ids[leaves], positions[leaves]
    return pack_blocks(mix(places[0].view(np.uint64)) % parts, places, _POSITION_LAYOUT)


def _merge_overlaps(window: int, blocks: pa.RecordBatch) -> Columns:
    doc_ids, positions = unpack_blocks(blocks["block"], _POSITION_LAYOUT)
    order = np.lexsort((positions, doc_ids))
    starts = positions[order]
    doc_ids, starts, ends = merge_ranges(doc_ids[order], starts, starts + window)
    offsets = run_offsets(doc_ids)
    return doc_ids[offsets[:-1]], to_range_list_array(offsets, starts, ends)


def _remove_passages(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    rows, starts, ends = flatten_ranges(chunk["passages"])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
    remaining = words.texts_without(
        words.offsets[rows] + starts, words.offsets[rows] + ends
    )
    passages = to_range_list_array(offsets, starts, ends)
    return (
        chunk["doc_id"],
        words.counts,
        segment_sums(ends - starts, offsets),
        passages,
        remaining,
    )
