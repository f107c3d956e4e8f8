"""Runs of lines that occurred earlier in a corpus, found by winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every few consecutive lines and keeps the
least hash of each window as a fingerprint. Equal runs as long as a window are guaranteed to share
one. The places of each repeated fingerprint are extended backwards and forwards to whole windows,
and every extension is compared with the earliest equal one, never with all the others. Windows that
overlap then join into the longest runs.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    flatten_ranges,
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    to_range_list_array,
    expand_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
    window_argmin,
)
from orderloom.llm.corpus import get_document_texts
from orderloom.llm.tasks import RANGES_TYPE, Columns, map_chunks, map_texts
from orderloom.llm.tokens import split_words
from orderloom.operators.joins import join_summary
from orderloom.sources.scratch import discard, materialize


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, gram: int = 1
) -> DataFrame:
    """Delete every run of `min_run` or more lines that also starts at an earlier place.

    Earlier means in a document with a smaller id, or further up in the same one, so the first
    occurrence of every line stays. Lines compare without their surrounding ASCII white space. Blank
    lines are not counted and do not interrupt a run. A fingerprint covers `gram` lines. By default
    a single line is a run, so no line is left twice in the corpus.

    Returns per `doc_id`: `n_lines`, `n_removed`, the removed `runs` as ranges of line numbers, and
    the remaining `text`. A null text is empty, and a text of fewer lines is unchanged. Rows are
    documents as `one_row_per_id` describes.
    """
    texts = get_document_texts(docs)
    marked = texts.join(find_repeated_line_runs(texts, min_run, gram), "doc_id", "left")
    return marked.select("doc_id", F.inline(F.array(remove_line_runs("text", "runs"))))


def remove_line_runs(text: Column | str, runs: Column | str) -> Column:
    """What `remove_repeated_lines` returns, as a struct, from a text and its `runs` or null."""
    return map_texts(
        text,
        _remove_runs,
        f"n_lines long, n_removed long, runs {RANGES_TYPE}, text string",
        runs,
    )


def find_repeated_line_runs(
    texts: DataFrame, min_run: int = 1, gram: int = 1
) -> DataFrame:
    """Those of the `document_texts` that have later `runs`, as ascending and overlapping ranges."""
    if not 1 <= gram <= min_run:
        raise ValueError(
            "A fingerprint must cover between one line and the shortest run"
        )
    schema = "fingerprint long, doc_id long, start long, around array<long>"
    places = materialize(
        map_chunks(texts, functools.partial(_winnow, min_run, gram), schema)
    )
    repeated = places.groupBy("fingerprint").count().filter(F.col("count") > 1)

    steps = F.sequence(F.lit(1), F.size("around") - min_run + 1)
    extensions = F.transform(steps, lambda step: F.slice("around", step, min_run))
    place = F.struct("doc_id", (F.col("start") + F.col("step")).alias("start"))
    windows = (
        join_summary(places, repeated, ["fingerprint"], "left_semi")
        .select("doc_id", "start", F.posexplode(extensions).alias("step", "lines"))
        .select("lines", place.alias("place"))
    )
    earliest = windows.groupBy("lines").agg(F.min("place").alias("earliest"))
    run = F.struct("start", (F.col("start") + min_run).alias("end"))
    later = materialize(
        join_summary(windows, earliest, ["lines"])
        .filter(F.col("place") > F.col("earliest"))
        .select("place.*")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    discard(places)
    # Lists of ranges grow with the corpus and are far larger in memory than on disk, so they must
    # not be broadcast on the strength of their file size.
    return later.hint("merge")


def _winnow(min_run: int, gram: int, chunk: pa.RecordBatch) -> Columns:
    """Each fingerprint with the hashes of the lines of all the windows that chose it."""
    lines = split_words(chunk["text"]).lines(trimmed=True)
    hashes = lines.hashes()
    starts = lines.window_starts(min_run)
    grams = window_hashes(hashes, gram)
    chosen = window_argmin(grams, min_run - gram + 1)[starts]
    offsets = run_offsets(chosen)
    firsts = starts[offsets[:-1]]
    sizes = np.diff(offsets) + min_run - 1
    around = to_list_array(
        lengths_to_offsets(sizes), hashes[expand_ranges(firsts, sizes)].view(np.int64)
    )
    doc_ids = chunk["doc_id"].take(lines.rows[firsts])
    return grams[chosen[offsets[:-1]]], doc_ids, lines.positions[firsts], around


def _remove_runs(texts: pa.Array, runs: pa.ListArray) -> Columns:
    lines = split_words(texts).lines(trimmed=True)
    rows, starts, ends = merge_ranges(*flatten_ranges(runs))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    remaining = lines.texts_without(
        lines.offsets[rows] + starts, lines.offsets[rows] + ends
    )
    return (
        lines.counts,
        segment_sums(ends - starts, offsets),
        to_range_list_array(offsets, starts, ends),
        remaining,
    )
