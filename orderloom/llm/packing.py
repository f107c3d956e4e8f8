"""Tokenise documents and bin-pack them into training sequences with little padding.

Pieces of equal length are interchangeable, so packing is planned on a length histogram whose size
depends only on the sequence capacity. The plan is global, covering the whole corpus. Each piece is
then assigned a position based on its rank among pieces of the same length.
"""

import bisect
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets, expand_ranges
from orderloom.llm.corpus import get_document_texts
from orderloom.llm.tasks import LARGE_CHUNK_BYTES, Columns, map_chunks
from orderloom.llm.token_ids import load_encoder
from orderloom.llm.tokens import buffers_to_strings
from orderloom.operators.ordering import numbered
from orderloom.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `eos_token_id` and split it into pieces that fit a sequence.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. Returns `doc_id`, the zero-based `piece`, its `start` token offset, `length`, and
    `token_ids` as little-endian uint32 values. A null or empty text yields one single-token piece.
    See `deduplicate_by_doc_id` for how rows map to documents. The tokenizer file is read on the
    driver and sent to the tasks.
    """
    tokenizer_config, encoder = Path(tokenizer_file).read_text(encoding="utf-8"), None

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        # Each task gets its own copy of this closure and reuses one encoder for all its chunks.
        nonlocal encoder
        encoder = encoder or load_encoder(tokenizer_config)
        token_ids, offsets = encoder.encode(chunk["text"])
        token_ids, doc_lengths = (
            np.insert(token_ids, offsets[1:], eos_token_id),
            np.diff(offsets) + 1,
        )
        piece_counts = -(-doc_lengths // capacity)
        rows, piece_indices = np.repeat(
            np.arange(len(chunk)), piece_counts
        ), expand_ranges(0, piece_counts)
        ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        lengths = np.minimum(ends, capacity)
        token_bytes = buffers_to_strings(
            token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
        ).view(pa.binary())
        return (
            chunk["doc_id"].take(rows),
            piece_indices,
            ends - lengths,
            lengths,
            token_bytes,
        )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_chunks(
        get_document_texts(docs), tokenize_chunk, schema, LARGE_CHUNK_BYTES // 2
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in
    `doc_id` and `piece` order, so the result does not depend on the partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )

    wrapped = pieces.select("length", F.struct("*").alias("row"))
    ranked = numbered(wrapped, "rank", ["row.doc_id", "row.piece"], by=["length"])
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter(
            (relative_rank >= 0) & (relative_rank < F.col("sequences") * per_sequence)
        )
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, per_sequence)
            ).alias("sequence_id"),
            (F.col("filled") + relative_rank % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id` and list the pieces' `doc_ids` and `offsets` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences.
    Each sequence already holds `filled` tokens and receives `per_sequence` pieces."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    filled: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a length histogram. Its size is bounded by the capacity alone.

    A sequence fits at most two pieces longer than a third of the capacity, so packing those is a
    matching problem: pairing the longest remaining piece with the longest that fits maximises the
    number of pairs. The other pieces are packed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have between 1 and {capacity} tokens")
    packer = _Packer(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    for length in reversed(large_lengths):
        while packer.left[length]:
            candidates = reversed(
                large_lengths[: bisect.bisect_right(large_lengths, capacity - length)]
            )
            paired_length = next(
                (
                    other
                    for other in candidates
                    if packer.left[other] > (other == length)
                ),
                None,
            )
            if paired_length is None:
                packer.open(packer.left[length], {length: 1})
            elif paired_length == length:
                packer.open(packer.left[length] // 2, {length: 2})
            else:
                packer.open(
                    min(packer.left[length], packer.left[paired_length]),
                    {length: 1, paired_length: 1},
                )
    for length in sorted(histogram, reverse=True):
        while packer.left[length]:
            packer.fill_best_gap(length)
    return packer.placements


class _Packer:
    """Bin-packing state that tracks identically filled sequences as ranges of consecutive ids."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._opened = 0
        self._gaps: list[int] = []
        self._by_gap: dict[int, list[range]] = defaultdict(list)

    def open(self, num_sequences: int, counts_by_length: Mapping[int, int]) -> None:
        """Open `num_sequences` new sequences, each with the given number of pieces per length."""
        self._place(
            range(self._opened, self._opened + num_sequences),
            self._capacity,
            counts_by_length,
        )
        self._opened += num_sequences

    def fill_best_gap(self, length: int) -> None:
        """Place pieces of `length` in the best-fit sequences, or open new ones if none has room."""
        index = bisect.bisect_left(self._gaps, length)
        gap = self._gaps.pop(index) if index < len(self._gaps) else self._capacity
        per_sequence = min(gap // length, self.left[length])
        num_sequences = self.left[length] // per_sequence
        if gap == self._capacity:
            self.open(num_sequences, {length: per_sequence})
        else:
            sequences = self._by_gap[gap].pop()
            self._shelve(sequences[num_sequences:], gap)
            self._place(sequences[:num_sequences], gap, {length: per_sequence})

    def _place(
        self, sequences: range, gap: int, counts_by_length: Mapping[int, int]
    ) -> None:
        for length, per_sequence in counts_by_length.items():
            first_rank = self._histogram[length] - self.left[length]
            filled = self._capacity - gap
            self.placements.append(
                Placement(
                    length,
                    first_rank,
                    sequences.start,
                    len(sequences),
                    per_sequence,
                    filled,
                )
            )
            self.left[length] -= per_sequence * len(sequences)
            gap -= per_sequence * length
        self._shelve(sequences, gap)

    def _shelve(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            bisect.insort(self._gaps, gap)
            self._by_gap[gap].append(sequences)
