"""Partition sequences into groups of bounded size using variable-length prefixes.

A sequence's partition key is its shortest infrequent prefix. Sequences that start with a rare word
therefore stay together, while those that start with "the" are split by their second symbol, and
those that start with "of the" by their third.
"""

import dataclasses
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    combine_hashes,
    lookup_indices,
    to_list_array,
    lengths_to_offsets,
    count_by_key,
)
from orderloom.llm.tasks import LARGE_CHUNK_BYTES, Columns, map_chunks

# Minimum fraction of the sequences that a frequent prefix must cover. This allows at most about a
# million frequent prefixes per length, which bounds the lookup table sent to every task.
MIN_PREFIX_FRACTION = 2**-20
# Minimum number of prefixes per group, to reduce skew in group sizes.
_PREFIXES_PER_GROUP = 4


class Routes(NamedTuple):
    """Routing result per sequence: its partition key hash, the index of its longest frequent prefix
    (-1 if none), and whether that prefix is the whole sequence."""

    keys: np.ndarray
    longest: np.ndarray
    whole: np.ndarray


@dataclasses.dataclass(frozen=True)
class FrequentPrefixes:
    """Lookup table of frequent prefixes, with one zero-padded row of `symbols` per prefix."""

    symbols: np.ndarray
    lengths: np.ndarray

    @cached_property
    def keys(self) -> np.ndarray:
        keys = np.zeros(len(self.lengths), np.uint64)
        for depth, column in enumerate(self.symbols.T):
            keys = np.where(depth < self.lengths, combine_hashes(keys, column), keys)
        return keys

    def route(self, columns: Sequence[np.ndarray]) -> Routes:
        """Match sequences, given as one column per symbol, to their longest frequent prefixes."""
        num_sequences = len(columns[0])
        routes = Routes(
            np.zeros(num_sequences, np.uint64),
            np.full(num_sequences, -1),
            np.zeros(num_sequences, bool),
        )
        active_rows = np.arange(num_sequences)
        for column in columns:
            routes.keys[active_rows] = keys = combine_hashes(
                routes.keys[active_rows], column[active_rows]
            )
            prefix_indices = lookup_indices(keys, self.keys)
            active_rows = active_rows[prefix_indices >= 0]
            routes.longest[active_rows] = prefix_indices[prefix_indices >= 0]
        routes.whole[active_rows] = True
        return routes


def find_frequent_prefixes(
    texts: DataFrame,
    extract_sequences: Callable[[pa.Array], Sequence[np.ndarray]],
    max_depth: int,
    num_sequences: int,
    num_groups: int,
) -> FrequentPrefixes:
    """Find prefixes too frequent to split about `num_sequences` sequences evenly into `num_groups`.

    Runs in a single pass. Each chunk emits only prefixes above half the allowed fraction, so counts
    are underestimated by less than that half. To compensate, a prefix is considered frequent once
    its aggregated count reaches the other half.
    """
    min_fraction = max(1 / (2 * _PREFIXES_PER_GROUP * num_groups), MIN_PREFIX_FRACTION)

    def count_prefixes(chunk: pa.RecordBatch) -> Columns:
        columns = extract_sequences(chunk["text"])
        active_rows = np.arange(len(columns[0]))
        min_count = max(min_fraction * len(active_rows), 2)
        keys = np.zeros(len(active_rows), np.uint64)
        results = []
        for length, column in enumerate(columns, start=1):
            keys = combine_hashes(keys, column[active_rows])
            unique_keys, counts = count_by_key(keys)
            unique_keys = unique_keys[counts >= min_count]
            counts = counts[counts >= min_count]
            prefix_indices = lookup_indices(keys, unique_keys)
            active_rows = active_rows[prefix_indices >= 0]
            keys = keys[prefix_indices >= 0]
            example_rows = np.zeros(len(unique_keys), np.int64)
            example_rows[prefix_indices[prefix_indices >= 0]] = active_rows
            symbols = np.column_stack([col[example_rows] for col in columns[:length]])
            results.append((symbols.ravel(), np.full(len(counts), length), counts))
        symbols, lengths, counts = map(np.concatenate, zip(*results))
        return (
            to_list_array(lengths_to_offsets(lengths), symbols.view(np.int64)),
            counts,
        )

    frequent_prefixes = (
        map_chunks(
            texts.select("text"),
            count_prefixes,
            "prefix array<long>, n long",
            LARGE_CHUNK_BYTES,
        )
        .groupBy("prefix")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_fraction * num_sequences)
        .toArrow()["prefix"]
        .combine_chunks()
    )
    lengths = frequent_prefixes.value_lengths().to_numpy()
    symbols = np.zeros((len(lengths), max_depth), np.uint64)
    symbols[np.arange(max_depth) < lengths[:, None]] = (
        frequent_prefixes.flatten().to_numpy().view(np.uint64)
    )
    return FrequentPrefixes(symbols, lengths)
