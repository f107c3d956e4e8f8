"""One shard of an n-gram model: a trie with Elias-Fano encoded levels in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level lists the successors of all contexts in order, with monotonic pointers marking
each context's range. A successor is stored as its word id plus the last value before its context's
range, which makes the whole level monotonic. Lookups run a successor search for that sum.
"""

import dataclasses
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from orderloom.llm.arrays import (
    lookup_indices,
    to_list_array,
    lengths_to_offsets,
    count_by_key,
)
from orderloom.sources.filesystem import resolve_arrow_location
from orderloom.llm.elias_fano import EliasFano, PackedInts

LABEL_MASK = 2**32 - 1


class TrieNodes(NamedTuple):
    """A level of an uncompressed trie, ordered by parent and then by symbol."""

    parents: np.ndarray
    symbols: np.ndarray


def build_trie(ngrams: Sequence[np.ndarray]) -> tuple[list[TrieNodes], np.ndarray]:
    """Return the trie levels and each n-gram's leaf index, given a word column and label columns."""
    words, nodes = np.unique(ngrams[0], return_inverse=True)
    levels = [TrieNodes(np.zeros(len(words), np.int64), words)]
    for labels in ngrams[1:]:
        keys, nodes = np.unique(
            nodes.view(np.uint64) << 32 | labels, return_inverse=True
        )
        levels.append(TrieNodes((keys >> 32).view(np.int64), keys & LABEL_MASK))
    return levels, nodes


class _Level(NamedTuple):
    pointers: EliasFano
    successors: EliasFano
    codes: PackedInts


@dataclasses.dataclass(frozen=True)
class NgramTrie:
    """A compressed trie with an exact count per first word and a small integer code per n-gram."""

    words: EliasFano
    running_counts: EliasFano
    word_codes: PackedInts
    labels: EliasFano
    levels: Sequence[_Level]

    @classmethod
    def encode(
        cls,
        tree: Sequence[TrieNodes],
        word_counts: np.ndarray,
        codes: Sequence[np.ndarray],
    ) -> "NgramTrie":
        labels, _ = count_by_key(np.concatenate([nodes.symbols for nodes in tree[1:]]))
        levels = []
        for contexts, nodes, level_codes in zip(tree, tree[1:], codes[1:]):
            child_counts = np.bincount(nodes.parents, minlength=len(contexts.symbols))
            pointers = lengths_to_offsets(child_counts)
            # Word ids start at 1. The leading 0 is the base of the first range.
            successors = np.concatenate(
                [[0], lookup_indices(nodes.symbols, labels) + 1]
            )
            successors[1:] += lengths_to_offsets(
                successors[pointers[1:]] * (child_counts > 0)
            )[nodes.parents]
            sequences = map(EliasFano.encode, (pointers, successors))
            levels.append(_Level(*sequences, PackedInts.encode(level_codes)))
        words, counts = map(
            EliasFano.encode, (tree[0].symbols, lengths_to_offsets(word_counts))
        )
        return cls(
            words, counts, PackedInts.encode(codes[0]), EliasFano.encode(labels), levels
        )

    @classmethod
    def open(cls, path: str) -> "NgramTrie":
        words, counts, codes, labels, *level_arrays = read_arrays(path)
        levels = [
            _Level(
                EliasFano(level_arrays[i]),
                EliasFano(level_arrays[i + 1]),
                PackedInts(level_arrays[i + 2]),
            )
            for i in range(0, len(level_arrays), 3)
        ]
        unigram_fields = EliasFano(words), EliasFano(counts), PackedInts(codes)
        return cls(*unigram_fields, EliasFano(labels), levels)

    def write(self, path: str) -> int:
        """Write the trie to `path` and return its size in bytes."""
        sequences = [self.words, self.running_counts, self.word_codes, self.labels]
        sequences += [sequence for level in self.levels for sequence in level]
        return write_arrays(path, [sequence.words for sequence in sequences])

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's first-word count and the sum of the codes of its stored prefixes.

        Queries are deduplicated into their own trie, so each distinct prefix is searched only once.
        """
        query_tree, leaves = build_trie(ngrams)
        positions, found = self.words.successor(query_tree[0].symbols)
        hits = np.flatnonzero(found)
        positions = positions[found]
        counts, code_sums = np.zeros((2, len(found)), np.int64)
        counts[hits] = (
            self.running_counts[positions + 1] - self.running_counts[positions]
        )
        code_sums[hits] = self.word_codes[positions]

        for level, query_level in zip(self.levels, query_tree[1:]):
            bases, range_ends = np.zeros((2, len(code_sums)), np.int64)
            bases[hits] = level.successors[level.pointers[positions].view(np.int64)]
            range_ends[hits] = level.pointers[positions + 1]
            hits = np.flatnonzero(range_ends[query_level.parents])
            word_ids = self._word_numbers(query_level.symbols[hits])
            hits = hits[word_ids > 0]
            word_ids = word_ids[word_ids > 0]
            contexts = query_level.parents[hits]
            positions, found = level.successors.successor(
                (bases[contexts] + word_ids).view(np.uint64)
            )
            found &= positions <= range_ends[contexts]
            hits = hits[found]
            positions = positions[found] - 1
            counts = counts[query_level.parents]
            code_sums = code_sums[query_level.parents]
            code_sums[hits] += level.codes[positions]
        return counts[leaves], code_sums[leaves]

    def _word_numbers(self, labels: np.ndarray) -> np.ndarray:
        """Return each label's word id in this shard, or 0 if it is not present."""
        encoded = pa.array(labels).dictionary_encode()
        positions, found = self.labels.successor(encoded.dictionary.to_numpy())
        return ((positions + 1) * found)[encoded.indices.to_numpy()]


def write_arrays(path: str, arrays: Sequence[np.ndarray]) -> int:
    """Write arrays of 64-bit words to an Arrow file and return their size in bytes.

    The write is atomic, so a retried task simply overwrites the file.
    """
    filesystem, file_path = resolve_arrow_location(path)
    words = to_list_array(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
    batch = pa.record_batch({"words": words})
    temp_path = f"{file_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, file_path)
    return words.nbytes


def read_arrays(path: str) -> list[np.ndarray]:
    """Read the stored arrays, memory-mapping local files and fetching remote ones."""
    filesystem, file_path = resolve_arrow_location(path)
    is_local = isinstance(filesystem, pyarrow.fs.LocalFileSystem)
    with (
        pa.memory_map(file_path) if is_local else filesystem.open_input_file(file_path)
    ) as file:
        return [
            array.values.to_numpy()
            for array in pa.ipc.open_file(file).get_batch(0)["words"]
        ]
