"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash draws an element's value for each slot independently. In SuperMinHash, each element
assigns the ranks 0, 1, 2, ... to the slots using its own random permutation and adds a random
fraction. The slots of a signature thus tend to come from different elements, which lowers the
variance of the similarity estimate, and an element can stop early once its next rank cannot improve
any slot.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    combine_hashes,
    mix,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    shift_left,
)
from orderloom.llm.tokens import split_words

SIGNATURE_SIZE = 256

# Bounds memory use: each element in a batch needs one byte per slot for its permutation.
_ELEMENT_BATCH_SIZE = 2**15
_FRACTION_BITS = 32


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes flattened into `elements`. Set i is sorted and starts at `offsets[i]`."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.elements, self.offsets[1:-1])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of `shingle_size` words, lowercasing ASCII letters.

    A shorter text yields its whole word sequence as one shingle. A text with no words yields none.
    """
    words = split_words(texts, fold_ascii=True)
    hashes = words.hashes()
    words_remaining = words.counts[words.rows] - words.positions
    shingles = hashes
    for shift in range(1, shingle_size):
        shingles = combine_hashes(
            shingles, shift_left(hashes, shift) * (words_remaining > shift)
        )
    sizes = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    multisets = ShingleSets(
        shingles[expand_ranges(words.offsets[:-1], sizes)], lengths_to_offsets(sizes)
    )
    for multiset in multisets.each():
        multiset.sort()
    unique_indices = run_offsets(multisets.rows, multisets.elements)[:-1]
    return ShingleSets(
        multisets.elements[unique_indices],
        np.searchsorted(unique_indices, multisets.offsets),
    )


def compute_signatures(sets: ShingleSets) -> np.ndarray:
    """Return one signature of `SIGNATURE_SIZE` values per set. The probability that two signatures
    match in a slot equals the Jaccard similarity of their sets."""
    signatures = np.full(
        (len(sets.sizes), SIGNATURE_SIZE), SIGNATURE_SIZE << _FRACTION_BITS, np.uint64
    )
    # Small sets need many ranks and large sets need few, so batch sets of similar size together.
    size_order = np.argsort(sets.sizes)
    elements = sets.elements[
        expand_ranges(sets.offsets[size_order], sets.sizes[size_order])
    ]
    rows = np.repeat(size_order, sets.sizes[size_order])
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_signatures(signatures, elements[batch], rows[batch])
    return signatures


def rows_per_band(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width within the false negative limit at `threshold`, else 1."""
    widths = range(1, SIGNATURE_SIZE + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - threshold**width) ** (SIGNATURE_SIZE // width)
        <= max_false_negative_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each signature's LSH bands of `band_width` slots together with the band index."""
    num_bands = SIGNATURE_SIZE // band_width
    keys = mix(np.arange(num_bands, dtype=np.uint64))
    for slot in range(band_width):
        keys = combine_hashes(
            keys, signatures[:, slot : num_bands * band_width : band_width]
        )
    return keys


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, rows: np.ndarray
) -> None:
    """Update `signatures` in place using vectorized Fisher-Yates shuffles, one per element.

    Each set stops early once higher ranks can no longer lower any of its slots.
    """
    permutations = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements))
    perm_offsets = SIGNATURE_SIZE * np.arange(len(elements))
    set_offsets = run_offsets(rows)
    set_ids = rows[set_offsets[:-1]]
    sizes = np.diff(set_offsets)
    sig_offsets = SIGNATURE_SIZE * rows
    hashes = elements
    for rank in range(SIGNATURE_SIZE):
        hashes = mix(hashes)
        swap_indices = (
            perm_offsets
            + rank
            + ((hashes & 0xFFFFFFFF) * (SIGNATURE_SIZE - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        values = hashes >> 64 - _FRACTION_BITS | rank << _FRACTION_BITS
        np.minimum.at(signatures.ravel(), sig_offsets + slots, values)

        is_set_active = signatures[set_ids].max(axis=1) >> _FRACTION_BITS > rank
        if not is_set_active.any():
            return
        if not is_set_active.all():
            element_mask = np.repeat(is_set_active, sizes)
            hashes = hashes[element_mask]
            perm_offsets = perm_offsets[element_mask]
            sig_offsets = sig_offsets[element_mask]
            set_ids = set_ids[is_set_active]
            sizes = sizes[is_set_active]
