"""Compressed integer sequences that support vectorised lookups without decompression.

Each sequence is a view of one array of 64-bit words, which may be part of a memory-mapped file.
"""

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets

# A value must fit in a single eight-byte read starting at its first byte.
_MAX_WIDTH = 56
# For each byte value, the positions of its set bits in ascending order, then its unset bits.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


class PackedInts:
    """Fixed-width bit-packed integers, stored as offsets from the minimum (frame of reference)."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.width, self._least = words[:2].view(np.int64).tolist()
        self._lanes = np.ndarray(
            8 * len(words) - 23, "<u8", words, offset=16, strides=(1,)
        )

    @classmethod
    def encode(cls, values: np.ndarray) -> "PackedInts":
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<u8")
        width = int(offsets.max(initial=0)).bit_length()
        if width > _MAX_WIDTH:
            raise ValueError(f"The values span more than {_MAX_WIDTH} bits")
        byte_rows = offsets.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(byte_rows, axis=1, count=width, bitorder="little")
        header = np.array([width, min_value], np.int64).view(np.uint64)
        return cls(np.concatenate([header, _pack_bits(bits.ravel())]))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices.astype(np.int64, copy=False) * self.width
        words = self._lanes[bit_offsets >> 3].view(np.int64)
        return (words >> (bit_offsets & 7) & (1 << self.width) - 1) + self._least


class EliasFano:
    """Elias-Fano encoding of n sorted values below u, in about n * (2 + log2(u / n)) bits.

    The low bits of each value are bit-packed. The high bits are stored in unary: value i sets
    bit `high + i`, so the zeros divide the values into buckets with equal high bits.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._size, self._low_width, self._buckets, low_words = words[:4].tolist()
        self._lows = PackedInts(words[4 : 4 + low_words])
        self._highs = words[4 + low_words :]
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values, size = values.astype(np.uint64), len(values)
        max_value = int(values.max(initial=0))
        low_width = min(
            max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_WIDTH
        )
        lows = PackedInts.encode(values & (1 << low_width) - 1).words
        num_buckets = (max_value >> low_width) + 1
        highs = np.zeros(size + num_buckets, bool)
        highs[(values >> low_width).view(np.int64) + np.arange(size)] = True
        header = np.array([size, low_width, num_buckets, len(lows)], np.uint64)
        return cls(np.concatenate([header, lows, _pack_bits(highs)]))

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        highs = self._select(indices, ones=True) - indices
        return (highs << self._low_width | self._lows[indices]).view(np.uint64)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self._low_width, self._buckets).view(np.int64)
        lows = (values & (1 << self._low_width) - 1).view(np.int64)
        prev_buckets = np.maximum(buckets - 1, 0)
        start = np.where(
            buckets > 0, self._select(prev_buckets, ones=False) - prev_buckets, 0
        )
        stop = self._select(buckets, ones=False) - buckets
        found = np.zeros(len(values), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            mid = (start[active] + stop[active]) >> 1
            diff = self._lows[mid] - lows[active]
            found[active[diff == 0]] = True
            start[active] = np.where(diff < 0, mid + 1, start[active])
            stop[active] = np.where(diff < 0, stop[active], mid)
            active = active[start[active] < stop[active]]
        return start, found

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of the one (or zero) with each zero-based rank."""
        rank_index = self._ones_before if ones else self._zeros_before
        word = np.searchsorted(rank_index, ranks, side="right") - 1
        bits = self._highs[word] if ones else ~self._highs[word]
        ranks = (ranks - rank_index[word]).astype(np.uint8)
        offset = np.zeros(len(word), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = ranks >= lower_popcount
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            ranks -= in_upper_half * lower_popcount
            offset += shift
            bits = (bits >> shift).astype(half_dtype)
        return (
            64 * word + offset + _SET_BIT_POSITIONS[8 * bits.astype(np.int64) + ranks]
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing zero word."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(
        "<u8"
    )
