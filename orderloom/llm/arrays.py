"""Vectorized hashing, sliding window and range operations that avoid per-word loops in tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of elements."""
    return mix(first.astype(np.uint64, copy=False) * GOLDEN_GAMMA + second)


def shift_left(values: np.ndarray, steps: int) -> np.ndarray:
    """Shift the array left by `steps` positions, padding the end with zeros."""
    shifted = np.zeros_like(values)
    shifted[: max(len(values) - steps, 0)] = values[steps:]
    return shifted


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position."""
    for step in _doubling_steps(width):
        hashes = combine_hashes(hashes, shift_left(hashes, step))
    return hashes


def window_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum among the `width` values starting at each position."""
    distances = np.zeros(len(values), np.min_scalar_type(width))
    for step in _doubling_steps(width):
        shifted = shift_left(values, step)
        distances += (shifted < values) * (
            shift_left(distances, step) + step - distances
        )
        values = np.minimum(values, shifted)
    return np.arange(len(values)) + distances


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per group. Starts and ends must be sorted per group."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) | (starts[1:] > ends[:-1])
    return group_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def lookup_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the first index of each key in the lookup table, or -1 if it is missing."""
    return pc.index_in(keys, value_set=pa.array(table)).fill_null(-1).to_numpy()


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key."""
    return lookup_indices(keys, keys) == np.arange(len(keys))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_range_list_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of (`start`, `end`) structs."""
    return to_list_array(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def flatten_ranges(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of ranges into row indices, starts and ends. Null lists count as empty."""
    starts, ends = (
        column.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), starts, ends


def _doubling_steps(width: int) -> list[int]:
    """Return the steps that grow a window from size 1 to `width`, at most doubling it each time."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
