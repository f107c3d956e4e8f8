"""Tokenize a chunk of texts into words and lines, stored as byte ranges in a shared buffer."""

import dataclasses
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)

_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_class(members: bytes | range) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
# Bytes that follow the leading byte of a UTF-8 sequence.
UTF8_CONTINUATION = build_byte_class(range(0x80, 0xC0))


@dataclasses.dataclass(frozen=True)
class Tokens:
    """Tokens as byte ranges [`starts`, `ends`) in `data`, a buffer of newline-terminated texts.

    Text i starts at byte offset `text_offsets[i]` and token index `offsets[i]`.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return expand_ranges(0, self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` tokens within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def leading_bytes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return lanes[starts] & _LANE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, processing eight bytes at a time."""
        sizes = self.ends - self.starts
        hashes = mix(
            self.leading_bytes(self.starts, sizes)
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_tokens = np.flatnonzero(sizes > 8)
        extra_lane_counts = (sizes[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_lane_counts)
        lane_offsets = 8 * expand_ranges(1, extra_lane_counts)
        lanes = self.leading_bytes(
            self.starts[token_indices] + lane_offsets,
            sizes[token_indices] - lane_offsets,
        )
        np.add.at(
            hashes,
            token_indices,
            mix(lanes + lane_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def places_of(self, byte_class: bytes) -> np.ndarray:
        """Return the buffer offsets of all bytes that match a `build_byte_class` table."""
        return np.flatnonzero(np.frombuffer(self.data.translate(byte_class), bool))

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within the given texts."""
        continuations = self.places_of(UTF8_CONTINUATION)
        text_starts = self.text_offsets[rows]
        continuation_counts = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - continuation_counts

    def lines(self, trimmed: bool) -> "Tokens":
        """Return the lines that contain a token, optionally trimmed to their first and last token."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        offsets = np.searchsorted(self.starts, starts)
        nonempty_lines = np.flatnonzero(np.diff(offsets))
        if trimmed:
            return self.spanning(offsets[nonempty_lines], offsets[nonempty_lines + 1])
        return dataclasses.replace(
            self, starts=starts[nonempty_lines], ends=ends[nonempty_lines]
        )

    def spanning(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> "Tokens":
        """Merge each half-open range of tokens into a single token."""
        return dataclasses.replace(
            self, starts=self.starts[start_indices], ends=self.ends[stop_indices - 1]
        )

    def runs(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of the maximal runs of flagged tokens in each text."""
        offsets = run_offsets(self.rows, flags)
        is_flagged = flags[offsets[:-1]]
        return offsets[:-1][is_flagged], offsets[1:][is_flagged]

    def strings(self) -> pa.StringArray:
        byte_ranges = zip(self.starts.tolist(), self.ends.tolist())
        return pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.string()
        )

    def texts_without(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> pa.StringArray:
        """Return the texts with the given token ranges removed.

        Ranges must be in ascending order and must not overlap or be adjacent within a text. The
        whitespace after a range is also removed, or the whitespace before it if it ends the text.
        """
        rows = self.rows[start_indices]
        at_text_start = start_indices == self.offsets[rows]
        at_text_end = stop_indices == self.offsets[rows + 1]
        previous_ends = np.where(
            at_text_start, self.text_offsets[rows], self.ends[start_indices - 1]
        )
        starts = np.where(at_text_end, previous_ends, self.starts[start_indices])
        ends = np.where(
            at_text_end,
            self.text_offsets[rows + 1] - 1,
            self.starts[stop_indices - at_text_end],
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.text_offsets[1:] - 1] = False
        sizes = np.diff(self.text_offsets) - 1
        np.subtract.at(sizes, rows, ends - starts)
        return buffers_to_strings(
            np.frombuffer(self.data, np.uint8)[keep_mask], lengths_to_offsets(sizes)
        )


def split_words(
    texts: pa.Array, byte_class: bytes = NOT_SPACE, fold_ascii: bool = False
) -> Tokens:
    """Split texts into maximal runs of bytes in `byte_class`, lowercasing ASCII if `fold_ascii`."""
    content, text_offsets = strings_to_buffers(
        pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
    )
    # Pad the buffer so that eight-byte reads of the last token stay in bounds.
    data = b"".join([content, b" " * 8])
    if fold_ascii:
        data = data.lower()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(byte_class), bool), prepend=False)
    )
    return Tokens(data, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy())


def strings_to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string data and the byte offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. Inverse of `strings_to_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
