"""Vectorized NumPy span, hashing and grouping helpers that avoid per-word Python loops in tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Sized so that a chunk of text and its derived arrays fit in the CPU cache.
CHUNK_BYTES = 2**19


class Ragged(NamedTuple):
    """A ragged array, where sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Read the bytes of a string or binary column as ``dtype``, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        buffers = [self.offsets * self.values.itemsize, self.values.view(np.uint8)]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def sequences(self) -> list[np.ndarray]:
        """Return the sequences as a list of arrays."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Extract spans of ``values`` as new sequences."""
        return Ragged(
            self.values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select sequences by index. Indices may repeat and be in any order."""
        return self.spans(self.offsets[indices], self.offsets[indices + 1])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Ragged":
        """Return the sequences with the given spans of ``values`` removed. Spans may overlap."""
        drop_mask = spans_to_mask(len(self.values), starts, ends)
        starts, ends = find_true_runs(drop_mask, self.offsets)
        offset_shifts = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Ragged(self.values[~drop_mask], self.offsets - offset_shifts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of start positions where ``width`` values fit within one sequence."""
        starts = self.offsets[:-1]
        return spans_to_mask(
            len(self.values), starts, np.maximum(self.offsets[1:] - width + 1, starts)
        )


class Words(NamedTuple):
    """Tokenized texts: 64-bit word hashes grouped by text, and each word's byte range."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def tokenize_words(texts: Ragged) -> Words:
    """Split UTF-8 texts on ASCII whitespace."""
    data = texts.values
    starts, ends = find_true_runs(
        (data != ord(" ")) & (data - ord("\t") > 4), texts.offsets
    )
    hashes = Ragged(
        hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
    )
    return Words(hashes, starts, ends)


def lowercase_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in UTF-8 texts."""
    is_upper = texts.values - ord("A") < 26
    return texts._replace(values=texts.values | is_upper.view(np.uint8) * 32)


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` each, without splitting any string."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True, split at ``boundaries``."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_edge = before != after
    is_edge[boundaries] = True
    return np.flatnonzero(after & is_edge), np.flatnonzero(before & is_edge)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is True inside any span."""
    starts = np.sort(starts)
    ends = np.minimum(np.sort(ends), np.append(starts[1:], size))
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), CHUNK_BYTES // 16):
        chunk = slice(chunk_start, chunk_start + CHUNK_BYTES // 16)
        num_reads = (ends[chunk] - starts[chunk] + 7) >> 3
        offsets = lengths_to_offsets(num_reads)
        positions = np.repeat(
            starts[chunk] - 8 * offsets[:-1], num_reads
        ) + 8 * np.arange(offsets[-1])
        bytes_left = np.repeat(ends[chunk], num_reads) - positions
        values = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        hashes[chunk] = np.add.reduceat(
            mix64(values + bytes_left.view(np.uint64) * GOLDEN_RATIO_64), offsets[:-1]
        )
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values by repeated doubling."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(int(GOLDEN_RATIO_64), current_width, 2**64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + values[current_width:]
            current_width += 1
    return hashes


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    ``sort`` is several times faster than ``argsort``, so each hash's index is packed into its low
    bits. A second sort fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    starts = find_run_starts(sorted_hashes)
    increments = np.zeros(len(hashes), np.int32)
    increments[starts[1:]] = 1
    inverse = np.empty_like(increments)
    inverse[order] = np.cumsum(increments, out=increments)
    return sorted_hashes[starts], inverse


def sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the counts in each group."""
    return np.bincount(group_ids, counts, num_groups).round().astype(np.int64)


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """The least of the whole numbers of each group."""
    minimums = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums
