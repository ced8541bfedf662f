"""NumPy helpers for ragged arrays, stored as flat values with n + 1 offsets for n rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with evenly distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, row_count: int) -> np.ndarray:
    """Convert per-value row indices to offsets; the inverse of `offsets_to_row_indices`."""
    return sizes_to_offsets(np.bincount(row_indices, minlength=row_count))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, returning 0 for empty rows."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each position that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all columns are constant."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about `slice_bytes` each, to bound memory use in array operations."""
    _, offsets = byte_view(texts)
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(offsets[:-1] // slice_bytes).tolist())
    )


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = sorted_keys.searchsorted(keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def word_hashes(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased run of word bytes, plus per-text offsets."""
    data, offsets = byte_view(texts)
    in_word = is_word_byte.take(data)
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunk_counts = (sizes + 7) // 8
    chunk_offsets = 8 * ranges(0, chunk_counts)
    remaining_bytes = np.repeat(sizes, chunk_counts) - chunk_offsets
    values = uint64_windows(_ASCII_LOWER.take(data))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    values <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    hashes = mix64(values + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(
        hashes, sizes_to_offsets(chunk_counts)[:-1]
    ), starts.searchsorted(offsets)
