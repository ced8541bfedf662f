"""Find repeated substrings in byte strings by merging per-shard Burrows-Wheeler transforms (BWTs).

Only small shards are sorted. Their BWTs are then merged by refining an interleave, following Holt
and McMillan, "Merging of multi-string BWTs with applications", 2014. The same passes compute the
longest common prefix (LCP) of each suffix and its predecessor, following Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm", 2017. Suffix order is only resolved up to
the requested length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from placeloom.llm import arrays

# Small enough to pack three ranks and a position into a 64-bit sort key.
SHARD_BYTES = 60_000


@dataclass(frozen=True)
class BwtResult:
    """Per-shard BWTs with one row per rotation, sorted within each shard.

    `symbols` holds the symbols preceding each rotation, packed into one integer. `previous` is the
    last-to-first (LF) mapping: the index of the row that begins with those symbols.
    """

    positions: np.ndarray
    symbols: np.ndarray
    previous: np.ndarray


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of a shard's rotations, sorted by at least the first `depth` symbols."""
    size = len(shard)
    position_bits = len(shard).bit_length()
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        keys = np.sort(keys << position_bits | np.arange(size, dtype=np.uint64))
        order = (keys & (2**position_bits - 1)).view(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks = np.empty(size, np.uint64)
        rank_bits = position_bits
        ranks[order] = np.cumsum(arrays.run_start_mask(keys >> position_bits))


def transform_shards(
    text: np.ndarray, shard_offsets: np.ndarray, depth: int, stride: int
) -> BwtResult:
    """Compute the BWT of each shard delimited by `shard_offsets`, with `stride` (1 or 2) symbols per row."""
    positions, lf_mapping = np.empty((2, len(text)), np.int32)
    symbols = np.zeros(len(text), np.uint16)
    for start, end in pairwise(shard_offsets.tolist()):
        shard = text[start:end]
        order = sort_rotations(shard, depth)
        positions[start:end] = start + order
        for shift in range(stride, 0, -1):
            symbols[start:end] = symbols[start:end] << 8 | np.roll(shard, shift).take(
                order
            )
        lf_mapping[start + np.argsort(symbols[start:end], kind="stable")] = np.arange(
            start, end
        )
    return BwtResult(positions, symbols, lf_mapping)


def merge(
    transform: BwtResult, depth: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' rows and return the interleave and its LCP lengths, capped at `depth`.

    The interleave starts as the concatenation of the shards. Each pass stable-sorts it by the
    preceding symbols, preserving row order within each shard and extending the sorted prefix by
    `stride` symbols. Boundaries between adjacent rows from different blocks or symbols are permanent.
    """
    interleave = np.arange(len(transform.symbols), dtype=np.int32)
    symbol_starts = arrays.run_start_mask(np.sort(transform.symbols, kind="stable"))
    is_boundary = np.zeros(len(interleave), bool)
    lcp_strides = np.zeros(len(interleave), np.uint16)
    for _ in range(depth // stride):
        order = np.argsort(transform.symbols.take(interleave), kind="stable")
        interleave = transform.previous.take(interleave).take(order)
        is_boundary = symbol_starts | arrays.run_start_mask(
            np.cumsum(is_boundary, dtype=np.int32).take(order)
        )
        lcp_strides += ~is_boundary
    return interleave, stride * lcp_strides


def repeated_window_mask(
    data: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    length: int,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Flag each position that starts a `length`-byte window also found in a lower-ranked string.

    The strings are UTF-8 fragments, which never contain byte 255, leaving one symbol free as a terminator.
    """
    stride = 2 - length % 2
    text = np.insert(data + np.uint8(1), offsets[1:], 0)
    text_offsets = offsets + np.arange(len(offsets))
    shard_offsets = text_offsets[arrays.run_offsets(text_offsets[:-1] // shard_bytes)]
    transform = transform_shards(text, shard_offsets, length, stride)
    interleave, lcp = merge(transform, length, stride)

    positions = transform.positions.take(interleave)
    string_indices = arrays.offsets_to_row_indices(text_offsets)
    interval_offsets = np.append(np.flatnonzero(lcp < length), len(text))
    string_ranks = ranks.take(string_indices.take(positions))
    min_ranks = np.repeat(
        np.minimum.reduceat(string_ranks, interval_offsets[:-1]),
        np.diff(interval_offsets),
    )
    is_repeated = np.empty(len(text), bool)
    is_repeated[positions] = string_ranks > min_ranks
    in_bounds = np.arange(len(text)) + length < text_offsets[1:].take(string_indices)
    return (is_repeated & in_bounds)[text != 0]
