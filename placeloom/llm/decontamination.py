"""Detect benchmark contamination in training texts using spaced seeds, allowing word substitutions.

A seed is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored. The
masks are chosen so that at least one placement avoids all substituted words, wherever they occur in
a passage. Document seeds are joined to benchmark seeds, and each hit is verified by comparing the
surrounding words. An item shorter than every mask has a single seed covering all its words. The
benchmark is sent to the executors in blocks of bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays
from placeloom.llm.frames import (
    document_key,
    map_texts,
    pack_rows,
    materialize,
    sanitize_text,
)
from placeloom.llm.sharing import TextBlocks
from placeloom.runtime import tuning

# Bytes of benchmark text per index. Affects the query plan but never the results.
BENCHMARK_BYTES = tuning.Size("spark.placeloom.llm.benchmarkBytes", 8 * 1024 * 1024)

# Match one character and its combining marks in scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar"
    " Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese"
)
_UNSPACED = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split()) + r"]\pM*"
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SLICE_BYTES = 512 * 1024
_HIT_BATCH_SIZE = 50_000
_FILTER_BITS = 22
_OVERLAPS = "array<struct<item_id: bigint, n_words: bigint>>"


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is `window` consecutive words with at most `substitutions` mismatches.

    An item shorter than every mask is matched only if its space-joined words total at least
    `least_bytes` UTF-8 bytes. This prevents an item like "yes" from flagging every text containing
    that word. Set it to 0 to disable the minimum.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")
    least_bytes: int = 10

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(f"The masks {self.masks} would miss some overlaps")

    def tolerance(self, word_count: int) -> int:
        """Return how many substitutions the masks are guaranteed to tolerate in `word_count` words.

        The result is capped at `substitutions`, and is -1 if no mask fits.
        """
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(word_count - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted_positions in combinations(range(word_count), count):
                if not any(
                    placement.isdisjoint(substituted_positions)
                    for placement in placements
                ):
                    return count - 1
        return self.substitutions

    def hashes(
        self, words: np.ndarray, exact_lengths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seed hashes at every position where it fits.

        Each length in `exact_lengths` adds an all-ones mask for exact matching.
        """
        for mask_index, mask in enumerate(
            [*self.masks, *("1" * length for length in exact_lengths)]
        ):
            seeds = np.full(max(len(words) - len(mask) + 1, 0), mask_index, np.uint64)
            for pos in _set_bit_positions(mask):
                seeds = (seeds + words[pos : pos + len(seeds)]) * arrays.GOLDEN_RATIO_64
            yield len(mask), seeds


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seed_config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Add `overlaps`, listing each matched `item_id` and the document's overlapping word count, `n_words`.

    Words are lowercased runs of letters and digits, so punctuation and whitespace are ignored. In
    scripts without spaces, such as Chinese or Thai, each character is a word. An item shorter than
    the window must match in full, with as many substitutions as the masks tolerate at its length. An
    item shorter than every mask must match exactly (see `SeedConfig`). Null text has no overlaps.
    Benchmark rows are deduplicated, and a null `item_id` is reported as null.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    byte_limit = BENCHMARK_BYTES.of(docs.sparkSession)

    def find_overlaps(texts: DataFrame, block: DataFrame) -> DataFrame:
        index = _BenchmarkIndex(block.toArrow(), seed_config)
        return map_texts(texts, index.overlaps, f"overlaps {_OVERLAPS}", _SLICE_BYTES)

    if (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) <= byte_limit:
        return find_overlaps(docs, items).withColumn(
            "overlaps", F.sort_array("overlaps")
        )

    texts = docs.select(*document_key(), "text")
    block_overlaps = [
        materialize(
            find_overlaps(texts, block).select("rank", "tag", F.explode("overlaps")),
            "overlaps",
        )
        for block in _split_benchmark(items, byte_limit)
    ]
    by_document = reduce(DataFrame.union, block_overlaps).groupBy("rank", "tag")
    overlaps = F.sort_array(F.coalesce("overlaps", F.array().cast(_OVERLAPS)))
    return (
        pack_rows(docs, *document_key(), without=("overlaps",))
        .join(
            by_document.agg(F.collect_set("col").alias("overlaps")),
            ["rank", "tag"],
            "left",
        )
        .select("row.*", overlaps.alias("overlaps"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seed_config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the rows where `find_contamination` finds no overlaps, preserving the input columns."""
    annotated = find_contamination(
        pack_rows(docs, F.col("doc_id"), F.col("text")), benchmark, seed_config
    )
    return annotated.filter(F.size("overlaps") == 0).select("row.*")


def _split_benchmark(items: DataFrame, byte_limit: int) -> Iterator[DataFrame]:
    """Yield the items in chunks of at most twice `byte_limit` bytes, unless a single item is longer."""
    rows = TextBlocks(items, byte_limit).rows
    sizes = (
        rows.groupBy("block").agg(F.sum(F.col("size") + 1)).toArrow().sort_by("block")
    )
    block_ids = sizes["block"].to_pylist()
    block_offsets = arrays.sizes_to_offsets(sizes[1].to_numpy())[:-1]
    for start, end in pairwise(arrays.run_offsets(block_offsets // byte_limit)):
        yield rows.filter(F.col("block").between(block_ids[start], block_ids[end - 1]))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
    return pc.utf8_lower(pc.replace_substring_regex(cleaned, _UNSPACED, r" \0 "))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.word_hashes(_normalize_texts(texts), _IS_WORD_BYTE)


def _count_word_bytes(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.byte_view(_normalize_texts(texts))
    return arrays.row_sums(_IS_WORD_BYTE.take(data), offsets)


class _BenchmarkIndex:
    """Word hashes and a sorted seed index for a block of benchmark items."""

    def __init__(self, items: pa.Table, seed_config: SeedConfig):
        self._seeds = seed_config
        self._ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        self._words, self._offsets = _words(texts)
        self._tolerances = np.array(
            [max(seed_config.tolerance(n), 0) for n in range(seed_config.window + 1)]
        )
        word_counts = np.diff(self._offsets)
        needs_exact_match = (0 < word_counts) & (
            word_counts < min(map(len, seed_config.masks))
        )
        needs_exact_match &= (
            _count_word_bytes(texts) + word_counts - 1 >= seed_config.least_bytes
        )
        self._whole = np.unique(word_counts[needs_exact_match]).tolist()
        item_ends = np.repeat(self._offsets[1:], word_counts)
        keys, positions = [], []
        for length, hashes in seed_config.hashes(self._words, self._whole):
            if length in self._whole:
                valid_starts = self._offsets[:-1][
                    needs_exact_match & (word_counts == length)
                ]
            else:
                valid_starts = np.flatnonzero(
                    np.arange(len(hashes)) + length <= item_ends[: len(hashes)]
                )
            keys.append(hashes[valid_starts])
            positions.append(valid_starts)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._positions = np.concatenate(positions)[order]
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._keys >> (64 - _FILTER_BITS)] = True

    def overlaps(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _words(texts)
        item_count = max(len(self._ids), 1)
        match_keys = np.empty(0, np.int64)
        for doc_hits, item_hits in self._hits(words):
            positions, item_indices = self._verified(
                words, offsets, doc_hits, item_hits
            )
            match_keys = np.union1d(match_keys, positions * item_count + item_indices)
        positions, item_indices = np.divmod(match_keys, item_count)
        doc_indices = offsets.searchsorted(positions, "right") - 1
        pair_keys, counts = np.unique(
            doc_indices * item_count + item_indices, return_counts=True
        )
        matches = arrays.struct_array(
            item_id=self._ids.take(pair_keys % item_count), n_words=counts
        )
        match_offsets = arrays.row_indices_to_offsets(
            pair_keys // item_count, len(texts)
        )
        return arrays.struct_array(overlaps=arrays.list_array(matches, match_offsets))

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document and benchmark word positions whose seeds match."""
        for _, hashes in self._seeds.hashes(words, self._whole):
            candidates = np.flatnonzero(self._may_hold[hashes >> (64 - _FILTER_BITS)])
            key_starts = self._keys.searchsorted(hashes[candidates])
            counts = self._keys.searchsorted(hashes[candidates], "right") - key_starts
            batch_offsets = arrays.run_offsets(
                arrays.sizes_to_offsets(counts)[:-1] // _HIT_BATCH_SIZE
            )
            for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
                item_hits = self._positions[
                    arrays.ranges(key_starts[batch], counts[batch])
                ]
                yield np.repeat(candidates[batch], counts[batch]), item_hits

    def _verified(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        doc_hits: np.ndarray,
        item_hits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and item index of every word in a matching window that contains a seed hit."""
        window = self._seeds.window
        doc_indices = offsets.searchsorted(doc_hits, "right")[:, None] - 1
        item_indices = self._offsets.searchsorted(item_hits, "right")[:, None] - 1
        shifts = np.arange(-window, window)
        doc_pos = doc_hits[:, None] + shifts
        item_pos = item_hits[:, None] + shifts
        in_bounds = (offsets[doc_indices] <= doc_pos) & (
            doc_pos < offsets[doc_indices + 1]
        )
        in_bounds &= (self._offsets[item_indices] <= item_pos) & (
            item_pos < self._offsets[item_indices + 1]
        )
        is_mismatch = words.take(doc_pos, mode="clip") != self._words.take(
            item_pos, mode="clip"
        )
        # Positions outside the document or item get a cost high enough to reject any window.
        cumulative_costs = np.cumsum(
            np.where(in_bounds, is_mismatch, window + 1), axis=1
        )

        lengths = np.minimum(
            self._offsets[item_indices + 1] - self._offsets[item_indices], window
        )
        prefix_ends = np.arange(window)
        costs = (
            np.take_along_axis(cumulative_costs, prefix_ends + lengths, axis=1)
            - cumulative_costs[:, prefix_ends]
        )
        hit_indices, starts = np.nonzero(costs <= self._tolerances[lengths])
        sizes = lengths[hit_indices, 0]
        return arrays.ranges(doc_pos[hit_indices, starts + 1], sizes), np.repeat(
            item_indices[hit_indices, 0], sizes
        )
