"""Exact substring deduplication: remove long byte strings that also occur in an earlier document.

Duplicates are found with merged Burrows-Wheeler transforms (see `bwt`). A single corpus-wide
transform would need a shuffle for every merge pass. Instead, the corpus is partitioned so that
identical windows share a bucket, and each bucket's shards are merged within one task:

1. Deduplicate identical texts.
2. Compute each window's anchor (minimizer), the minimum hash of its half-length substrings.
   Identical windows have the same anchor, so a window with a unique anchor is not a duplicate.
3. Partition the other windows by `home`, the address range where their anchor first occurs.
   Consecutive windows usually share a `home` and are shuffled as one segment. Identical segments
   are deduplicated.
4. Repartition windows with a hot anchor by their full hash, so that a passage found in a large
   share of the documents does not skew any bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays, bwt
from placeloom.llm.frames import (
    digest,
    document_rank,
    pack_rows,
    materialize,
    sanitize_text,
)
from placeloom.llm.sharing import BLOCK_BYTES, TextBlocks, SharedKeys, distinct_texts
from placeloom.runtime import tuning

# These two settings affect the query plan but not the results. A bucket's merge should fit in the
# CPU cache.
BUCKET_BYTES = tuning.Size("spark.placeloom.llm.bucketBytes", 256 * 1024)
HOT_ANCHOR_THRESHOLD = tuning.Size("spark.placeloom.llm.commonAnchor", 256)

_HOME_BYTES = 256
_SEGMENT_WINDOWS = 1024
_CHUNK_BYTES = 64 * 1024
_MAX_LENGTH = 4096

_SPANS = "array<struct<start: bigint, end: bigint>>"
_ADDED_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")


def dedup_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts. Matches don't cross document boundaries,
    and repeats within a document or between rows with the same id are ignored. Adds `n_bytes`,
    `n_removed`, `removed_spans` (merged, end-exclusive byte ranges) and `kept_bytes`, which is
    binary because a span may start or end inside a multi-byte character. `text` is unchanged.
    """
    if not 1 <= length <= _MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {_MAX_LENGTH}, not {length}")
    texts = TextBlocks(distinct_texts(docs), BLOCK_BYTES.of(docs.sparkSession))
    duplicate_spans_df = _find_duplicate_spans(
        _candidate_segments(texts, length), length
    )
    empty_spans = F.array().cast(_SPANS)
    first_occurrences_df = texts.rows.join(
        duplicate_spans_df, "address", "left"
    ).select("digest", "rank", F.coalesce("spans", empty_spans).alias("spans"))
    join_keys = digest(sanitize_text()).alias("digest"), document_rank().alias("rank")
    packed_df = pack_rows(docs, *join_keys, without=_ADDED_COLUMNS)

    # An unmatched row is an exact duplicate of an earlier text, so the whole text is removed if it
    # has at least `length` bytes.
    text_bytes = sanitize_text("row.text").cast("binary")
    size = F.octet_length(text_bytes)
    full_span = F.array(F.struct(F.lit(0), size)).cast(_SPANS)
    spans = F.coalesce("spans", F.when(size >= length, full_span), empty_spans)
    output_schema = (
        f"n_bytes bigint, n_removed bigint, removed_spans {_SPANS}, kept_bytes binary"
    )
    dedup_result = F.arrow_udf(_remove_spans, output_schema)(text_bytes, spans)
    joined_df = packed_df.join(
        materialize(first_occurrences_df, "repeated-spans"), ["digest", "rank"], "left"
    )
    return joined_df.select("row.*", F.inline(F.array(dedup_result)))


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions `length`-byte windows by where their `width`-byte anchor first occurs (`home`).

    Windows with a hot anchor, one that occurs more than `common` times, get a null `home`.
    """

    length: int
    width: int
    common: float

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor hash of every window in `data`."""
        covered = min(self.width, 8)
        hashes = arrays.uint64_windows(data)[: len(data) - covered + 1] << (
            64 - 8 * covered
        )
        while covered < self.width:
            step = min(covered, self.width - covered)
            mixed = hashes[:-step] * arrays.GOLDEN_RATIO_64
            hashes = (mixed ^ mixed >> 29) + hashes[step:]
            covered = covered + step
        hashes = arrays.mix64(hashes)
        while covered < self.length:
            step = min(covered - self.width + 1, self.length - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the anchor, text index, start and end of each run of windows sharing an anchor."""
        limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[limits] = True
        anchors = [np.empty(0, np.uint64)]
        starts = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
            lookback = min(start, 1)
            chunk_anchors = self._anchors(
                data[start - lookback : start + _CHUNK_BYTES + self.length - 1]
            )
            is_run_start = arrays.run_start_mask(chunk_anchors)[lookback:]
            chunk_anchors = chunk_anchors[lookback:]
            indices = np.flatnonzero(
                is_run_start | is_boundary[start : start + len(chunk_anchors)]
            )
            anchors.append(chunk_anchors[indices])
            starts.append(start + indices)
        anchors = np.concatenate(anchors)
        starts = np.concatenate(starts)
        text_idx = arrays.offsets_to_row_indices(starts.searchsorted(offsets))
        ends = np.minimum(np.append(starts, len(data))[1:], limits[text_idx])
        is_valid = starts < ends
        return anchors[is_valid], text_idx[is_valid], starts[is_valid], ends[is_valid]

    def keys(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.byte_view(batch["text"])
        anchors, text_idx, starts, _ = self._runs(data, offsets)
        addresses = (batch["address"].to_numpy() - offsets[:-1])[text_idx] + starts
        return anchors, addresses // _HOME_BYTES

    def stretches(self, batch: pa.RecordBatch, shared_keys: SharedKeys) -> pa.Table:
        data, offsets = arrays.byte_view(batch["text"])
        anchors, text_idx, starts, ends = self._runs(data, offsets)
        counts, partition_keys = shared_keys.look_up(anchors)
        is_hot = counts > self.common
        partition_keys = np.where(is_hot, -1, partition_keys)
        group_offsets = arrays.run_offsets(text_idx, partition_keys, is_hot)
        is_candidate = counts[group_offsets[:-1]] > 1
        first_run = group_offsets[:-1][is_candidate]
        last_run = group_offsets[1:][is_candidate] - 1

        n_segments = -((starts[first_run] - ends[last_run]) // _SEGMENT_WINDOWS)
        first_run = np.repeat(first_run, n_segments)
        last_run = np.repeat(last_run, n_segments)
        starts = starts[first_run] + _SEGMENT_WINDOWS * arrays.ranges(0, n_segments)
        sizes = np.minimum(ends[last_run] - starts, _SEGMENT_WINDOWS) + self.length - 1
        # Copy to bytes: `pa.array` never releases a memoryview, so views would leak every block.
        buffer = data.tobytes()
        segments = [
            buffer[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]

        # Input rows are either full texts or segments of the text at address `origin`.
        is_segment = "origin" in batch.schema.names
        shift = (batch["offset"].to_numpy() if is_segment else 0) - offsets[:-1]
        text_idx = text_idx[first_run]
        return pa.table(
            {
                "origin": batch["origin" if is_segment else "address"].take(text_idx),
                "offset": starts + shift[text_idx],
                "rank": batch["rank"].take(text_idx),
                "home": pa.array(partition_keys[first_run], mask=is_hot[first_run]),
                "size": sizes,
                "text": pa.array(segments, pa.binary()),
            }
        )


def _partition_windows(
    blocks: TextBlocks, partitioner: _WindowPartitioner
) -> DataFrame:
    schema = "origin bigint, offset bigint, rank bigint, home bigint, size bigint, text binary"
    return materialize(
        blocks.map_with_shared_keys(partitioner.keys, partitioner.stretches, schema),
        "stretches",
    )


def _candidate_segments(texts: TextBlocks, length: int) -> DataFrame:
    """Return segments that may contain duplicates. Identical windows get the same `home`."""
    spark = texts.rows.sparkSession
    segments_df = _partition_windows(
        texts,
        _WindowPartitioner(length, length // 2 + 1, HOT_ANCHOR_THRESHOLD.of(spark)),
    )
    hot_segments_df = segments_df.filter(F.col("home").isNull()).drop("home", "size")
    # Use smaller blocks because this pass generates one key per byte.
    hot_blocks = TextBlocks(hot_segments_df, max(1, BLOCK_BYTES.of(spark) // 16))
    repartitioned_df = _partition_windows(
        hot_blocks, _WindowPartitioner(length, length, math.inf)
    )
    return segments_df.filter(F.col("home").isNotNull()).union(repartitioned_df)


def _find_duplicate_spans(segments_df: DataFrame, length: int) -> DataFrame:
    """Return the `spans` to remove from each text, keyed by `address`. Spans may overlap."""
    total_bytes = segments_df.agg(F.sum("size")).first()[0] or 0
    n_buckets = 1 + total_bytes // BUCKET_BYTES.of(segments_df.sparkSession)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(bucket, length)

    segment_spans_df = (
        segments_df.groupBy("text")
        .agg(F.min("rank").alias("rank"), F.min("home").alias("home"))
        .select("text", "rank", digest("text").alias("digest"), "home")
        .groupBy(F.pmod(F.xxhash64("home"), F.lit(n_buckets)))
        .applyInArrow(process_bucket, f"digest binary, rank bigint, spans {_SPANS}")
    )
    # An unmatched segment is an exact duplicate of one with a lower rank, so remove all of it.
    full_span = F.array(F.struct(F.lit(0), "size")).cast(_SPANS)
    span_in_text = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return (
        segments_df.select(
            "origin", "offset", "size", "rank", digest("text").alias("digest")
        )
        .join(segment_spans_df, ["digest", "rank"], "left")
        .select("origin", "offset", F.inline(F.coalesce("spans", full_span)))
        .groupBy(F.col("origin").alias("address"))
        .agg(F.collect_list(span_in_text).alias("spans"))
    )


def _find_bucket_duplicates(bucket: pa.Table, length: int) -> pa.Table:
    """Return the `spans` of each segment that also occur in a segment with a lower rank."""
    bucket = bucket.sort_by("rank")
    data, offsets = arrays.byte_view(bucket["text"].combine_chunks())
    starts = np.flatnonzero(
        bwt.repeated_window_mask(data, offsets, bucket["rank"].to_numpy(), length)
    )
    spans = _group_spans_by_text(
        *_merge_spans(starts, starts + length, offsets), offsets
    )
    return pa.table(
        {"digest": bucket["digest"], "rank": bucket["rank"], "spans": spans}
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = arrays.run_start_mask(offsets.searchsorted(starts, "right"))
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def _group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    span_offsets = starts.searchsorted(offsets)
    shift = np.repeat(offsets[:-1], np.diff(span_offsets))
    return arrays.list_array(
        arrays.struct_array(start=starts - shift, end=ends - shift), span_offsets
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.byte_view(texts)
    shift = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() + shift for field in spans.flatten().flatten())
    order = np.argsort(starts)
    starts, ends = _merge_spans(starts[order], ends[order], offsets)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(offsets)
    n_removed = arrays.row_sums(ends - starts, starts.searchsorted(offsets))
    kept_bytes = arrays.binary_array(
        data[keep_mask], arrays.sizes_to_offsets(sizes - n_removed)
    )
    return arrays.struct_array(
        n_bytes=sizes,
        n_removed=n_removed,
        removed_spans=_group_spans_by_text(starts, ends, offsets),
        kept_bytes=kept_bytes.cast(pa.binary()),
    )
