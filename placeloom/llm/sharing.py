"""Find which keys of each text are repeated in the corpus, and where they first occur.

Each text gets an `address`, its offset as if the texts were concatenated, and adjacent texts form
blocks of bounded size. Each block pre-aggregates its keys and shuffles them as arrays to hash
partitions (lanes). Each lane sums the counts and returns only keys that occur more than once. Even
a hot key therefore costs one entry per block, and these shuffles carry no text or per-key rows.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.llm import arrays
from placeloom.llm.frames import digest, document_rank, materialize, sanitize_text
from placeloom.runtime import tuning

# Bytes of text that a task holds in memory at a time. Affects the query plan but not the results.
BLOCK_BYTES = tuning.Size("spark.placeloom.llm.blockBytes", 8 * 1024 * 1024)

# Low address bits reserved for offsets within a partition. The high bits hold the partition id.
_ADDRESS_BITS = 40

# Maps a batch with `text` and `address` columns to its 64-bit keys and the address of each key.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct `text` with its `digest` and the `rank` of its first document."""
    texts_df = docs.groupBy(sanitize_text().alias("text")).agg(
        F.min(document_rank()).alias("rank")
    )
    return texts_df.withColumn("digest", digest("text"))


class SharedKeys:
    """Lookup table of a block's keys that occur more than once in the corpus."""

    def __init__(self, key_stats: pa.Table):
        keys, counts, min_addresses = _flatten_entries(key_stats)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._counts = np.append(counts[order], 1)
        self._homes = np.append(min_addresses[order], -1)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count and minimum address (its home), which is -1 for unique keys."""
        indices = arrays.find_sorted(self._keys, keys.view(np.int64))
        return self._counts[indices], self._homes[indices]


class TextBlocks:
    """A materialized text table whose `rows` have added `address`, `size` and `block` columns."""

    def __init__(self, texts_df: DataFrame, block_bytes: int):
        schema = f"{texts_df.schema.toDDL()}, address bigint, size bigint"
        addressed_df = texts_df.mapInArrow(_assign_addresses, schema)
        block_id = F.expr(f"address div {block_bytes}")
        self.rows = materialize(addressed_df.withColumn("block", block_id), "texts")
        total_bytes = self.rows.agg(F.sum("size")).first()[0] or 0
        n_partitions = tuning.shuffle_partitions(texts_df.sparkSession)
        self._lanes = max(n_partitions, math.ceil(total_bytes / block_bytes))

    def map_with_shared_keys(
        self,
        extract_keys: KeyExtractor,
        map_block: Callable[[pa.RecordBatch, SharedKeys], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all texts, then call `map_block` on each block with its shared keys."""
        lanes = self._lanes

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                for start, end in pairwise(arrays.run_offsets(block_ids).tolist()):
                    yield _partition_keys(
                        *extract_keys(batch[start:end]), block_ids[start], lanes
                    )

        def process_block(block: pa.Table, key_stats: pa.Table) -> pa.Table:
            return map_block(
                block.combine_chunks().to_batches()[0], SharedKeys(key_stats)
            )

        entry_schema = "block bigint, keys array<bigint>, counts array<bigint>, homes array<bigint>"
        key_stats_df = (
            self.rows.select("block", "address", "text")
            .mapInArrow(emit_partial_counts, f"{entry_schema}, lane bigint")
            .groupBy("lane")
            .applyInArrow(_aggregate_shared_keys, entry_schema)
        )
        stats_by_block = materialize(key_stats_df, "shared-keys").groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(stats_by_block)
            .applyInArrow(process_block, schema)
        )


def _assign_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_address = TaskContext.get().partitionId() << _ADDRESS_BITS
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        addresses = next_address + arrays.sizes_to_offsets(sizes.to_numpy() + 1)
        next_address = addresses[-1]
        yield batch.append_column("address", pa.array(addresses[:-1])).append_column(
            "size", sizes
        )


def _flatten_entries(entries: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(entries[name]).to_numpy()
        for name in ("keys", "counts", "homes")
    ]


def _entries(
    block_ids: np.ndarray, offsets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    list_columns = {
        name: arrays.list_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"block": block_ids, **list_columns})


def _partition_keys(
    keys: np.ndarray, addresses: np.ndarray, block: int, lanes: int
) -> pa.RecordBatch:
    """Return a block's distinct keys with their counts and minimum addresses, one row per lane."""
    order = np.argsort(keys)
    key_offsets = arrays.run_offsets(keys[order])
    keys = keys[order[key_offsets[:-1]]].view(np.int64)
    counts = np.diff(key_offsets)
    min_addresses = np.minimum.reduceat(addresses[order], key_offsets[:-1])
    lane_ids = keys % lanes
    order = np.argsort(lane_ids, kind="stable")
    lane_offsets = arrays.run_offsets(lane_ids[order])
    nonempty_lanes = lane_ids[order[lane_offsets[:-1]]]
    columns = {
        "keys": keys[order],
        "counts": counts[order],
        "homes": min_addresses[order],
    }
    entries = _entries(np.full(len(nonempty_lanes), block), lane_offsets, **columns)
    return entries.append_column("lane", pa.array(nonempty_lanes))


def _aggregate_shared_keys(lane: pa.Table) -> pa.Table:
    """Merge a lane's partial aggregates and return the totals for each block's repeated keys."""
    keys, counts, min_addresses = _flatten_entries(lane)
    order = np.argsort(keys)
    key_offsets = arrays.run_offsets(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = arrays.offsets_to_row_indices(key_offsets)
    counts = np.add.reduceat(counts[order], key_offsets[:-1])[group_ids]
    min_addresses = np.minimum.reduceat(min_addresses[order], key_offsets[:-1])[
        group_ids
    ]
    is_shared = counts > 1
    input_offsets = arrays.sizes_to_offsets(
        pc.list_value_length(lane["keys"]).to_numpy()
    )
    output_offsets = arrays.sizes_to_offsets(is_shared)[input_offsets]
    columns = {
        "keys": keys[is_shared],
        "counts": counts[is_shared],
        "homes": min_addresses[is_shared],
    }
    entries = _entries(lane["block"].to_numpy(), output_offsets, **columns)
    return pa.table(entries.filter(np.diff(output_offsets) > 0))
