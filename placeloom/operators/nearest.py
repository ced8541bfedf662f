"""Exact nearest-neighbour search at any distance and density, with one shuffle of the points.

*Queries* and *targets* are points with coordinates, grouped by `pool`; a query matches only targets
in its own pool. Small pools are hash-partitioned whole. A large pool is split into tiles of equal
row count, based on a sample of its targets. The nearest sampled target gives an upper bound on a
query's distance, so the query is routed only to the tiles within that bound, usually one or two.
A tile with too many queries is salted across several tasks. The sample affects only the
partitioning, never the result.

A query may require `services`. These are checked during the search, so a target isn't duplicated
for each set of requirements it meets. A query that matches no sampled target is routed to every
tile in its pool.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.kd_forest import KdForest
from placeloom.runtime import tuning
from placeloom.runtime.shipping import register_pickle_by_value
from placeloom.runtime.workspace import checkpoint_with_count

register_pickle_by_value(__name__)

# Targets within this tolerance of the minimum distance count as ties.
TIE_TOLERANCE_METRES = 0.001

_SAMPLES_PER_TILE = 32

# Caps the sample size. Beyond this limit, tiles grow in size rather than in number.
_MAX_TILES = 50_000

_QUERY_BATCH_SIZE = 10_000
_SEED = 1
_RESULT_SCHEMA = (
    "id bigint, tag string, nearest_id bigint, nearest_tag string, metres double"
)


def nearest(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target for each query, breaking ties by lowest id.

    Both inputs need `pool`, `lat`, `lon`, `id` and a string `tag`, and query ids must be unique.
    The result has `id`, `tag`, `nearest_id`, `nearest_tag` and `metres`; the last three are null
    for unmatched queries. If both inputs have a `services` array, a target must offer all of the
    query's services.
    """
    min_distance = F.min("metres")
    candidates = F.collect_list(F.struct("nearest_id", "nearest_tag", "metres"))
    best_match = F.array_min(
        F.filter(
            candidates, lambda x: x["metres"] <= min_distance + TIE_TOLERANCE_METRES
        )
    )
    return (
        find_nearest_candidates(queries, targets)
        .groupBy("id", "tag")
        .agg(best_match.alias("winner"), min_distance.alias("metres"))
        .select("id", "tag", "winner.nearest_id", "winner.nearest_tag", "metres")
    )


def find_nearest_candidates(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Like `nearest`, but return the best matches from every tile searched, without picking one."""
    spark = queries.sparkSession
    dedup_keys = [
        name
        for name in ("pool", "lat", "lon", "tag", "services")
        if name in targets.columns
    ]
    unique_targets = targets.groupBy(dedup_keys).agg(F.min("id").alias("id"))
    points, point_count = checkpoint_with_count(
        unique_targets.withColumn("is_target", F.lit(True)).unionByName(
            queries.select(*unique_targets.columns, F.lit(False).alias("is_target"))
        )
    )
    rows_per_tile = max(tuning.TILE_ROWS.of(spark), point_count / _MAX_TILES)
    shared_tile_count = max(
        math.ceil(point_count / rows_per_tile), spark.sparkContext.defaultParallelism
    )
    points = points.withColumns(
        {
            "shared_tile": F.pmod(F.xxhash64("pool"), F.lit(shared_tile_count)),
            "ticket": F.xxhash64("id", "lat", "lon"),
        }
    )
    fraction = min(1.0, _SAMPLES_PER_TILE / rows_per_tile)
    tiling = _Tiling(points.sample(fraction, seed=_SEED).toArrow(), shared_tile_count)
    return (
        points.mapInArrow(tiling.route, f"{points.schema.toDDL()}, task bigint")
        .repartitionById(tiling.task_count, F.col("task").cast("int"))
        .drop("shared_tile", "ticket", "task")
        .mapInArrow(_search_tile, _RESULT_SCHEMA)
    )


def _positions(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([points["lat"], points["lon"]])


def _pool_indices(points: pa.Table | pa.RecordBatch, pools: pa.Array) -> np.ndarray:
    """Return the index of each point's pool in `pools`, or -1 if it is absent."""
    return np.asarray(
        pc.index_in(points["pool"], value_set=pools).fill_null(-1), dtype=np.int64
    )


class _ServiceBitsets:
    """Encodes service sets as bitsets. The last bit represents any service no target offers."""

    def __init__(self, targets: pa.Table | pa.RecordBatch):
        has_services = "services" in targets.schema.names
        self._names = (
            pc.unique(pc.list_flatten(targets["services"])) if has_services else None
        )

    def __bool__(self) -> bool:
        return self._names is not None

    def bits(self, points: pa.Table | pa.RecordBatch) -> np.ndarray:
        if not self:
            return np.zeros((len(points), 1), np.uint8)
        bits = np.zeros((len(points), len(self._names) // 8 + 1), np.uint8)
        service_indices = pc.index_in(
            pc.list_flatten(points["services"]), value_set=self._names
        )
        byte, bit = np.divmod(
            np.asarray(service_indices.fill_null(len(self._names))), 8
        )
        rows = np.asarray(pc.list_parent_indices(points["services"]))
        np.bitwise_or.at(bits, (rows, byte), (1 << bit).astype(np.uint8))
        return bits


class _Tiling:
    """Assigns points to tasks. Shared tiles are numbered first, then large pools' k-d leaves."""

    def __init__(self, sample: pa.Table, shared_tile_count: int):
        targets = sample.filter(sample["is_target"])
        pools, sample_counts = pc.value_counts(targets["pool"]).flatten()
        self._large_pools = pools.filter(pc.greater(sample_counts, _SAMPLES_PER_TILE))
        self._shared_tiles = shared_tile_count
        is_tile = np.ones(shared_tile_count, bool)
        if len(self._large_pools):
            pool = _pool_indices(targets, self._large_pools)
            targets, self._services = targets.filter(pool >= 0), _ServiceBitsets(
                targets
            )
            offered_bits = self._services.bits(targets)
            self._forest = KdForest(
                _positions(targets), pool[pool >= 0], offered_bits, _SAMPLES_PER_TILE
            )
            is_tile = np.concatenate([is_tile, self._forest.is_leaf])
        _, query_tiles = self._tiles(sample.filter(pc.invert(sample["is_target"])))
        queries_per_tile = np.bincount(query_tiles, minlength=len(is_tile))
        self._tasks = is_tile + queries_per_tile // _SAMPLES_PER_TILE
        self._first_task = np.cumsum(self._tasks) - self._tasks
        self.task_count = int(self._tasks.sum())

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate targets to all their tile's tasks; route queries to one task per tile."""
        for batch in batches:
            row, tile = self._tiles(batch)
            replicas = np.where(
                np.asarray(batch["is_target"])[row], self._tasks[tile], 1
            )
            replica_idx = np.arange(replicas.sum()) - np.repeat(
                np.cumsum(replicas) - replicas, replicas
            )
            row = np.repeat(row, replicas)
            tile = np.repeat(tile, replicas)
            salt = (np.asarray(batch["ticket"])[row] // 2 + replica_idx) % self._tasks[
                tile
            ]
            yield batch.take(row).append_column(
                "task", pa.array(self._first_task[tile] + salt)
            )

    def _tiles(
        self, points: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, tile) pairs: a target's own tile, and all tiles within a query's radius."""
        pool = _pool_indices(points, self._large_pools)
        positions = _positions(points)
        small_pool_rows = np.flatnonzero(pool < 0)
        rows = [small_pool_rows]
        tiles = [np.asarray(points["shared_tile"])[small_pool_rows]]
        if len(self._large_pools):
            is_target = np.asarray(points["is_target"])
            target_rows = np.flatnonzero((pool >= 0) & is_target)
            query_rows = np.flatnonzero((pool >= 0) & ~is_target)
            target_leaves = self._forest.leaf_of(
                positions[target_rows], pool[target_rows]
            )
            rows.append(target_rows)
            tiles.append(self._shared_tiles + target_leaves)
            required_bits = self._services.bits(points)
            for batch in _split_query_batches(query_rows, self._services):
                query_idx, _, metres = self._forest.nearest(
                    positions[batch], pool[batch], required_bits[batch], 0
                )
                radius = np.full(len(batch), np.inf)
                radius[query_idx] = metres + TIE_TOLERANCE_METRES
                query_idx, leaves = self._forest.leaves_within(
                    positions[batch], pool[batch], radius
                )
                rows.append(batch[query_idx])
                tiles.append(self._shared_tiles + leaves)
        return np.concatenate(rows), np.concatenate(tiles)


def _split_query_batches(
    query_rows: np.ndarray, services: _ServiceBitsets
) -> list[np.ndarray]:
    """Batch the queries. Service filters may visit far more nodes, so they get smaller batches."""
    size = _QUERY_BATCH_SIZE // (20 if services else 1)
    return [
        query_rows[start : start + size] for start in range(0, len(query_rows), size)
    ]


def _search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each query in a partition to the nearest targets in that partition."""
    if not (input_batches := list(batches)):
        return
    points = pa.concat_batches(input_batches)
    targets = points.filter(points["is_target"])
    queries = points.filter(pc.invert(points["is_target"]))
    pools = pc.unique(targets["pool"])
    pool = _pool_indices(queries, pools)
    positions = _positions(queries)

    def build_results(
        query_rows: np.ndarray, target_rows: pa.Array, metres: pa.Array
    ) -> pa.RecordBatch:
        query_columns = {name: queries[name].take(query_rows) for name in ("id", "tag")}
        target_columns = {
            f"nearest_{name}": targets[name].take(target_rows) for name in ("id", "tag")
        }
        return pa.record_batch({**query_columns, **target_columns, "metres": metres})

    is_unmatched = np.ones(len(queries), bool)
    if (pool >= 0).any():
        services = _ServiceBitsets(targets)
        offered_bits = services.bits(targets)
        required_bits = services.bits(queries)
        forest = KdForest(
            _positions(targets),
            _pool_indices(targets, pools),
            offered_bits,
            leaf_size=8,
        )
        for batch in _split_query_batches(np.flatnonzero(pool >= 0), services):
            query_args = positions[batch], pool[batch], required_bits[batch]
            query_idx, target_rows, metres = forest.nearest(
                *query_args, TIE_TOLERANCE_METRES
            )
            is_unmatched[batch[query_idx]] = False
            yield build_results(
                batch[query_idx], pa.array(target_rows), pa.array(metres)
            )
    unmatched = np.flatnonzero(is_unmatched)
    yield build_results(
        unmatched,
        pa.nulls(len(unmatched), pa.int64()),
        pa.nulls(len(unmatched), pa.float64()),
    )
