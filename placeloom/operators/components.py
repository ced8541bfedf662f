"""Connected components by iterative graph contraction.

Each iteration partitions the edges evenly and finds the components within each partition. Every
node is then merged into the lowest-ranked node it reached in any partition, and the edges between
merged nodes form the next, smaller graph. Ranks are rehashed on each iteration, so the expected
iteration count is logarithmic even for one long chain. Range partitioning by edge rather than by
node avoids skew: a node with a third of all edges is spread over a third of the tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.skew import lookup_join
from placeloom.runtime import tuning
from placeloom.runtime.shipping import register_pickle_by_value
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in edges (`a`, `b`) to a representative node, its `component`."""
    edges_per_task = tuning.LINKS_PER_TASK.of(edges.sparkSession)
    mappings: list[DataFrame] = []
    while True:
        edges, edge_count = checkpoint_with_count(
            edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )
        num_partitions = max(1, math.ceil(edge_count / edges_per_task))
        components = checkpoint(
            _merge_within_partitions(edges, num_partitions, seed=len(mappings))
        )
        if num_partitions == 1:
            break
        mappings.append(components)
        edges = relabel(
            relabel(edges, "a", components, spread_by="b"),
            "b",
            components,
            spread_by="a",
        )
    for mapping in reversed(mappings):
        components = checkpoint(
            relabel(mapping, "component", components, spread_by="node")
        )
    return components


def relabel(
    df: DataFrame, column: str, components: DataFrame, *, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its component id. Unmatched nodes keep their own id."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    label_count = components.count()
    return (
        lookup_join(
            df,
            labels,
            [column],
            spread_by=spread_by,
            how="left",
            lookup_rows=label_count,
        )
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    # The final iteration is only complete if all edges are in one partition; their count is bounded.
    partitioned_edges = (
        edges.repartition(1)
        if num_partitions == 1
        else edges.repartitionByRange(num_partitions, "a", "b")
    )
    ranked_edges = partitioned_edges.select(
        "a",
        "b",
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_components = ranked_edges.mapInArrow(
        _local_representatives, f"node {node_type}, component {node_type}, rank bigint"
    )
    if num_partitions == 1:
        return local_components.drop("rank")
    representative = F.min(F.struct("rank", "component"))["component"]
    return local_components.groupBy("node").agg(representative.alias("component"))


def _local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within one edge partition."""
    partition_batches = [batch for batch in batches if batch.num_rows]
    if not partition_batches:
        return
    edges = pa.Table.from_batches(partition_batches)
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    src, dst = np.argsort(rank_order)[node_indices].reshape(2, -1)
    roots = rank_order[_union_find(src, dst, len(nodes))]
    yield pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "component": nodes.take(roots),
            "rank": ranks[roots],
        }
    )


def _union_find(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Run vectorized union-find: repeatedly attach roots to smaller roots and compress paths."""
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src][roots_differ]
        dst = parent[dst][roots_differ]
    return parent
