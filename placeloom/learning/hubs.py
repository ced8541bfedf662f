"""Cluster places into compact delivery regions with k-means.

Standard k-means takes dozens of passes over the data and may converge to a poor local optimum.
Instead, one pass aggregates the places into a bounded number of grid cells, and the few cells with a
high within-cell cost are subdivided. K-means runs on the cells with multiple restarts, and the best
result is then refined on the full dataset, which normally takes one more pass.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.operators.geography import filter_to_service_area

# Approximate length of a degree of longitude relative to a degree of latitude in the service area.
LONGITUDE_SCALE = 0.63

# Convergence threshold: the maximum distance, in degrees, from a hub to the centroid of its places.
_TOLERANCE = 0.002

# At this resolution, the whole service area has fewer than 40,000 cells.
_INITIAL_CELLS_PER_DEGREE = 64

# Split the highest-cost cells while the within-cell cost exceeds this fraction of the clustering cost.
_MAX_WITHIN_CELL_COST_RATIO = 0.05
_SPLIT_BATCH_SIZE = 64
_SUBCELLS_PER_SIDE = 16

# Column indices into the cell statistics array.
_CENTRE = slice(0, 2)
_WEIGHT = 2
_HIDDEN_COST = 3
_BOX = slice(4, 8)

_NUM_RESTARTS = 20
_SEED = 1


def cluster_places(places: DataFrame, hub_count: int) -> DataFrame:
    """Assign each place in the service area to the nearest of `hub_count` hubs.

    Fewer hubs are used if there are not enough distinct coordinates.
    """
    points = filter_to_service_area(places).withColumns(
        {"y": F.col("lat"), "x": F.col("lon") * LONGITUDE_SCALE}
    )
    hubs = _init_hubs_from_cells(points, hub_count)
    while len(hubs):
        new_hubs = _update_hubs(points, hubs)
        if (
            new_hubs.shape == hubs.shape
            and np.hypot(*(new_hubs - hubs).T).max() <= _TOLERANCE
        ):
            break
        hubs = _reseed_empty_hubs(points, new_hubs, len(hubs))
    return _assign_nearest_hub(points, hubs).select(
        "place_id",
        "brand",
        "hub.hub_no",
        F.col("hub.y").alias("hub_lat"),
        (F.col("hub.x") / LONGITUDE_SCALE).alias("hub_lon"),
    )


def _assign_nearest_hub(points: DataFrame, hubs: np.ndarray) -> DataFrame:
    """Add a `hub` struct with the squared distance, number and coordinates of the nearest hub."""
    null_hub = F.lit(None).cast("struct<cost:double,hub_no:int,y:double,x:double>")
    candidates = [
        F.struct(
            sum(delta * delta for delta in (F.col("y") - y, F.col("x") - x)).alias(
                "cost"
            ),
            F.lit(hub_no).alias("hub_no"),
            F.lit(y).alias("y"),
            F.lit(x).alias("x"),
        )
        for hub_no, (y, x) in enumerate(hubs.tolist(), start=1)
    ]
    return points.withColumn(
        "hub", F.least(null_hub, *candidates) if candidates else null_hub
    )


def _update_hubs(points: DataFrame, hubs: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm on all points, dropping hubs with empty clusters."""
    centroids = (
        _assign_nearest_hub(points, hubs)
        .groupBy("hub.hub_no")
        .agg(F.avg("y"), F.avg("x"))
    )
    return np.array(sorted(centroids.collect()))[:, 1:]


def _reseed_empty_hubs(
    points: DataFrame, hubs: np.ndarray, hub_count: int
) -> np.ndarray:
    while len(hubs) < hub_count:
        farthest = (
            _assign_nearest_hub(points, hubs)
            .agg(F.max_by(F.array("y", "x"), "hub.cost"))
            .first()[0]
        )
        hubs = np.vstack([hubs, farthest])
    return hubs


def _init_hubs_from_cells(points: DataFrame, hub_count: int) -> np.ndarray:
    cell_key = F.array(
        *(F.floor(F.col(axis) * _INITIAL_CELLS_PER_DEGREE) for axis in "yx")
    )
    cells = _collect_cell_stats(points, cell_key)
    while len(cells):
        within_cell_costs = cells[:, _HIDDEN_COST]
        cost, hubs = _kmeans_with_restarts(
            cells[:, _CENTRE], cells[:, _WEIGHT], min(hub_count, len(cells))
        )
        if within_cell_costs.sum() <= _MAX_WITHIN_CELL_COST_RATIO * cost:
            return hubs
        split_indices = np.argsort(-within_cell_costs)[
            : min(_SPLIT_BATCH_SIZE, np.count_nonzero(within_cell_costs))
        ]
        subcells = _collect_cell_stats(points, _subcell_key(cells[split_indices, _BOX]))
        cells = np.vstack([np.delete(cells, split_indices, axis=0), subcells])
    return np.empty((0, 2))


def _subcell_key(boxes: np.ndarray) -> Column:
    """Return a point's bounding box index and subcell indices, or null if it is outside all boxes."""
    cases = []
    for box_index, box in enumerate(boxes.tolist()):
        bounds = [(F.col("y"), *box[:2]), (F.col("x"), *box[2:])]
        within_y, within_x = (axis.between(low, high) for axis, low, high in bounds)
        scaled_coords = ((axis - low) / (high - low or 1) for axis, low, high in bounds)
        subcell_indices = (
            F.floor(coord * _SUBCELLS_PER_SIDE) for coord in scaled_coords
        )
        cases.append(
            F.when(within_y & within_x, F.array(F.lit(box_index), *subcell_indices))
        )
    return F.coalesce(*cases)


def _collect_cell_stats(points: DataFrame, cell_key: Column) -> np.ndarray:
    """Collect each cell's centroid, point count, within-cell sum of squares and bounding box."""
    sum_of_squares = (F.var_pop("y") + F.var_pop("x")) * F.count("*")
    bounds = (agg_func(axis) for axis in "yx" for agg_func in (F.min, F.max))
    cells = (
        points.withColumn("cell", cell_key)
        .dropna(subset="cell")
        .groupBy("cell")
        .agg(F.avg("y"), F.avg("x"), F.count("*"), sum_of_squares, *bounds)
    )
    return np.array([row[1:] for row in sorted(cells.collect())])


def _kmeans_with_restarts(
    centres: np.ndarray, weights: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    rng = np.random.default_rng(_SEED)
    initial_hubs = (
        _init_kmeans_plus_plus(centres, weights, k, rng) for _ in range(_NUM_RESTARTS)
    )
    return min(
        (_run_weighted_kmeans(centres, weights, hubs) for hubs in initial_hubs),
        key=lambda result: result[0],
    )


def _init_kmeans_plus_plus(
    centres: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial hubs with k-means++, sampling cells in proportion to their current cost."""
    hubs = []
    sampling_weights = weights
    min_squared_distances = np.inf
    for _ in range(k):
        hubs.append(
            centres[
                rng.choice(len(centres), p=sampling_weights / sampling_weights.sum())
            ]
        )
        min_squared_distances = np.minimum(
            min_squared_distances, ((centres - hubs[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_squared_distances
    return np.array(hubs)


def _run_weighted_kmeans(
    centres: np.ndarray, weights: np.ndarray, hubs: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on weighted cells until the cost stops decreasing."""
    previous_cost = np.inf
    while True:
        squared_distances = (centres[:, :1] - hubs[:, 0]) ** 2 + (
            centres[:, 1:] - hubs[:, 1]
        ) ** 2
        labels = squared_distances.argmin(axis=1)
        cost = weights @ squared_distances[np.arange(len(labels)), labels]
        if cost >= previous_cost:
            return cost, hubs
        previous_cost = cost
        cluster_weights = np.bincount(labels, weights, len(hubs))[:, None]
        weighted_sums = np.transpose(
            [np.bincount(labels, weights * axis, len(hubs)) for axis in centres.T]
        )
        hubs = np.where(
            cluster_weights > 0, weighted_sums / np.maximum(cluster_weights, 1), hubs
        )
