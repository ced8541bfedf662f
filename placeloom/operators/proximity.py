"""Grid-based single-linkage clustering of points, without enumerating all point pairs.

Grid cells are small enough that any two points in one cell are linked. Cells then replace points
as graph nodes: two nearby cells are linked if their closest points are. A cell's four extreme
points nearly always confirm the link, or its bounding box rules it out, so the cost doesn't grow
with the number of points per cell. The few unresolved pairs get an exact nearest-neighbour search.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.geo import min_metres_between_boxes, metres_between
from placeloom.operators.nearest import find_nearest_candidates
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count
from placeloom.settings import EARTH_RADIUS_METRES, LATITUDE_BOUNDS

CELL_KEY = ["scope", "cell_y", "cell_x"]

# Linked points are at most this many cells apart.
_NEIGHBOUR_RADIUS_CELLS = 2

# Side length, in cells, of the square blocks used as the join key for neighbouring cells.
_BLOCK_SIZE = 4


def with_cell(points: DataFrame, max_metres: float) -> DataFrame:
    """Add `cell_y` and `cell_x` for a grid whose cell diagonal is under `max_metres`."""
    height = math.degrees(0.999 * max_metres / math.sqrt(2) / EARTH_RADIUS_METRES)
    width = height / math.cos(math.radians(LATITUDE_BOUNDS[0]))
    return points.withColumns(
        {
            "cell_y": F.floor(F.col("lat") / height),
            "cell_x": F.floor(F.col("lon") / width),
        }
    )


def summarise_cells(points: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its lowest id as `node` and its extreme points.

    `points` needs `id`, valid `lat` and `lon`, cell indices and a `scope`. Links never span scopes.
    """
    lat_lon = F.struct("lat", "lon")
    lon_lat = F.struct("lon", "lat")
    extreme_points = F.array(
        F.min(lat_lon),
        F.max(lat_lon),
        F.min_by(lat_lon, lon_lat),
        F.max_by(lat_lon, lon_lat),
    )
    return checkpoint(
        points.groupBy(*CELL_KEY).agg(
            F.min("id").alias("node"),
            F.array_distinct(extreme_points).alias("outposts"),
        )
    )


def find_cell_links(
    points: DataFrame, cells: DataFrame, max_metres: float
) -> DataFrame:
    """Return edges (`a`, `b`) between the nodes of cells with points at most `max_metres` apart."""
    pairs = checkpoint(_candidate_cell_pairs(cells, max_metres))
    confirmed_pairs = pairs.filter("is_proven").select("a", "b")
    unresolved_pairs, unresolved_count = checkpoint_with_count(
        pairs.filter(~F.col("is_proven"))
    )
    if not unresolved_count:
        return confirmed_pairs
    return confirmed_pairs.union(
        _verify_cell_pairs(points, unresolved_pairs, unresolved_count, max_metres)
    )


def _candidate_cell_pairs(cells: DataFrame, max_metres: float) -> DataFrame:
    lats = F.col("outposts.lat")
    lons = F.col("outposts.lon")
    bounding_box = F.struct(
        F.array_min(lats).alias("south"),
        F.array_max(lats).alias("north"),
        F.array_min(lons).alias("west"),
        F.array_max(lons).alias("east"),
    )

    def build_join_side(side: str) -> DataFrame:
        renames = {"node": side, "outposts": f"outposts_{side}"}
        return cells.withColumn(f"box_{side}", bounding_box).withColumnsRenamed(renames)

    def is_near_b(p: Column) -> Column:
        return F.exists(
            "outposts_b",
            lambda q: metres_between(p["lat"], p["lon"], q["lat"], q["lon"])
            <= max_metres,
        )

    def to_block(cell: Column) -> Column:
        return F.floor(cell / _BLOCK_SIZE)

    # Match only cells to the north, or to the east in the same row, so each pair appears once.
    y, x, dy, dx = map(F.col, ("cell_y", "cell_x", "dy", "dx"))
    is_forward_neighbour = F.when(dy == 0, dx > 0).otherwise(
        dy.between(1, _NEIGHBOUR_RADIUS_CELLS)
    ) & (F.abs(dx) <= _NEIGHBOUR_RADIUS_CELLS)
    left_cells = (
        build_join_side("a")
        .withColumn(
            "block_y",
            F.explode(F.sequence(to_block(y), to_block(y + _NEIGHBOUR_RADIUS_CELLS))),
        )
        .withColumn(
            "block_x",
            F.explode(
                F.sequence(
                    to_block(x - _NEIGHBOUR_RADIUS_CELLS),
                    to_block(x + _NEIGHBOUR_RADIUS_CELLS),
                )
            ),
        )
        .withColumnsRenamed({"cell_y": "from_y", "cell_x": "from_x"})
    )
    right_cells = build_join_side("b").withColumns(
        {"block_y": to_block(y), "block_x": to_block(x)}
    )
    return (
        left_cells.join(right_cells, ["scope", "block_y", "block_x"])
        .withColumns({"dy": y - F.col("from_y"), "dx": x - F.col("from_x")})
        .filter(is_forward_neighbour)
        .filter(
            min_metres_between_boxes(F.col("box_a"), F.col("box_b"))
            <= max_metres * (1 + 1e-9)
        )
        .select(
            *CELL_KEY,
            "dy",
            "dx",
            "a",
            "b",
            F.exists("outposts_a", is_near_b).alias("is_proven"),
        )
    )


def _verify_cell_pairs(
    points: DataFrame, pairs: DataFrame, pair_count: int, max_metres: float
) -> DataFrame:
    """Verify pairs by finding the nearest neighbour in cell `b` of every point in cell `a`."""

    def get_points_in(cells: DataFrame) -> DataFrame:
        joined = lookup_join(
            points, cells, CELL_KEY, spread_by="id", lookup_rows=pair_count
        )
        pool = F.concat_ws(":", "scope", "b").alias("pool")
        return joined.select(
            pool, "lat", "lon", F.col("node").alias("id"), F.lit("").alias("tag")
        )

    cell_a_indices = {
        "cell_y": F.col("cell_y") - F.col("dy"),
        "cell_x": F.col("cell_x") - F.col("dx"),
    }
    queries = get_points_in(
        pairs.withColumns(cell_a_indices).select(
            *CELL_KEY, "b", F.col("a").alias("node")
        )
    )
    targets = get_points_in(
        pairs.select(*CELL_KEY, "b", F.col("b").alias("node")).distinct()
    )
    return (
        find_nearest_candidates(queries.distinct(), targets)
        .filter(F.col("metres") <= max_metres)
        .select(F.col("id").alias("a"), F.col("nearest_id").alias("b"))
    )
