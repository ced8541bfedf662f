"""Coordinate and great-circle distance helpers. Angles are in degrees and distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.settings import EARTH_RADIUS_METRES, LATITUDE_BOUNDS, LONGITUDE_BOUNDS


def is_in_service_area(lat: Column, lon: Column) -> Column:
    """Check whether a point is within the service area's bounding box."""
    return lat.between(*LATITUDE_BOUNDS) & lon.between(*LONGITUDE_BOUNDS)


def _haversine_metres(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column
) -> Column:
    lat_term = F.pow(F.sin(F.radians(delta_lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(delta_lon) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))


def metres_between(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    return _haversine_metres(lat_b - lat_a, lon_b - lon_a, lat_a, lat_b)


def min_metres_between_boxes(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance between two bounding boxes in the service area.

    Each box has the fields `south`, `north`, `west` and `east`.
    """

    def axis_gap(low: str, high: str) -> Column:
        return F.greatest(
            box_a[low] - box_b[high], box_b[low] - box_a[high], F.lit(0.0)
        )

    return _haversine_metres(
        axis_gap("south", "north"),
        axis_gap("west", "east"),
        box_a["north"],
        box_b["north"],
    )


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a valid coordinate."""
    return F.floor(degrees * cells_per_degree).cast("int")


def cell_count(cells_per_degree: int) -> int:
    """Return the number of grid cells that intersect the service area."""
    row_count, column_count = (
        math.floor(high * cells_per_degree) - math.floor(low * cells_per_degree) + 1
        for low, high in (LATITUDE_BOUNDS, LONGITUDE_BOUNDS)
    )
    return row_count * column_count
