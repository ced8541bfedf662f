"""Generalize place coordinates so they can be published with k-anonymity."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.geo import grid_cell, is_in_service_area
from placeloom.operators.geography import with_position
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint_with_count

_CELL = ["brand", "cell_y", "cell_x"]
_RELEASE_SCHEMA = "struct<cells_per_degree:int,lat:double,lon:double,group_size:bigint>"


def blur_positions(
    places: DataFrame, k: int, cells_per_degree: Sequence[int]
) -> DataFrame:
    """Snap each place to the centre of a grid cell shared by at least `k` places of its brand.

    Grids are tried from finest to coarsest. Coarser cells count only unassigned places, since those
    released at a finer resolution don't add to the anonymity set. The position is null if no grid
    satisfies `k` or the place has no valid location.
    """
    resolutions = sorted(cells_per_degree, reverse=True)
    if any(finer % coarser for finer, coarser in pairwise(resolutions)):
        raise ValueError(
            f"Each grid must subdivide the next coarser one, unlike {resolutions}"
        )
    lat, lon = F.col("lat"), F.col("lon")
    place_cells = with_position(places).select(
        "place_id",
        "brand",
        F.when(is_in_service_area(lat, lon), grid_cell(lat, resolutions[0])).alias(
            "cell_y"
        ),
        F.when(is_in_service_area(lat, lon), grid_cell(lon, resolutions[0])).alias(
            "cell_x"
        ),
    )
    cells, cell_count = checkpoint_with_count(
        _generalize_cells(place_cells.groupBy(*_CELL).count(), k, resolutions)
    )
    return lookup_join(
        place_cells,
        cells,
        _CELL,
        spread_by="place_id",
        how="left",
        lookup_rows=cell_count,
    ).select("place_id", "brand", "release.*")


def _generalize_cells(
    cell_counts: DataFrame, k: int, resolutions: Sequence[int]
) -> DataFrame:
    """Compute each finest-grid cell's published position. The service area bounds the cell count."""
    cells = cell_counts.dropna().withColumn(
        "release", F.lit(None).cast(_RELEASE_SCHEMA)
    )
    unassigned_count = F.when(F.isnull("release"), F.col("count"))
    for resolution in resolutions:
        y, x = (
            F.floor(F.col(axis) / (resolutions[0] // resolution))
            for axis in ("cell_y", "cell_x")
        )
        group_size = F.sum(unassigned_count).over(Window.partitionBy("brand", y, x))
        candidate = F.struct(
            F.lit(resolution),
            (y + 0.5) / resolution,
            (x + 0.5) / resolution,
            group_size,
        ).cast(_RELEASE_SCHEMA)
        cells = cells.withColumn(
            "release", F.coalesce("release", F.when(group_size >= k, candidate))
        )
    return cells.drop("count")
