"""Geospatial operators: coordinate validation, grid aggregation and nearest-neighbour search."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.dates import is_closed_on
from placeloom.functions.geo import grid_cell, is_in_service_area, metres_between
from placeloom.functions.lists import offers_service, service_set
from placeloom.operators.medians import exact_medians
from placeloom.operators.nearest import nearest
from placeloom.operators.provinces import Provinces
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count
from placeloom.settings import BRANDS

# A place farther than this from the centre of its postal code is flagged as an outlier.
OUTLIER_DISTANCE_METRES = 15_000

_MIN_PLACES_FOR_CENTRE = 3

_RARE_SERVICE_SHARE = 0.05


def with_position(places: DataFrame) -> DataFrame:
    return places.withColumns(
        {
            "lat": F.col("geo_coordinates.latitude"),
            "lon": F.col("geo_coordinates.longitude"),
        }
    )


def filter_to_service_area(places: DataFrame) -> DataFrame:
    """Return the places in the service area, with `lat` and `lon` columns added."""
    return with_position(places).filter(is_in_service_area(F.col("lat"), F.col("lon")))


def repair_coordinates(places: DataFrame, provinces: Provinces) -> DataFrame:
    """Validate coordinates, fix swapped ones, and impute unusable ones from the postal code centre.

    The centre is a median, so it is robust to places with the wrong postal code.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    verdict = F.col("verdict")
    places_with_code = provinces.with_code(with_position(places)).select(
        "place_id", lat, lon, "code"
    )
    centres = (
        exact_medians(
            places_with_code.filter(is_in_service_area(lat, lon)),
            "code",
            ["lat", "lon"],
            spread_by="place_id",
        )
        .filter(F.col("row_count") >= _MIN_PLACES_FOR_CENTRE)
        .select("code", lat.alias("centre_lat"), lon.alias("centre_lon"))
    )
    centre_distance = metres_between(lat, lon, F.col("centre_lat"), F.col("centre_lon"))
    verdict_expr = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(F.col("centre_metres") > OUTLIER_DISTANCE_METRES, "far")
        .when(is_in_service_area(lat, lon), "ok")
        .when(is_in_service_area(lon, lat), "swapped")
        .otherwise("outside")
    )
    repaired_columns = [
        F.when(verdict.isin("ok", "far"), F.col(axis))
        .when(verdict == "swapped", F.col(other_axis))
        .otherwise(F.col(f"centre_{axis}"))
        .alias(axis)
        for axis, other_axis in (("lat", "lon"), ("lon", "lat"))
    ]
    with_centre = lookup_join(
        places_with_code,
        centres,
        ["code"],
        spread_by="place_id",
        how="left",
        lookup_rows=provinces.code_count,
    )
    return (
        with_centre.withColumn(
            "centre_metres", F.when(is_in_service_area(lat, lon), centre_distance)
        )
        .withColumn("verdict", verdict_expr)
        .select("place_id", verdict, *repaired_columns, "centre_metres")
    )


def density_grid(places: DataFrame, cells_per_degree: Sequence[int]) -> DataFrame:
    """Compute counts, top brand and mean position per non-empty grid cell at each resolution."""
    cells = [
        F.struct(
            F.lit(resolution).alias("cells_per_degree"),
            grid_cell(F.col("lat"), resolution).alias("cell_y"),
            grid_cell(F.col("lon"), resolution).alias("cell_x"),
        )
        for resolution in cells_per_degree
    ]
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    place_count = F.sum("places")
    return (
        filter_to_service_area(places)
        .withColumn("has_pickup", offers_service(F.col("handover_services"), "pickup"))
        .select("brand", "lat", "lon", "has_pickup", F.inline(F.array(*cells)))
        .groupBy(*cell_keys, "brand")
        .agg(
            F.count("*").alias("places"),
            F.count_if("has_pickup").alias("pickups"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .groupBy(*cell_keys)
        .agg(
            place_count.alias("place_count"),
            F.sum("pickups").alias("pickup_count"),
            F.min_by("brand", F.struct(-F.col("places"), "brand")).alias("top_brand"),
            (F.sum("lat") / place_count).alias("mean_lat"),
            (F.sum("lon") / place_count).alias("mean_lon"),
        )
    )


def _as_points(places: DataFrame) -> DataFrame:
    return filter_to_service_area(places).withColumns(
        {"id": F.col("place_id"), "tag": F.col("brand")}
    )


def nearest_other_brand(places: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """For each place in the service area, find the nearest place of another brand in `brands`.

    A brand's candidate pool holds the places of all other brands, so each place needs one query.
    """
    points = _as_points(places)
    other_brands = F.array_remove(F.lit(list(brands)), F.col("brand"))
    neighbours = nearest(
        points.withColumn("pool", F.col("brand")),
        points.withColumn("pool", F.explode(other_brands)),
    )
    return neighbours.toDF(
        "place_id", "brand", "nearest_place_id", "nearest_brand", "metres"
    )


def find_fallback_places(places: DataFrame, day: date) -> DataFrame:
    """For each place closed on `day`, find the nearest open same-brand place with all its services.

    A brand's open places form one candidate pool, filtered by service during the search. Only rare
    services get a dedicated pool, so queries that require one don't scan the whole brand.
    """
    points = checkpoint(
        _as_points(places).select(
            "id",
            "tag",
            "lat",
            "lon",
            F.sort_array(service_set(F.col("handover_services"))).alias("services"),
            is_closed_on(F.col("temporary_closures"), F.lit(day)).alias("is_closed"),
        )
    )
    # The empty string is never a service name, so it is the sentinel for the brand-wide pool.
    pool_keys = ["tag", "service"]
    is_open = ~F.col("is_closed")
    by_service = points.withColumn("service", F.explode(F.array_append("services", "")))
    open_counts = by_service.groupBy(pool_keys).agg(F.count_if(is_open).alias("supply"))
    brand_totals = open_counts.filter(F.col("service") == "").select(
        "tag", F.col("supply").alias("open")
    )
    pools, pool_count = checkpoint_with_count(
        open_counts.join(brand_totals, "tag")
        .filter(
            (F.col("service") == "")
            | (F.col("supply") < _RARE_SERVICE_SHARE * F.col("open"))
        )
        .select(*pool_keys, "supply", F.xxhash64(*pool_keys).alias("pool"))
    )
    pooled_points = lookup_join(
        by_service, pools, pool_keys, spread_by="id", lookup_rows=pool_count
    )
    queries = (
        pooled_points.filter("is_closed")
        .groupBy("id", "tag", "lat", "lon", "services")
        .agg(F.min_by("pool", "supply").alias("pool"))
    )
    neighbours = nearest(queries, pooled_points.filter(is_open))
    return neighbours.drop("nearest_tag").toDF(
        "place_id", "brand", "fallback_place_id", "metres"
    )
