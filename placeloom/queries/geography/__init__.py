"""Geospatial queries on place locations and proximity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placeloom.learning import hubs
from placeloom.operators import geography, networks, postal_repair, reports
from placeloom.sources.tables import Tables


def province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places by brand and province, with totals and missing postal codes or coordinates."""
    tables = Tables(spark, data_dir)
    return reports.province_distribution(tables.places(), tables.provinces())


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair postal codes that match no province, using the raw value or the city."""
    tables = Tables(spark, data_dir)
    return postal_repair.repair_postal_codes(tables.places(), tables.provinces())


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate coordinates against the service area and postal code, and repair invalid ones."""
    tables = Tables(spark, data_dir)
    return geography.repair_coordinates(tables.places(), tables.provinces())


def place_density_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: tuple[int, ...] = (4, 16, 64)
) -> DataFrame:
    """Aggregate places into grid cells at several resolutions for density and brand maps."""
    return geography.density_grid(Tables(spark, data_dir).places(), cells_per_degree)


def nearest_other_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's nearest neighbour from another brand to show where brands overlap."""
    return geography.nearest_other_brand(Tables(spark, data_dir).places())


def closure_fallback_place(
    spark: SparkSession, data_dir: str, day: date = date(2024, 8, 5)
) -> DataFrame:
    """Find a fallback for each place that is closed on `day`.

    The fallback is the nearest open place of the same brand that offers all of its services.
    """
    return geography.find_fallback_places(Tables(spark, data_dir).places(), day)


def shared_site_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 50
) -> DataFrame:
    """Cluster co-located places into sites, such as a shop and its fuel station."""
    return networks.cluster_shared_sites(Tables(spark, data_dir).places(), radius_m)


def hub_placement(spark: SparkSession, data_dir: str, hub_count: int = 12) -> DataFrame:
    """Cluster places into compact delivery regions, each with a hub at its centre."""
    return hubs.cluster_places(Tables(spark, data_dir).places(), hub_count)
