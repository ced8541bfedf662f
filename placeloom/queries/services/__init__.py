"""Queries on handover services and selling partners."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import networks, reports, services
from placeloom.runtime.workspace import new_folder, store_table
from placeloom.sources.tables import Tables


def services_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service with its column name, spelling variants and place count."""
    return services.service_distribution(Tables(spark, data_dir).places())


def services_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the services, write the wide table, and return it in long format."""
    places = (
        Tables(spark, data_dir)
        .places()
        .select("place_id", "brand", "handover_services")
    )
    wide = store_table(services.one_hot(places), new_folder(spark, "one-hot"))
    return services.unpivot_flags(wide)


def service_coverage_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of places offering each service, by brand and province."""
    tables = Tables(spark, data_dir)
    return services.coverage_by_province(tables.places(), tables.provinces())


def service_bundles(
    spark: SparkSession, data_dir: str, min_support_pct: float = 1
) -> DataFrame:
    """Find frequent itemsets of services offered together, with their support and lift."""
    return services.find_frequent_bundles(
        Tables(spark, data_dir).places(), min_support_pct
    )


def postal_service_gaps(
    spark: SparkSession,
    data_dir: str,
    target_services: tuple[str, ...] = ("pickup", "delivery"),
) -> DataFrame:
    """Find postal codes where a brand operates but lacks a service, and who offers it there."""
    tables = Tables(spark, data_dir)
    return reports.postal_service_gaps(
        tables.places(), tables.provinces(), target_services
    )


def top_partners_by_province(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top selling partners in each province, ranked by place count."""
    tables = Tables(spark, data_dir)
    return reports.top_partners_by_province(tables.places(), tables.provinces(), top_n)


def partner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of places linked by shared selling partners."""
    return networks.partner_networks(Tables(spark, data_dir).places())
