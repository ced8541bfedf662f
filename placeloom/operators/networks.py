"""Connected components of places, linked by proximity or by shared partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.lists import partner_set
from placeloom.operators import proximity
from placeloom.operators.components import connected_components, relabel
from placeloom.operators.geography import filter_to_service_area
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint


def cluster_shared_sites(places: DataFrame, max_metres: float) -> DataFrame:
    """Cluster places in the service area into sites, connected by hops of at most `max_metres`."""
    points = proximity.with_cell(
        filter_to_service_area(places).withColumns(
            {"id": F.col("place_id"), "scope": F.lit(0)}
        ),
        max_metres,
    )
    cells = proximity.summarise_cells(points)
    sites = connected_components(proximity.find_cell_links(points, cells, max_metres))
    cell_sites = cells.join(sites, "node", "left").select(
        *proximity.CELL_KEY, F.coalesce("component", "node").alias("component")
    )
    members = checkpoint(
        lookup_join(
            points, cell_sites, proximity.CELL_KEY, spread_by="place_id"
        ).select("place_id", "brand", "component")
    )
    return lookup_join(
        members, _aggregate_components(members), ["component"], spread_by="place_id"
    ).select(
        "place_id",
        F.col("lowest_id").alias("site_id"),
        F.col("place_count").alias("site_size"),
        "brand_count",
    )


def partner_networks(places: DataFrame) -> DataFrame:
    """Group places that have partners into networks, connected transitively by shared partners.

    The graph's nodes are the partners, and each place adds edges only between its own few partners.
    A nationwide partner is therefore one node, rather than an edge for every pair of its places.
    """
    places_with_partners = (
        places.select(
            "place_id",
            "brand",
            partner_set(F.col("selling_partners")).alias("partners"),
        )
        .filter(F.size("partners") > 0)
        .withColumn("component", F.array_min("partners"))
    )
    networks = connected_components(
        places_with_partners.select(
            F.col("component").alias("a"), F.explode("partners").alias("b")
        )
    )
    members = checkpoint(
        relabel(
            places_with_partners.drop("partners"),
            "component",
            networks,
            spread_by="place_id",
        )
    )
    totals = _aggregate_components(members).join(
        networks.groupBy("component").count(), "component", "left"
    )
    return lookup_join(members, totals, ["component"], spread_by="place_id").select(
        "place_id",
        F.col("lowest_id").alias("network_id"),
        "place_count",
        F.coalesce("count", F.lit(1)).alias("partner_count"),
        "brand_count",
    )


def _aggregate_components(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(
        F.min("place_id").alias("lowest_id"),
        F.count("*").alias("place_count"),
        F.size(F.collect_set("brand")).alias("brand_count"),
    )
