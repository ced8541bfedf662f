"""Detect duplicate shop listings and street name spelling variants."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.lists import service_set
from placeloom.functions.text import normalize_text, trim_to_null
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint, checkpoint_with_count


def duplicate_listings(places: DataFrame) -> DataFrame:
    """Find listings with the same brand and normalised address, and flag the one to keep.

    The oldest listing with coordinates is kept, and it inherits the services of the whole group.
    """
    address_parts = (
        normalize_text(F.col("address")[field])
        for field in ("postal", "street_name", "house_number")
    )
    keyed_places = places.withColumn("shop", F.array("brand", *address_parts))
    position = F.col("geo_coordinates")
    has_position = position["latitude"].isNotNull() & position["longitude"].isNotNull()
    kept_place_id = F.coalesce(
        F.min(F.when(has_position, F.col("place_id"))), F.min("place_id")
    )
    has_complete_address = F.forall("shop", lambda part: part.isNotNull())
    groups, group_count = checkpoint_with_count(
        keyed_places.groupBy("shop")
        .agg(kept_place_id.alias("kept_place_id"), F.count("*").alias("group_size"))
        .filter(F.when(F.col("group_size") > 1, has_complete_address))
    )
    join_groups = partial(lookup_join, spread_by="place_id", lookup_rows=group_count)
    listings = keyed_places.select("shop", "place_id", "brand", "handover_services")
    duplicates = checkpoint(join_groups(listings, groups, ["shop"]).drop("shop"))
    services = (
        duplicates.withColumn(
            "service", F.explode(service_set(F.col("handover_services")))
        )
        .groupBy("kept_place_id")
        .agg(F.sort_array(F.collect_set("service")).alias("services"))
    )
    return join_groups(duplicates, services, ["kept_place_id"], how="left").select(
        "place_id",
        "brand",
        "kept_place_id",
        (F.col("place_id") == F.col("kept_place_id")).alias("is_kept"),
        "group_size",
        F.coalesce("services", F.array()).alias("group_services"),
    )


def with_normalized_street(places: DataFrame) -> DataFrame:
    """Add `postal` and `street` columns normalised for comparison. Empty values become null."""
    postal = trim_to_null(F.col("address.postal"))
    return places.withColumns(
        {"postal": postal, "street": normalize_text(F.col("address.street_name"))}
    )


def find_street_variants(places: DataFrame) -> DataFrame:
    """Suggest each street's most frequent spelling within one edit in the same postal code.

    Ties are broken alphabetically, and streets that already have the best spelling are omitted.

    Uses symmetric delete matching to avoid pairwise comparison. A street's *stems* are its name and
    every single-character deletion of it. Two streets are one edit apart if and only if one is a
    stem of the other, or deleting the same position gives the same stem. The best variant is thus
    an aggregate per stem, with group size bounded by the alphabet rather than by the number of
    streets in the postal code.
    """
    street = F.col("street")
    deletion_pos = F.col("gap")
    streets = checkpoint(
        with_normalized_street(places)
        .groupBy("postal", "street")
        .agg(F.count("*").alias("place_count"), F.min("place_id").alias("street_id"))
        .dropna()
    )
    stem = F.when(deletion_pos == 0, street).otherwise(
        F.overlay(street, F.lit(""), deletion_pos, 1)
    )

    # Nearly all stems are unique. Filter those out by hash to avoid shuffling their strings.
    shared_stems = (
        streets.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(street))))
        .select(
            "street_id", deletion_pos, F.xxhash64("postal", stem).alias("stem_hash")
        )
        .withColumn("streets", F.count("*").over(Window.partitionBy("stem_hash")))
        .filter(F.col("streets") > 1)
    )

    sort_key = F.struct((-F.col("place_count")).alias("rarity"), street)

    def best_variant_where(condition: Column) -> Column:
        return F.min(F.when(condition, sort_key)).over(
            Window.partitionBy("postal", "stem")
        )

    best_substitution = F.min(sort_key).over(
        Window.partitionBy("postal", "stem", deletion_pos)
    )
    return (
        shared_stems.join(streets, "street_id")
        .withColumn("stem", stem)
        .withColumn(
            "by_length",
            F.when(deletion_pos == 0, best_variant_where(deletion_pos > 0)).otherwise(
                best_variant_where(deletion_pos == 0)
            ),
        )
        .withColumn("best", F.least("by_length", best_substitution))
        .groupBy("postal", "street", "place_count")
        .agg(F.min("best").alias("best"))
        .filter(F.col("best.street") != street)
        .select(
            "postal",
            "street",
            "place_count",
            F.col("best.street").alias("suggested_street"),
            (-F.col("best.rarity")).alias("suggested_count"),
        )
    )
