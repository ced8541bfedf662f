"""Handover service analysis: one-hot encoding, distribution, coverage and frequent bundles."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.fields import exact_column
from placeloom.functions.lists import partner_set, service_set
from placeloom.operators.layout import SERVICE, Layout, columns_of_kind
from placeloom.operators.provinces import Provinces
from placeloom.operators.transform import with_services
from placeloom.runtime.workspace import checkpoint_with_count


def one_hot(places: DataFrame) -> DataFrame:
    """Replace the service list with one 0/1 column per service."""
    normalized = with_services(places)
    return Layout.discover(normalized).apply(normalized)


def unpivot_flags(wide_df: DataFrame) -> DataFrame:
    """Unpivot a one-hot table to long format, with one row per place and service column."""
    flags = [
        F.struct(
            F.lit(f"has_{service}").alias("column_name"),
            exact_column(name).alias("flag"),
        )
        for service, name in columns_of_kind(wide_df, SERVICE).items()
    ]
    flag_array = F.array(*flags).cast("array<struct<column_name:string,flag:int>>")
    return wide_df.select("place_id", F.inline(flag_array))


def service_distribution(places: DataFrame) -> DataFrame:
    """Return each service's column name, spelling variants, and place and brand counts."""
    service = F.col("service")
    spellings = F.filter("handover_services", lambda name: F.lower(name) == service)
    total_places = places.select(F.count("*")).scalar()
    return (
        places.withColumn("service", F.explode(service_set(F.col("handover_services"))))
        .select(
            "brand",
            service,
            F.posexplode(partner_set(spellings)).alias("nth", "spelling"),
        )
        .groupBy(service)
        .agg(
            F.concat(F.lit("has_"), service).alias("column_name"),
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
            F.count_if(F.col("nth") == 0).alias("place_count"),
            F.size(F.collect_set("brand")).alias("brand_count"),
        )
        .withColumn("place_share", F.col("place_count") / total_places)
    )


def coverage_by_province(places: DataFrame, provinces: Provinces) -> DataFrame:
    """Compute the share of reporting places that offer each service, per brand and province.

    Zero counts must be included. The list of brand-province pairs is small and fixed, so it is
    attached to each service's row, which scales to any number of services.
    """
    area_key = F.struct("brand", "province")
    labelled = provinces.label(places)
    area_totals = (
        labelled.groupBy("brand", "province")
        .agg(
            F.count("*").alias("place_count"),
            F.count("handover_services").alias("reporting_count"),
        )
        .select(F.collect_list(F.struct("*")))
    )
    return (
        labelled.withColumn(
            "service", F.explode(service_set(F.col("handover_services")))
        )
        .groupBy("service", "brand", "province")
        .count()
        .groupBy("service")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(area_key, "count"))).alias(
                "by_area"
            )
        )
        .withColumn("areas", area_totals.scalar())
        .select("service", "by_area", F.inline("areas"))
        .withColumn("offering_count", F.coalesce(F.col("by_area")[area_key], F.lit(0)))
        .select(
            "brand",
            "province",
            "service",
            "place_count",
            "reporting_count",
            "offering_count",
        )
        .withColumn("offering_share", F.try_divide("offering_count", "reporting_count"))
    )


def find_frequent_bundles(places: DataFrame, min_percent: float) -> DataFrame:
    """Find the service sets offered by at least `min_percent` of the places with any service.

    FP-growth doesn't enumerate each place's subsets, so it can handle places with many services.
    """
    service_sets = places.select(service_set(F.col("handover_services")).alias("items"))
    baskets, total = checkpoint_with_count(service_sets.filter(F.size("items") > 0))
    # Lower minSupport slightly so the exact filter below sets the cutoff, not floating-point error.
    fp_growth = FPGrowth(minSupport=min_percent / 100 * (1 - 1e-9))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        F.col("freq") * 100 >= min_percent * total
    )

    # A service's own support equals the maximum support of all itemsets that contain it.
    service_support = F.max("support").over(Window.partitionBy("service"))
    return (
        itemsets.select(
            F.sort_array("items").alias("services"),
            F.col("freq").alias("place_count"),
            (F.col("freq") / total).alias("support"),
            F.explode("items").alias("service"),
        )
        .withColumn("service_support", service_support)
        .filter(F.size("services") > 1)
        .groupBy("services", "place_count", "support")
        .agg(F.product("service_support").alias("by_chance"))
        .select(
            F.array_join("services", "|").alias("bundle"),
            F.size("services").alias("bundle_size"),
            "place_count",
            "support",
            (F.col("support") / F.col("by_chance")).alias("lift"),
        )
    )
