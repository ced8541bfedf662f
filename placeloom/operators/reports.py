"""Reports on the place register: geographic distribution, services and selling partners.

All reports pre-aggregate before the shuffle, so a skewed key such as a dense postal code or a
nationwide partner contributes at most one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.lists import offers_service, partner_set
from placeloom.operators.provinces import Provinces
from placeloom.settings import TOTAL_LABEL


def province_distribution(places: DataFrame, provinces: Provinces) -> DataFrame:
    """Count places and missing values per brand and province, with totals and brand shares."""
    coords = F.col("geo_coordinates")
    null_flags = {
        "missing_postal": F.isnull("address.postal"),
        "missing_coordinates": coords["latitude"].isNull()
        | coords["longitude"].isNull(),
    }
    counts = {
        "place_count": F.count("*"),
        **{name: F.count_if(name) for name in null_flags},
    }
    province_total = F.max("place_count").over(Window.partitionBy("province"))
    return (
        provinces.label(places.withColumns(null_flags))
        .groupBy("brand", "province")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .cube("brand", "province")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .fillna(TOTAL_LABEL, ["brand", "province"])
        .withColumn("brand_share", F.col("place_count") / province_total)
    )


def postal_service_gaps(
    places: DataFrame, provinces: Provinces, services: Sequence[str]
) -> DataFrame:
    """Find postal codes where a brand is present but lacks a service, and the brands offering it."""
    service_counts = F.array(
        *(
            F.struct(
                F.lit(service).alias("service"),
                F.count_if(offers_service(F.col("handover_services"), service)).alias(
                    "offering"
                ),
            )
            for service in services
        )
    )
    window = Window.partitionBy("postal_number", "service")
    offering_brands = F.collect_set(F.when(F.col("offering") > 0, F.col("brand"))).over(
        window
    )
    return (
        provinces.with_code(places)
        .withColumn("postal_number", F.col("code").try_cast("int"))
        .dropna(subset="province")
        .groupBy("brand", "postal_number", "province")
        .agg(F.count("*").alias("place_count"), service_counts.alias("services"))
        .select("*", F.inline("services"))
        .select(
            "brand",
            "postal_number",
            "service",
            "province",
            "place_count",
            "offering",
            F.sum("offering").over(window).alias("other_offering"),
            F.sort_array(offering_brands).alias("other_brands"),
        )
        .filter(F.col("offering") == 0)
        .drop("offering")
    )


def top_partners_by_province(
    places: DataFrame, provinces: Provinces, top_n: int
) -> DataFrame:
    """Return the `top_n` partners in each province, ranked by place count.

    Spark applies the rank limit in every task before the shuffle, so each task shuffles only a
    few partners per province.
    """
    labelled = provinces.label(places)
    totals = labelled.groupBy("province").agg(F.count("*").alias("all_places"))
    rank_window = Window.partitionBy("province").orderBy(
        F.desc("place_count"), "partner"
    )
    return (
        labelled.withColumn(
            "partner", F.explode(partner_set(F.col("selling_partners")))
        )
        .groupBy("province", "partner")
        .agg(
            F.count("*").alias("place_count"),
            F.size(F.collect_set("brand")).alias("brand_count"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(totals, "province")
        .withColumn("place_share", F.col("place_count") / F.col("all_places"))
        .select(
            "province",
            "rank_no",
            "partner",
            "place_count",
            "brand_count",
            "place_share",
        )
    )


def audit_sample(
    places: DataFrame, provinces: Provinces, size: int, label: str
) -> DataFrame:
    """Return a reproducible stratified sample of `size` places per brand and province.

    Selects the places with the lowest SHA-256 of `<label>:<place_id>`. The rank limit is applied
    before the shuffle, so each task emits only its own lowest hashes.
    """
    stratum_cols = ["brand", "province"]
    labelled = provinces.label(places).select("place_id", *stratum_cols)
    stratum_sizes = labelled.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.sha2(
        F.concat(F.lit(f"{label}:"), F.col("place_id").cast("string")), 256
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(sample_hash)
    )
    return (
        labelled.withColumn("draw_no", sample_rank)
        .filter(F.col("draw_no") <= size)
        .join(stratum_sizes, stratum_cols)
        .select("place_id", *stratum_cols, "draw_no", "stratum_size")
    )
