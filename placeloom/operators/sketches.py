"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.dates import seconds_between, utc_day
from placeloom.functions.lists import partner_set
from placeloom.operators.provinces import Provinces
from placeloom.settings import TOTAL_LABEL

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# The rank error of a quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
_DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}

# Sketch counters per reportable partner. Keeps the error below a tenth of the threshold.
_COUNTERS_PER_PARTNER = 40

# Top-k sketches are large, so merge them in two stages to avoid sending them all to one task.
_MERGE_TASKS = 512


def estimate_distinct_reach(places: DataFrame, provinces: Provinces) -> DataFrame:
    """Estimate distinct partners and streets per brand and province.

    Brand totals are computed by merging the per-province HLL sketches.
    """
    postal = F.col("address.postal")
    street_name = F.col("address.street_name")
    street_hash = F.when(
        (postal != "") & (street_name != ""), F.xxhash64(postal, street_name)
    )
    partners = F.posexplode_outer(partner_set(F.col("selling_partners"))).alias(
        "nth", "partner"
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    return (
        provinces.label(places.withColumn("street", street_hash))
        .select("brand", "province", "street", partners)
        .groupBy("brand", "province")
        .agg(
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("places"),
            F.hll_sketch_agg(F.col("partner").cast("binary"), _HLL_BITS).alias(
                "partners"
            ),
            F.hll_sketch_agg("street", _HLL_BITS).alias("streets"),
        )
        .withColumn("province", F.explode(F.array("province", F.lit(TOTAL_LABEL))))
        .groupBy("brand", "province")
        .agg(
            F.sum("places").alias("place_count"),
            estimate_distinct("partners").alias("partner_estimate"),
            estimate_distinct("streets").alias("street_estimate"),
        )
    )


def estimate_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate quantiles of update arrival delay in seconds, per brand and month of change."""
    delay = seconds_between(F.col("changed_at"), F.col("received_at"))
    month = F.trunc(utc_day(F.col("changed_at")), "month")
    quantiles = F.percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        updates.filter(F.isnotnull("changed_at"))
        .select("update_id", "brand", month.alias("change_month"), delay.alias("delay"))
        .distinct()
        .groupBy("brand", "change_month")
        .agg(
            F.count("*").alias("update_count"),
            F.max("delay").alias("max_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def find_frequent_partners(places: DataFrame, min_share: float) -> DataFrame:
    """Find partners that account for at least `min_share` of all place-partner pairs, in one pass.

    There are no false negatives, and no partner below 80% of `min_share` is reported.
    """
    cutoff = 0.9 * min_share
    max_partners = math.ceil(1 / (0.8 * min_share))
    num_counters = F.lit(max_partners * _COUNTERS_PER_PARTNER)
    sketch = F.call_function("approx_top_k_accumulate", F.col("partner"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_partners = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_partners)
    )
    return (
        places.select(
            F.explode(partner_set(F.col("selling_partners"))).alias("partner")
        )
        .groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), F.count("*").alias("pairs"))
        # Group by a constant: a global aggregate would have to merge zero sketches on empty input.
        .groupBy(F.lit(True))
        .agg(top_partners.alias("leaders"), F.sum("pairs").alias("pair_total"))
        .select(F.inline("leaders").alias("partner", "place_estimate"), "pair_total")
        .filter(F.col("place_estimate") >= cutoff * F.col("pair_total"))
    )
