"""Derive closed periods and per-brand timelines from temporary closures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions import dates


def find_invalid_closures(places: DataFrame) -> DataFrame:
    """Return closures with invalid date ranges, along with their place and the reason."""
    closures = F.posexplode("temporary_closures").alias("position", "closure")
    return (
        places.select("place_id", "brand", closures)
        .select(
            "place_id",
            "brand",
            (F.col("position") + 1).alias("element_no"),
            "closure.*",
            dates.closure_invalid_reason(F.col("closure")).alias("reason"),
        )
        .dropna(subset="reason")
    )


def closed_periods(places: DataFrame) -> DataFrame:
    """Return one row per place and contiguous interval of closed days."""
    periods = F.inline(dates.merge_closure_intervals(F.col("temporary_closures")))
    return places.select("place_id", "brand", periods).select(
        "place_id",
        "closed_from",
        "closed_till",
        "brand",
        (F.datediff("closed_till", "closed_from") + 1).alias("day_count"),
        "closure_count",
    )


def closed_timeline(places: DataFrame) -> DataFrame:
    """Return each brand's count of closed places for every day on which it changes.

    Each period emits one +1 and one -1 delta, regardless of its length. Deltas are aggregated per
    day first, so the running total is computed over calendar days rather than places.
    """

    def build_delta(day: Column, change: int) -> Column:
        return F.struct(day.alias("change_day"), F.lit(change).alias("change"))

    deltas = F.array(
        build_delta(F.col("closed_from"), 1),
        build_delta(F.date_add("closed_till", 1), -1),
    )
    cumulative_window = Window.partitionBy("brand").orderBy("change_day")
    return (
        closed_periods(places)
        .select("brand", F.inline(deltas))
        .groupBy("brand", "change_day")
        .agg(F.sum("change").alias("net_change"))
        .filter(F.col("net_change") != 0)
        .withColumn("closed_count", F.sum("net_change").over(cumulative_window))
        .join(places.groupBy("brand").count(), "brand")
        .withColumn("closed_share", F.col("closed_count") / F.col("count"))
        .select("brand", "change_day", "closed_count", "net_change", "closed_share")
    )
