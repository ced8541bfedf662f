"""Compute all of a run's counts in a single aggregation.

A *metric* is an array column listing the items a row is counted under. The same pass produces the
run report and determines which service, mask and pass-through columns the data requires.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.operators.transform import SERVICES
from placeloom.settings import UNKNOWN_PROVINCE

Counts = dict[str, dict[str, int]]

# Run-level metrics have this single item and are reported even when their count is zero.
WHOLE_RUN = "all"
WHOLE_RUN_METRICS = ("total", "missing_postal", "missing_coordinates")


def province_label() -> Column:
    return F.coalesce("province", F.lit(UNKNOWN_PROVINCE))


def report_metrics() -> dict[str, Column]:
    """Return the metric expressions that the run report evaluates on derived rows."""
    run_level_items = F.array(F.lit(WHOLE_RUN))
    return {
        "total": run_level_items,
        "missing_postal": F.when(F.isnull("postal_code"), run_level_items),
        "missing_coordinates": F.when(
            F.isnull("lat") | F.isnull("lon"), run_level_items
        ),
        "brand": F.array("brand"),
        "province": F.array(province_label()),
        "service": F.col(SERVICES),
    }


def _explode_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    return (
        df.select(*(items.alias(name) for name, items in metrics.items()))
        .unpivot([], list(metrics), "metric", "items")
        .select("metric", F.explode("items").alias("item"), F.lit(1).alias("weight"))
    )


def _sum_occurrences(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("metric", "item").agg(
        F.sum("weight").alias("record_count")
    )


def build_run_report(derived_df: DataFrame) -> DataFrame:
    """Build the run report with columns `metric`, `item` and `record_count`."""
    zero_counts = derived_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(WHOLE_RUN_METRICS))), F.lit(WHOLE_RUN), F.lit(0)
    )
    return _sum_occurrences(
        _explode_metrics(derived_df, report_metrics()).union(zero_counts)
    )


def count_items(df: DataFrame, metrics: Mapping[str, Column]) -> Counts:
    """Return the item counts for each metric, most frequent first.

    Items are brands, provinces and column names, so cardinality is low enough to collect.
    """
    count_rows = _sum_occurrences(_explode_metrics(df, metrics)).collect()
    counts: Counts = {metric: {} for metric in metrics}
    for metric, item, count in sorted(
        count_rows, key=lambda row: (-row.record_count, row.item)
    ):
        counts[metric][item] = count
    return counts
