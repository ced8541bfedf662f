"""Exact medians of groups that are too large for one task.

Spark's `median` collects a group's values in one task. Here each task only builds a histogram.
The bin counts identify the bin that contains the median, and each further pass subdivides only
that bin, until it holds one distinct value. Coordinates with six decimals take two passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint

# Bins per unit in the first pass, and per selected bin in later passes.
_NUM_BINS = 2_048


def exact_medians(
    df: DataFrame, key: str, columns: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Compute `row_count` and the exact median of each of `columns` per key.

    The columns must contain no nulls, and their values must lie within a few units of each other.
    """
    group_keys = [key, "axis"]
    values = df.dropna(subset=key).unpivot(
        [key, F.col(spread_by).alias("ticket")], list(columns), "axis", "value"
    )
    row_count = F.col("row_count")
    median_ranks = F.array(F.ceil(row_count / 2), F.floor(row_count / 2) + 1)
    median_bins = checkpoint(
        _build_histogram(
            values.withColumns({"low": F.lit(0.0), "high": F.lit(1.0)}), group_keys
        )
        .withColumn("row_count", F.sum("n").over(Window.partitionBy(*group_keys)))
        .select("*", F.posexplode(median_ranks).alias("side", "rank"))
        .transform(_select_rank_bin)
    )
    is_unresolved = F.col("low") < F.col("high")
    while unresolved_count := median_bins.filter(is_unresolved).count():
        candidates = lookup_join(
            values,
            median_bins.filter(is_unresolved),
            group_keys,
            spread_by="ticket",
            lookup_rows=unresolved_count,
        ).filter(F.col("value").between(F.col("low"), F.col("high")))
        refined_bins = _select_rank_bin(
            _build_histogram(candidates, [*group_keys, "row_count", "side", "rank"])
        )
        median_bins = checkpoint(
            refined_bins.unionByName(median_bins.filter(~is_unresolved))
        )
    medians = [
        F.avg(F.when(F.col("axis") == name, F.col("low"))).alias(name)
        for name in columns
    ]
    return median_bins.groupBy(key, row_count).agg(*medians)


def _build_histogram(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's non-empty bins: `n` values from `low` to `high`, at offset `before`."""
    normalised = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    cumulative_window = Window.partitionBy(*group_keys).orderBy("low")
    return (
        values.groupBy(*group_keys, F.floor(normalised * _NUM_BINS).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", F.sum("n").over(cumulative_window) - F.col("n"))
    )


def _select_rank_bin(bins: DataFrame) -> DataFrame:
    """Select the bin that contains each target `rank`, and make the rank relative to that bin."""
    return (
        bins.withColumn("rank", F.col("rank") - F.col("before"))
        .filter(F.col("rank").between(1, F.col("n")))
        .drop("bin", "n", "before")
    )
