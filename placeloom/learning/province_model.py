"""Predict provinces from coordinates for places without a usable postal code."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.geo import cell_count, grid_cell
from placeloom.learning.holdout import FitResult, row_use, smoothed_rate
from placeloom.operators.geography import filter_to_service_area
from placeloom.operators.provinces import Provinces
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint

logger = logging.getLogger(__name__)

# Grid resolutions in cells per degree, coarse to fine. Each value is the prior weight (a pseudo-count
# of places) given to the previous level's estimate.
_GRIDS = {8: 2.5, 32: 1.5, 128: 1.5}
_FINEST_GRID = max(_GRIDS)
_CELL = ["cell_y", "cell_x"]


def predict_provinces(places: DataFrame, provinces: Provinces) -> FitResult:
    """Predict the province of each place in the service area, scored by accuracy.

    The prior is the province with the nearest centroid. Votes from training places in progressively
    finer grid cells override it where there are enough of them, so borders can take any shape where
    there is data. The model has at most one row per service area cell, regardless of input size.
    """
    labelled = provinces.attach(
        filter_to_service_area(places), "address.postal"
    ).select(
        "place_id",
        row_use(F.col("province")).alias("row_use"),
        F.col("province").alias("known_province"),
        grid_cell(F.col("lat"), _FINEST_GRID).alias("cell_y"),
        grid_cell(F.col("lon"), _FINEST_GRID).alias("cell_x"),
        "lat",
        "lon",
    )
    cell_stats = checkpoint(
        labelled.groupBy(*_CELL, "row_use", "known_province").agg(
            F.count("*").alias("places"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
    )
    model = checkpoint(_predict_by_vote(cell_stats))
    correct_count = F.when(
        F.col("known_province") == F.col("predicted_province"), F.col("places")
    )
    test_predictions = cell_stats.filter(F.col("row_use") == "test").join(model, _CELL)
    accuracy = test_predictions.agg(
        F.sum(correct_count.otherwise(0)) / F.sum("places")
    ).first()[0]
    logger.info("Accuracy of the province model on the test rows: %s", accuracy)
    predictions = lookup_join(
        labelled,
        model,
        _CELL,
        spread_by="place_id",
        how="left",
        lookup_rows=cell_count(_FINEST_GRID),
    ).select("place_id", "row_use", "known_province", "predicted_province")
    return FitResult(predictions, accuracy)


def _predict_by_vote(cell_stats: DataFrame) -> DataFrame:
    is_training = F.col("row_use") == "train"
    centroids = (
        cell_stats.filter(is_training)
        .groupBy(F.col("known_province").alias("province"))
        .agg(*((F.sum(axis) / F.sum("places")).alias(axis) for axis in ("lat", "lon")))
        .select(F.collect_list(F.struct("*")))
    )
    province_counts = F.collect_list(
        F.when(is_training, F.struct("known_province", "places"))
    )
    candidates = (
        cell_stats.groupBy(*_CELL)
        .agg(F.map_from_entries(province_counts).alias("ballots"))
        .withColumn("centres", centroids.scalar())
        .select(*_CELL, "ballots", F.inline("centres"))
        .withColumn("votes", F.coalesce(F.col("ballots")[F.col("province")], F.lit(0)))
    )

    # Each grid's partition keys extend the previous grid's, so all windows share one shuffle.
    partition_cols: list[str] = []
    for resolution in _GRIDS:
        cell_cols = {
            f"{axis}_{resolution}": F.floor(F.col(axis) * resolution / _FINEST_GRID)
            for axis in _CELL
        }
        partition_cols += cell_cols
        candidates = candidates.withColumns(cell_cols).withColumns(
            {
                f"for_{resolution}": F.sum("votes").over(
                    Window.partitionBy(*partition_cols, "province")
                ),
                f"all_{resolution}": F.sum("votes").over(
                    Window.partitionBy(*partition_cols)
                ),
            }
        )
    centroid_distance = F.hypot(
        (F.col("cell_y") + 0.5) / _FINEST_GRID - F.col("lat"),
        (F.col("cell_x") + 0.5) / _FINEST_GRID - F.col("lon"),
    )
    score = (
        centroid_distance
        == F.min(centroid_distance).over(Window.partitionBy(*partition_cols))
    ).cast("double")
    for resolution, prior_weight in _GRIDS.items():
        score = smoothed_rate(
            F.col(f"for_{resolution}"), F.col(f"all_{resolution}"), score, prior_weight
        )
    return (
        candidates.withColumn("score", score)
        .groupBy(*_CELL)
        .agg(
            F.max_by("province", F.struct("score", "province")).alias(
                "predicted_province"
            )
        )
    )
