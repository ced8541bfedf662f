"""Predict pickup availability for places that report no services."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.lists import offers_service
from placeloom.learning.holdout import FitResult, row_use, smoothed_rate
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint_with_count

logger = logging.getLogger(__name__)

# Features in the order they refine the estimate. Each value is the prior weight (a pseudo-count of
# places) given to the previous level's estimate.
_FEATURE_PRIOR_WEIGHTS = {"place_type": 1.0, "floor_class": 25.0, "brand": 300.0}

_CLASSES_PER_DOUBLING = 2


def predict_pickup(places: DataFrame) -> FitResult:
    """Predict each place's probability of offering pickup, scored by mean squared error.

    The probability is the pickup rate among training places of the same type, size class and brand.
    Sparse or empty groups are smoothed towards their parent group's rate, which also handles null
    and unseen feature values. A single aggregation yields both the model and its test error.
    """
    services = F.col("handover_services")
    has_pickup = F.col("has_pickup")
    label = F.when(services.isNotNull(), offers_service(services, "pickup").cast("int"))
    floor_class = F.floor(F.log2("floor_m2") * _CLASSES_PER_DOUBLING)
    labelled = (
        places.withColumns({"has_pickup": label, "floor_class": floor_class})
        .withColumn("row_use", row_use(has_pickup))
        .withColumn("inputs", F.struct(*_FEATURE_PRIOR_WEIGHTS))
    )
    count_exprs = [
        F.count_if((F.col("row_use") == split) & condition).alias(f"{split}_{name}")
        for split in ("train", "test")
        for name, condition in (("hits", has_pickup == 1), ("places", F.lit(True)))
    ]
    groups, group_count = checkpoint_with_count(
        labelled.groupBy(*_FEATURE_PRIOR_WEIGHTS).agg(*count_exprs)
    )
    model = _with_pickup_probability(groups).withColumn(
        "inputs", F.struct(*_FEATURE_PRIOR_WEIGHTS)
    )

    probability = F.col("pickup_chance")
    positives = F.col("test_hits")
    test_count = F.col("test_places")
    squared_error = (
        positives * (1 - probability) ** 2 + (test_count - positives) * probability**2
    )
    mse = model.agg(F.try_divide(F.sum(squared_error), F.sum(test_count))).first()[0]
    logger.info("Mean squared error of the pickup model on the test rows: %s", mse)
    predictions = lookup_join(
        labelled,
        model.select("inputs", probability),
        ["inputs"],
        spread_by="place_id",
        lookup_rows=group_count,
    )
    return FitResult(
        predictions.select("place_id", "row_use", has_pickup, probability), mse
    )


def _with_pickup_probability(groups: DataFrame) -> DataFrame:
    global_rate = groups.select(
        F.try_divide(F.sum("train_hits"), F.sum("train_places"))
    )
    probability, partition_cols = F.col("overall"), []
    for feature, prior_weight in _FEATURE_PRIOR_WEIGHTS.items():
        partition_cols.append(feature)
        window = Window.partitionBy(*partition_cols)
        positives = F.sum("train_hits").over(window)
        trials = F.sum("train_places").over(window)
        probability = smoothed_rate(positives, trials, probability, prior_weight)
    return groups.withColumn("overall", global_rate.scalar()).withColumn(
        "pickup_chance", probability
    )
