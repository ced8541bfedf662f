"""Approximate aggregation, sampling and prediction queries."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.learning import pickup_model, province_model
from placeloom.operators import reports, sketches
from placeloom.sources.tables import Tables


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct partner and street counts per brand and province."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_distinct_reach(tables.places(), tables.provinces())


def approx_update_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of update arrival delay per brand and month."""
    return sketches.estimate_delay_quantiles(Tables(spark, data_dir).updates())


def approx_frequent_partners(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find partners that occur frequently enough to justify a dedicated column."""
    return sketches.find_frequent_partners(Tables(spark, data_dir).places(), min_share)


def audit_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a reproducible audit sample of places, stratified by brand and province."""
    tables = Tables(spark, data_dir)
    return reports.audit_sample(
        tables.places(), tables.provinces(), size, label="audit"
    )


def province_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the province from coordinates for places without a usable postal code."""
    tables = Tables(spark, data_dir)
    return province_model.predict_provinces(
        tables.places(), tables.provinces()
    ).predictions


def pickup_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of offering pickup for places that report no services."""
    return pickup_model.predict_pickup(Tables(spark, data_dir).places()).predictions
