"""Streaming jobs that replay the stored tables as their source.

Each job reads its table in place. It processes the rows that arrived before midyear, stops, and
then resumes from its checkpoint to process the rest.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators.layout import OTHER_SERVICES
from placeloom.plans.etl import EtlOptions
from placeloom.runtime.workspace import new_folder
from placeloom.sources.tables import Tables
from placeloom.streaming import erasure, lines, updates
from placeloom.streaming.job import StreamJob

_REPLAY_SPLIT_AT = datetime(2024, 7, 1, tzinfo=UTC)


def _replay_lines(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        Tables(job.spark, data_dir).replay("place_lines", _REPLAY_SPLIT_AT)
    )


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(
        Tables(job.spark, data_dir).replay("place_updates", _REPLAY_SPLIT_AT)
    )


def stream_etl_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL as a streaming job and return the resulting public dataset."""
    options = EtlOptions(provinces=Tables(spark, data_dir).provinces())
    job = lines.ContinuousEtl(spark, new_folder(spark, "continuous-etl"), options)
    return _replay_lines(job, data_dir).select(
        "line_id",
        "brand",
        "postal_code",
        "province",
        F.col("streetName").alias("street_name"),
        F.col("houseNumber").alias("house_number"),
        "has_pickup",
        "has_delivery",
        OTHER_SERVICES,
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of records, malformed lines and missing postal codes per brand."""
    return _replay_lines(
        lines.DailyQuality(spark, new_folder(spark, "daily-quality")), data_dir
    )


def stream_new_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the first occurrence of each service in each brand's files."""
    return _replay_lines(
        lines.NewServices(spark, new_folder(spark, "new-services")), data_dir
    )


def stream_place_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each place, handling late and duplicate updates."""
    job = updates.LatestPlaces(spark, new_folder(spark, "latest-places"))
    return _replay_updates(job, data_dir)


def stream_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain place counts by brand and province as places open, move and close."""
    tables = Tables(spark, data_dir)
    job = updates.ProvinceCounts(
        spark, new_folder(spark, "province-counts"), tables.provinces()
    )
    job.start_from(tables.places())
    return _replay_updates(job, data_dir)


def stream_service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the services added and removed per place, correcting the log when late updates arrive."""
    job = updates.ServiceChanges(spark, new_folder(spark, "service-changes"))
    return _replay_updates(job, data_dir)


def stream_erasure_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain both datasets from updates and erasure requests; never restore an erased address."""
    tables = Tables(spark, data_dir)
    job = erasure.EnforcedErasure(spark, new_folder(spark, "enforced-erasure"))
    job.start_from(tables.places())
    streams = (
        tables.replay(name, _REPLAY_SPLIT_AT)
        for name in ("place_updates", "erasure_requests")
    )
    return job.catch_up(map(erasure.updates_and_requests, *streams)).select(
        "place_id",
        "brand",
        "place_name",
        "update_id",
        "in_sensitive",
        F.col("address.street_name").alias("address_street"),
        F.col("address.house_number").alias("address_house"),
    )


def stream_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each brand's updates, removals and lateness over seven-day sliding windows."""
    job = updates.UpdateWindows(spark, new_folder(spark, "update-windows"))
    return _replay_updates(job, data_dir)
