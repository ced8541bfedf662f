"""Register queries: upserts, change history and temporary closures."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators import changes, closures
from placeloom.plans.register import Register
from placeloom.runtime.workspace import new_folder, store_table
from placeloom.sources.tables import Tables

_MIDYEAR = datetime(2024, 7, 1, tzinfo=UTC)


def place_upsert(
    spark: SparkSession, data_dir: str, split_at: datetime = _MIDYEAR
) -> DataFrame:
    """Load the register, upsert the updates in two batches, and return the result."""
    tables = Tables(spark, data_dir)
    register = Register(spark, new_folder(spark, "register"))
    register.load(tables.places())
    in_first_batch = F.col("received_at") < F.lit(split_at)
    register.merge(tables.updates().filter(in_first_batch), batch_no=1)
    register.merge(tables.updates().filter(~in_first_batch), batch_no=2)
    return register.places().select(
        "place_id",
        "brand",
        "place_name",
        "address.postal",
        "geo_coordinates.latitude",
        "geo_coordinates.longitude",
        "handover_services",
        "update_id",
    )


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each place's brand, name, postal code and removal status."""
    tables = Tables(spark, data_dir)
    return changes.place_history(tables.places(), tables.updates())


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = _MIDYEAR
) -> DataFrame:
    """Compare the register snapshot as of `since` with the current snapshot."""
    tables = Tables(spark, data_dir)
    return changes.snapshot_diff(tables.places(), tables.updates(), since)


def closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid closures and merge the valid ones into contiguous intervals."""
    places = Tables(spark, data_dir).places()
    store_table(
        closures.find_invalid_closures(places), new_folder(spark, "closure-quarantine")
    )
    return closures.closed_periods(places)


def closed_places_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed places per brand for each date on which the count changes."""
    return closures.closed_timeline(Tables(spark, data_dir).places())
