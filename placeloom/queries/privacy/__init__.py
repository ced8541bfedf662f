"""Privacy queries: disclosure risk in the public dataset and erasure from the sensitive one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators import anonymity, privacy
from placeloom.plans import erasure, etl
from placeloom.runtime.workspace import new_folder
from placeloom.sinks.store import PlaceStore
from placeloom.sources.tables import Tables


def address_leak_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and redact street names and phone numbers leaked in place names and remarks."""
    return privacy.find_address_leaks(Tables(spark, data_dir).places())


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places re-identifiable by public postal code and coordinates at three granularities."""
    return privacy.reidentification_risk(Tables(spark, data_dir).places())


def anonymous_positions(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    cells_per_degree: tuple[int, ...] = (64, 16, 4),
) -> DataFrame:
    """Generalise coordinates until they satisfy k-anonymity within each brand."""
    return anonymity.blur_positions(
        Tables(spark, data_dir).places(), k, cells_per_degree
    )


def erasure_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both datasets, apply the erasure requests, and return each place's remaining data."""
    tables = Tables(spark, data_dir)
    store = PlaceStore(spark, new_folder(spark, "datasets"))
    store.sensitive.use_buckets("place_id", like=tables.places())
    views = store.views(etl.run_load(tables.places(), store))
    requests = tables.read("erasure_requests")
    outcomes = erasure.erase(store, requests, schema=views["sensitive"].schema)
    erased = outcomes.filter(F.col("outcome") == "erased").select(
        "place_id", F.col("erasure_id").alias("erased_by")
    )
    remaining = store.sensitive.read(schema=views["sensitive"].schema).select(
        "place_id",
        F.lit(True).alias("in_sensitive"),
        F.col("address.street_name").alias("address_street"),
        F.col("address.house_number").alias("address_house"),
    )
    return (
        store.public.read(schema=views["public"].schema)
        .select("place_id", "brand")
        .join(remaining, "place_id", "left")
        .join(erased, "place_id", "left")
        .fillna({"in_sensitive": False})
    )
