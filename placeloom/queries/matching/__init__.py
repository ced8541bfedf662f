"""Deduplication, spelling-variant matching and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.operators import duplicates, entities
from placeloom.sources.tables import Tables


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings with the same brand and address, and identify the one to keep."""
    return duplicates.duplicate_listings(Tables(spark, data_dir).places())


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest street name corrections from more frequent spellings in the same postal code."""
    return duplicates.find_street_variants(Tables(spark, data_dir).places())


def place_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listings to shops by name, address and location, with a golden record per shop."""
    return entities.resolve(Tables(spark, data_dir).places())
