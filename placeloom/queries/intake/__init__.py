"""Pre-load validation of brand selections and source files."""

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.brands import select_brands
from placeloom.operators import deliveries
from placeloom.plans import screening
from placeloom.runtime.workspace import new_folder
from placeloom.sources.tables import Tables


def brand_selection_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the logged brand selections and accept or reject each one as a whole."""
    return deliveries.validate_selections(
        Tables(spark, data_dir).read("brand_requests")
    )


def brand_file_discovery(
    spark: SparkSession, data_dir: str, selection: str = "clp, dats"
) -> DataFrame:
    """Classify source files as belonging to a selected brand, another brand or no known brand."""
    lines = Tables(spark, data_dir).read("place_lines")
    return deliveries.file_inventory(lines, select_brands(selection))


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines separately from valid ones and return them for repair."""
    lines = Tables(spark, data_dir).lines()
    _, quarantined = screening.split_lines(lines, new_folder(spark, "screened-lines"))
    return quarantined.select("line_id", "file_name", "brand", "reason", "line_text")


def bad_file_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract in strict mode, skipping files with non-array partners; return each file's status."""
    lines = Tables(spark, data_dir).lines()
    return screening.extract_strictly(lines, new_folder(spark, "strict-extract"))


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file's data quality by its malformed, duplicate and incomplete records."""
    tables = Tables(spark, data_dir)
    return deliveries.quality_scorecard(tables.lines(), tables.provinces())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a new name, which a run would double-count."""
    return deliveries.resent_files(Tables(spark, data_dir).lines())
