"""Validation jobs that quarantine or skip invalid lines and files so the rest can be loaded."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import is_blank
from placeloom.operators import deliveries
from placeloom.operators.extract import extract
from placeloom.operators.skew import lookup_join
from placeloom.plans.etl import check_loaded
from placeloom.runtime.workspace import store_table
from placeloom.settings import BRANDS
from placeloom.sinks.brand_dataset import BrandDataset
from placeloom.sources import records

logger = logging.getLogger(__name__)


def split_lines(
    lines: DataFrame, output_folder: str, brands: Sequence[str] = BRANDS
) -> tuple[DataFrame, DataFrame]:
    """Write records to `status=accepted` and invalid lines to `status=quarantined`; return both.

    `output_folder` must be new. A single partitioned write produces both outputs, so each line is
    parsed once.
    """
    status = F.when(records.is_record(), "accepted").when(
        records.is_bad_line(), "quarantined"
    )
    reason = F.when(~records.is_record(), records.rejection_reason(F.col("line_text")))
    classified_df = (
        records.parse_lines(lines, brands)
        .withColumns({"reason": reason, "status": status})
        .drop("record")
        .dropna(subset="status")
    )
    stored_df = store_table(classified_df, output_folder, split_by="status")
    accepted_df = stored_df.filter(F.col("status") == "accepted").drop(
        "status", "reason"
    )
    return accepted_df, stored_df.filter(F.col("status") == "quarantined").drop(
        "status"
    )


def screen_documents(
    documents: DataFrame, quarantine_folder: str, brands: Sequence[str] = BRANDS
) -> tuple[DataFrame, DataFrame]:
    """Return the records from valid JSON documents, and the malformed, non-blank documents.

    Only the malformed documents are written, to `quarantine_folder`, which must be new. None of
    their content is loaded.
    """
    text = F.col("file_text")
    parsed_df = records.filter_brand_lines(
        records.parse_documents(documents, brands), brands
    )
    malformed_df = parsed_df.filter(F.isnull("items") & ~is_blank(text)).drop("items")
    quarantined_df = store_table(
        malformed_df.withColumn("reason", records.rejection_reason(text)),
        quarantine_folder,
    )
    return records.item_records(parsed_df.drop("file_text")), quarantined_df


def extract_strictly(
    lines: DataFrame, output_folder: str, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Extract only files with valid partner arrays, and return the load status of every file.

    `output_folder` must be new. The job writes `extracted.parquet` there, along with
    `file_verdicts.parquet`, which records why each skipped file was rejected.
    """
    verdicts_path = f"{output_folder}/file_verdicts.parquet"
    verdicts = store_table(
        deliveries.check_partner_schemas(lines, brands), verdicts_path
    )
    loaded_file_counts = {}
    for brand, verdict, count in sorted(
        verdicts.groupBy("brand", "verdict").count().collect()
    ):
        if verdict == deliveries.LOADED:
            loaded_file_counts[brand] = count
        else:
            logger.warning(
                "Skipped %d %s files as %s: %s", count, brand, verdict, verdicts_path
            )
    check_loaded(brands, loaded_file_counts)

    lines_to_load = lookup_join(
        lines,
        verdicts.filter(F.col("verdict") == deliveries.LOADED).select("file_name"),
        ["file_name"],
        spread_by=F.struct(*lines.columns),
        how="semi",
        lookup_rows=sum(loaded_file_counts.values()),
    )
    extracted_df = extract(records.records(lines_to_load, brands))
    output = BrandDataset(lines.sparkSession, f"{output_folder}/extracted.parquet")
    output.replace(extracted_df)
    row_counts = output.read(schema=extracted_df.schema).groupBy("file_name").count()
    return verdicts.join(row_counts, "file_name", "left").select(
        *verdicts.columns, F.coalesce("count", F.lit(0)).alias("loaded_rows")
    )
