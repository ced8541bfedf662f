"""Compact the small files left by repeated appends into fewer, larger files."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.operators.extract import union_by_name
from placeloom.runtime.session import session_conf
from placeloom.settings import BRAND_PARTITION, ID_PARTITION, RUN_PARTITION
from placeloom.sinks.brand_dataset import BrandDataset

TARGET_FILE_BYTES = 128 * 1024 * 1024

_COMPACTED_RUN_NO = -1


def file_statistics(dataset: BrandDataset) -> dict[str, tuple[int, int]]:
    """Return the data file count and total bytes per brand, using only the file listing."""
    listing = dataset.spark.read.format("binaryFile").load(
        dataset.path, pathGlobFilter="*.parquet"
    )
    if BRAND_PARTITION not in listing.columns:
        return {}
    totals = listing.groupBy(BRAND_PARTITION).agg(F.count("*"), F.sum("length"))
    return {brand: (num_files, size) for brand, num_files, size in totals.collect()}


def compact(
    dataset: BrandDataset, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, tuple[int, int]]:
    """Compact brands with more files than their size needs; return file counts before and after."""
    dataset.recover()
    before = file_statistics(dataset)
    target_counts = {
        brand: math.ceil(size / target_bytes) for brand, (_, size) in before.items()
    }
    plan = {
        brand: count
        for brand, count in target_counts.items()
        if count < before[brand][0]
    }
    if plan:
        df = dataset.read(plan)
        pack_files = partial(_pack_into_files, files_by_brand=plan)
        packing_conf = session_conf(dataset.spark, _packing_settings(target_bytes))
        if RUN_PARTITION in df.columns:
            merged_df = _merge_completed_runs(df)
            with packing_conf:
                dataset.regroup_runs(merged_df, list(plan), pack_files)
        elif ID_PARTITION in df.columns:
            dataset.replace(df)
        else:
            partitions = [(brand,) for brand in plan]
            with packing_conf:
                dataset.revise(partitions, lambda x: x, df.schema, pack_files)
    after = file_statistics(dataset) if plan else before
    return {
        brand: (num_files, after[brand][0]) for brand, (num_files, _) in before.items()
    }


def _merge_completed_runs(df: DataFrame) -> DataFrame:
    """Assign all runs to one partition except the latest, the only one that may still be rerun."""
    latest_run = df.agg(F.max(RUN_PARTITION)).first()[0]
    run_no = F.when(F.col(RUN_PARTITION) == latest_run, latest_run).otherwise(
        _COMPACTED_RUN_NO
    )
    return df.withColumn(RUN_PARTITION, run_no)


def _packing_settings(target_bytes: int) -> dict[str, str]:
    """Return Spark settings that bin-pack input files into partitions of up to `target_bytes`."""
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        # Otherwise all the brands that need a single file would share one task.
        "spark.sql.unionOutputPartitioning": "false",
    }


def _pack_into_files(df: DataFrame, files_by_brand: Mapping[str, int]) -> DataFrame:
    """Coalesce each brand to one partition per output file, so large brands get many tasks.

    Each task merges input files from one brand into a single output file. A shuffle would read
    several times as much data. If files don't pack tightly, some tasks read a second input partition.
    """
    return union_by_name(
        df.filter(F.col(BRAND_PARTITION) == brand).coalesce(num_files)
        for brand, num_files in files_by_brand.items()
    )
