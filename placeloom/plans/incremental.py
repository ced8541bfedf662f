"""Incremental, exactly-once loading of files added since the last run.

Files are identified by name and must be complete when they first appear. Each run writes to its
own partitions and records its files as the last step. If it fails before then, the next run reuses
the run number and overwrites those partitions, so no rows are duplicated.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.brands import is_brand_file
from placeloom.operators.skew import lookup_join
from placeloom.plans.etl import DEFAULT_OPTIONS, EtlOptions, RunReport, prepare
from placeloom.runtime.workspace import checkpoint_with_count
from placeloom.sinks.batch_log import BatchLog
from placeloom.sinks.store import PlaceStore
from placeloom.sources.folder import list_files, read_lines

logger = logging.getLogger(__name__)

# Up to this many new files are selected with an IN filter, which lets the scan prune the rest.
_MAX_NAMED_FILES = 20_000


def loaded_files(store: PlaceStore) -> BatchLog:
    """Return the log of previously loaded files, with one batch per run."""
    return BatchLog(store.root / "loaded_files.parquet", "file_name string")


def load_new_files(
    lines: DataFrame,
    store: PlaceStore,
    options: EtlOptions = DEFAULT_OPTIONS,
    input_files: DataFrame | None = None,
) -> RunReport | None:
    """Append records from the new brand files in `lines`. Return None if no files are new.

    Pass `input_files`, a listing with a `file_name` column, to avoid an extra scan of `lines`.
    """
    file_log = loaded_files(store)
    new_files, file_count = checkpoint_with_count(
        (lines if input_files is None else input_files)
        .select("file_name")
        .filter(is_brand_file(F.col("file_name"), options.known_brands))
        .distinct()
        .join(file_log.read(), "file_name", "anti")
    )
    run_no, report = file_log.batch_count() + 1, None
    logger.info("Run %d loads %d new files", run_no, file_count)
    if file_count:
        new_lines = _filter_lines_by_files(lines, new_files, file_count)
        with prepare(new_lines, options.known_brands, options, store) as batch:
            store.put_run(batch.places, batch.rejected, run_no, job="incremental")
        report = batch.report
    file_log.write(new_files, run_no)
    return report


def load_new_from_folder(
    input_folder: str,
    store: PlaceStore,
    options: EtlOptions = DEFAULT_OPTIONS,
    *,
    multi_line: bool = False,
) -> RunReport | None:
    """Append records from new brand files in `input_folder`. Return None if no files are new."""
    spark = store.root.spark
    brands = options.known_brands
    # List before reading, so a file that lands in between is not marked loaded without being read.
    input_files = list_files(spark, input_folder, brands)
    lines = read_lines(spark, input_folder, brands, multi_line=multi_line)
    return load_new_files(lines, store, options, input_files)


def _filter_lines_by_files(
    lines: DataFrame, files: DataFrame, file_count: int
) -> DataFrame:
    if file_count <= _MAX_NAMED_FILES:
        return lines.filter(
            F.col("file_name").isin([row.file_name for row in files.collect()])
        )
    row_struct = F.struct(*lines.columns)
    return lookup_join(
        lines,
        files,
        ["file_name"],
        spread_by=row_struct,
        how="semi",
        lookup_rows=file_count,
    )
