"""Readers for the input directory, which contains files named `<brand>-*.json`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.settings import BRANDS
from placeloom.sources.records import document_lines

# By default, a file stream ignores files more than a week older than the latest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}


def _file_pattern(brands: Sequence[str]) -> str:
    return "{" + ",".join(brands) + "}-*.json"


def _file_name() -> Column:
    # Spark reports URI-encoded file names. Escape "+" so it isn't decoded as a space.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _with_file_metadata(scan_df: DataFrame, text_column: str) -> DataFrame:
    return scan_df.select(
        _file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias(text_column),
    )


def list_files(
    spark: SparkSession, input_dir: str, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Return the `file_name` of each non-empty brand file without opening it."""
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter=_file_pattern(brands)
    )
    return files_df.select(_file_name().alias("file_name"))


def read_lines(
    spark: SparkSession,
    input_dir: str,
    brands: Sequence[str] = BRANDS,
    *,
    multi_line: bool = False,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the lines of the given brands' files in a single scan.

    Other files are never opened, nor are files pruned by a downstream filter on `file_name`.

    With `multi_line`, each file is one JSON document read by a single task; JSON Lines files of
    any size are split across tasks. With `skip_unreadable`, files that go missing or raise an I/O
    error are logged and skipped instead of failing the job. This is disabled by default because
    transient storage failures would then also cause missing rows.
    """
    scan_df = spark.read.options(
        ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable
    ).text(input_dir, wholetext=multi_line, pathGlobFilter=_file_pattern(brands))
    if not multi_line:
        return _with_file_metadata(scan_df, "line_text")
    without_bom = F.regexp_replace("file_text", r"^\x{FEFF}", "")
    documents_df = _with_file_metadata(scan_df, "file_text").withColumn(
        "file_text", without_bom
    )
    return document_lines(documents_df, brands)


def with_line_id(lines_df: DataFrame) -> DataFrame:
    """Add a `line_id` to `read_lines` output, unique per scan and increasing within each file."""
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def list_unreadable_files(
    spark: SparkSession, input_dir: str, brands: Sequence[str] = BRANDS
) -> list[str]:
    """List the non-empty brand files from which no lines can be read."""
    readable_df = (
        read_lines(spark, input_dir, brands, skip_unreadable=True)
        .select("file_name")
        .distinct()
    )
    unreadable_df = list_files(spark, input_dir, brands).join(
        readable_df, "file_name", "anti"
    )
    return sorted(row.file_name for row in unreadable_df.collect())


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    brands: Sequence[str] = BRANDS,
    *,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream lines from the given brands' JSON Lines files as they arrive."""
    scan_df = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT
    ).text(input_dir, pathGlobFilter=_file_pattern(brands))
    return _with_file_metadata(scan_df, "line_text")
