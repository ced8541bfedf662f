"""File-level delivery checks: file selection, data quality and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.brands import extract_file_brand, parse_brand_selection
from placeloom.functions.lists import list_shape
from placeloom.operators.extract import extract
from placeloom.operators.provinces import Provinces
from placeloom.operators.skew import lookup_join
from placeloom.operators.transform import with_postal_code
from placeloom.runtime.workspace import checkpoint
from placeloom.settings import BRANDS, PARTNERS_KEY
from placeloom.sources import records

LOADED = "loaded"

# Number of chunks taken from a line's SHA-256, and hex digits per chunk. Each chunk fits in a long.
_DIGEST_PIECES, _PIECE_DIGITS = 4, 15


def validate_selections(
    requests: DataFrame, known_brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Return each request's normalised brands, any unknown brands, and its validation status."""
    brands_text = F.col("brands_text")
    brands_list = F.col("brands_list")
    status = (
        F.when(brands_text.isNull() & brands_list.isNull(), "no_input")
        .when(F.size("brands") == 0, "empty")
        .when(F.size("invalid_brands") > 0, "invalid")
        .otherwise("ok")
    )
    return (
        requests.withColumn("brands", parse_brand_selection(brands_text, brands_list))
        .withColumn(
            "invalid_brands", F.array_except("brands", F.lit(list(known_brands)))
        )
        .select("request_id", "brands", "invalid_brands", status.alias("verdict"))
    )


def file_inventory(lines: DataFrame, selected_brands: Sequence[str]) -> DataFrame:
    """List every file with its size and whether a run for `selected_brands` would read it."""
    brand = extract_file_brand(F.col("file_name"))
    status = F.when(brand.isNull(), "stray").when(
        brand.isin(list(selected_brands)), "read"
    )
    return lines.groupBy("file_name").agg(
        brand.alias("brand"),
        status.otherwise("not_selected").alias("verdict"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
        F.min("delivered_at").alias("delivered_at"),
    )


def check_partner_schemas(
    lines: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Check whether the partners field can be inferred as an array from each brand file alone."""

    def has_shape(shape: str) -> Column:
        return F.count_if(list_shape(records.RECORD[PARTNERS_KEY]) == shape) > 0

    record_count = F.count("record")
    status = (
        F.when(record_count == 0, "no_records")
        .when(has_shape("single"), "partners_not_list")
        .when(has_shape("null") & ~has_shape("array"), "partners_all_null")
        .otherwise(LOADED)
    )
    return (
        records.parse_lines(lines, brands)
        .groupBy("file_name", "brand")
        .agg(record_count.alias("record_count"), status.alias("verdict"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse brand file lines, adding `is_record`, `is_bad` and each record's `postal_code`."""
    return (
        records.parse_lines(lines)
        .withColumns(
            {"is_record": records.is_record(), "is_bad": records.is_bad_line()}
        )
        .transform(extract)
        .transform(with_postal_code)
    )


def quality_scorecard(lines: DataFrame, provinces: Provinces) -> DataFrame:
    """Count the malformed, duplicate and incomplete records in each brand file.

    Duplicates are detected by SHA-256, so 32 bytes per record are shuffled instead of the full text.
    """
    is_record = F.col("is_record")
    digest = F.when(is_record, F.unhex(F.sha2("line_text", 256)))
    aggregations = {
        "line_count": F.count("*"),
        "bad_lines": F.count_if("is_bad"),
        "record_count": F.count_if(is_record),
        "repeated_records": F.greatest(F.count_if(is_record) - 1, F.lit(0)),
        "missing_postal": F.count_if(is_record & F.isnull("postal_code")),
        "mapped_records": F.count("province"),
    }
    return (
        provinces.attach(classify_lines(lines), "postal_code")
        .groupBy("file_name", "brand", digest)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("file_name", "brand")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn("mapped_share", F.try_divide("mapped_records", "record_count"))
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file of the same brand, ignoring line order.

    A file's fingerprint is the sum of its line digests. Unlike a hash of the sorted lines, a sum
    can be computed in parallel, and unlike XOR, it doesn't cancel out duplicate lines.
    """
    digest = F.col("digest")
    digest_chunks = [
        F.conv(F.substring(digest, 1 + i * _PIECE_DIGITS, _PIECE_DIGITS), 16, 10).cast(
            "bigint"
        )
        for i in range(_DIGEST_PIECES)
    ]
    files = checkpoint(
        records.filter_brand_lines(lines)
        .withColumn("digest", F.sha2("line_text", 256))
        .groupBy("file_name", "brand")
        .agg(
            F.count("*").alias("line_count"),
            F.array(
                *(F.sum(chunk.cast("decimal(28)")) for chunk in digest_chunks)
            ).alias("fingerprint"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    dedup_keys = ["brand", "line_count", "fingerprint"]
    earliest_file = F.min_by("file_name", F.struct("delivered_at", "file_name"))
    original_files = (
        files.groupBy(*dedup_keys)
        .agg(earliest_file.alias("original_file"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    return (
        lookup_join(files, original_files, dedup_keys, spread_by="file_name")
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "brand", "original_file", "line_count")
    )
