"""Parse raw input text into records.

Every source yields *lines*: rows with at least `file_name` and `line_text`. A *record* is a line
of a brand file that holds exactly one JSON object. Lines are parsed independently, so files with
different schemas need no schema inference or union, and a malformed line doesn't affect others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.brands import extract_file_brand, is_brand_file
from placeloom.functions.json_values import (
    JsonValue,
    as_parsed,
    with_json_items,
    with_parsed_json,
)
from placeloom.functions.text import is_blank
from placeloom.settings import BRANDS

# The JSON object parsed from a line.
RECORD = JsonValue.parsed("record")


def filter_brand_lines(
    lines_df: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Filter to lines from files of `brands` and add `brand`. Other lines are never parsed."""
    name = F.col("file_name")
    return lines_df.filter(is_brand_file(name, brands)).withColumn(
        "brand", extract_file_brand(name, brands)
    )


def parse_lines(lines_df: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Parse the given brands' lines into `record`, which is null unless the line is a JSON object."""
    brand_df = filter_brand_lines(lines_df, brands)
    return with_parsed_json(
        brand_df, "record", F.col("line_text"), accept=JsonValue.is_object
    )


def is_record() -> Column:
    """Return whether a parsed line is a record."""
    return F.isnotnull("record")


def is_bad_line() -> Column:
    """Return whether a parsed line is malformed, i.e. neither a record nor blank."""
    return F.isnull("record") & ~is_blank(F.col("line_text"))


def rejection_reason(line_text: Column) -> Column:
    """Classify a rejected line as a malformed JSON object or a non-object."""
    starts_as_object = line_text.rlike(r"^[ \t\r\n]*+\{")
    return F.when(starts_as_object, "broken_object").otherwise("not_an_object")


def records(lines_df: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Return the given brands' records, with `brand` and `record` in place of `line_text`."""
    return parse_lines(lines_df, brands).filter(is_record()).drop("line_text")


def parse_documents(
    documents_df: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Parse the brands' documents (`file_name`, `file_text`) into `items`, null if invalid JSON."""
    brand_df = documents_df.filter(is_brand_file(F.col("file_name"), brands))
    return with_json_items(brand_df, "items", F.col("file_text"))


def document_lines(
    documents_df: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Explode JSON documents (`file_name`, `file_text`) into lines, numbered by `record_no`.

    An object yields one line, and an array yields one line per object. An invalid document is
    emitted as a single line so it is quarantined like any malformed line. It is never partially
    loaded, because a truncated file could then be mistaken for a complete one.
    """
    parsed_df = parse_documents(documents_df, brands)
    return item_lines(parsed_df, otherwise=F.array("file_text")).drop("file_text")


def item_lines(documents_df: DataFrame, otherwise: Column | None = None) -> DataFrame:
    """Explode objects in `items` into lines with `record_no`, using `otherwise` if `items` is null."""
    texts = F.transform(_object_items(), lambda item: JsonValue(item).text())
    return _explode_with_record_no(
        documents_df, "line_text", F.coalesce(texts, F.lit(otherwise))
    )


def item_records(documents_df: DataFrame) -> DataFrame:
    """Explode objects in `items` into `record` and `record_no` without reparsing them."""
    return _explode_with_record_no(
        documents_df, "record", F.transform(_object_items(), as_parsed)
    )


def item_record_count() -> Column:
    """Count the JSON objects in `items`."""
    return F.array_size(_object_items())


def _object_items() -> Column:
    return F.filter("items", lambda value: JsonValue(value).is_object())


def _explode_with_record_no(
    documents_df: DataFrame, output_column: str, values: Column
) -> DataFrame:
    return (
        documents_df.select("*", F.posexplode(values).alias("position", output_column))
        .withColumn("record_no", F.col("position") + 1)
        .drop("items", "position")
    )
