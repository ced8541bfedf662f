"""Extract a fixed set of typed columns from records with varying schemas."""

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions import lists
from placeloom.functions.json_values import JsonValue, as_parsed
from placeloom.settings import (
    ADDRESS_KEY,
    CLOSURES_KEY,
    COORDINATES_KEY,
    PARTNERS_KEY,
    SERVICES_KEY,
)
from placeloom.sources.records import RECORD

# Fallback columns for an address or coordinates value that is not a JSON object.
ADDRESS_TEXT = "address_text"
COORDINATES_TEXT = "coordinates_text"
_FALLBACK_TEXT_COLUMNS = {ADDRESS_KEY: ADDRESS_TEXT, COORDINATES_KEY: COORDINATES_TEXT}

# String map of the fields that have no dedicated column.
OTHER_FIELDS = "other_fields"

# Keys that always get a dedicated column, regardless of the input.
TYPED_KEYS = (ADDRESS_KEY, COORDINATES_KEY, SERVICES_KEY, PARTNERS_KEY, CLOSURES_KEY)


def field_texts(without: Iterable[str] = ()) -> Column:
    """Return the record's top-level fields as a string map, excluding the keys in `without`."""
    return F.transform_values(
        _members(without), lambda _, value: JsonValue(value).text()
    )


def drop_record_keys(without: Iterable[str]) -> Column:
    """Drop the given top-level keys from `record`, leaving the other values as parsed."""
    return as_parsed(F.to_variant_object(_members(without)))


def _members(without: Iterable[str]) -> Column:
    return F.map_filter(RECORD.members(), lambda key, _: ~key.isin(list(without)))


def extract(records: DataFrame, unwanted: Iterable[str] = ()) -> DataFrame:
    """Replace `record` with typed columns for the known keys and a map of all others.

    Address and coordinates become string maps because their keys vary between files. Reading
    everything as strings and casting late avoids data loss when a field is numeric in one file
    and text in another. Only `unwanted` keys are dropped.
    """
    return with_extracted(records, unwanted).drop("record")


def with_extracted(records: DataFrame, unwanted: Iterable[str] = ()) -> DataFrame:
    """Add the same columns as `extract`, but keep the `record` column."""
    return records.withColumns(_extracted_columns(tuple(unwanted)))


@cache
def _extracted_columns(unwanted: tuple[str, ...]) -> dict[str, Column]:
    """Build the column expressions. Cached to save about a thousand JVM calls per micro-batch."""
    columns = {}
    for key, fallback_column in _FALLBACK_TEXT_COLUMNS.items():
        value = RECORD[key]
        columns |= {
            key: value.member_texts(),
            fallback_column: F.when(~value.is_object(), value.text()),
        }
    return columns | {
        SERVICES_KEY: RECORD[SERVICES_KEY].strings(),
        PARTNERS_KEY: lists.partner_list(RECORD[PARTNERS_KEY]),
        CLOSURES_KEY: lists.closure_list(RECORD[CLOSURES_KEY]),
        OTHER_FIELDS: field_texts(without=[*TYPED_KEYS, *unwanted]),
    }


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union typed tables by column name, filling missing columns and nested fields with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def explode_partners(records: DataFrame) -> DataFrame:
    """Return one row per record and partner, with the source shape of the partners field.

    A record without partners keeps one row, with `element_no` 0, so its shape can still be counted.
    """
    partners = RECORD[PARTNERS_KEY]
    return records.select(
        "line_id",
        "brand",
        lists.list_shape(partners).alias("source_shape"),
        F.posexplode_outer(lists.partner_list(partners)).alias("position", "partner"),
    ).select(
        "line_id",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("element_no"),
        "brand",
        "source_shape",
        "partner",
    )


def explode_closures(records: DataFrame) -> DataFrame:
    """Return one row per record and closure. A non-array value yields a row with `element_no` 0."""
    closures = RECORD[CLOSURES_KEY]
    element = F.col("element")
    position = F.col("position")
    is_discarded = lists.list_shape(closures) == "single"
    shape = (
        F.when(position.isNull(), "discarded")
        .when(JsonValue(element).is_object(), "object")
        .when(JsonValue(element).is_string(), "string")
        .otherwise("other")
    )
    elements = F.posexplode_outer(closures.elements()).alias("position", "element")
    return (
        records.select("line_id", "brand", is_discarded.alias("is_discarded"), elements)
        .filter(position.isNotNull() | F.col("is_discarded"))
        .withColumn("closure", lists.closure_entry(element))
        .select(
            "line_id",
            F.coalesce(position + 1, F.lit(0)).alias("element_no"),
            "brand",
            shape.alias("source_shape"),
            F.col("closure.from").alias("from_date"),
            F.col("closure.till").alias("till_date"),
        )
    )
