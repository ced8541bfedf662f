"""Parse and normalize a place's array fields: services, partners and closures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeloom.functions.json_values import JsonValue


def partner_set(names: Column) -> Column:
    """Remove nulls, empty strings and duplicates from an array. A null array becomes empty."""
    return F.coalesce(F.array_except(names, F.array(F.lit(""), F.lit(None))), F.array())


def service_set(names: Column) -> Column:
    """Lowercase names and apply `partner_set` to deduplicate services case-insensitively."""
    return partner_set(F.transform(names, lambda name: F.lower(name)))


def offers_service(names: Column, service: str) -> Column:
    """Check whether a raw array contains `service`, ignoring case. Never returns null."""
    return F.coalesce(
        F.exists(names, lambda name: F.lower(name) == service.lower()), F.lit(False)
    )


def list_shape(value: JsonValue) -> Column:
    """Classify the raw value of an array field as 'array', 'null', 'single' or 'absent'."""
    return (
        F.when(value.is_array(), "array")
        .when(value.is_null(), "null")
        .when(value.exists(), "single")
        .otherwise("absent")
    )


def partner_list(value: JsonValue) -> Column:
    """Parse partners as a string array. A single value is wrapped; a missing value becomes `[]`."""
    fallback = F.when(~value.exists(), F.array()).when(
        ~value.is_null(), F.array(value.text())
    )
    return F.coalesce(value.element_texts(), fallback)


def closure_entry(element: Column) -> Column:
    """Parse a raw closure into `struct<from, till>`. A plain string is a start date with no end."""
    closure = JsonValue(element)
    start = F.coalesce(
        closure["from"].text(), F.when(closure.is_string(), closure.cast("string"))
    )
    return F.struct(start.alias("from"), closure["till"].text().alias("till"))


def closure_list(value: JsonValue) -> Column:
    """Parse raw closures. JSON null stays null; missing and other non-array values become `[]`."""
    closures = F.transform(value.elements(), closure_entry)
    return F.coalesce(closures, F.when(~value.is_null(), F.array()))
