"""Redact addresses from the public dataset and measure the remaining privacy risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from placeloom.functions.fields import (
    exact_column,
    find_name,
    names_with_role,
    nested_fields,
)
from placeloom.functions.names import CLASH_SEPARATOR
from placeloom.functions.text import contains_ignoring_case, mask, mask_occurrences
from placeloom.operators.extract import ADDRESS_TEXT, OTHER_FIELDS
from placeloom.operators.layout import (
    MASKED_KEY,
    OTHER_ADDRESS_FIELDS,
    SECRET,
    columns_of_kind,
)
from placeloom.settings import ADDRESS_KEY, MASKED_ROLES, REDUNDANT_MASKS

FREE_TEXT_COLUMNS = ("place_name", "remarks")

# Shorter values would match ordinary words.
_MIN_PII_LENGTH = 4

_RISK_CELLS_PER_DEGREE = 64
_SMALL_GROUP_SIZE = 5


def public_view(places: DataFrame) -> DataFrame:
    """Drop the address, regardless of its source format or the case of its name.

    House and street fields that appear outside the address are masked.
    """

    def redact_column(column: StructField) -> Column:
        value = exact_column(column.name)
        if column.name == OTHER_FIELDS:
            value = F.map_filter(value, lambda key, _: F.lower(key) != ADDRESS_KEY)
        elif column.metadata.get(SECRET) or column.name in untagged_secret_names:
            value = mask(value.cast("string"))
        else:
            return value
        return value.alias(column.name, metadata=column.metadata)

    untagged_names = (column.name for column in places.schema if not column.metadata)
    untagged_secret_names = names_with_role(untagged_names, *MASKED_ROLES)
    excluded_names = (ADDRESS_KEY, ADDRESS_TEXT, OTHER_ADDRESS_FIELDS)
    base_names = (
        name.partition(CLASH_SEPARATOR)[0].lower() for name in places.schema.names
    )
    public_columns = (
        column
        for column, base_name in zip(places.schema, base_names)
        if base_name not in excluded_names
    )
    return places.select(*map(redact_column, public_columns))


def sensitive_view(places: DataFrame, drop_all_masks: bool = False) -> DataFrame:
    """Drop the masked street name and house number, or all masked columns if `drop_all_masks`."""
    masked_columns = columns_of_kind(places, MASKED_KEY)
    keys = (
        masked_columns
        if drop_all_masks
        else (find_name(masked_columns, name) for name in REDUNDANT_MASKS)
    )
    return places.drop(*(masked_columns[key] for key in keys if key))


def restore_masks(sensitive: DataFrame, like: DataFrame) -> DataFrame:
    """Undo `sensitive_view`: select the columns of `like`, recomputing masks from the address."""
    address = nested_fields(sensitive, ADDRESS_KEY)
    restored = {
        name: mask(address.get(key)).alias(name, metadata={MASKED_KEY: key})
        for key, name in columns_of_kind(like, MASKED_KEY).items()
        if name not in sensitive.columns
    }
    return sensitive.select(
        *(restored.get(name, exact_column(name)) for name in like.columns)
    )


def find_address_leaks(places: DataFrame) -> DataFrame:
    """Find free-text values that contain their place's street or phone number, and redact them."""

    def get_pii_value(field: str) -> Column:
        value = F.trim(F.col("address")[field])
        return F.when(F.length(value) >= _MIN_PII_LENGTH, value)

    text = F.col("text")
    street = F.col("street")
    phone = F.col("phone")
    return (
        places.withColumns(
            {
                "street": get_pii_value("street_name"),
                "phone": get_pii_value("phone_number"),
            }
        )
        .unpivot(
            ["place_id", "brand", "street", "phone"],
            FREE_TEXT_COLUMNS,
            "text_column",
            "text",
        )
        .select(
            "place_id",
            "text_column",
            "brand",
            contains_ignoring_case(text, street).alias("leaks_street"),
            contains_ignoring_case(text, phone).alias("leaks_phone"),
            mask_occurrences(mask_occurrences(text, street), phone).alias(
                "redacted_text"
            ),
        )
        .filter(F.col("leaks_street") | F.col("leaks_phone"))
    )


def reidentification_risk(places: DataFrame) -> DataFrame:
    """Compute k-anonymity metrics per brand at postal code, grid cell and exact position level."""
    lat = F.col("geo_coordinates.latitude")
    lon = F.col("geo_coordinates.longitude")

    def to_cell(degrees: Column) -> Column:
        # `floor` returns a long, so NaN and out-of-range values would collide with other values.
        scaled = degrees * _RISK_CELLS_PER_DEGREE
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    null_double = F.lit(None).cast("double")
    levels = {
        "postal": (null_double, null_double),
        "cell": (to_cell(lat), to_cell(lon)),
        "exact": (lat, lon),
    }
    level_rows = [
        F.struct(F.lit(level).alias("detail_level"), y.alias("y"), x.alias("x"))
        for level, (y, x) in levels.items()
    ]
    size = F.col("count")
    return (
        places.select("brand", "address.postal", F.inline(F.array(*level_rows)))
        .groupBy("brand", "detail_level", "postal", "y", "x")
        .count()
        .groupBy("brand", "detail_level")
        .agg(
            F.sum(size).alias("place_count"),
            F.count("*").alias("group_count"),
            F.count_if(size == 1).alias("alone_count"),
            F.sum(F.when(size < _SMALL_GROUP_SIZE, size).otherwise(0)).alias(
                "under_five_count"
            ),
        )
        .withColumn(
            "under_five_share", F.col("under_five_count") / F.col("place_count")
        )
    )
