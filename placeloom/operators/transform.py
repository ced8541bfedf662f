"""First transform stage: row-level derived columns.

Accepts extracted records or any typed table of places. Source columns are matched ignoring case
and underscores, and a missing column yields nulls instead of an error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placeloom.functions.fields import (
    RoleKeywords,
    StructFields,
    exact_column,
    find_column,
    nested_fields,
)
from placeloom.functions.lists import service_set
from placeloom.functions.text import parse_double
from placeloom.operators.provinces import Provinces
from placeloom.settings import (
    ADDRESS_KEY,
    COORDINATES_KEY,
    OPENING_HOURS_KEY,
    ROLE_WORDS,
    SERVICES_KEY,
)

# Temporary column that `Layout.apply` replaces with service flags.
SERVICES = "_services"


def drop_opening_hours(places: DataFrame) -> DataFrame:
    return places.drop(find_column(places, OPENING_HOURS_KEY) or OPENING_HOURS_KEY)


def with_postal_code(places: DataFrame, words: RoleKeywords = ROLE_WORDS) -> DataFrame:
    """Add `postal_code` with the raw text of the address's first postal field."""
    address = nested_fields(places, ADDRESS_KEY, words)
    return places.withColumn("postal_code", address.text("postal"))


def with_coordinates(places: DataFrame, words: RoleKeywords = ROLE_WORDS) -> DataFrame:
    """Add numeric `lat` and `lon`, keeping the source only where its fields aren't recognised.

    Both fields are required: if either is missing, both `lat` and `lon` are null.
    """
    source_col = find_column(places, COORDINATES_KEY)
    coords = nested_fields(places, COORDINATES_KEY, words)
    axes = {"lat": "latitude", "lon": "longitude"}
    if isinstance(coords, StructFields):
        if not all(coords.first_name(role) for role in axes.values()):
            return places.withColumns(
                {name: F.lit(None).cast("double") for name in axes}
            )
        coord_cols = {name: coords.number(role) for name, role in axes.items()}
        return places.withColumns(coord_cols).drop(source_col)
    key_cols = {f"_{name}_key": coords.first_key(role) for name, role in axes.items()}
    is_resolved = F.isnotnull("_lat_key") & F.isnotnull("_lon_key")
    coord_cols = {
        name: F.when(is_resolved, parse_double(coords.get(F.col(key))))
        for name, key in zip(axes, key_cols, strict=True)
    }
    return (
        places.withColumns(key_cols)
        .withColumns(
            {**coord_cols, source_col: F.when(~is_resolved, exact_column(source_col))}
        )
        .drop(*key_cols)
    )


def with_services(places: DataFrame) -> DataFrame:
    """Replace the raw service list with the place's deduplicated set of services."""
    source_col = find_column(places, SERVICES_KEY)
    is_array = source_col and isinstance(places.schema[source_col].dataType, ArrayType)
    service_names = (exact_column(source_col) if is_array else F.lit(None)).cast(
        "array<string>"
    )
    return places.withColumn(SERVICES, service_set(service_names)).drop(
        source_col or SERVICES_KEY
    )


def derive(
    places: DataFrame, provinces: Provinces, words: RoleKeywords = ROLE_WORDS
) -> DataFrame:
    """Apply all transformations in this module. No rows are dropped."""
    return (
        places.transform(drop_opening_hours)
        .transform(with_postal_code, words)
        .transform(provinces.attach, "postal_code")
        .transform(with_coordinates, words)
        .transform(with_services)
    )
