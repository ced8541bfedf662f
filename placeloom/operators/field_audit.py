"""Audit how field name patterns match each raw record, to trace values to their source keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.fields import has_role, nested_fields
from placeloom.functions.text import is_integer, mask
from placeloom.operators.extract import COORDINATES_TEXT
from placeloom.operators.provinces import Provinces
from placeloom.operators.transform import with_coordinates, with_postal_code
from placeloom.settings import ADDRESS_KEY, COORDINATES_KEY, MASKED_ROLES

ROLES_BY_PARENT = {
    ADDRESS_KEY: ("postal", "house", "street"),
    COORDINATES_KEY: ("latitude", "longitude"),
}
NO_ROLE = "none"


def postal_resolution(extracted: DataFrame, provinces: Provinces) -> DataFrame:
    """Return each record's postal key, code and province, and which lookup step failed, if any."""
    address = nested_fields(extracted, ADDRESS_KEY)
    candidates = F.array_compact(
        F.transform(address.keys("postal"), lambda k: address.column[k])
    )
    outcome = (
        F.when(address.column.isNull(), "no_address")
        .when(F.isnull("postal_key"), "no_key")
        .when(F.isnull("postal_code"), "no_value")
        .when(~is_integer(F.col("postal_code")), "not_integer")
        .when(F.isnull("province"), "out_of_range")
        .otherwise("ok")
    )
    return (
        provinces.attach(with_postal_code(extracted), "postal_code")
        .withColumn("postal_key", address.first_key("postal"))
        .select(
            "line_id",
            "brand",
            "postal_key",
            "postal_code",
            "province",
            outcome.alias("outcome"),
            (F.size(F.array_distinct(candidates)) > 1)
            .eqNullSafe(True)
            .alias("has_conflict"),
        )
    )


def coordinate_resolution(extracted: DataFrame) -> DataFrame:
    """Return each record's coordinate keys and parsed values, and whether the original was kept."""
    coordinates = nested_fields(extracted, COORDINATES_KEY)
    key_columns = {
        "lat_key": coordinates.first_key("latitude"),
        "lon_key": coordinates.first_key("longitude"),
    }
    original_kept = F.isnotnull(COORDINATES_KEY) | F.isnotnull(COORDINATES_TEXT)
    return with_coordinates(extracted.withColumns(key_columns)).select(
        "line_id",
        "brand",
        *key_columns,
        "lat",
        "lon",
        original_kept.alias("original_kept")
    )


def masked_address_fields(extracted: DataFrame) -> DataFrame:
    """Return one row per record and house or street key, with the public dataset's masked value."""
    address = nested_fields(extracted, ADDRESS_KEY)
    key = F.col("field_key")
    return extracted.withColumn(
        "field_key", F.explode(address.keys(*MASKED_ROLES))
    ).select(
        "line_id",
        key,
        "brand",
        has_role(key, "house").alias("is_house"),
        has_role(key, "street").alias("is_street"),
        mask(address.column[key]).alias("masked_value"),
    )


def roles_of_key(parent: Column, key: Column) -> Column:
    """Return the roles whose name patterns match an address or coordinates key."""
    roles = [
        F.when((parent == name) & has_role(key, role), role)
        for name, parent_roles in ROLES_BY_PARENT.items()
        for role in parent_roles
    ]
    return F.array_compact(F.array(*roles))


def role_usage(extracted: DataFrame) -> DataFrame:
    """Count, per brand, key and role, the records that have the key and those where it is chosen.

    The choice depends only on an object's key set, so records are pre-aggregated by key set and
    the patterns are applied only to the few distinct sets.
    """
    parent = F.col("parent_key")
    key = F.col("field_key")
    role = F.col("field_role")
    key_sets = [
        F.struct(
            F.lit(name).alias("parent_key"),
            F.sort_array(F.map_keys(name)).alias("keys"),
        )
        for name in ROLES_BY_PARENT
    ]
    candidate_keys = F.filter(
        "keys", lambda k: F.array_contains(roles_of_key(parent, k), role)
    )
    is_chosen = role.isin(*MASKED_ROLES) | (F.array_min(candidate_keys) == key)
    return (
        extracted.select("brand", F.inline(F.array(*key_sets)))
        .groupBy("brand", "parent_key", "keys")
        .count()
        .withColumn("field_key", F.explode("keys"))
        .withColumn("field_role", F.explode_outer(roles_of_key(parent, key)))
        .withColumn("chosen", F.when(is_chosen, F.col("count")).otherwise(0))
        .fillna({"field_role": NO_ROLE})
        .groupBy("brand", "parent_key", "field_key", "field_role")
        .agg(
            F.sum("count").alias("record_count"), F.sum("chosen").alias("chosen_count")
        )
    )
