"""Infer the roles of unrecognised keys from their values to help extend the name patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.operators.field_audit import NO_ROLE, ROLES_BY_PARENT, roles_of_key
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint_with_count

# Street names are indistinguishable from other text, so that role is recognised but not suggested.
_SUGGESTIBLE_ROLES = ("postal", "house", "latitude", "longitude")

_MIN_SIMILARITY = 0.5
_MIN_VALUES = 5
_MAX_SHAPE_LENGTH = 8
_KEY = ["parent_key", "field_key"]


def value_shape(text: Column) -> Column:
    """Reduce a value to a shape pattern such as `9999`, `99a` or `a`, discarding its content.

    Small decimals keep their integer part, which distinguishes latitudes from longitudes.
    """
    whole_degrees = F.regexp_extract(text, r"^ *(-?[0-9]{1,3})[.,][0-9]+ *\z", 1)
    collapsed_words = F.regexp_replace(F.trim(text), r"\p{L}[\p{L}\p{M} '-]*+", "a")
    shape = F.regexp_replace(
        F.regexp_replace(collapsed_words, "[0-9]", "9"), "[^a9]++", "_"
    )
    return (
        F.when(whole_degrees != "", F.concat(whole_degrees, F.lit(".")))
        .when(F.length(shape) > _MAX_SHAPE_LENGTH, "long")
        .otherwise(shape)
    )


def infer_field_roles(extracted_df: DataFrame) -> DataFrame:
    """Return one row per address or coordinate key, with the role inferred from its values.

    Each role's distribution of value shapes is estimated from keys that match the name patterns.
    `similarity` is the overlap between a key's distribution and the role's. A recognised key is
    excluded from its role's distribution, so agreement with its name is a leave-one-out check.

    `advice` is 'add_to_pattern' for an unrecognised key that matches a role, 'confirmed' or
    'doubtful' for a recognised key, 'too_few_values' if the sample is too small, otherwise 'none'.
    """
    values_df = (
        extracted_df.unpivot([], list(ROLES_BY_PARENT), "parent_key", "members")
        .select("parent_key", F.explode("members").alias("field_key", "text"))
        .filter(F.trim("text") != "")
    )
    shapes_df, shape_count = checkpoint_with_count(
        values_df.groupBy(*_KEY, value_shape(F.col("text")).alias("shape"))
        .agg(F.count("*").alias("own"))
        .withColumn("value_count", F.sum("own").over(Window.partitionBy(*_KEY)))
        .withColumn("name_roles", roles_of_key(F.col("parent_key"), F.col("field_key")))
    )
    role_profiles_df = (
        shapes_df.withColumn("role", F.explode("name_roles"))
        .groupBy("parent_key", "role", "shape")
        .agg(F.sum("own").alias("of_role"))
        .withColumn("role_count", F.sum("of_role").over(Window.partitionBy("role")))
    )

    in_role = F.array_contains("name_roles", F.col("role")).cast("int")
    role_share = F.try_divide(
        F.col("of_role") - in_role * F.col("own"),
        F.col("role_count") - in_role * F.col("value_count"),
    )
    overlap = F.least(
        F.col("own") / F.col("value_count"), F.coalesce(role_share, F.lit(0.0))
    )
    group_cols = [*_KEY, "value_count", "name_roles"]
    joined_df = lookup_join(
        shapes_df,
        role_profiles_df,
        ["parent_key", "shape"],
        spread_by="field_key",
        how="left",
        lookup_rows=shape_count * max(map(len, ROLES_BY_PARENT.values())),
    )
    best_match = F.max(F.struct("similarity", "role"))
    learned_role = F.when(
        best_match["similarity"] >= _MIN_SIMILARITY, best_match["role"]
    ).otherwise(NO_ROLE)
    return (
        joined_df.groupBy(*group_cols, "role")
        .agg(F.sum(overlap).alias("similarity"))
        .groupBy(*group_cols)
        .agg(
            learned_role.alias("learned_role"),
            best_match["similarity"].alias("similarity"),
        )
        .withColumn("advice", _role_recommendation())
    )


def _role_recommendation() -> Column:
    learned_role = F.col("learned_role")
    return (
        F.when(F.col("value_count") < _MIN_VALUES, "too_few_values")
        .when(F.array_contains("name_roles", learned_role), "confirmed")
        .when(F.size("name_roles") > 0, "doubtful")
        .when(learned_role.isin(*_SUGGESTIBLE_ROLES), "add_to_pattern")
        .otherwise("none")
    )
