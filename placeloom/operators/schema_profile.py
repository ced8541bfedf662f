"""Schema profiling: the fields in each file, their JSON kinds, and schema drift between files.

A field is either a top-level key (with an empty `parent_key`) or a key directly inside a top-level
object.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeloom.functions.json_values import JsonValue
from placeloom.operators.sequences import OrderedGroups, apply_to_ordered_groups
from placeloom.operators.skew import lookup_join
from placeloom.runtime.workspace import checkpoint
from placeloom.sources.records import RECORD

_FIELD_KEY = ["parent_key", "field_key"]


def kinds_by_file(records: DataFrame) -> DataFrame:
    """Return the record count and first delivery time per file, field and kind.

    Empty records have a null field.
    """

    def build_field(parent: Column, key_col: str, value_col: str) -> Column:
        kind = JsonValue(value_col).kind().alias("json_kind")
        return F.struct(
            parent.alias("parent_key"), F.col(key_col).alias("field_key"), kind
        )

    # An object explodes into one row per key, so count the object itself only in the first row.
    outer = build_field(F.lit(""), "key", "value")
    inner = build_field(F.col("key"), "inner_key", "inner_value")
    fields = F.when(F.isnull("nth"), F.array(outer)).when(
        F.col("nth") == 0, F.array(outer, inner)
    )
    inner_members = F.posexplode_outer(JsonValue("value").members())
    metadata_cols = ["brand", "file_name", "delivered_at"]
    return (
        records.select(*metadata_cols, F.explode_outer(RECORD.members()))
        .select("*", inner_members.alias("nth", "inner_key", "inner_value"))
        .select(*metadata_cols, F.inline(fields.otherwise(F.array(inner))))
        .groupBy("brand", "file_name", *_FIELD_KEY, "json_kind")
        .agg(
            F.count("*").alias("record_count"),
            F.min("delivered_at").alias("first_delivered"),
        )
    )


def field_catalog(records: DataFrame) -> DataFrame:
    """Return one row per field and JSON kind, flagging fields with conflicting kinds."""
    kind_count = F.count_if(F.col("json_kind") != "null").over(
        Window.partitionBy(*_FIELD_KEY)
    )
    return (
        kinds_by_file(records)
        .dropna(subset="field_key")
        .groupBy(*_FIELD_KEY, "json_kind")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.count("*").alias("file_count"),
            F.size(F.collect_set("brand")).alias("brand_count"),
            F.min("first_delivered").alias("first_delivered"),
        )
        .withColumn("is_conflicting", kind_count > 1)
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Find the fields each file adds, drops or retypes relative to its brand's previous file.

    Each file's kinds are emitted twice: as the new side of its own comparison and as the old side
    of the next file's. A single aggregation then combines both sides.
    """
    kinds = checkpoint(kinds_by_file(records))
    files = kinds.groupBy("brand", "file_name").agg(
        F.min("first_delivered").alias("arrived")
    )
    adjacent = apply_to_ordered_groups(
        files, "brand", ["arrived", "file_name"], _with_adjacent_files
    )

    def build_side(old_file_col: str, new_file_col: str, side: str) -> Column:
        return F.struct(
            F.col(new_file_col).alias("file_name"),
            F.col(old_file_col).alias("previous_file"),
            F.lit(side).alias("side"),
        )

    def collect_kinds(side: str) -> Column:
        side_kinds = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("json_kind")))
        )
        return F.nullif(F.array_join(side_kinds, ","), F.lit("")).alias(f"{side}_kinds")

    sides = [
        build_side("before", "file_name", "new"),
        build_side("file_name", "after", "old"),
    ]
    old, new = F.col("old_kinds"), F.col("new_kinds")
    drift = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("retyped")
    )
    non_null_kinds = kinds.filter(F.col("json_kind") != "null")
    return (
        lookup_join(
            non_null_kinds, adjacent, ["brand", "file_name"], spread_by="field_key"
        )
        .select("brand", *_FIELD_KEY, "json_kind", F.inline(F.array(*sides)))
        .dropna(subset=["file_name", "previous_file"])
        .groupBy("file_name", *_FIELD_KEY, "brand", "previous_file")
        .agg(collect_kinds("old"), collect_kinds("new"))
        .filter(~old.eqNullSafe(new))
        .withColumn("drift", drift)
    )


def _with_adjacent_files(files: DataFrame, groups: OrderedGroups) -> DataFrame:
    return groups.scan(
        files, previous={"before": "file_name"}, following={"after": "file_name"}
    )
