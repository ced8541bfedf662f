"""Single-pass inference of typed, nested schemas, per file and across all files.

Spark's built-in inference either runs one job per file or, across all files, falls back to string
as soon as one value has a conflicting type. It also can't store keys that differ only in case.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.json_values import JsonValue
from placeloom.functions.names import ColumnNamer
from placeloom.operators.type_widening import WideType, widen
from placeloom.runtime.workspace import checkpoint
from placeloom.sources.records import RECORD

# Struct field that preserves non-object values as text.
FALLBACK_TEXT_FIELD = "_text"

_INITIAL_DEPTH = 4


def count_kinds_by_path(records: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Count values per file, `path` and `kind`, excluding the top-level keys in `without`.

    Deep nesting is rare. If a pass finds containers at the depth limit, it reruns at twice the depth.
    """
    max_depth = _INITIAL_DEPTH
    while True:
        kind_counts = checkpoint(
            _count_kinds_to_depth(records, without, range(1, max_depth + 1))
        )
        is_unexpanded = (F.size("path") == max_depth) & F.col("kind").isin(
            "object", "array"
        )
        if kind_counts.where(is_unexpanded).isEmpty():
            return kind_counts
        max_depth *= 2


def _count_kinds_to_depth(
    records: DataFrame, without: Sequence[str], depths: range
) -> DataFrame:
    """Explode records level by level into one row per leaf value, then count kinds per path.

    A container is counted only in its first row. Levels are unpivoted into separate rows only
    after aggregation.
    """
    members = F.explode(RECORD.members()).alias("step_1", "value")
    df = records.select("brand", "file_name", members).where(
        ~F.col("step_1").isin(list(without))
    )
    for depth in depths:
        df = df.withColumn(f"kind_{depth}", _detailed_kind(JsonValue("value")))
        if depth < depths[-1]:
            df = _explode_level(df, depth + 1)

    def count_at_depth(depth: int) -> Column:
        nested_positions = (F.col(f"nth_{level}") for level in depths if level > depth)
        return F.count_if(sum(nested_positions, F.lit(0)) == 0).alias(f"count_{depth}")

    def build_level_struct(depth: int) -> Column:
        path = F.array(*(f"step_{level}" for level in depths if level <= depth))
        fields = (F.col(f"{name}_{depth}").alias(name) for name in ("kind", "count"))
        return F.struct(path.alias("path"), *fields)

    level_cols = [f"{name}_{depth}" for depth in depths for name in ("step", "kind")]
    return (
        df.groupBy("brand", "file_name", *level_cols)
        .agg(*map(count_at_depth, depths))
        .select(
            "brand", "file_name", F.inline(F.array(*map(build_level_struct, depths)))
        )
        .dropna(subset="kind")
        .groupBy("brand", "file_name", "path", "kind")
        .agg(F.sum("count").alias("count"))
    )


def _explode_level(df: DataFrame, depth: int) -> DataFrame:
    """Explode `value` into one row per member or element, or a single null if it has none."""
    value = JsonValue("value")
    pos_col = f"nth_{depth}"
    children = F.posexplode_outer(F.coalesce(F.map_values("members"), value.elements()))
    return (
        df.withColumn("members", value.members())
        .select("*", children.alias(pos_col, "inner"))
        .withColumn(f"step_{depth}", F.get(F.map_keys("members"), F.col(pos_col)))
        .withColumns({"value": F.col("inner"), pos_col: F.coalesce(pos_col, F.lit(0))})
        .drop("members", "inner")
    )


def _detailed_kind(value: JsonValue) -> Column:
    """Return the JSON kind, classifying numbers by the types that can hold them losslessly."""
    number_text = value.text()
    number_kind = (
        F.when(number_text.rlike(r"^-?[0-9]{1,15}\z"), "integer")
        .when(number_text.rlike("[.eE]"), "decimal")
        .when(number_text.try_cast("bigint").isNotNull(), "long_integer")
        .otherwise("string")
    )
    return value.kind(number_as=number_kind)


def infer_record_type(kind_counts: DataFrame, strict: bool = False) -> WideType:
    """Infer a record type that fits every file in `kind_counts`. See `widen` for `strict`."""
    totals = kind_counts.groupBy("path", "kind").sum("count").collect()
    return widen([([], "object", 1), *totals], strict)


def file_schemas(kind_counts: DataFrame) -> DataFrame:
    """Infer a schema string for each file independently."""

    @F.pandas_udf("string")
    def infer_schema(counts_by_file: pd.Series) -> pd.Series:
        return counts_by_file.map(
            lambda counts: str(
                widen([([], "object", 1), *(tuple(row.values()) for row in counts)])
            )
        )

    return (
        kind_counts.groupBy("file_name", "brand")
        .agg(F.collect_list(F.struct("path", "kind", "count")).alias("found"))
        .select("file_name", "brand", infer_schema("found").alias("file_schema"))
    )


def to_typed_records(records: DataFrame, record_type: WideType) -> DataFrame:
    """Replace the `record` column with one typed column per top-level key."""
    other_cols = [name for name in records.columns if name != "record"]
    return records.select(
        *other_cols, *_cast_members(RECORD, record_type, ColumnNamer(other_cols))
    )


def _cast_members(
    value: JsonValue, struct_type: WideType, namer: ColumnNamer
) -> list[Column]:
    members = struct_type.members.items()
    return [
        cast_value(value[key], member_type).alias(namer(key))
        for key, member_type in members
    ]


def cast_value(value: JsonValue, target_type: WideType) -> Column:
    """Cast a JSON value to its inferred type."""
    if target_type.kind not in ("array", "struct"):
        return value.text().cast(target_type.kind)
    is_not_null = value.exists() & ~value.is_null()
    if target_type.kind == "array":
        elements = F.coalesce(
            value.elements(), F.when(is_not_null, F.array(value.cast("variant")))
        )
        return F.transform(
            elements, lambda item: cast_value(JsonValue(item), target_type.element)
        )
    fields = _cast_members(value, target_type, ColumnNamer([FALLBACK_TEXT_FIELD]))
    if target_type.has_strays:
        fields.append(
            F.when(~value.is_object(), value.text()).alias(FALLBACK_TEXT_FIELD)
        )
    return F.when(value.is_object() | is_not_null, F.struct(*fields))
