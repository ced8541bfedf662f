"""Cast columns to declared types for consumers that need numbers and structs instead of text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, MapType, StringType, StructField

from placeloom.functions.fields import exact_column


def with_declared_types(places: DataFrame, sql_types: Mapping[str, str]) -> DataFrame:
    """Cast the columns named in `sql_types`, if present. Values that fail to cast become null."""
    if not sql_types:
        return places
    return places.select(
        *(_cast_field(field, sql_types.get(field.name)) for field in places.schema)
    )


def _cast_field(field: StructField, sql_type: str | None) -> Column:
    column = exact_column(field.name)
    if sql_type is None:
        return column
    target_type = DataType.fromDDL(sql_type)
    if isinstance(field.dataType, MapType):
        column = F.to_variant_object(column)
    elif isinstance(field.dataType, StringType) and not isinstance(
        target_type, AtomicType
    ):
        column = F.try_parse_json(column)
    return column.try_cast(target_type).alias(field.name, metadata=field.metadata)
