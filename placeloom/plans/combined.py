"""Combine all brands' records into one table with a string or typed column per key."""

from functools import partial

from pyspark.sql import DataFrame

from placeloom.operators import schema_inference
from placeloom.operators.extract import OTHER_FIELDS, field_texts
from placeloom.operators.layout import Layout
from placeloom.runtime.session import write_concurrently
from placeloom.runtime.workspace import cached, store_table
from placeloom.sources.records import records


def build_text_table(lines: DataFrame, path: str) -> DataFrame:
    """Write a new table with every field as a string, so no values are lost to type drift."""
    narrow_df = records(lines).withColumn(OTHER_FIELDS, field_texts()).drop("record")
    with cached(narrow_df):
        return store_table(Layout.discover(narrow_df).apply(narrow_df), path)


def build_typed_table(lines: DataFrame, folder: str) -> DataFrame:
    """Write the per-file schemas and the typed table to a new folder, and return the table."""
    parsed = records(lines)
    kinds = schema_inference.count_kinds_by_path(parsed)
    record_type = schema_inference.infer_record_type(kinds)
    typed = schema_inference.to_typed_records(parsed, record_type)
    path = f"{folder}/places.parquet"
    write_concurrently(
        lines.sparkSession,
        partial(
            store_table,
            schema_inference.file_schemas(kinds),
            f"{folder}/file_schemas.parquet",
        ),
        partial(typed.write.parquet, path, compression="snappy"),
    )
    return lines.sparkSession.read.schema(typed.schema).parquet(path)
