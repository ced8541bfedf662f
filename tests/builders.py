"""Builders for small test tables. All names, addresses and phone numbers are fictional."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.sources.tables import SCHEMAS

# Maps each file name to its lines, given as raw text or as dicts to serialize as JSON.
Files = Mapping[str, Iterable[str | dict]]


def at(month: int, day: int = 1, hour: int = 0, second: int = 0) -> datetime:
    return datetime(2024, month, day, hour, 0, second, tzinfo=UTC)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def place(place_id: int | None, brand: str = "clp", **values) -> dict:
    """Build a register row. Pass address fields, `lat` and `lon` as flat keyword arguments."""
    address_fields = ("city", "house_number", "phone_number", "postal", "street_name")
    address = {name: values.pop(name) for name in address_fields if name in values}
    axes = {"latitude": "lat", "longitude": "lon"}
    coordinates = {
        axis: values.pop(name) for axis, name in axes.items() if name in values
    }
    structs = {"address": address or None, "geo_coordinates": coordinates or None}
    return {"place_id": place_id, "brand": brand, **structs, **values}


def update(
    update_id: int, place_id: int | None, changed_at: datetime | None, **values
) -> dict:
    defaults = {
        "changed_at": changed_at,
        "received_at": changed_at or at(1),
        "is_removed": False,
    }
    return {"update_id": update_id, **defaults, **place(place_id, **values)}


def places(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS["places"], rows)


def updates(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS["place_updates"], rows)


def _as_text(line: str | dict) -> str:
    return line if isinstance(line, str) else json.dumps(line)


def line_rows(
    files: Files, delivered_at: datetime = at(1), first_id: int = 1
) -> list[tuple]:
    file_lines = (
        (name, _as_text(line)) for name, content in files.items() for line in content
    )
    return [
        (n, name, delivered_at, text)
        for n, (name, text) in enumerate(file_lines, first_id)
    ]


def lines(spark: SparkSession, files: Files, **kwargs) -> DataFrame:
    return make_df(spark, SCHEMAS["place_lines"], line_rows(files, **kwargs))


def write_files(folder: Path, files: Files) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_text("\n".join(map(_as_text, content)), encoding="utf-8")
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as values if one column is given, sorted by their string form."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted((row[0] if len(columns) == 1 else row for row in rows), key=str)


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres, using the chord between two unit vectors."""

    def to_unit_vector(position: tuple[float, float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def collect_groups(
    df: DataFrame, member_column: str, label_column: str
) -> set[frozenset]:
    groups: dict = {}
    for member, label in df.select(member_column, label_column).collect():
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))
