"""Tests for merging files with different schemas into one table. Addresses are synthetic."""

from pyspark.sql.types import DataType

from placeloom.operators.layout import FIELD, text_column
from placeloom.plans.combined import build_text_table, build_typed_table
from tests.builders import lines, collect_sorted

LINEAGE_COLUMNS = ("line_id", "file_name", "delivered_at", "brand")


def typed(spark, output_dir, files):
    return (
        build_typed_table(lines(spark, files), str(output_dir))
        .sort("line_id")
        .drop(*LINEAGE_COLUMNS)
    )


def test_consistently_typed_records_round_trip(spark, tmp_path):
    records = [
        {
            "address": {"unit.number": n, "zip": "0100"},
            "hours": [{"day": n, "open": True}, None],
            "id": 2**60 // 4 + n,
            "lat": 50.25,
            "note": None,
        }
        for n in range(3)
    ]
    df = typed(
        spark, tmp_path, {"clp-1.json": records[:1], "dats-1.json": [*records[1:], "{"]}
    )
    assert df.toArrow().to_pylist() == records


def test_conflicting_types_widen_without_data_loss(spark, tmp_path):
    baseline = {"address": {"zip": 1000}, "on": True, "partners": [7], "size": 1}
    drifted = {
        "address": "Mill Lane",
        "on": "Y",
        "partners": "Post",
        "size": 1.5,
        "Size": 10**30,
    }
    df = typed(
        spark, tmp_path, {"clp-1.json": [baseline], "dats-1.json": [drifted, {}]}
    )

    assert [list(row.values()) for row in df.toArrow().to_pylist()] == [
        [None, {"zip": 1000, "_text": None}, "true", ["7"], 1.0],
        [str(10**30), {"zip": None, "_text": "Mill Lane"}, "Y", ["Post"], 1.5],
        [None] * 5,
    ]
    schemas_df = spark.read.parquet(str(tmp_path / "file_schemas.parquet"))
    assert collect_sorted(schemas_df, "brand", "file_schema") == [
        (
            "clp",
            "struct<address:struct<zip:bigint>,on:boolean,partners:array<bigint>,size:bigint>",
        ),
        (
            "dats",
            "struct<Size:string,address:string,on:string,partners:string,size:double>",
        ),
    ]


def test_infers_deeply_nested_types_and_writes_valid_ddl(spark, tmp_path):
    record = {"a": [{"b": [{"c.`d": {"é f": [{"": 2**63 - 1}]}}]}]}
    df = typed(spark, tmp_path, {"clp-1.json": [record]})
    (ddl,) = collect_sorted(
        spark.read.parquet(str(tmp_path / "file_schemas.parquet")), "file_schema"
    )
    innermost = df.toArrow().to_pylist()[0]["a"][0]["b"][0]["c.`d"]["é f"][0]
    assert list(innermost.values()) == [2**63 - 1]
    assert DataType.fromDDL(ddl).simpleString() == (
        "struct<a:array<struct<b:array<struct<c.`d:struct<é f:array<struct<:bigint>>>>>>>>"
    )


def test_ambiguous_keys_map_to_distinct_string_columns(spark, tmp_path):
    record = {"name": "a", "Name": "b", "brand": "c", "": "d", "x.`y`": "e"}
    df = build_text_table(
        lines(spark, {"clp-1.json": [record]}), str(tmp_path / "table")
    )
    result_df = df.select("brand", *(text_column(df, FIELD, key) for key in record))
    assert collect_sorted(result_df) == [("clp", *record.values())]
