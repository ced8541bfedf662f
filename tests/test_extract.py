"""Tests for extracting typed records from files. Addresses and malformed lines are synthetic."""

import json

import pytest

from placeloom import NothingLoadedError, read_lines, run_extract
from placeloom.operators.extract import union_by_name, extract
from placeloom.plans import screening
from placeloom.sources.folder import list_files
from tests.builders import make_df, lines, collect_sorted, write_files


def extract_column_values(spark, column, *records):
    df = run_extract(lines(spark, {"clp-a.json": records}))
    return [row.asDict(recursive=True)[column] for row in df.sort("line_id").collect()]


def test_normalizes_partners_to_arrays(spark):
    inputs = [["a", None, "a", ""], [7, 1.5], "a", 7, [], None, [{"id": 1}], '["a"]']
    actual = extract_column_values(
        spark, "sellingPartners", {}, *({"sellingPartners": v} for v in inputs)
    )
    assert actual == [
        *(
            [],
            ["a", None, "a", ""],
            ["7", "1.5"],
            ["a"],
            ["7"],
            [],
            None,
            ['{"id":1}'],
            ['["a"]'],
        )
    ]


def test_normalizes_closures_to_struct_arrays(spark):
    mixed = [
        {"from": "a", "till": "b", "why": "c"},
        {"from": 1},
        "x",
        '{"from":"y"}',
        None,
        7,
    ]
    records = (
        {"temporaryClosures": value}
        for value in (mixed, "2024-01-01", {"from": "a"}, None)
    )
    bounds = [
        ("a", "b"),
        ("1", None),
        ("x", None),
        ('{"from":"y"}', None),
        *[(None, None)] * 2,
    ]
    structs = [{"from": start, "till": end} for start, end in bounds]
    assert extract_column_values(spark, "temporaryClosures", {}, *records) == [
        [],
        structs,
        [],
        [],
        None,
    ]


def test_preserves_values_under_type_drift(spark):
    records = (
        {"address": {"postal": value}} for value in (1000, "B-1000", 1000.0, True)
    )
    addresses = extract_column_values(spark, "address", *records)
    assert [address["postal"] for address in addresses] == [
        "1000",
        "B-1000",
        "1000.0",
        "true",
    ]


def test_known_key_with_different_case_goes_to_other_fields(spark):
    record = {"TemporaryClosures": ["a"], "x": None}
    assert extract_column_values(spark, "other_fields", record) == [
        {"TemporaryClosures": '["a"]', "x": None}
    ]


def test_extract_fails_if_nothing_loads(spark):
    with pytest.raises(NothingLoadedError):
        run_extract(
            lines(spark, {"clp-a.json": ["[1]", ""], "dats-a.json": [{}]}), "clp"
        )


def test_union_by_name_merges_nested_schemas(spark):
    left_df = make_df(
        spark, "id int, address struct<zip: string>", [(1, {"zip": "1000"})]
    )
    right_df = make_df(
        spark, "address struct<city: string>, note string", [({"city": "A"}, "n")]
    )
    actual = collect_sorted(
        union_by_name([left_df, right_df]), "id", "address.zip", "address.city", "note"
    )
    assert actual == [(1, "1000", None, None), (None, None, "A", "n")]


def test_reads_only_files_of_selected_brands(spark, tmp_path):
    expected = ["clp-a b+c%20é.json", "dats-1.json"]
    excluded = ["okay-1.json", "CLP-1.json", "clp-1.json.tmp", "notes.txt"]
    folder = write_files(tmp_path, dict.fromkeys(expected + excluded, [{}]))
    assert (
        collect_sorted(read_lines(spark, folder, ["clp", "dats"]), "file_name")
        == expected
    )
    assert (
        collect_sorted(list_files(spark, folder, ["clp", "dats"]), "file_name")
        == expected
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_file_name_filter_prunes_files(spark, tmp_path, multi_line):
    folder = write_files(tmp_path, {"clp-a b.json": [{}], "clp-gone.json": [{}]})
    filtered_df = read_lines(spark, folder, multi_line=multi_line).filter(
        "file_name IN ('clp-a b.json')"
    )
    lenient_df = read_lines(spark, folder, skip_unreadable=True)
    (tmp_path / "clp-gone.json").unlink()
    assert (
        collect_sorted(filtered_df, "file_name")
        == collect_sorted(lenient_df, "file_name")
        == ["clp-a b.json"]
    )


def test_document_is_loaded_or_quarantined_in_full(spark, tmp_path):
    pretty_json = json.dumps([{"n": 1}, 7, "{}", {"n": 2}], indent=2).replace(
        "\n", "\r\n"
    )
    files = {
        "clp-array.json": [pretty_json],
        "clp-marked.json": ['﻿{\n"n": 3.0\n}'],
        "clp-cut.json": [pretty_json[:-3]],
        "clp-none.json": ["[]"],
        "clp-empty.json": [],
    }
    lines_df = read_lines(spark, write_files(tmp_path / "in", files), multi_line=True)
    accepted_df, quarantined_df = screening.split_lines(lines_df, str(tmp_path / "out"))
    assert collect_sorted(accepted_df, "file_name", "record_no", "line_text") == [
        ("clp-array.json", 1, '{"n":1}'),
        ("clp-array.json", 2, '{"n":2}'),
        ("clp-marked.json", 1, '{"n":3.0}'),
    ]
    assert collect_sorted(quarantined_df, "file_name", "line_text") == [
        ("clp-cut.json", pretty_json[:-3])
    ]


def test_screening_quarantines_only_malformed_documents(spark, tmp_path):
    files = {
        "clp-array.json": '[\n{"n": 1}, 7, "{}",\r\n{"n": [2]}\n]',
        "dats-object.json": '{\n"n": 3.0\n}',
        "clp-cut.json": '[{"n": 4}, {"n"',
        "clp-none.json": "[]",
        "clp-empty.json": "",
        "stray.json": "{cut",
    }
    documents_df = make_df(spark, "file_name string, file_text string", files.items())
    accepted_df, _ = screening.screen_documents(documents_df, str(tmp_path / "out"))
    assert collect_sorted(
        extract(accepted_df), "brand", "record_no", "other_fields.n"
    ) == [
        ("clp", 1, "1"),
        ("clp", 2, "[2]"),
        ("dats", 1, "3.0"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(quarantined_df, "file_name", "file_text") == [
        ("clp-cut.json", files["clp-cut.json"])
    ]


def test_strict_extract_skips_files_and_brands(spark, tmp_path, caplog):
    files = {
        "clp-good.json": [
            {"sellingPartners": ["a"]},
            {"sellingPartners": None},
            "{cut",
        ],
        "clp-scalar.json": [{"sellingPartners": ["a"]}, {"sellingPartners": "a"}],
        "dats-null.json": [{"sellingPartners": None}, {}],
    }
    file_status_df = screening.extract_strictly(
        lines(spark, files), str(tmp_path / "all")
    )
    assert collect_sorted(file_status_df, "file_name", "verdict", "loaded_rows") == [
        ("clp-good.json", "loaded", 2),
        ("clp-scalar.json", "partners_not_list", 0),
        ("dats-null.json", "partners_all_null", 0),
    ]
    assert "Skipping dats" in caplog.text
    with pytest.raises(NothingLoadedError):
        screening.extract_strictly(lines(spark, files), str(tmp_path / "one"), ["dats"])
