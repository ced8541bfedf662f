"""End-to-end ETL tests using files on disk. Addresses and malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placeloom import EtlOptions, resume, run_etl, run_lines
from placeloom.errors import (
    BrandSelectionError,
    DatasetsOutOfSyncError,
    NothingLoadedError,
)
from placeloom.operators.layout import (
    FIELD,
    SERVICE,
    columns_of_kind,
    flagged_services,
    text_column,
)
from placeloom.plans.etl import RunReport
from placeloom.runtime.filesystem import Location
from tests.builders import lines, collect_sorted, write_files

SHOP = {
    "placeId": 1,
    "address": {"zipCode": 9000, "streetName": "Mill Lane", "houseNumber": "7"},
    "geoCoordinates": {"latitude": 51.05, "longitude": "3.72"},
    "handoverServices": ["Locker", "pickup"],
    "sellingPartners": [12],
    "temporaryClosures": ["2024-03-01"],
    "placeSearchOpeningHours": "mon-sat",
}
STATION = {"placeId": "S2", "address": {"road": "Ring"}, "sellingPartners": "Fuel Co"}


class Stop(Exception):
    pass


def stop(dataset):
    if dataset == "sensitive":
        raise Stop


def test_etl_writes_both_datasets_and_returns_report(spark, tmp_path, store):
    files = {
        "clp-1.json": [SHOP, "", '{"cut'],
        "dats-1.json": [STATION],
        "okay-1.json": [SHOP],
    }
    run = run_etl(
        spark, "clp, dats", write_files(tmp_path / "in", files), store.root.path
    )

    assert run.report == RunReport(
        total=2,
        missing_postal=1,
        missing_coordinates=1,
        by_brand={"clp": 1, "dats": 1},
        by_province={"Oost-Vlaanderen": 1, "Unknown": 1},
        by_service={"locker": 1, "pickup": 1},
        bad_lines_by_brand={"clp": 1},
        by_notice={
            "partners_converted": 2,
            "closures_converted": 1,
            "postal_key_missing": 1,
        },
    )
    common_fields = {
        **{
            "brand": "clp",
            "brand_data": "clp",
            "file_name": "clp-1.json",
            "placeId": "1",
        },
        **{
            "postal_code": "9000",
            "province": "Oost-Vlaanderen",
            "lat": 51.05,
            "lon": 3.72,
        },
        **{"has_handoverServices": 1, "has_locker": 1, "has_pickup": 1, "road": None},
        **{"geoCoordinates": None, "coordinates_text": None, "sellingPartners": ["12"]},
        "temporaryClosures": [{"from": "2024-03-01", "till": None}],
        "notices": ["partners_converted", "closures_converted"],
    }
    public_row, sensitive_row = (
        dataset.read(["clp"])
        .drop("delivered_at", "line_id")
        .first()
        .asDict(recursive=True)
        for dataset in (store.public, store.sensitive)
    )
    address = {"houseNumber": "7", "streetName": "Mill Lane", "zipCode": "9000"}
    assert public_row == {**common_fields, "streetName": "***", "houseNumber": "***"}
    assert sensitive_row == {**common_fields, "address": address, "address_text": None}
    assert collect_sorted(store.quarantine.read(), "line_text", "reason") == [
        ('{"cut', "broken_object")
    ]
    assert {"address", "streetName"} <= set(run.places.columns)


def test_datasets_are_snappy_parquet_partitioned_by_brand(spark, store):
    run_lines(
        lines(spark, {"clp-1.json": [SHOP], "spar-1.json": [SHOP]}), "clp,spar", store
    )
    for name in ("processed_data.parquet", "gdpr_sensitive_data.parquet"):
        files = sorted((Path(store.root.path) / name).glob("*/*.parquet"))
        assert [path.parent.name for path in files] == [
            "brand_data=clp",
            "brand_data=spar",
        ]
        assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"
        assert "brand" in pq.read_schema(files[0]).names


def test_pretty_printed_json_requires_multi_line_option(spark, tmp_path, store):
    input_dir = write_files(
        tmp_path / "in", {"clp-1.json": [json.dumps(SHOP, indent=4)]}
    )
    with pytest.raises(NothingLoadedError):
        run_etl(spark, "clp", input_dir, store.root.path)
    assert store.public.brands() == []
    assert store.quarantine.read().count() > 0

    assert (
        run_etl(spark, "clp", input_dir, store.root.path, multi_line=True).report.total
        == 1
    )
    assert store.quarantine.read().count() == 0


def test_raises_when_input_has_no_brand_files(spark, tmp_path, store):
    with pytest.raises(NothingLoadedError):
        run_etl(
            spark,
            "clp",
            write_files(tmp_path / "in", {"notes.txt": ["x"]}),
            store.root.path,
        )


def test_rejects_invalid_brand_selection_before_any_io(spark, tmp_path):
    with pytest.raises(BrandSelectionError):
        run_etl(spark, "clp, acme", str(tmp_path / "missing"), str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_run_reads_each_line_once(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = lines(spark, {"clp-1.json": [SHOP, STATION, "{cut"]})
    run_lines(source_df.mapInArrow(count_rows, source_df.schema), "clp", store)
    assert rows_read.value == 3


def test_reload_overwrites_only_selected_brands_with_records(
    spark, store, caplog, either_size
):
    initial_files = {
        f"{brand}-1.json": [SHOP, SHOP] for brand in ("clp", "dats", "okay")
    }
    run_lines(lines(spark, initial_files), "clp,dats,okay", store)
    new_rows = [{"handoverServices": ["hatch"]}]
    run_lines(
        lines(spark, {"clp-2.json": new_rows, "okay-2.json": new_rows}),
        "clp,dats",
        store,
    )

    assert "Skipping dats" in caplog.text
    assert store.check_in_step() == {"clp": 1, "dats": 2, "okay": 2}
    public_df = store.public.read()
    assert collect_sorted(
        public_df.select("brand", flagged_services(public_df)).distinct()
    ) == [
        ("clp", ["hatch"]),
        ("dats", ["locker", "pickup"]),
        ("okay", ["locker", "pickup"]),
    ]


def test_interrupted_run_is_detected_and_resumed(spark, store):
    run_lines(
        lines(spark, {"clp-1.json": [SHOP], "dats-1.json": [SHOP]}), "clp,dats", store
    )
    new_lines_df = lines(
        spark, {"clp-2.json": [SHOP, STATION], "dats-2.json": [{}, {}, {}]}
    )
    with pytest.raises(Stop):
        run_lines(new_lines_df, "clp", store, before_write=stop)

    assert store.journal.unfinished_brands() == ["clp"]
    pytest.raises(DatasetsOutOfSyncError, store.check_in_step)
    assert resume(new_lines_df, store) == ["clp"]
    assert store.check_in_step() == {"clp": 2, "dats": 1}
    assert resume(new_lines_df, store) == []


def test_options_override_brands_role_keywords_and_service_flag(spark, store):
    options = EtlOptions(
        known_brands=["acme"],
        role_words={**EtlOptions().role_words, "postal": ["cp"], "house": ["nr"]},
        flag_per_place=True,
    )
    records = [{"address": {"cp": 5000, "nr": 1}, "handoverServices": ["pickup"]}, {}]
    run_lines(lines(spark, {"acme-1.json": records}), "acme", store, options)
    actual = collect_sorted(
        store.public.read(), "province", "nr", "has_handoverServices"
    )
    assert actual == [("Namen", "***", 1), (None, None, 0)]


def test_declared_types_cast_strings_to_numbers_and_structs(spark, store):
    types = {
        "placeId": "bigint",
        "address": "struct<streetName: string, zipCode: int>",
        "operator": "struct<code: int>",
        "neverDelivered": "int",
    }
    records = [{**SHOP, "operator": {"code": 4}}, {**STATION, "operator": "nobody"}]
    run_lines(
        lines(spark, {"clp-1.json": records}),
        "clp",
        store,
        EtlOptions(column_types=types),
    )
    actual = collect_sorted(
        store.sensitive.read(), "placeId", "address.*", "operator.code"
    )
    assert actual == [(1, "Mill Lane", 9000, 4), (None, None, None, None)]


def test_wide_schema_has_column_for_every_service_field_and_street_key(spark, store):
    names = [f"n{n}" for n in range(600)]
    fields = dict.fromkeys(names, 1)
    wide = {**fields, "handoverServices": names, "address": fields}
    rare = {
        "address": {"streetName": "Secret Lane", "road": "Secret Road"},
        "road": "Secret Road",
    }
    run = run_lines(lines(spark, {"clp-1.json": [wide, wide, rare]}), "clp", store)

    public_df = store.public.read()
    assert run.report.by_service == dict.fromkeys(names, 2)
    assert (
        columns_of_kind(public_df, SERVICE).keys()
        == set(names)
        <= set(public_df.columns)
    )
    assert collect_sorted(public_df.filter("line_id = 3"), "streetName", "road") == [
        ("***", "***")
    ]
    assert "Secret" not in str(public_df.collect())


def test_top_level_street_and_house_fields_are_retained_but_not_published(spark, store):
    files = {
        "clp-1.json": [
            {"streetName": "Secret Lane", "address": {"street": "Secret Lane"}},
            {"phoneNumber": "Secret 1"},
        ],
        "dats-1.json": [{"address": {"phoneNumber": "Secret 2"}}],
    }
    run = run_lines(lines(spark, files), "clp,dats", store)
    assert "Secret" not in str(store.public.read().collect())
    for df in (store.sensitive.read(), run.places):
        fields_df = df.select(
            [text_column(df, FIELD, k) for k in ("streetName", "phoneNumber")]
        )
        assert collect_sorted(fields_df) == [
            ("Secret Lane", None),
            (None, "Secret 1"),
            (None, None),
        ]


def test_column_names_are_stable_across_runs(spark, store):
    run_lines(
        lines(spark, {"clp-1.json": [{"has_pickup": "yes", "Name": "A"}]}), "clp", store
    )
    new_record = {"handoverServices": ["pickup"], "name": "a"}
    run_lines(lines(spark, {"dats-1.json": [new_record]}), "dats", store)

    public_df = store.public.read()
    fields = (
        text_column(public_df, FIELD, key) for key in ("has_pickup", "Name", "name")
    )
    actual = collect_sorted(public_df.select("brand", "has_pickup", *fields))
    assert actual == [("clp", None, "yes", "A", None), ("dats", 1, None, None, "a")]


def test_inferred_types_are_persisted_and_type_change_adds_column(spark, store):
    options = EtlOptions(infer_types=True)
    records = [
        {
            "n": 1,
            "x": 1,
            "on": True,
            "mixed": 1,
            "owner": {"ids": [1]},
            "houseNumber": 7,
        },
        {"n": 2, "x": 0.5, "on": None, "mixed": {"a": 1}, "owner": None},
    ]
    run_lines(lines(spark, {"clp-1.json": records}), "clp", store, options)
    run_lines(
        lines(spark, {"dats-1.json": [{"n": "many", "x": 2.5}]}), "dats", store, options
    )

    for dataset, house_number in ((store.public, "***"), (store.sensitive, 7)):
        assert collect_sorted(
            dataset.read(), "n", "x", "on", "mixed", "owner.ids", "houseNumber"
        ) == [
            (1, 1.0, True, "1", [1], house_number),
            (2, 0.5, None, '{"a":1}', None, None),
            (None, 2.5, None, None, None, None),
        ]
        assert "many" in tuple(dataset.read(["dats"]).first())


def test_converted_and_discarded_values_are_flagged_and_counted(spark, store):
    notice_cases = {
        "partners_converted": {"sellingPartners": ["a", 1.0]},
        "closures_converted": {"temporaryClosures": ["2024-01-01", None]},
        "closures_discarded": {"temporaryClosures": "all of May"},
        "services_discarded": {"handoverServices": "pickup"},
        "postal_key_missing": {"address": "Mill Lane"},
        "coordinates_retained": {"geoCoordinates": {"lat": 50}},
        "coordinate_discarded": {"geoCoordinates": {"lat": "50,8", "lon": None}},
    }
    valid_row = {
        "sellingPartners": ["a", None],
        "temporaryClosures": None,
        "address": None,
    }
    run = run_lines(
        lines(spark, {"clp-1.json": [*notice_cases.values(), valid_row]}), "clp", store
    )
    assert run.report.by_notice == dict.fromkeys(notice_cases, 1)
    actual = [
        notices for _, notices in collect_sorted(run.places, "line_id", "notices")
    ]
    assert actual == [*([notice] for notice in notice_cases), []]


def test_mixed_format_input_loads_valid_records_and_reports_skipped_files(
    spark, tmp_path, store
):
    files = {
        "clp-lines.json": [SHOP, '{"cut', STATION],
        "clp-pretty.json": [json.dumps([SHOP, 1, STATION], indent=2)],
        "clp-nested.json": ["[", SHOP, "]"],
        "clp-blank.json": [" ", ""],
        "clp-error.json": ["<html>", "</html>"],
    }
    input_dir = write_files(tmp_path / "in", files)
    # Force a checksum mismatch so that opening the file fails.
    Location(spark, f"{input_dir}/clp-damaged.json").write_text("{}")
    Path(input_dir, "clp-damaged.json").write_text("[]")

    report = run_etl(spark, "clp", input_dir, store.root.path, mixed_forms=True).report
    assert report.skipped_files == {
        "clp-blank.json": "blank",
        "clp-damaged.json": "unopened",
        "clp-error.json": "unreadable",
    }
    counts_by_file = dict(store.public.read().groupBy("file_name").count().collect())
    assert counts_by_file == {
        "clp-lines.json": 2,
        "clp-nested.json": 1,
        "clp-pretty.json": 2,
    }
    assert collect_sorted(store.quarantine.read(), "line_text") == ['{"cut']
