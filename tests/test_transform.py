"""Tests for deriving, encoding and masking columns. All addresses are synthetic."""

import pytest

from placeloom import Layout, Provinces, run_extract, transform
from placeloom.operators import layout, services
from placeloom.operators.privacy import public_view, sensitive_view
from placeloom.runtime.session import session_conf
from placeloom.settings import PROVINCE_RANGES
from placeloom.sources.tables import SCHEMAS, Tables
from tests.builders import make_df, lines, place, places, collect_sorted


def extract_and_transform(spark, *records, **options):
    return transform(
        run_extract(lines(spark, {"clp-a.json": records})), **options
    ).sort("line_id")


def column(df, name):
    return [row[name] for row in df.collect()]


def test_built_in_province_ranges_match_source_table(spark, sample_dir):
    assert Tables(spark, sample_dir).provinces().ranges == list(PROVINCE_RANGES)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_province_lookup_handles_range_boundaries_and_malformed_codes(
    spark, either_size, ansi
):
    expected = {str(code): name for *bounds, name in PROVINCE_RANGES for code in bounds}
    expected |= dict.fromkeys(
        [" 1000 ", "+1000", "01000", "0" * 30 + "1000"], "Brussel"
    )
    invalid_codes = [
        "999",
        "10000",
        "-1000",
        "1000.0",
        "1e3",
        "B-1000",
        "",
        "1000\n",
        "9" * 24,
        None,
    ]
    expected |= dict.fromkeys(invalid_codes)
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        provinces = Provinces.from_table(
            make_df(spark, SCHEMAS["province_ranges"], PROVINCE_RANGES)
        )
        result_df = provinces.attach(
            make_df(spark, "postal string", zip(expected)), "postal"
        )
        assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("end", [29, 10**9])
def test_custom_ranges_support_gaps_and_any_width(spark, end):
    expected = {
        "9": None,
        "10": "A",
        "14": "A",
        "15": None,
        f"{end}": "B",
        f"{end + 1}": None,
    }
    provinces = Provinces([(20, end, "B"), (10, 14, "A")])
    result_df = provinces.attach(
        make_df(spark, "postal string", zip(expected)), "postal"
    )
    assert dict(result_df.collect()) == expected


def test_first_postal_key_takes_precedence_even_if_null(spark):
    addresses = [
        {"zip": "2", "ZIP": "1"},
        {"postal": None, "zip": "1"},
        {"cp": "1"},
        "1000 Town",
    ]
    df = extract_and_transform(spark, *({"address": address} for address in addresses))
    assert column(df, "postal_code") == ["1", None, None, None]


def test_raw_coordinates_are_retained_only_without_recognized_key_pair(spark):
    coordinates = [
        {"Lat": " 50.5 ", "lng": 4},
        {"lat": "50,8", "lon": "4e0"},
        {"lat": 50},
        "50 4",
    ]
    df = extract_and_transform(
        spark, *({"geoCoordinates": point} for point in coordinates)
    )
    assert df.select("lat", "lon", "geoCoordinates", "coordinates_text").collect() == [
        (50.5, 4.0, None, None),
        (None, 4.0, None, None),
        (None, None, {"lat": "50"}, None),
        (None, None, None, "50 4"),
    ]


def test_coordinate_struct_is_dropped_only_when_fields_are_extracted(spark):
    known_fields_df = make_df(
        spark, "geoCoordinates struct<lat: string, lng: int>", [(("n/a", 4),)]
    )
    unknown_fields_df = make_df(
        spark, "geoCoordinates struct<y: double, x: double>", [((50.0, 4.0),)]
    )
    assert "geoCoordinates" not in transform(known_fields_df).columns
    assert collect_sorted(transform(known_fields_df), "lat", "lon") == [(None, 4.0)]
    assert collect_sorted(transform(unknown_fields_df), "lat", "geoCoordinates.y") == [
        (None, 50.0)
    ]


def test_missing_source_columns_yield_nulls_and_zero(spark):
    df = transform(
        make_df(spark, "brand string, placeSearchOpeningHours string", [("clp", "")])
    )
    nulls = dict.fromkeys(["postal_code", "province", "lat", "lon"])
    assert df.first().asDict() == {"brand": "clp", **nulls, "has_handoverServices": 0}


def test_each_service_gets_one_column_regardless_of_case_or_special_characters(spark):
    service_lists = [
        ["Pickup", "e.bike", None, ""],
        ["PICKUP", "a`b", "DÉPÔT"],
        [],
        None,
    ]
    df = extract_and_transform(
        spark, *({"handoverServices": names} for names in service_lists)
    )
    flags = {name: column(df, name) for name in df.columns if name.startswith("has_")}
    assert flags == {
        "has_handoverServices": [1, 1, 1, 1],
        "has_a`b": [0, 1, 0, 0],
        "has_dépôt": [0, 1, 0, 0],
        "has_e.bike": [1, 0, 0, 0],
        "has_pickup": [1, 1, 0, 0],
    }


def test_name_collisions_do_not_overwrite_columns(spark):
    record = {
        "brand": "own",
        "Name": "A",
        "name": "a",
        "handoverServices": ["handoverServices"],
    }
    df = extract_and_transform(spark, record, {})
    fields = [
        layout.text_column(df, layout.FIELD, key) for key in ("brand", "Name", "name")
    ]
    result_df = df.select(
        "brand", *fields, layout.flagged_services(df), "has_handoverServices"
    )
    assert result_df.collect() == [
        ("clp", "own", "A", "a", ["handoverservices"], 1),
        ("clp", None, None, None, [], 1),
    ]


def test_fixed_layout_preserves_unlisted_services_and_fields(spark):
    record = {"handoverServices": ["z", "pickup", "a"], "name": "A", "extra": 1}
    df = extract_and_transform(
        spark, record, layout=Layout(services=["pickup", "x"], fields=["name"])
    )
    result_df = df.select(
        "has_pickup", "has_x", "other_services", "name", "other_fields"
    )
    assert result_df.collect() == [(1, 0, ["a", "z"], "A", {"extra": "1"})]


def test_one_hot_encodes_every_service_at_high_cardinality(spark):
    names = [f"service {n}" for n in range(600)]
    encoded_df = services.one_hot(places(spark, [place(1, handover_services=names)]))
    assert layout.columns_of_kind(encoded_df, layout.SERVICE).keys() == set(names)


def test_masks_all_values_except_null_and_empty(spark):
    values = ["Long Lane", " ", "0", 0, False, "", None]
    df = extract_and_transform(
        spark, *({"address": {"unit.number": value}} for value in values)
    )
    assert column(df, "unit.number") == ["***"] * 5 + ["", None]


@pytest.mark.parametrize("fixed", [None, Layout(masked_keys=["road"])])
def test_public_view_does_not_leak_address_in_any_format(spark, fixed):
    records = [
        {
            "address": {"road": "Secret Lane", "city": "Secret Town"},
            "Road": "Secret Lane",
        },
        {"address": "Secret Lane 1"},
        {"Address": {"road": "Secret Lane"}},
    ]
    df = extract_and_transform(spark, *records, layout=fixed)
    assert "Secret" not in str(public_view(df).collect())
    assert all("Secret" in str(row) for row in sensitive_view(df).collect())


def test_sensitive_view_drops_default_or_all_masked_columns(spark):
    df = extract_and_transform(
        spark, {"address": {"streetName": "a", "houseNumber": 1, "road": "b"}}
    )
    masked_columns = {"streetName", "houseNumber", "road"}
    assert masked_columns & set(sensitive_view(df).columns) == {"road"}
    assert (
        masked_columns & set(sensitive_view(df, drop_all_masks=True).columns) == set()
    )
