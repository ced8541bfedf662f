"""Query tests on small tables with hand-computed expected results. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from placeloom.queries import all_queries
from placeloom.settings import PROVINCE_RANGES
from placeloom.sources.tables import SCHEMAS
from tests.builders import arrow_table, at, line_rows, place, collect_sorted

# The length of 0.01 degrees of latitude.
STEP_METRES = 1_111.949


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, rows in {"province_ranges": PROVINCE_RANGES, **tables}.items():
            pq.write_table(
                arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return collect_sorted(all_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_duplicate_listings(run):
    address = {"postal": "1000", "street_name": "Mill Lane", "house_number": "1a"}
    rows = [
        place(1, **address, handover_services=["Pickup"]),
        place(2, **{**address, "street_name": " MILL  LANE"}, lat=50.0, lon=4.0),
        place(3, **{**address, "street_name": "Míll Lane"}),
        place(4, "dats", **address),
    ]
    assert run("duplicate_listings", places=rows) == [
        (1, "clp", 2, False, 2, ["pickup"]),
        (2, "clp", 2, True, 2, ["pickup"]),
    ]


def test_street_spelling_variants(run):
    streets = ["mill", "Mill", "mill", "mil", "mil", "mi", "hall"]
    rows = [
        place(n, postal="1000", street_name=street) for n, street in enumerate(streets)
    ]
    rows.append(place(9, postal="2000", street_name="mull"))
    assert run("street_spelling_variants", places=rows) == [
        ("1000", "mi", 1, "mil", 2),
        ("1000", "mil", 2, "mill", 3),
    ]


def test_service_bundles(run):
    service_lists = [["a", "b"], ["B", "a", "a"], ["a"], ["c"], []]
    rows = [place(n, handover_services=names) for n, names in enumerate(service_lists)]
    assert run("service_bundles", places=rows) == [
        ("a|b", 2, 2, 0.5, pytest.approx(4 / 3))
    ]


def test_resent_files(run):
    later_files = {
        "clp-a.json": ["y", "x"],
        "clp-c.json": ["x", "y", "y"],
        "dats-a.json": ["x", "y"],
    }
    rows = line_rows({"clp-b.json": ["x", "y"]}) + line_rows(
        later_files, at(2), first_id=3
    )
    assert run("resent_files", place_lines=rows) == [
        ("clp-a.json", "clp", "clp-b.json", 2)
    ]


def test_schema_drift_by_file(run):
    files = {
        "clp-1.json": [{"id": 1, "old": True, "address": {"zip": 1}}],
        "clp-2.json": [
            {"id": 2, "old": None, "address": {"zip": 1, "box": "a"}},
            {"id": "3"},
        ],
    }
    assert run("schema_drift_by_file", place_lines=line_rows(files)) == [
        (
            "clp-2.json",
            "",
            "id",
            "clp",
            "clp-1.json",
            "number",
            "number,string",
            "retyped",
        ),
        ("clp-2.json", "", "old", "clp", "clp-1.json", "boolean", None, "dropped"),
        ("clp-2.json", "address", "box", "clp", "clp-1.json", None, "string", "added"),
    ]


def test_address_leak_redaction(run):
    pii = {"street_name": " Allée (b) ", "phone_number": "0123"}
    rows = [
        place(1, **pii, place_name="Shop ALLÉE (B)", remarks="Allee (b)\ncall 01234"),
        place(2, street_name="Elm", place_name="Elm Shop"),
    ]
    assert run("address_leak_redaction", places=rows) == [
        (1, "place_name", "clp", True, False, "Shop ***"),
        (1, "remarks", "clp", False, True, "Allee (b)\ncall ***4"),
    ]


def test_coordinate_repair(run):
    coordinates = [
        (50.0, 4.0),
        (50.01, 4.0),
        (50.21, 4.0),
        (4.0, 50.5),
        (0.0, 0.0),
        (None, 4.0),
    ]
    rows = [
        place(n, postal="1000", lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    assert run("coordinate_repair", places=[*rows, place(6, postal="2000")]) == [
        (0, "ok", 50.0, 4.0, pytest.approx(STEP_METRES)),
        (1, "ok", 50.01, 4.0, 0.0),
        (2, "far", 50.21, 4.0, pytest.approx(20 * STEP_METRES)),
        (3, "swapped", 50.5, 4.0, None),
        (4, "outside", 50.01, 4.0, None),
        (5, "missing", 50.01, 4.0, None),
        (6, "missing", None, None, None),
    ]


def test_postal_code_repair(run):
    codes_by_city = {
        "Aton": ["2000", "2000", "9000", "B-1000", None],
        "Beton": ["2000", "9000", "?"],
    }
    pairs = (
        (city, postal) for city, codes in codes_by_city.items() for postal in codes
    )
    rows = [
        place(n, city=city, postal=postal) for n, (city, postal) in enumerate(pairs)
    ]
    assert run("postal_code_repair", places=rows) == [
        (3, "clp", "B-1000", 1000, "Brussel", "from_text"),
        (4, "clp", None, 2000, "Antwerpen", "from_city"),
        (7, "clp", "?", None, None, "none"),
    ]


def test_closure_fallback_place(run):
    closure_fields = {
        "temporary_closures": [{"from_date": "2024-08-01", "till_date": "2024-08-05"}]
    }
    rows = [
        place(1, lat=50.0, lon=4.0, handover_services=["a", "B"], **closure_fields),
        place(2, lat=50.01, lon=4.0, handover_services=["a"]),
        place(3, "dats", lat=50.01, lon=4.0, handover_services=["a", "b"]),
        place(4, lat=50.03, lon=4.0, handover_services=["a", "b", "c"]),
        place(5, lat=50.0, lon=4.0, handover_services=["d"], **closure_fields),
    ]
    assert run("closure_fallback_place", places=rows) == [
        (1, "clp", 4, pytest.approx(3 * STEP_METRES)),
        (5, "clp", None, None),
    ]


def test_closure_periods_quarantines_invalid_closures(
    spark, run, tmp_path, monkeypatch
):
    quarantine_path = str(tmp_path / "quarantine")
    monkeypatch.setattr(
        "placeloom.queries.register.new_folder", lambda *_: quarantine_path
    )
    date_ranges = [
        ("2024-03-01", "2024-03-02"),
        ("2024-02-30", None),
        ("2024-03-03", None),
    ]
    date_ranges.append(("2024-05-02", "2024-05-01"))
    closures = [{"from_date": start, "till_date": end} for start, end in date_ranges]
    periods = run("closure_periods", places=[place(1, temporary_closures=closures)])
    assert periods == [(1, at(3, 1).date(), at(3, 3).date(), "clp", 3, 2)]
    quarantined_rows = collect_sorted(
        spark.read.parquet(quarantine_path), "element_no", "from_date"
    )
    assert quarantined_rows == [(2, "2024-02-30"), (4, "2024-05-02")]
