"""Tests for brand selection and brand extraction from file names."""

import pytest
from pyspark.sql import functions as F

from placeloom import BrandSelectionError
from placeloom.functions.brands import extract_file_brand, select_brands
from placeloom.operators.deliveries import validate_selections
from placeloom.sources.tables import SCHEMAS
from tests.builders import make_df


@pytest.mark.parametrize(
    "selection",
    ["dats,clp", " DATS, 'clp',dats,", ["Dats", ' "clp" '], ("dats", "", "clp", "CLP")],
)
def test_normalizes_selection_and_preserves_order(selection):
    assert select_brands(selection) == ["dats", "clp"]


def test_accepts_any_iterable():
    assert select_brands({"spar"}) == select_brands(iter(["spar"])) == ["spar"]


@pytest.mark.parametrize(
    "selection", ["", " , ''", [], "clp,acme", ["clp,dats"], b"clp", 7, None]
)
def test_rejects_invalid_selection(selection):
    with pytest.raises(BrandSelectionError):
        select_brands(selection)


def test_validate_selections_matches_select_brands(spark):
    texts = [
        "clp",
        " OKAY ,okay",
        "' clp '",
        "\x1fspar",
        ",,",
        "clp;dats",
        "'\"cogo\"'",
    ]
    rows = [{"request_id": n, "brands_text": text} for n, text in enumerate(texts)]
    for result in validate_selections(
        make_df(spark, SCHEMAS["brand_requests"], rows)
    ).collect():
        text = texts[result.request_id]
        if result.verdict == "ok":
            assert select_brands(text) == result.brands
        else:
            pytest.raises(BrandSelectionError, select_brands, text)


def test_file_names_must_match_exactly(spark):
    expected = {"clp-a.json": "clp", "clp-.json": "clp", "okay-clp-1.x.json": "okay"}
    invalid_names = [
        "CLP-a.json",
        "clp_a.json",
        "clp-a.json.tmp",
        "old-clp-a.json",
        "clp-a.JSON",
    ]
    expected |= dict.fromkeys(invalid_names)
    names_df = make_df(spark, "name string", zip(expected))
    assert (
        dict(names_df.select("name", extract_file_brand(F.col("name"))).collect())
        == expected
    )
