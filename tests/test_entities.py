"""Tests for entity resolution of shop listings. All shops and addresses are synthetic."""

import random
import string
from itertools import combinations

from placeloom.operators.entities import resolve
from tests.builders import (
    collect_groups,
    find_connected_components,
    place,
    places,
    collect_sorted,
)

SHOP = {
    "place_name": "Café Aton",
    "place_type": "shop",
    "floor_m2": 120,
    "postal": "2000",
    "street_name": "Mill Lane",
    "house_number": "12a",
    "lat": 51.2,
    "lon": 4.4,
}


def test_resolves_duplicate_listings_among_similar_shops(spark, either_size):
    rng = random.Random(1)
    rows, expected = [], set()
    for n in range(60):
        street = "".join(rng.choices(string.ascii_lowercase, k=9))
        at_town_centre = n % 3 == 0
        lat = 51.2 if at_town_centre else rng.uniform(51, 51.1)
        shop = {
            **SHOP,
            "street_name": street,
            "house_number": f"{n}b",
            "floor_m2": n,
            "lat": lat,
        }
        variants = [
            {"street_name": f" {street.upper()}", "place_name": "ATON, cafe (closed)"},
            {"street_name": street[1:], "lat": None},
            {"place_name": None, "lat": lat + 0.0002},
            {"postal": None, "street_name": None},
        ]
        changes = (
            [{}] * 60 if n == 1 else [{}, *rng.sample(variants, rng.randint(0, 2))]
        )
        expected.add(frozenset(range(len(rows), len(rows) + len(changes))))
        rows += [
            place(len(rows) + k, **{**shop, **change})
            for k, change in enumerate(changes)
        ]
    assert (
        collect_groups(resolve(places(spark, rows)), "place_id", "entity_id")
        == expected
    )


def test_shared_town_centre_coordinates_do_not_merge_distinct_shops(spark):
    streets = ["Mill Lane", "High Street", "Long Road", "HIGH STREET"]
    rows = [
        place(n, **{**SHOP, "street_name": street}) for n, street in enumerate(streets)
    ]
    assert collect_sorted(resolve(places(spark, rows)), "entity_id") == [0, 1, 1, 2]


def test_similar_names_and_exact_duplicates_match_without_coordinates(spark):
    missing_lon = {**SHOP, "lon": None}
    rows = [
        place(1, **{**SHOP, "floor_m2": None}),
        place(2, **{**missing_lon, "place_name": "Cafe Atom"}),
        *(place(n, "dats", **{**missing_lon, "house_number": "0"}) for n in (3, 4)),
        *(place(n, "okay", **{**missing_lon, "house_number": None}) for n in (5, 6)),
        *(place(n, "spar", **{**missing_lon, "place_name": None}) for n in (7, 8)),
    ]
    assert collect_sorted(resolve(places(spark, rows)), "entity_id") == [
        1,
        1,
        3,
        3,
        5,
        5,
        7,
        7,
    ]


def test_match_is_ambiguous_only_when_similar_listing_is_nearby(spark):
    def make_listings(first_id, brand, **third_overrides):
        changes = [
            {},
            {"street_name": None},
            {"street_name": "High Street", **third_overrides},
        ]
        return [
            place(first_id + n, brand, **{**SHOP, **change})
            for n, change in enumerate(changes)
        ]

    rows = make_listings(1, "clp", postal="6700", lat=49.7, lon=5.8) + make_listings(
        4, "dats"
    )
    assert collect_sorted(resolve(places(spark, rows)), "entity_id") == [
        1,
        1,
        3,
        4,
        5,
        6,
    ]


def test_unrelated_listings_do_not_prevent_fuzzy_match(spark):
    sparse = {**SHOP, "floor_m2": None, "lat": None}
    streets = enumerate(["Oak Street", "Mill Lane", "Mill Lan", "High Street"], 1)
    rows = [place(n, **{**sparse, "street_name": street}) for n, street in streets]
    assert collect_sorted(resolve(places(spark, rows)), "entity_id") == [1, 2, 2, 4]


def test_large_blocks_match_brute_force_pairwise_comparison(spark, either_size):
    rng = random.Random(3)
    streets = [letter * size for letter in string.ascii_lowercase for size in (6, 7, 8)]
    # Field name -> (candidate values, match weight, mismatch weight).
    fields = {
        "place_name": (["nnnnnn"] * 5 + ["nnnnnnn", "oooooo", None], 2, -3),
        "street_name": (streets + [None] * 8, 3, -8),
        "house_number": (["1"] * 5 + ["2", None], 3, -8),
        "floor_m2": ([None] * 12 + list(range(8)), 3, -2),
    }
    listings = [
        {name: rng.choice(spec[0]) for name, spec in fields.items()} for _ in range(130)
    ]
    listings += rng.choices(listings, k=30)

    def score_field(name, a, b):
        _, match_weight, mismatch_weight = fields[name]
        if a is None or b is None:
            return 0
        if name.endswith("_name") and a[0] == b[0] and abs(len(a) - len(b)) == 1:
            return match_weight - 0.5
        return match_weight if a == b else mismatch_weight

    blocks = {}
    edges = []
    address_cols = ("street_name", "house_number")
    for n, listing in enumerate(listings):
        for key in combinations(
            [item for item in listing.items() if item[1] is not None], 2
        ):
            blocks.setdefault(key, {})[n] = listing
    for block in blocks.values():
        consistent = all(
            len({row[c] for row in block.values()} - {None}) < 2 for c in address_cols
        )
        for (a, left), (b, right) in combinations(block.items(), 2):
            score = 1 + sum(
                score_field(name, left[name], right[name]) for name in fields
            )
            if score >= 7 and (
                consistent or all(left[c] and right[c] for c in address_cols)
            ):
                edges.append((a, b))

    rows = [place(n, postal="2000", **listing) for n, listing in enumerate(listings)]
    actual = collect_groups(resolve(places(spark, rows)), "place_id", "entity_id")
    assert actual == find_connected_components(range(len(rows)), edges)


def test_precision_and_recall_in_dense_area_with_nulls_and_typos(spark):
    rng = random.Random(2)
    streets = [
        "".join(rng.choices(string.ascii_lowercase, k=7)) + " road" for _ in range(60)
    ]
    rows, clusters = [], []
    for address in rng.sample(range(6_000), 800):
        shop = {
            **SHOP,
            "place_name": rng.choice(["Corner Shop", "Market Hall", "Station Kiosk"]),
            "street_name": streets[address % 60],
            "house_number": str(address // 60),
            "floor_m2": rng.randint(50, 3_000),
            "lat": 51.2 if rng.random() < 0.1 else rng.uniform(51.1, 51.3),
        }
        clusters.append(range(len(rows), len(rows) + rng.choice([1, 1, 2, 3])))
        for n in clusters[-1]:
            typo_field = rng.choice(["place_name", "street_name"])
            missing_value = {rng.choice(list(SHOP)): None}
            typo = {typo_field: shop[typo_field][:-1]}
            noise = rng.choice([{}, missing_value, typo])
            rows.append(place(n, **{**shop, **noise}))

    predicted_pairs, true_pairs = (
        {pair for group in groups for pair in combinations(sorted(group), 2)}
        for groups in (
            collect_groups(resolve(places(spark, rows)), "place_id", "entity_id"),
            clusters,
        )
    )
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(true_pairs)


def test_golden_record_uses_oldest_valid_values_and_unions_services(spark):
    rows = [
        place(
            1,
            **{**SHOP, "lat": 0.0, "floor_m2": None},
            handover_services=["Pickup", None],
        ),
        place(
            2,
            **{**SHOP, "street_name": "Mil Lane"},
            handover_services=["locker", "pickup"],
        ),
        place(3, "dats", **SHOP),
        place(4),
        place(5, place_name="", postal=" ", street_name=""),
    ]
    actual = resolve(places(spark, rows)).sort("place_id").collect()
    assert [row.entity_id for row in actual] == [1, 1, 3, 4, 5]
    assert [row.listing_count for row in actual] == [2, 2, 1, 1, 1]
    assert [row.services for row in actual] == [["locker", "pickup"]] * 2 + [[]] * 3
    assert all(SHOP.items() <= row.asDict().items() for row in actual[:3])
