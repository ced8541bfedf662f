"""Tests comparing nearest-neighbour search and site clustering with brute-force results."""

import random
from datetime import date
from itertools import combinations

import pytest

from placeloom.operators.geography import find_fallback_places
from placeloom.operators.nearest import TIE_TOLERANCE_METRES, nearest
from placeloom.operators.networks import cluster_shared_sites
from tests.builders import (
    make_df,
    collect_groups,
    find_connected_components,
    metres,
    place,
    places,
)

POINTS_SCHEMA = "id long, pool string, lat double, lon double, tag string"


def generate_points(rng, count):
    """Yield a mix of clustered, identical, nearly identical and widely scattered points."""
    for _ in range(count):
        spread = rng.choice([0, 1e-8, 0.002, 0.002, 1])
        yield 50.5 + rng.uniform(-spread, spread), 4.5 + rng.uniform(-spread, spread)


def test_nearest_matches_brute_force_for_any_pool_size(spark, either_size):
    rng = random.Random(1)
    pools = ["large"] * 10 + ["small"]
    targets = [
        (n, rng.choice(pools), *point, "")
        for n, point in enumerate(generate_points(rng, 500))
    ]
    corners = [(49.0, 2.0), (52.0, 7.0)]
    query_points = [
        (n, rng.choice([*pools, "without targets"]), *point, "")
        for n, point in enumerate([*corners, *generate_points(rng, 400)])
    ]
    actual = nearest(
        make_df(spark, POINTS_SCHEMA, query_points),
        make_df(spark, POINTS_SCHEMA, targets),
    ).collect()

    assert len(actual) == len(query_points)
    for row in actual:
        query_point = query_points[row.id]
        distances = {
            t[0]: metres(query_point[2:4], t[2:4])
            for t in targets
            if t[1] == query_point[1]
        }
        min_distance = min(distances.values(), default=None)
        expected_id = min(
            (
                n
                for n in distances
                if distances[n] <= min_distance + TIE_TOLERANCE_METRES
            ),
            default=None,
        )
        assert (row.nearest_id, row.metres) == (
            expected_id,
            pytest.approx(min_distance, abs=1e-6),
        )


def test_fallback_is_nearest_open_place_with_all_required_services(spark, either_size):
    rng = random.Random(3)
    service_rates = {
        f"s{n}": rate for n, rate in enumerate([0.9, 0.7, *[0.4] * 8, 0.03, 0.01])
    }
    closure = [{"from_date": "2024-08-05", "till_date": None}]
    shops = [
        (
            n,
            "clp" if n % 10 else "dats",
            point,
            {s for s in service_rates if rng.random() < service_rates[s]},
        )
        for n, point in enumerate(generate_points(rng, 900))
    ]
    rows = [
        place(n, brand, lat=point[0], lon=point[1], handover_services=list(services))
        | {"temporary_closures": closure if n < 300 else None}
        for n, brand, point, services in shops
    ]
    actual = find_fallback_places(places(spark, rows), date(2024, 8, 5)).collect()

    assert len(actual) == 300
    for row in actual:
        _, brand, point, required_services = shops[row.place_id]
        distances = {
            s[0]: metres(point, s[2])
            for s in shops[300:]
            if s[1] == brand and required_services <= s[3]
        }
        min_distance = min(distances.values(), default=None)
        expected_id = min(
            (
                n
                for n in distances
                if distances[n] <= min_distance + TIE_TOLERANCE_METRES
            ),
            default=None,
        )
        assert (row.fallback_place_id, row.metres) == (
            expected_id,
            pytest.approx(min_distance, abs=1e-6),
        )


@pytest.mark.parametrize("hop", [20, 50])
def test_sites_are_connected_components_of_proximity_graph(spark, hop):
    rng = random.Random(2)
    centres = [(rng.uniform(51.99, 51.998), rng.uniform(4, 4.015)) for _ in range(70)]
    positions = [
        (lat + rng.uniform(0, 0.0003), lon + rng.uniform(0, 0.0005))
        for lat, lon in rng.choices(centres, k=900)
    ]
    rows = [place(n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(positions)]
    ids = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if metres(positions[a], positions[b]) <= hop
    ]
    sites_df = cluster_shared_sites(places(spark, [*rows, place(-1)]), hop)
    assert collect_groups(sites_df, "place_id", "site_id") == find_connected_components(
        ids, edges
    )
