"""Tests for k-anonymity of generalized coordinates."""

from collections import Counter

import pytest

from placeloom.operators.anonymity import blur_positions
from tests.builders import place, places, collect_sorted
from tests.odd_tables import generate_edge_case_places


def test_published_coordinates_satisfy_k_anonymity(spark):
    rows = generate_edge_case_places(2_000)
    actual = blur_positions(places(spark, rows), 4, [1, 2, 64]).collect()
    groups = Counter(row[1:] for row in actual if row.lat is not None)
    assert len(actual) == len(rows)
    assert {cells_per_degree for _, cells_per_degree, *_ in groups} == {1, 2, 64}
    assert all(count == group_size >= 4 for (*_, group_size), count in groups.items())


def test_group_size_excludes_places_published_on_finer_grid(spark):
    rows = [
        place(1, lat=50.1, lon=4.1),
        place(2, lat=50.1, lon=4.1),
        place(3, lat=50.9, lon=4.9),
    ]
    result_df = blur_positions(places(spark, rows), 2, [1, 2])
    assert collect_sorted(result_df, "place_id", "lat") == [
        (1, 50.25),
        (2, 50.25),
        (3, None),
    ]


def test_rejects_non_nested_grids(spark):
    pytest.raises(ValueError, blur_positions, places(spark, []), 5, [4, 6])
