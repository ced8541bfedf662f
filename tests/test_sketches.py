"""Tests comparing sketch estimates with exact results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from placeloom import Provinces
from placeloom.operators import sketches
from tests.builders import at, place, places, update, updates
from tests.odd_tables import generate_edge_case_updates


def test_distinct_partner_and_street_estimates_are_within_tolerance(spark):
    rng = random.Random(1)
    provinces = {
        "2000": "Antwerpen",
        "2100": "Antwerpen",
        "5000": "Namen",
        "": "Unknown",
    }
    rows = [place(-1, "dats", postal="", street_name=None, selling_partners=None)]
    for n in range(30_000):
        partners = [f"p{rng.randrange(40_000)}", "Post", "post", "Post", "", None]
        street = rng.choice([f"s{rng.randrange(5_000)}", "", None])
        postal = rng.choice(list(provinces))
        rows.append(
            place(n, postal=postal, street_name=street, selling_partners=partners)
        )
    groups = defaultdict(list)
    for row in rows:
        for province in (provinces[row["address"]["postal"]], "ALL"):
            groups[row["brand"], province].append(row)

    actual = sketches.estimate_distinct_reach(
        places(spark, rows), Provinces()
    ).collect()
    assert len(actual) == len(groups)
    for brand, province, count, *estimates in actual:
        group = groups[brand, province]
        partners = {
            name for row in group for name in row["selling_partners"] or [] if name
        }
        streets = set(filter(all, (tuple(row["address"].values()) for row in group)))
        assert count == len(group)
        assert estimates == pytest.approx([len(partners), len(streets)], rel=0.03)


def test_delay_quantile_rank_error_is_within_tolerance(spark):
    rng = random.Random(2)
    rows = generate_edge_case_updates() + [
        update(
            n,
            None,
            at(1),
            received_at=at(1) + timedelta(seconds=rng.expovariate(0.01) - 5),
        )
        for n in range(1_000, 21_000)
    ]
    delays = defaultdict(dict)
    for row in rows:
        if changed_at := row["changed_at"]:
            delay = (row["received_at"] - changed_at).total_seconds()
            delays[row["brand"], changed_at.date().replace(day=1)][row["update_id"]] = (
                delay
            )

    actual = sketches.estimate_delay_quantiles(updates(spark, rows)).collect()
    assert len(actual) == len(delays)
    for brand, month, count, max_delay, *quantiles in actual:
        group = list(delays[brand, month].values())
        assert (count, max_delay) == (len(group), max(group))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in group
            assert (
                sum(delay <= value for delay in group) >= (probability - 0.002) * count
            )
            assert (
                sum(delay < value for delay in group) <= (probability + 0.002) * count
            )


def test_finds_frequent_partners_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(3)
    partner_lists = [
        [f"common {int(rng.paretovariate(0.6))}", f"rare {n}", f"rare {n}", "", None]
        for n in range(40_000)
    ]
    counts = Counter(name for names in partner_lists for name in set(names) if name)
    total = counts.total()
    places_df = places(
        spark,
        [place(n, selling_partners=names) for n, names in enumerate(partner_lists)],
    )

    actual = sketches.find_frequent_partners(places_df, 0.005).collect()
    assert {name for name in counts if counts[name] >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for partner, estimate, pair_total in actual:
        assert counts[partner] >= 0.004 * total
        assert (estimate, pair_total) == (
            pytest.approx(counts[partner], abs=total / 2_000),
            total,
        )


def test_frequent_partners_is_empty_without_partners(spark):
    assert (
        sketches.find_frequent_partners(places(spark, [place(1)]), 0.005).count() == 0
    )
