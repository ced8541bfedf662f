"""Tests for the ML models on data with known ground truth. All addresses are synthetic."""

import math
import random
from statistics import fmean

import pytest

from placeloom import Provinces, run_extract
from placeloom.learning.field_roles import infer_field_roles
from placeloom.learning.hubs import LONGITUDE_SCALE, cluster_places
from placeloom.learning.pickup_model import predict_pickup
from placeloom.learning.province_model import predict_provinces
from placeloom.queries import estimates
from placeloom.sources.tables import Tables
from tests.builders import collect_groups, lines, place, places, collect_sorted
from tests.odd_tables import generate_edge_case_places


class TestHubs:
    def test_small_remote_towns_form_separate_clusters(self, spark):
        rng = random.Random(1)
        towns = [(49.2 + 0.8 * (n % 4), 2.5 + 2 * (n // 4)) for n in range(12)]
        town_by_place = [*range(12), *rng.choices(range(12), [200] + [1] * 11, k=1_000)]
        rows = [
            place(
                n,
                lat=rng.gauss(towns[town][0], 0.01),
                lon=rng.gauss(towns[town][1], 0.01),
            )
            for n, town in enumerate(town_by_place)
        ]
        clusters = collect_groups(
            cluster_places(places(spark, rows), 12), "place_id", "hub_no"
        )
        assert sorted(
            sorted({town_by_place[n] for n in cluster}) for cluster in clusters
        ) == [[town] for town in range(12)]

    def test_places_are_assigned_to_nearest_hub_and_hubs_are_centroids(self, spark):
        rows = generate_edge_case_places()
        positions = {row["place_id"]: row["geo_coordinates"] for row in rows}
        clusters = {}
        for row in cluster_places(places(spark, rows), 12).collect():
            lat, lon = positions[row.place_id].values()
            hub = (row.hub_lat, row.hub_lon * LONGITUDE_SCALE)
            clusters.setdefault(hub, []).append((lat, lon * LONGITUDE_SCALE))
        assert len(clusters) == 12
        for hub, members in clusters.items():
            assert math.dist(hub, [fmean(axis) for axis in zip(*members)]) < 0.005
            for member in members:
                assert (
                    math.dist(member, hub)
                    < min(math.dist(member, h) for h in clusters) + 1e-9
                )

    @pytest.mark.parametrize("distinct", [0, 1, 3])
    def test_one_hub_per_position_when_fewer_than_k_positions(self, spark, distinct):
        rows = [
            place(n, lat=50 + n % distinct * 1e-7, lon=4.0) for n in range(4 * distinct)
        ]
        clustered_df = cluster_places(places(spark, [*rows, place(-1)]), 12)
        assert collect_sorted(clustered_df, "hub_no") == sorted(
            list(range(1, distinct + 1)) * 4
        )


class TestProvinces:
    @staticmethod
    def enclave(test_postal=None):
        """Yield places in two concentric provinces that their centroids cannot distinguish."""
        rng = random.Random(2)
        for n in range(3_000):
            lat = rng.uniform(50.4, 51.2)
            lon = rng.uniform(4, 4.8)
            postal = "1000" if math.dist((lat, lon), (50.8, 4.4)) < 0.25 else "1500"
            yield place(
                n, lat=lat, lon=lon, postal=postal if n % 5 else test_postal or postal
            )

    def test_learns_enclave_and_imputes_missing_provinces(self, spark):
        unlabelled = [
            place(-1, lat=50.8, lon=4.4, postal="B-1"),
            place(-2, lat=49.0, lon=7.0),
        ]
        result = predict_provinces(
            places(spark, [*self.enclave(), *unlabelled]), Provinces()
        )
        rows = {row.place_id: row for row in result.predictions.collect()}
        matches = [row[2] == row[3] for row in rows.values() if row.row_use == "test"]
        assert result.test_score == pytest.approx(fmean(matches))
        assert result.test_score > 0.93
        assert rows[-1][1:] == ("fill", None, "Brussel")
        assert rows[-2].predicted_province in ("Brussel", "Vlaams-Brabant")

    def test_holdout_labels_do_not_leak_into_training(self, spark):
        result = predict_provinces(places(spark, self.enclave("9000")), Provinces())
        assert result.test_score == 0

    def test_predictions_are_null_without_training_rows(self, spark):
        rows = [
            place(5, lat=50.0, lon=4.0, postal="1000"),
            place(6, lat=50.0, lon=4.0),
            place(7),
        ]
        result = predict_provinces(places(spark, rows), Provinces())
        assert collect_sorted(result.predictions, "predicted_province") == [None, None]


class TestPickup:
    def test_predicts_probabilities_from_type_and_floor_area(self, spark):
        rng = random.Random(3)
        probabilities = {
            ("shop", 100): 0.2,
            ("shop", 2_000): 0.9,
            (None, None): 0.5,
            ("depot", 0): 0.0,
        }
        rows = [place(-1, place_type="unseen", floor_m2=-5)]
        for n, (place_type, area) in enumerate(
            rng.choices(list(probabilities), k=6_000)
        ):
            services = (
                ["PickUp"]
                if rng.random() < probabilities[place_type, area]
                else [" pickup", None]
            )
            rows.append(
                place(
                    n, place_type=place_type, floor_m2=area, handover_services=services
                )
            )
        result = predict_pickup(places(spark, rows))

        unseen, *predictions = result.predictions.sort("place_id").collect()
        assert unseen[1:] == ("fill", None, pytest.approx(0.4, abs=0.05))
        expected = [
            probabilities[row["place_type"], row["floor_m2"]] for row in rows[1:]
        ]
        assert [row.pickup_chance for row in predictions] == pytest.approx(
            expected, abs=0.05
        )
        squared_errors = [
            (row[2] - row[3]) ** 2 for row in predictions if row.row_use == "test"
        ]
        assert result.test_score == pytest.approx(fmean(squared_errors))

    def test_probabilities_are_null_without_training_rows(self, spark):
        result = predict_pickup(
            places(spark, [place(5, handover_services=["pickup"]), place(6)])
        )
        assert collect_sorted(result.predictions, "pickup_chance") == [None, None]


def get_train_test_rows(spark, sample_dir, query, *feature_cols):
    features_df = Tables(spark, sample_dir).places().select("place_id", *feature_cols)
    pdf = query(spark, sample_dir).join(features_df, "place_id").toPandas()
    return pdf[pdf.row_use == "train"], pdf[pdf.row_use == "test"]


def test_province_accuracy_meets_nearest_centroid_baseline(spark, sample_dir):
    query = estimates.province_from_coordinates
    coord_cols = ["latitude", "longitude"]
    train, test = get_train_test_rows(spark, sample_dir, query, "geo_coordinates.*")
    centroids = train.groupby("known_province")[coord_cols].mean()
    baseline = [
        ((centroids - point) ** 2).sum(axis=1).idxmin()
        for point in test[coord_cols].to_numpy()
    ]
    labels = test.known_province
    assert (test.predicted_province == labels).mean() >= (labels == baseline).mean()


def test_pickup_brier_score_is_comparable_to_per_type_baseline(spark, sample_dir):
    train, test = get_train_test_rows(
        spark, sample_dir, estimates.pickup_prediction, "place_type"
    )
    pickup_rates = train.groupby(train.place_type.fillna("")).has_pickup.mean()
    baseline = (
        test.place_type.fillna("").map(pickup_rates).fillna(train.has_pickup.mean())
    )
    predictions = test.pickup_chance, baseline
    model_brier, baseline_brier = (
        ((probs - test.has_pickup) ** 2).mean() for probs in predictions
    )
    assert model_brier <= baseline_brier + 0.02


def test_infers_roles_of_unrecognised_keys_from_values(spark):
    rng = random.Random(4)

    def make_record(postal_key, house_key, lat_key, lon_key):
        address = {
            postal_key: rng.randint(1000, 9999),
            house_key: str(rng.randint(1, 150)),
        }
        position = {lat_key: rng.uniform(50, 51.5), lon_key: rng.uniform(3, 6)}
        return {
            "address": {**address, "city": "Aton", "box": None},
            "geoCoordinates": position,
        }

    known_keys = [("zip", "house", "lat", "lon"), ("postal", "number", "Lat", "lng")]
    records = [
        make_record(*keys) for keys in [*known_keys, ("cp", "nr", "y", "x")] * 80
    ]
    records += [{"geoCoordinates": {"platform": "web"}}] * 9 + [
        {"address": {"once": 1234}},
        {},
    ]
    roles_df = infer_field_roles(run_extract(lines(spark, {"clp-1.json": records})))

    suggested_df = roles_df.where("advice = 'add_to_pattern'")
    expected_roles = {"cp": "postal", "nr": "house", "y": "latitude", "x": "longitude"}
    assert (
        dict(collect_sorted(suggested_df, "field_key", "learned_role"))
        == expected_roles
    )
    expected_advice = {
        "zip": "confirmed",
        "platform": "doubtful",
        "city": "none",
        "once": "too_few_values",
    }
    assert expected_advice.items() <= set(
        collect_sorted(roles_df, "field_key", "advice")
    )
