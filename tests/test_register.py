"""Tests for merging updates into the stored register."""

import random

import pytest

from placeloom.plans.erasure import remove_places
from placeloom.plans.register import Register
from placeloom.runtime import tuning
from placeloom.runtime.session import session_conf
from tests.builders import at, place, places, collect_sorted, update, updates
from tests.measuring import shuffled_bytes


def create_populated_register(spark, folder, **options):
    register = Register(spark, str(folder), **options)
    register.load(places(spark, [place(1, "clp"), place(2, "dats"), place(3, "spar")]))
    return register


def test_brand_change_moves_place_to_new_partition(spark, tmp_path):
    register = create_populated_register(spark, tmp_path)
    unaffected_files = register.dataset.read(["spar"]).inputFiles()
    register.merge(updates(spark, [update(1, 1, at(1), brand="dats")]), 1)
    actual = collect_sorted(register.dataset.read(), "place_id", "brand_data")
    assert actual == [(1, "dats"), (2, "dats"), (3, "spar")]
    assert register.dataset.read(["spar"]).inputFiles() == unaffected_files


def test_single_place_merge_rewrites_one_file(spark, tmp_path):
    register = Register(spark, str(tmp_path))
    places_df = places(spark, map(place, range(200)))
    with session_conf(
        spark, {tuning.BUCKET_BYTES.key: str(tuning.input_bytes(places_df) // 8 + 1)}
    ):
        register.load(places_df)
    before = set(register.dataset.read().inputFiles())
    Register(spark, str(tmp_path)).merge(
        updates(spark, [update(1, 7, at(1), floor_m2=5)]), 1
    )
    after = set(register.dataset.read().inputFiles())
    assert (len(before), len(before - after), len(after - before)) == (8, 1, 1)
    assert collect_sorted(register.places(), "floor_m2") == [5] + [None] * 199


def test_merge_is_idempotent(spark, tmp_path):
    register = create_populated_register(spark, tmp_path)
    batch_df = updates(
        spark, [update(1, 4, at(1)), update(2, None, at(1)), update(3, 1, None)]
    )
    register.merge(batch_df, 1)
    files = register.dataset.read().inputFiles()
    register.merge(batch_df, 1)
    assert register.dataset.read().inputFiles() == files
    assert collect_sorted(register.quarantine.read(), "update_id") == [2, 3]


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_only_newer_update_restores_deleted_place(spark, tmp_path, rewrite_every):
    register = create_populated_register(spark, tmp_path, rewrite_every=rewrite_every)
    steps = [
        (update(1, 1, at(5), is_removed=True), [2, 3]),
        (update(2, 1, at(4)), [2, 3]),
        (update(3, 4, at(1)), [2, 3, 4]),
        (update(4, 1, at(3)), [2, 3, 4]),
        (update(5, 1, at(6)), [1, 2, 3, 4]),
    ]
    for batch_no, (change, expected) in enumerate(steps, start=1):
        register.merge(updates(spark, [change]), batch_no)
        assert collect_sorted(register.places(), "place_id") == expected


def test_pending_batch_does_not_rewrite_files(spark, tmp_path):
    register = create_populated_register(spark, tmp_path, rewrite_every=2)
    files = register.dataset.read().inputFiles()
    register.merge(updates(spark, [update(1, 1, at(1))]), 1)
    assert register.dataset.read().inputFiles() == files


def test_batches_too_large_to_broadcast_do_not_shuffle_unchanged_rows(spark, tmp_path):
    # Use synthetic random remarks so the payload resists compression.
    remarks = {n: random.Random(n).randbytes(500).hex() for n in range(5_000)}
    rows = (
        place(n, ("clp", "dats")[n % 2], remarks=text) for n, text in remarks.items()
    )
    register = Register(spark, str(tmp_path))
    register.load(places(spark, rows))
    new_remarks = dict.fromkeys(range(0, 5_100, 7), "new")
    batch_df = updates(
        spark, (update(n, n, at(1), remarks=text) for n, text in new_remarks.items())
    )
    delete_ids_df = spark.range(0, 5_100, 11).toDF("place_id")
    limits = {tuning.BROADCAST_ROWS.key: "100", tuning.SMALL_FILE_BYTES.key: "100000"}

    with session_conf(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_shuffle_bytes = shuffled_bytes(
            spark, lambda: register.accept(batch_df, 1)
        )
        delete_shuffle_bytes = shuffled_bytes(
            spark, lambda: remove_places(register.dataset, delete_ids_df)
        )

    expected = [(n, text) for n, text in (remarks | new_remarks).items() if n % 11]
    assert sorted(collect_sorted(register.places(), "place_id", "remarks")) == expected
    max_shuffle_bytes = sum(map(len, remarks.values())) / 10
    assert 0 < merge_shuffle_bytes < max_shuffle_bytes
    assert 0 < delete_shuffle_bytes < max_shuffle_bytes


def test_repeated_merges_do_not_accumulate_small_files(spark, tmp_path):
    register = Register(spark, str(tmp_path))
    register.load(places(spark, map(place, range(20_000))))
    with session_conf(spark, {tuning.SMALL_FILE_BYTES.key: "50000"}):
        for n in (1, 2, 3):
            register.accept(updates(spark, [update(n, n, at(1))]), n)
    assert len(register.dataset.read().inputFiles()) == 2
    assert sorted(collect_sorted(register.places(), "place_id")) == list(range(20_000))
