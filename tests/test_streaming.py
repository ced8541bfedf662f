"""Streaming jobs produce the same result regardless of batching or where a failure occurs."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placeloom import Provinces
from placeloom.queries import duckdb_sql, streams
from placeloom.sources.folder import stream_lines
from placeloom.sources.tables import SCHEMAS, Tables
from placeloom.streaming.erasure import EnforcedErasure, updates_and_requests
from placeloom.streaming.lines import ContinuousEtl, DailyQuality, NewServices
from placeloom.streaming.updates import (
    LatestPlaces,
    ProvinceCounts,
    ServiceChanges,
    UpdateWindows,
)
from tests.builders import (
    at,
    make_df,
    lines,
    place,
    places,
    collect_sorted,
    update,
    updates,
    write_files,
)
from tests.comparing import assert_matches_sql
from tests.odd_tables import generate_edge_case_lines, generate_edge_case_updates


def ingest_batch(job, batch_df):
    """Append `batch_df` to the job's input directory and run the job."""
    input_path = (job.folder / "inbox").path
    batch_df.write.parquet(input_path, mode="append")
    return job.catch_up(
        [job.spark.readStream.schema(batch_df.schema).parquet(input_path)]
    )


def replay_with_commit_failure(job, first_df, second_df, third_df):
    """Ingest three batches, failing after the second is written but before Spark commits it."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("lost")

    ingest_batch(job, first_df)
    with patch.object(job, "store", store_and_fail), pytest.raises(
        StreamingQueryException
    ):
        ingest_batch(job, second_df)
    return ingest_batch(job, third_df)


def split_into_random_batches(spark, table_name, rows):
    random.Random(1).shuffle(rows)
    return [make_df(spark, SCHEMAS[table_name], rows[n::3]) for n in range(3)]


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (DailyQuality, streams.stream_daily_quality),
        (NewServices, streams.stream_new_services),
    ],
)
def test_line_jobs_recover_from_commit_failure(
    spark, tmp_path, odd_dir, job_type, query
):
    batches = split_into_random_batches(
        spark, "place_lines", generate_edge_case_lines()
    )
    result_df = replay_with_commit_failure(job_type(spark, str(tmp_path)), *batches)
    assert_matches_sql(result_df, duckdb_sql(query), odd_dir)


@pytest.mark.parametrize(
    ("job_type", "options", "query"),
    [
        (LatestPlaces, {}, streams.stream_place_upsert),
        (LatestPlaces, {"rewrite_every": 2}, streams.stream_place_upsert),
        (ProvinceCounts, {"provinces": Provinces()}, streams.stream_province_counts),
        (ServiceChanges, {}, streams.stream_service_changes),
        (UpdateWindows, {}, streams.stream_update_windows),
    ],
)
def test_update_jobs_recover_from_commit_failure(
    spark, tmp_path, odd_dir, job_type, options, query
):
    job = job_type(spark, str(tmp_path), **options)
    if job_type is ProvinceCounts:
        job.start_from(Tables(spark, odd_dir).places())
    result_df = replay_with_commit_failure(
        job,
        *split_into_random_batches(spark, "place_updates", generate_edge_case_updates())
    )
    assert_matches_sql(result_df, duckdb_sql(query), odd_dir)


def test_continuous_etl_writes_each_line_exactly_once(spark, tmp_path):
    job = ContinuousEtl(spark, str(tmp_path))
    # The truncated line is synthetic test data.
    batches = [
        lines(spark, {"clp-1.json": [{}, '{"cut']}, first_id=n) for n in (1, 3, 5)
    ]
    assert collect_sorted(replay_with_commit_failure(job, *batches), "line_id") == [
        1,
        3,
        5,
    ]
    assert collect_sorted(job.datasets.sensitive.read(), "line_id") == [1, 3, 5]
    assert collect_sorted(job.datasets.quarantine.read(), "line_id") == [2, 4, 6]


def test_detects_new_services_from_file_source(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"clp-1.json": [{"handoverServices": ["Hatch"]}]}
    )
    result_df = NewServices(spark, str(tmp_path / "job")).catch_up(
        [stream_lines(spark, input_dir)]
    )
    assert collect_sorted(result_df, "service", "first_file") == [
        ("hatch", "clp-1.json")
    ]


def test_updates_do_not_restore_erased_addresses(spark, tmp_path):
    def make_batch(update_rows, *erased_place_ids):
        requests_df = make_df(
            spark,
            SCHEMAS["erasure_requests"],
            [(0, n, at(1)) for n in erased_place_ids],
        )
        return updates_and_requests(updates(spark, update_rows), requests_df)

    # The street names are synthetic test data.
    pii = {"street_name": "Secret Lane"}
    job = EnforcedErasure(spark, str(tmp_path))
    job.start_from(places(spark, [place(1, **pii), place(2, **pii), place(3)]))
    result_df = replay_with_commit_failure(
        job,
        make_batch([update(1, 1, at(2), **pii)], 1, 4, None),
        make_batch(
            [update(2, 4, at(3), **pii), update(3, 2, at(3), is_removed=True, **pii)]
        ),
        make_batch(
            [update(4, 1, at(4), **pii), update(5, 3, at(4), street_name="Open Road")]
        ),
    )
    actual = collect_sorted(
        result_df, "place_id", "update_id", "in_sensitive", "address.street_name"
    )
    assert actual == [
        (1, 4, False, None),
        (3, 5, True, "Open Road"),
        (4, 2, False, None),
    ]
    files = tmp_path.glob("*.parquet/**/part-*")
    assert "Secret" not in str(
        [pq.ParquetFile(path).read().to_pylist() for path in files]
    )


def test_province_counts_exclude_intermediate_provinces(spark, tmp_path):
    job = ProvinceCounts(spark, str(tmp_path), Provinces())
    job.start_from(places(spark, [place(1, postal="1000")]))
    ingest_batch(job, updates(spark, [update(1, 1, at(2), postal="2000")]))
    counts_df = ingest_batch(job, updates(spark, [update(2, 1, at(3), postal="4000")]))
    assert collect_sorted(counts_df) == [
        ("clp", "Brussel", 1, 0, -1),
        ("clp", "Luik", 0, 1, 1),
    ]


@pytest.mark.parametrize("is_folder", [False, True])
def test_table_replay_delivers_each_row_to_exactly_one_run(spark, tmp_path, is_folder):
    updates_df = updates(spark, generate_edge_case_updates())
    path = str(tmp_path / "place_updates.parquet")
    if is_folder:
        updates_df.repartition(3).write.parquet(path)
    else:
        pq.write_table(updates_df.toArrow(), path)
    job = LatestPlaces(spark, str(tmp_path / "job"))
    batches = []

    with patch.object(
        job,
        "store",
        lambda batch_df, _: batches.append(collect_sorted(batch_df, "update_id")),
    ):
        job.catch_up(
            Tables(spark, str(tmp_path)).replay("place_updates", pause_at=at(7))
        )
    is_before_pause = updates_df["received_at"] < at(7)
    assert batches == [
        collect_sorted(updates_df.filter(predicate), "update_id")
        for predicate in (is_before_pause, ~is_before_pause)
    ]
