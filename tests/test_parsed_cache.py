"""Tests for the size of the ETL's parsed-input cache and the bytes each task reads from it.

The random strings are synthetic values chosen to resist compression.
"""

import random

import pyarrow.parquet as pq

from placeloom.plans.etl import EtlOptions, prepare
from placeloom.runtime import tuning
from placeloom.runtime.session import session_conf
from placeloom.sources.tables import SCHEMAS
from tests.builders import arrow_table, line_rows, lines, collect_sorted
from tests.measuring import collect_stage_metrics


def generate_random_hex(seed):
    return random.Random(seed).randbytes(2_000).hex()


def measure_typed_read_stage(spark, source_df, store, num_rows):
    """Return metrics for the stage reading prepared places; `floor` must be 0..num_rows-1."""
    floors = []
    with prepare(source_df, ["clp"], EtlOptions(infer_types=True), store) as batch:
        stages = collect_stage_metrics(
            spark, lambda: floors.extend(collect_sorted(batch.places, "floor"))
        )
    assert sorted(floors) == list(range(num_rows))
    return max(stages, key=lambda stage: stage.input_bytes)


def test_type_inference_caches_only_passthrough_fields(spark, store):
    records = [
        {"floor": n, "placeSearchOpeningHours": generate_random_hex(n)}
        for n in range(200)
    ]
    stage = measure_typed_read_stage(
        spark, lines(spark, {"clp-1.json": records}), store, 200
    )
    assert 0 < stage.input_bytes < 200 * len(generate_random_hex(0)) / 4


def test_bytes_per_task_stay_bounded_as_input_grows(spark, store, tmp_path):
    def measure_bytes_per_task(num_rows):
        rows = line_rows(
            {
                "clp-1.json": [
                    {"floor": n, "note": generate_random_hex(n)}
                    for n in range(num_rows)
                ]
            }
        )
        path = str(tmp_path / f"{num_rows}.parquet")
        pq.write_table(
            arrow_table(SCHEMAS["place_lines"], rows), path, row_group_size=10
        )
        with session_conf(spark, {tuning.PARSE_BYTES.key: "200000"}):
            stage = measure_typed_read_stage(
                spark, spark.read.parquet(path), store, num_rows
            )
        return stage.input_bytes / stage.tasks

    assert measure_bytes_per_task(600) < 1.5 * measure_bytes_per_task(150)
