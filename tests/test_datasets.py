"""Tests for dataset rewrites, compaction and erasure. Addresses are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placeloom import run_load
from placeloom.errors import IncompleteRewriteError
from placeloom.plans import compaction, erasure
from placeloom.queries.etl import dataset_compaction
from placeloom.runtime import tuning
from placeloom.runtime.filesystem import Location
from placeloom.runtime.session import session_conf
from placeloom.sinks.batch_log import BatchLog
from placeloom.sinks.brand_dataset import BrandDataset
from placeloom.sources.tables import SCHEMAS
from tests.builders import at, make_df, lines, place, places, collect_sorted
from tests.measuring import shuffled_bytes


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a dataset built from three appends, each adding one row to each of two brands."""
    brand_dataset = BrandDataset(spark, str(tmp_path / "dataset"))
    for n in range(3):
        brand_dataset.append(
            make_df(spark, "brand string, n int", [("clp", n), ("dats", n)])
        )
    return brand_dataset


def data_files(directory):
    return sorted(path for path in Path(directory).rglob("*.parquet") if path.is_file())


def test_read_by_brand_prunes_other_partitions(dataset):
    assert {Path(name).parent.name for name in dataset.read(["dats"]).inputFiles()} == {
        "brand_data=dats"
    }


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(dataset):
    before = collect_sorted(dataset.read())
    assert compaction.compact(dataset) == {"clp": (3, 1), "dats": (3, 1)}
    assert collect_sorted(dataset.read()) == before
    compacted_files = data_files(dataset.path)
    assert compaction.compact(dataset) == {"clp": (1, 1), "dats": (1, 1)}
    assert data_files(dataset.path) == compacted_files


def test_quarterly_appends_are_compacted_and_counted(spark, tmp_path):
    files = {
        "clp-1.json": [{"placeId": 1}, {"placeId": "1"}, {}, "[]"],
        "CLP-1.json": [{}],
    }
    lines_df = lines(spark, files, delivered_at=at(3, 31, 23)).union(
        lines(
            spark,
            {"clp-2.json": [{"placeId": 2}], "dats-1.json": [{}]},
            delivered_at=at(4),
        )
    )
    lines_df.write.parquet(str(tmp_path / "place_lines.parquet"))
    actual = collect_sorted(dataset_compaction(spark, str(tmp_path)))
    assert actual == [("clp", 4, 2, 2, 2, 1), ("dats", 1, 1, 0, 1, 1)]


def test_compaction_splits_large_partition_of_identical_rows_evenly(
    spark, tmp_path, as_if_large
):
    dataset = BrandDataset(spark, str(tmp_path))
    dataset.append(
        spark.range(3_000, numPartitions=12).select(F.lit("clp").alias("brand"))
    )
    _, size = compaction.file_statistics(dataset)["clp"]
    assert compaction.compact(dataset, target_bytes=size // 3 + 1) == {"clp": (12, 3)}
    assert all(
        800 < pq.read_metadata(path).num_rows < 1_200 for path in data_files(tmp_path)
    )


@pytest.mark.parametrize("appended_files", [8, 24])
def test_compaction_uses_one_task_per_output_file_without_shuffling_rows(
    spark, tmp_path, as_if_large, appended_files
):
    dataset = BrandDataset(spark, str(tmp_path))
    for brand, files in {"clp": appended_files, "dats": 2, "spar": 2}.items():
        ids_df = spark.range(500 * files, numPartitions=files)
        dataset.append(
            ids_df.selectExpr(f"'{brand}' AS brand", "sha2(string(id), 256) AS text")
        )
    before = collect_sorted(dataset.read())
    target_bytes = 320_000

    assert (
        shuffled_bytes(spark, lambda: compaction.compact(dataset, target_bytes))
        < target_bytes / 10
    )
    assert collect_sorted(dataset.read()) == before
    files = data_files(tmp_path)
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(files) == len(task_ids) == appended_files // 8 + 2
    assert max(path.stat().st_size for path in files) <= target_bytes


def simulate_interrupted_overwrite(dataset):
    """Stage all new partitions and delete one old partition's files, as a killed overwrite would."""
    dataset.read().write.partitionBy("brand_data").parquet(
        f"{dataset.path}/.spark-staging-1"
    )
    for path in data_files(f"{dataset.path}/brand_data=clp"):
        path.unlink()


def test_rewrite_failing_during_write_leaves_files_unchanged(dataset):
    before = data_files(dataset.path)
    with pytest.raises(Exception, match="lost"):
        dataset.revise([("clp",)], lambda df: df.filter(F.raise_error("lost").isNull()))
    assert data_files(dataset.path) == before


def test_recovers_rewrite_interrupted_during_partition_swap(dataset):
    before = collect_sorted(dataset.read())
    simulate_interrupted_overwrite(dataset)
    pytest.raises(IncompleteRewriteError, dataset.read)
    dataset.recover()
    assert collect_sorted(dataset.read()) == before


def test_recovers_run_compaction_interrupted_after_staging(spark, tmp_path):
    dataset = BrandDataset(spark, str(tmp_path))
    for n in range(3):
        dataset.put_run(make_df(spark, "brand string, n int", [("clp", n)]), n)
    with patch.object(BrandDataset, "_apply", side_effect=OSError), pytest.raises(
        OSError
    ):
        compaction.compact(dataset)
    for path in data_files(f"{dataset.path}/brand_data=clp"):
        path.unlink()

    pytest.raises(IncompleteRewriteError, dataset.read)
    dataset.recover()
    assert collect_sorted(dataset.read(), "n") == [0, 1, 2]


def test_rewrite_can_delete_all_rows_in_partition(dataset):
    dataset.revise([("clp",)], lambda df: df.filter("n > 9"))
    assert collect_sorted(dataset.read(), "brand") == ["dats"] * 3


def test_replacing_brand_clears_stale_buckets(spark, tmp_path):
    dataset = BrandDataset(spark, str(tmp_path))
    df = make_df(
        spark, "brand string, n int", [*(("clp", n) for n in range(30)), ("dats", 0)]
    )
    with session_conf(
        spark, {tuning.BUCKET_BYTES.key: str(tuning.input_bytes(df) // 3 + 1)}
    ):
        dataset.use_buckets("n", like=df)
    dataset.replace(df)
    dataset.replace(df.filter("n = 5"))
    assert collect_sorted(dataset.read(), "brand", "n") == [("clp", 5), ("dats", 0)]


def test_key_lookup_scans_small_fraction_of_batch_log(spark, tmp_path):
    log = BatchLog(Location(spark, str(tmp_path)), "id bigint", key="id")
    log.write(
        spark.range(1_000_000).select((F.col("id") * 7_919 % 1_000_000).alias("id")), 1
    )
    with log.looking_up(spark.range(0, 1_000_000, 50_000)) as matched_df:
        assert len(matched_df.collect()) == 20
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(Location(spark, str(tmp_path)), "id bigint")
    spark.range(5).write.parquet(str(tmp_path / "batches_of_1_no_1"))
    assert log.read().count() == 0
    for row_count, batch_no in [(1, 1), (9, 1), (2, 2)]:
        log.write(spark.range(row_count), batch_no)
    assert collect_sorted(log.read()) == [(0, 1), (0, 2), (1, 2)]
    assert collect_sorted(log.read(before=2)) == [(0, 1)]


def test_batch_log_compaction_preserves_all_batches(spark, tmp_path):
    log = BatchLog(Location(spark, str(tmp_path)), "id bigint")
    for batch_no in range(1, 22):
        log.write(spark.range(1, numPartitions=1), batch_no)
    assert sorted(collect_sorted(log.read(), "batch_no")) == list(range(1, 22))
    assert len({Path(name).parent for name in log.read().inputFiles()}) == 3
    pytest.raises(ValueError, log.write, spark.range(1), 23)


class TestErasure:
    @pytest.fixture
    def requests(self, spark, store):
        streets = {
            1: ("clp", "Secret Lane"),
            2: ("clp", "Open Road"),
            3: ("dats", "Far Road"),
        }
        rows = [
            place(n, brand, street_name=street)
            for n, (brand, street) in streets.items()
        ]
        run_load(places(spark, rows), store)
        request_rows = [
            (10, 1, at(2)),
            (11, 1, at(1)),
            (12, 1, at(1)),
            (13, 99, at(1)),
            (14, None, at(1)),
        ]
        return make_df(spark, SCHEMAS["erasure_requests"], request_rows)

    @staticmethod
    def stored_text(store):
        files = map(pq.ParquetFile, data_files(store.root.path))
        return str([file.read().to_pylist() for file in files])

    def test_deletes_all_copies_and_preserves_unrelated_data(
        self, store, requests, either_size
    ):
        unaffected_paths = [
            store.public.path,
            f"{store.sensitive.path}/brand_data=dats",
        ]
        before = list(map(data_files, unaffected_paths))
        outcomes = collect_sorted(
            erasure.erase(store, requests), "erasure_id", "outcome"
        )

        assert dict(outcomes) == {
            **{10: "already_erased", 11: "erased", 12: "already_erased"},
            **{13: "unknown_place", 14: "no_place"},
        }
        assert collect_sorted(store.sensitive.read(), "place_id") == [2, 3]
        assert "Secret" not in self.stored_text(store)
        assert list(map(data_files, unaffected_paths)) == before
        assert (
            collect_sorted(erasure.erase(store, requests), "erasure_id", "outcome")
            == outcomes
        )

    def test_retry_completes_interrupted_erasure(self, store, requests):
        with patch.object(BrandDataset, "revise", side_effect=OSError), pytest.raises(
            OSError
        ):
            erasure.erase(store, requests)
        assert (11, "erased") in collect_sorted(
            erasure.erase(store, requests), "erasure_id", "outcome"
        )
        assert "Secret" not in self.stored_text(store)

    def test_raises_on_staging_files_left_by_interrupted_rewrite(self, store, requests):
        simulate_interrupted_overwrite(store.sensitive)
        with pytest.raises(IncompleteRewriteError, match="spark-staging"):
            erasure.erase(store, requests)
        assert collect_sorted(store.sensitive.read(), "place_id") == [2, 3]
