"""Tests for exactly-once incremental file loading."""

from unittest.mock import patch

import pytest

from placeloom import run_lines
from placeloom.errors import MixedLayoutError
from placeloom.plans import compaction, incremental
from placeloom.sinks.batch_log import BatchLog
from placeloom.streaming.lines import ContinuousEtl
from tests.builders import lines, collect_sorted, write_files


@pytest.mark.parametrize("most_named", [0, 100])
def test_loads_each_file_exactly_once(spark, tmp_path, store, monkeypatch, most_named):
    monkeypatch.setattr(incremental, "_MAX_NAMED_FILES", most_named)
    folder = write_files(tmp_path / "in", {"clp-2.json": [{}, {}], "stray.json": [{}]})
    assert incremental.load_new_from_folder(folder, store).total == 2
    write_files(tmp_path / "in", {"clp-1.json": [{"name": "A"}]})
    assert incremental.load_new_from_folder(folder, store).total == 1
    assert incremental.load_new_from_folder(folder, store) is None

    assert collect_sorted(store.sensitive.read(), "file_name", "run_no", "name") == [
        ("clp-1.json", 2, "A"),
        *[("clp-2.json", 1, None)] * 2,
    ]


def test_retry_after_batch_log_failure_creates_no_duplicates(spark, store):
    files = {"clp-1.json": [{}]}
    incremental.load_new_files(lines(spark, files), store)
    files |= {"clp-2.json": [{}, {}]}
    with patch.object(BatchLog, "write", side_effect=OSError), pytest.raises(OSError):
        incremental.load_new_files(
            lines(spark, files | {"okay-withdrawn.json": [{}]}), store
        )
    compaction.compact(store.public)
    files |= {"dats-1.json": [{}]}
    incremental.load_new_files(lines(spark, files), store)

    assert store.check_in_step() == {"clp": 3, "dats": 1}
    loaded_files_df = incremental.loaded_files(store).read()
    assert collect_sorted(loaded_files_df) == [
        ("clp-1.json", 1),
        ("clp-2.json", 2),
        ("dats-1.json", 2),
    ]


def test_incremental_load_rejects_store_written_by_full_load(spark, store):
    source_df = lines(spark, {"clp-1.json": [{}]})
    run_lines(source_df, "clp", store)
    with pytest.raises(MixedLayoutError):
        incremental.load_new_files(source_df, store)
    assert store.check_in_step() == {"clp": 1}


def test_stream_cannot_overwrite_incremental_runs(spark, store):
    incremental.load_new_files(lines(spark, {"clp-1.json": [{}, {}]}), store)
    with pytest.raises(MixedLayoutError):
        ContinuousEtl(spark, store.root.path).store(
            lines(spark, {"clp-2.json": [{}]}), 1
        )
    assert store.check_in_step() == {"clp": 2}
