"""Tests for scratch directories, session configuration and concurrent writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from placeloom.runtime.session import WRITE_SETTINGS, session_conf, write_concurrently
from placeloom.runtime.workspace import (
    checkpoint_with_count,
    new_folder,
    get_checkpoint_dir,
)


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folders_use_configured_checkpoint_dir():
    assert new_folder(make_cluster_session("hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/x-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


@pytest.mark.parametrize("count", [0, 7])
def test_checkpoint_returns_row_count(spark, count):
    checkpointed_df, row_count = checkpoint_with_count(
        spark.range(9).filter(f"id < {count}").distinct()
    )
    assert checkpointed_df.count() == row_count == count


def test_failed_write_does_not_abort_concurrent_writes(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(OSError):
        write_concurrently(
            spark, Mock(side_effect=OSError), lambda: spark.range(3).write.parquet(path)
        )
    assert (Path(path) / "_SUCCESS").exists()


def test_write_settings_respect_session_overrides_and_are_restored(spark):
    def get_settings():
        return [spark.conf.get(key, None) for key in WRITE_SETTINGS]

    (override_key, _), (_, default) = WRITE_SETTINGS.items()
    settings_during_write = []
    with session_conf(spark, {override_key: "1234"}):
        write_concurrently(spark, lambda: settings_during_write.extend(get_settings()))
        assert (settings_during_write, get_settings()) == (
            ["1234", default],
            ["1234", None],
        )
