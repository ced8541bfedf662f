"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placeloom import PlaceStore
from placeloom.runtime import tuning
from placeloom.runtime.session import build_session, session_conf
from tests.odd_tables import write_edge_case_tables

# Thresholds low enough for a few hundred rows to trigger the large-table code paths.
_TINY_LIMITS = {
    tuning.HOT_KEY_ROWS: 20,
    tuning.BROADCAST_ROWS: 1,
    tuning.TILE_ROWS: 40,
    tuning.MATCH_TILE_ROWS: 10,
    tuning.LINKS_PER_TASK: 40,
    tuning.SLICE_LINES: 3,
    tuning.INLINE_BANDS: 1,
    tuning.SMALL_INPUT_BYTES: 1,
    tuning.SMALL_FILE_BYTES: 1,
    tuning.BUCKET_BYTES: 10_000,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries a failed task once, to mimic a cluster."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs that don't benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    limits = {setting.key: str(value) for setting, value in _TINY_LIMITS.items()}
    with session_conf(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> PlaceStore:
    return PlaceStore(spark, str(tmp_path / "datasets"))
