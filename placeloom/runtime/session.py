"""Spark session creation and configuration. Library calls use the caller's session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # Whole-stage codegen on wide rows generates methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # With one open writer per brand, a task doesn't need to sort its rows by brand first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("placeloom").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `WRITE_SETTINGS` that aren't already set on the session."""
    unset = {
        key: value
        for key, value in WRITE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with session_conf(spark, unset):
        yield


@contextmanager
def splitting_at(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Cap the input partition size at `max_bytes` for file scans started in the `with` block.

    The file open cost is scaled proportionally, so each task reads as many tiny files as before.
    """
    conf = spark._jsparkSession.sessionState().conf()
    current_max = conf.filesMaxPartitionBytes()
    open_cost = conf.filesOpenCostInBytes()
    split_bytes = min(current_max, max_bytes)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost * split_bytes // current_max),
    }
    with session_conf(spark, settings):
        yield


def write_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes concurrently so that executors don't idle while one commits.

    Waits for all writes to finish before raising the first failure.
    """
    with writing(spark), ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
