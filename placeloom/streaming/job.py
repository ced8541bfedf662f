"""Base classes for streaming jobs, covering startup, result storage and checkpoint recovery."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeloom.runtime.filesystem import Location
from placeloom.runtime.session import session_conf
from placeloom.runtime.tuning import shuffle_partitions

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Each state partition commits files in every batch, so use fewer partitions for small state.
_PARTITIONS_PER_SUMMARY_PARTITION = 8


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB and changelog checkpointing settings, respecting any session overrides."""
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


class StreamJob(ABC):
    """A streaming job that maintains a stored result. `folder` holds the result and checkpoint.

    On restart, Spark replays the unfinished batch to `store` with the same batch id. Every
    `store` implementation is idempotent, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def settings(self) -> dict[str, str]:
        """Return Spark settings that apply only to this job."""
        return {}

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of the output of `plan`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or `availableNow` if None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with session_conf(self.spark, self.settings()):
            return writer.start()

    def catch_up(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Process the available data in each stream in turn, resuming from the checkpoint."""
        for stream_df in streams:
            self.start(stream_df).awaitTermination()
        return self.result()


class SummaryJob(StreamJob):
    """A job that keeps a small aggregate in the state store and writes it in full every batch."""

    output_mode = "complete"

    def settings(self) -> dict[str, str]:
        partitions = math.ceil(
            shuffle_partitions(self.spark) / _PARTITIONS_PER_SUMMARY_PARTITION
        )
        return {"spark.sql.shuffle.partitions": str(partitions)}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            self._summary_path, mode="overwrite", compression="snappy"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._summary_path)

    @property
    def _summary_path(self) -> str:
        return (self.folder / "summary.parquet").path
