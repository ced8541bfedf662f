"""Persist the place register and merge updates into it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeloom.operators import changes
from placeloom.operators.extract import union_by_name
from placeloom.runtime.filesystem import DATA_FILE_PREFIX, Location
from placeloom.runtime.session import write_concurrently
from placeloom.runtime.workspace import cached, checkpoint
from placeloom.settings import ID_PARTITION
from placeloom.sinks.brand_dataset import (
    PARTITION_COLUMNS,
    BrandDataset,
    get_partition_columns,
    in_few_files,
)
from placeloom.sinks.row_positions import POSITION, position


class Register:
    """Current-state table with one row per place, partitioned by the place's current brand.

    A deleted place is kept as a tombstone row marked `is_removed`, so that an older, late-arriving
    update cannot restore it.

    Each brand is bucketed by ID, with buckets sized for the initial load. A merge reads only the
    buckets containing its places and rewrites only the partitions that change. If batches affect
    most partitions, set `rewrite_every` to rewrite only on every Nth batch. Batch numbers must then
    be consecutive. Intermediate batches are staged in a ring buffer of directories and merged on
    read.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rewrite_every: int = 1,
        name: str = "register.parquet",
    ):
        self.dataset = BrandDataset(spark, f"{base_path}/{name}")
        self.quarantine = BrandDataset(
            spark, f"{base_path}/quarantine.parquet", in_few_files
        )
        self._ring = Location(spark, f"{base_path}/recent_updates")
        self._rewrite_every = rewrite_every
        self._first_schema: StructType | None = None

    def load(self, places: DataFrame) -> None:
        """Perform the initial load of a new register."""
        self._fill(changes.to_baseline_images(places))

    def states(self) -> DataFrame:
        """Return the latest state of every place, including tombstones."""
        stored_df = self._stored()
        buffered_updates = self._recent()
        if not buffered_updates:
            return stored_df
        return _apply_updates(
            stored_df,
            _filter_newer_than_stored(
                changes.get_latest_images(union_by_name(buffered_updates)), stored_df
            ),
        )

    def places(self) -> DataFrame:
        """Return the current places, excluding tombstones."""
        return self.states().filter(~F.col("is_removed")).drop("is_removed")

    def merge(self, updates: DataFrame, batch_no: int) -> None:
        """Apply upserts and deletes, and quarantine invalid updates.

        Only updates newer than the stored version are applied, so merges are idempotent and
        independent of update order.
        """
        is_valid = changes.is_valid_update()
        write_concurrently(
            updates.sparkSession,
            partial(self.accept, updates.filter(is_valid), batch_no),
            partial(self.quarantine.put_run, updates.filter(~is_valid), batch_no),
        )

    def accept(self, updates: DataFrame, batch_no: int) -> None:
        """Merge updates that have already been validated. See `merge`."""
        self.dataset.recover()
        if not self.dataset.brands():
            self._fill(changes.get_latest_images(updates))
        elif slot := batch_no % self._rewrite_every:
            changes.get_latest_images(updates).write.parquet(
                (self._ring / str(slot)).path, "overwrite"
            )
        else:
            self._rewrite(
                changes.get_latest_images(union_by_name([updates, *self._recent()]))
            )

    def _fill(self, images: DataFrame) -> None:
        self._first_schema = images.schema
        self.dataset.use_buckets("place_id", like=images)
        self.dataset.replace(images)

    def _rewrite(self, updates: DataFrame) -> None:
        stored_df = self.dataset.read()
        bucket_columns = self.dataset.bucket()
        with cached(updates):
            for column in bucket_columns:
                bucket_ids = [
                    bucket_id
                    for (bucket_id,) in updates.select(column).distinct().collect()
                ]
                stored_df = stored_df.filter(F.col(ID_PARTITION).isin(bucket_ids))
            row_position = position(get_partition_columns(stored_df)).alias(POSITION)
            newer_updates = checkpoint(
                _filter_newer_than_stored(updates, stored_df, row_position)
            )
        partition_values = newer_updates.select(
            F.explode(F.array("brand", "stored_brand")), *bucket_columns
        ).dropna()
        if affected_partitions := partition_values.distinct().collect():
            new_rows = newer_updates.drop("stored_brand", POSITION)
            self.dataset.replace_rows(
                affected_partitions,
                stored_df.schema,
                newer_updates.select(POSITION),
                new_rows,
            )

    def _stored(self) -> DataFrame:
        schema = None if self.dataset.brands() else self._first_schema
        return self.dataset.read(schema=schema).drop(*PARTITION_COLUMNS)

    def _recent(self) -> list[DataFrame]:
        """Read any buffered updates as one DataFrame. Those already merged are safe to reapply."""
        slots = (self._ring / name for name in self._ring.names())
        nonempty_paths = [slot.path for slot in slots if slot.names(DATA_FILE_PREFIX)]
        return (
            [self._ring.spark.read.parquet(*nonempty_paths, mergeSchema=True)]
            if nonempty_paths
            else []
        )


def _apply_updates(stored_df: DataFrame, newer_updates: DataFrame) -> DataFrame:
    unchanged_df = stored_df.join(newer_updates, "place_id", "anti")
    return union_by_name([unchanged_df, newer_updates.drop("stored_brand")])


def _filter_newer_than_stored(
    updates: DataFrame, stored_df: DataFrame, *extra_stored_columns: Column
) -> DataFrame:
    version = F.struct(*changes.VERSION_COLUMNS)
    stored_versions = stored_df.select(
        "place_id",
        F.col("brand").alias("stored_brand"),
        version.alias("stored_version"),
        *extra_stored_columns,
    )
    return (
        updates.join(stored_versions, "place_id", "left")
        .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
        .drop("stored_version")
    )
