"""A Snappy-compressed Parquet dataset partitioned by brand.

A brand partition contains data files, run subpartitions or ID bucket subpartitions. Existing rows
are only removed by a Spark partition overwrite, so the partition is the unit of change.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from placeloom.errors import MixedLayoutError, IncompleteRewriteError
from placeloom.operators.extract import union_by_name
from placeloom.runtime import tuning
from placeloom.runtime.filesystem import DATA_FILE_PREFIX, Location
from placeloom.runtime.session import writing
from placeloom.settings import BRAND_PARTITION, ID_PARTITION, RUN_PARTITION, RUN_NO
from placeloom.sinks.row_positions import as_bitmaps, drop_marked_rows

logger = logging.getLogger(__name__)

# Repartitions a DataFrame before writing to control the number of output files.
Partitioner = Callable[[DataFrame], DataFrame]

# Identifies a leaf partition: its brand and, if the dataset is subpartitioned, its run or bucket.
PartitionValues = tuple

PARTITION_COLUMNS = (BRAND_PARTITION, RUN_PARTITION, ID_PARTITION)

_BRAND_PREFIX = f"{BRAND_PARTITION}="

_BUCKETS_FILE = "_buckets.json"

# Cap the bucket count to keep partition listing fast. Larger datasets get larger buckets instead.
_MAX_BUCKETS = 16_384

# The leading underscore hides staging directories from Spark readers.
_STAGING_PREFIX = "_rewrite-"
_PLAN = "plan.json"
_READY = "ready"
_APPLIED = "applied"

# Spark's staging directory prefix for partition overwrites, and its completion marker.
_SPARK_STAGING_PREFIX = ".spark-staging-"
_SPARK_READY = "_SUCCESS"


def in_few_files(rows: DataFrame) -> DataFrame:
    """Rebalance rows by brand. Spark coalesces small partitions and splits large ones."""
    return rows.hint("rebalance", "brand")


def _repartition_if_small(rows: DataFrame) -> DataFrame:
    """Rebalance small outputs to avoid tiny files. Large outputs keep their partitioning."""
    is_small = tuning.input_bytes(rows) <= tuning.SMALL_INPUT_BYTES.of(
        rows.sparkSession
    )
    return in_few_files(rows) if is_small else rows


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Write partitioned by brand. Overwrite mode only replaces partitions that receive rows."""
    rows = rows.withColumn(BRAND_PARTITION, F.col("brand"))
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    with writing(rows.sparkSession):
        writer.parquet(path, mode, get_partition_columns(rows), "snappy")


def get_partition_columns(rows: DataFrame) -> list[str]:
    """Return the partition columns present in `rows`, in `PartitionValues` order."""
    return [name for name in PARTITION_COLUMNS if name in rows.columns]


class BrandDataset:
    """A dataset with a `brand` column, partitioned as `brand_data=<brand>`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        arrange: Partitioner = _repartition_if_small,
    ):
        self.spark = spark
        self.path = path
        self._root = Location(spark, path)
        self._arrange = arrange

    def brands(self) -> list[str]:
        """List the brands that have a partition."""
        return [
            name.removeprefix(_BRAND_PREFIX) for name in self._root.names(_BRAND_PREFIX)
        ]

    def read(
        self, brands: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given brands (all by default) without listing files in other partitions.

        Without `schema`, all file schemas are merged, since columns vary between runs.
        With it, no files are opened up front, and a dataset without files reads as empty.
        """
        selected = [
            brand for brand in self.brands() if brands is None or brand in brands
        ]
        return self._read([self._folder(brand) for brand in selected], schema)

    def use_buckets(self, id_column: str, like: DataFrame) -> None:
        """Enable hash bucketing on `id_column` for a new dataset, sizing the buckets from `like`.

        This adds a shuffle to every write, but updating a place then rewrites only its bucket.
        """
        if not self._buckets and not self.brands():
            num_buckets = math.ceil(
                tuning.input_bytes(like) / tuning.BUCKET_BYTES.of(self.spark)
            )
            self._buckets = [id_column, min(max(num_buckets, 1), _MAX_BUCKETS)]
            (self._root / _BUCKETS_FILE).publish_text(json.dumps(self._buckets))

    def bucket(self) -> list[Column]:
        """Return the bucket expression as a one-element list, or an empty list if unbucketed."""
        if not self._buckets:
            return []
        id_column, num_buckets = self._buckets
        return [
            F.pmod(F.xxhash64(id_column), F.lit(num_buckets))
            .cast("int")
            .alias(ID_PARTITION)
        ]

    def append(self, rows: DataFrame) -> None:
        """Append to the brand partitions. Unlike `put_run`, this duplicates rows on retry."""
        self.prepare_to_write(by_run=False)
        _write(self._arranged(rows), self.path, "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions of the brands in `rows`, in a single write."""
        self.prepare_to_write(by_run=False)
        if not (self._buckets and self.brands()):
            _write(self._arranged(rows), self.path, "overwrite")
            return
        brand_dirs = [
            self._folder(brand)
            for (brand,) in rows.select("brand").distinct().collect()
        ]
        bucket_dirs = [
            parent / name
            for parent in brand_dirs
            for name in parent.names(ID_PARTITION)
        ]
        self._overwrite(self._arranged(rows), bucket_dirs)

    def revise(
        self,
        partitions: Collection[PartitionValues],
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
        arrange: Partitioner | None = None,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows, leaving others untouched.

        Each row is written once. Spark swaps in the new partitions only after all are complete.
        If the job is interrupted during the swap, `recover` completes it.
        """
        self.recover()
        subpartition_col = ID_PARTITION if self._buckets else RUN_PARTITION
        requested_dirs = (
            (
                self._folder(brand) / f"{subpartition_col}={rest[0]}"
                if rest
                else self._folder(brand)
            )
            for brand, *rest in partitions
        )
        existing = [directory for directory in requested_dirs if directory.exists()]
        self._overwrite(
            (arrange or self._arranged)(transform(self._read(existing, schema))),
            existing,
        )

    def replace_rows(
        self,
        partitions: Collection[PartitionValues],
        schema: StructType,
        deletes_df: DataFrame,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Rewrite `partitions`, deleting each `POSITION` in `deletes_df` and adding `inserts_df`.

        Rows retained from large files are written without a shuffle. Only inserts and rows from
        small files are repartitioned, so that small files don't accumulate. If the deletion
        bitmaps are too large to broadcast, all rows are joined and repartitioned.
        """
        bitmaps_df, skip_shuffle = as_bitmaps(deletes_df), F.lit(False)
        if bitmaps_df.count() <= tuning.BROADCAST_ROWS.of(self.spark):
            bitmaps_df = F.broadcast(bitmaps_df)
            skip_shuffle = F.col("_metadata.file_size") >= tuning.SMALL_FILE_BYTES.of(
                self.spark
            )

        def apply_changes(scan_df: DataFrame) -> DataFrame:
            passthrough_df, shuffle_df = (
                drop_marked_rows(
                    scan_df.filter(predicate),
                    get_partition_columns(scan_df),
                    bitmaps_df,
                )
                for predicate in (skip_shuffle, ~skip_shuffle)
            )
            compacted_df = self._arranged(
                shuffle_df
                if inserts_df is None
                else union_by_name([shuffle_df, inserts_df])
            )
            return union_by_name([passthrough_df, compacted_df])

        self.revise(partitions, apply_changes, schema, arrange=lambda df: df)

    def put_run(self, rows: DataFrame, run_no: int) -> None:
        """Write `rows` to a run's subpartitions, replacing any earlier attempt at that run."""
        self.prepare_to_write(by_run=True)
        for brand in self.brands():
            self._empty(self._folder(brand) / f"{RUN_PARTITION}={run_no}", rows)
        run_df = rows.withColumns({RUN_NO: F.lit(run_no), RUN_PARTITION: F.lit(run_no)})
        _write(self._arrange(run_df), self.path, "overwrite")

    def clear(self, brands: Iterable[str], like: DataFrame) -> None:
        """Truncate the partitions of the given brands, if they exist."""
        for brand in brands:
            self._empty(self._folder(brand), like)

    def regroup_runs(
        self, rows: DataFrame, brands: Sequence[str], arrange: Partitioner
    ) -> None:
        """Overwrite `brands` with `rows` read from this dataset and assigned new run partitions.

        Dropping run partitions requires overwriting the whole brand, which deletes its data first.
        All rows are therefore staged next to the brand partitions, under the same access controls.
        Existing data is untouched until staging completes; after that, `recover` can finish up.
        """
        self.recover()
        staging = self._root / f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
        plan = {"brands": list(brands), "schema": rows.schema.jsonValue()}
        (staging / _PLAN).write_text(json.dumps(plan))
        filesystem, staging_path = staging.resolve()
        try:
            _write(self._arrange(rows), (staging / "rows").path, "error")
        except Exception:
            filesystem.delete(staging_path, True)
            raise
        (staging / _READY).write_text()
        self._apply(staging, arrange)
        # Directory deletion isn't atomic. Remove the marker first so a partial copy can't look ready.
        filesystem.delete((staging / _READY).resolve()[1], False)
        filesystem.delete(staging_path, True)

    def recover(self) -> None:
        """Complete interrupted rewrites, leaving their staging directories for manual cleanup."""
        for staging in self._unfinished_rewrites():
            if (staging / _PLAN).exists():
                self._apply(staging, self._arrange)
            elif staging.names(_BRAND_PREFIX):
                _write(
                    BrandDataset(self.spark, staging.path).read(),
                    self.path,
                    "overwrite",
                )
            (staging / _APPLIED).write_text()
        for name in self.leftovers():
            logger.warning(
                "%s/%s was left by a stopped run; remove it", self.path, name
            )

    def leftovers(self) -> list[str]:
        """List staging directories left by interrupted runs. They may contain copies of rows."""
        prefixes = (_STAGING_PREFIX, _SPARK_STAGING_PREFIX, "_temporary")
        return [name for name in self._root.names() if name.startswith(prefixes)]

    def prepare_to_write(self, by_run: bool) -> None:
        """Run recovery and reject mixed partition layouts, which Spark can't read as one table."""
        self.recover()
        conflicting_prefix = (
            f"{{{DATA_FILE_PREFIX},{ID_PARTITION}}}" if by_run else RUN_PARTITION
        )
        if any(
            self._folder(brand).names(conflicting_prefix) for brand in self.brands()[:1]
        ):
            raise MixedLayoutError(
                f"{self.path} is filled in another way; use a new folder"
            )

    @cached_property
    def _buckets(self) -> list | None:
        spec_file = self._root / _BUCKETS_FILE
        return json.loads(spec_file.read_text()) if spec_file.exists() else None

    def _folder(self, brand: str) -> Location:
        return self._root / f"{_BRAND_PREFIX}{brand}"

    def _read(
        self, directories: Sequence[Location], schema: StructType | None
    ) -> DataFrame:
        if self._unfinished_rewrites():
            raise IncompleteRewriteError(
                f"A rewrite of {self.path} is unfinished; recover it"
            )
        paths = [directory.path for directory in directories]
        reader = (
            self.spark.read.option("basePath", self.path) if paths else self.spark.read
        )
        if schema is None:
            if not paths:
                raise FileNotFoundError(
                    f"{self.path} has no folder for the brands asked for"
                )
            return reader.parquet(*paths, mergeSchema=True)
        fields = [field for field in schema if field.name != BRAND_PARTITION]
        schema = StructType([*fields, StructField(BRAND_PARTITION, StringType())])
        return reader.schema(schema).parquet(*paths)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if not self._buckets:
            return self._arrange(rows)
        return rows.withColumn(ID_PARTITION, *self.bucket()).hint(
            "rebalance", "brand", ID_PARTITION
        )

    def _overwrite(self, rows: DataFrame, directories: Sequence[Location]) -> None:
        """Overwrite the partition `directories` with `rows`, truncating any that receive none."""
        files_before = [directory.names(DATA_FILE_PREFIX) for directory in directories]
        _write(rows, self.path, "overwrite")
        for directory, files in zip(directories, files_before, strict=True):
            if directory.names(DATA_FILE_PREFIX) == files:
                self._empty(directory, rows)

    def _empty(self, directory: Location, like: DataFrame) -> None:
        if directory.exists():
            empty_df = self.spark.read.schema(
                like.drop(*PARTITION_COLUMNS).schema
            ).parquet()
            empty_df.write.parquet(
                directory.path, mode="overwrite", compression="snappy"
            )

    def _unfinished_rewrites(self) -> list[Location]:
        ready_markers = {_STAGING_PREFIX: _READY, _SPARK_STAGING_PREFIX: _SPARK_READY}
        return [
            staging
            for prefix, marker in ready_markers.items()
            for staging in (self._root / name for name in self._root.names(prefix))
            if (staging / marker).exists() and not (staging / _APPLIED).exists()
        ]

    def _apply(self, staging: Location, arrange: Partitioner) -> None:
        plan = json.loads((staging / _PLAN).read_text())
        schema = StructType.fromJson(plan["schema"])
        staged = BrandDataset(self.spark, (staging / "rows").path)
        for brand in plan["brands"]:
            writer = arrange(staged.read([brand], schema)).drop(BRAND_PARTITION).write
            writer.options(compression="snappy", partitionOverwriteMode="static")
            writer.parquet(
                self._folder(brand).path, mode="overwrite", partitionBy=RUN_PARTITION
            )
