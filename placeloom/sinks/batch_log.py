"""An append-only Parquet table of numbered, atomically committed batches."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.runtime.filesystem import Location
from placeloom.runtime.session import session_conf

BATCH_NO = "batch_no"

# Maximum number of keys pushed down to the Parquet reader so it can skip non-matching pages.
_MAX_PUSHDOWN_KEYS = 1_000
_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_PUSHDOWN_KEYS)
}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


class BatchLog:
    """A log of immutable batches, numbered from 1 and visible once their commit marker exists.

    Every tenth batch is compacted with the previous nine, every hundredth with the previous 99,
    and so on. This keeps the number of directories and small files low for long-running jobs.
    If `key` is set, each directory is sorted by that column to speed up point lookups.
    """

    def __init__(self, root: Location, schema: str, key: str | None = None):
        self._folder = root
        self._key = key
        self._markers = root / "_committed"
        self._schema = f"{schema}, {BATCH_NO} bigint"

    def batch_count(self) -> int:
        return int(self._markers.last_name() or 0)

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Commit the next batch, overwriting any failed attempt. No-op if already committed."""
        committed_count = self.batch_count()
        if batch_no > committed_count + 1:
            raise ValueError(
                f"Batch {batch_no} can't follow batch {committed_count} of {self._folder.path}"
            )
        if batch_no > committed_count:
            old_dirs = _batch_folders(committed_count)
            new_dirs = _batch_folders(batch_no)
            (target_dir,) = new_dirs - old_dirs
            batch_df = df.withColumn(BATCH_NO, F.lit(batch_no))
            merged_df = self._read(old_dirs - new_dirs).unionByName(batch_df)
            if self._key:
                merged_df = merged_df.sort(self._key)
            writer = merged_df.write.options(
                **_SMALL_PAGE_OPTIONS, compression="snappy"
            )
            writer.parquet((self._folder / target_dir).path, "overwrite")
            (self._markers / f"{batch_no:012d}").write_text()

    def read(self, before: int | None = None) -> DataFrame:
        """Read committed rows with their `batch_no`, optionally limited to `batch_no < before`."""
        df = self._read(_batch_folders(self.batch_count()))
        return df if before is None else df.filter(F.col(BATCH_NO) < before)

    @contextmanager
    def looking_up(
        self, keys_df: DataFrame, before: int | None = None
    ) -> Iterator[DataFrame]:
        """Yield the log filtered to the keys in `keys_df`, unless too many to push down."""
        log_df = self.read(before)
        keys = keys_df.select(self._key).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
        if len(keys) <= _MAX_PUSHDOWN_KEYS:
            log_df = log_df.filter(F.col(self._key).isin([key for (key,) in keys]))
        with (
            session_conf(self._folder.spark, _PUSHDOWN_SETTINGS),
            session_conf(keys_df.sparkSession, _PUSHDOWN_SETTINGS),
        ):
            yield log_df

    def _read(self, dir_names: set[str]) -> DataFrame:
        paths = ((self._folder / name).path for name in sorted(dir_names))
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


def _batch_folders(batch_count: int) -> set[str]:
    """Return the directory names for a batch count, e.g. two of ten and one of one for 21."""
    return {
        f"batches_of_{10**power}_no_{number}"
        for power, digit in enumerate(reversed(str(batch_count)))
        for number in range(1, int(digit) + 1)
    }
