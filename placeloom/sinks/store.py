"""The ETL output directory: public and sensitive datasets, a quarantine and a run journal."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeloom.errors import DatasetsOutOfSyncError, MixedLayoutError
from placeloom.operators.extract import union_by_name
from placeloom.operators.privacy import public_view, sensitive_view, restore_masks
from placeloom.runtime.filesystem import Location
from placeloom.runtime.session import write_concurrently
from placeloom.settings import BRAND_PARTITION, PUBLIC_DATASET, SENSITIVE_DATASET
from placeloom.sinks.brand_dataset import BrandDataset, in_few_files

logger = logging.getLogger(__name__)


class RunJournal:
    """Marker files that record which brands each run started overwriting and whether it finished."""

    def __init__(self, root: Location):
        self._folder = root

    @contextmanager
    def run(self, brands: Iterable[str]) -> Iterator[None]:
        """Record the start of a run, and its completion if the `with` block succeeds."""
        run_id = f"{int(max(self._runs('started'), default=0)) + 1:08d}"
        (self._folder / f"started-{run_id}").write_text("\n".join(brands))
        yield
        (self._folder / f"finished-{run_id}").write_text()

    def unfinished_brands(self) -> list[str]:
        """List the brands whose latest run didn't finish. Their datasets may be out of sync."""
        finished_runs = set(self._runs("finished"))
        unfinished: set[str] = set()
        for run_id in self._runs("started"):
            if run_id not in finished_runs:
                unfinished |= self._brands_of(run_id)
            elif unfinished:
                unfinished -= self._brands_of(run_id)
        return sorted(unfinished)

    def _runs(self, state: str) -> list[str]:
        return [
            name.removeprefix(f"{state}-") for name in self._folder.names(f"{state}-")
        ]

    def _brands_of(self, run_id: str) -> set[str]:
        return set((self._folder / f"started-{run_id}").read_text().splitlines())


class ColumnNameRegistry:
    """A registry of names assigned to data-derived columns. Names never change across runs."""

    def __init__(self, root: Location):
        self._folder = root

    def read(self) -> dict[str, str]:
        mappings = (
            json.loads((self._folder / name).read_text()) for name in self._files()
        )
        return {
            source: name for mapping in mappings for source, name in mapping.items()
        }

    def add(self, names: dict[str, str]) -> None:
        if names:
            (self._folder / f"names-{len(self._files()):08d}.json").publish_text(
                json.dumps(names)
            )

    def _files(self) -> list[str]:
        return self._folder.names("names-")


class PlaceStore:
    """A single-writer output store. The quarantine contains raw lines, so it is also sensitive."""

    def __init__(
        self, spark: SparkSession, output_dir: str, *, drop_all_masks: bool = False
    ):
        self.root = Location(spark, output_dir)
        self.public = BrandDataset(spark, (self.root / PUBLIC_DATASET).path)
        self.sensitive = BrandDataset(spark, (self.root / SENSITIVE_DATASET).path)
        self.quarantine = BrandDataset(
            spark, (self.root / "quarantine.parquet").path, in_few_files
        )
        self.journal = RunJournal(self.root / "_runs")
        self.column_names = ColumnNameRegistry(self.root / "_columns")
        self.datasets = {"public": self.public, "sensitive": self.sensitive}
        self._drop_all_masks = drop_all_masks

    def views(self, places: DataFrame) -> dict[str, DataFrame]:
        """Return the public and sensitive views of the transformed `places`."""
        return {
            "public": public_view(places),
            "sensitive": sensitive_view(places, self._drop_all_masks),
        }

    def replace(
        self,
        places: DataFrame,
        brands: Collection[str],
        before_write: Callable[[str], None] | None = None,
    ) -> None:
        """Overwrite both datasets for `brands`, which must match the brands in `places`.

        The `before_write` hook receives each dataset's name and can raise to abort that write.
        """

        def write_dataset(name: str, df: DataFrame) -> None:
            if before_write:
                before_write(name)
            self.datasets[name].replace(df)
            logger.info("Wrote the %s dataset at %s", name, self.datasets[name].path)

        if brands:
            writes = [
                partial(write_dataset, name, df)
                for name, df in self.views(places).items()
            ]
            with self.journal.run(brands):
                write_concurrently(places.sparkSession, *writes)

    def put_run(
        self, places: DataFrame, rejected_df: DataFrame, run_no: int, job: str
    ) -> None:
        """Append one run's rows idempotently. A retry replaces them without creating duplicates.

        Each `job` type numbers its runs independently, so a second job type is rejected to
        prevent it from overwriting the first one's runs.
        """
        owners_dir = self.root / "_appended_by"
        if not owners_dir.names():
            (owners_dir / job).write_text()
        if owners_dir.names() != [job]:
            raise MixedLayoutError(
                f"{self.root.path} is filled by another job; use a new folder"
            )
        outputs = {self.datasets[name]: df for name, df in self.views(places).items()}
        outputs[self.quarantine] = rejected_df
        writes = [
            partial(dataset.put_run, df, run_no) for dataset, df in outputs.items()
        ]
        write_concurrently(places.sparkSession, *writes)

    def read_back(self, places: DataFrame, brands: Collection[str]) -> DataFrame:
        """Read the stored `places` for `brands` to avoid recomputing them."""
        schema = sensitive_view(places, self._drop_all_masks).schema
        return restore_masks(self.sensitive.read(brands, schema), like=places)

    def read_both(self, like: DataFrame | None = None) -> DataFrame:
        """Union both datasets, adding a `dataset` column that identifies each row's source.

        Pass `like` to skip schema merging if all stored rows were written from that schema.
        """
        views = {} if like is None else self.views(like)
        schemas = {name: df.schema for name, df in views.items()}
        return union_by_name(
            dataset.read(schema=schemas.get(name)).withColumn("dataset", F.lit(name))
            for name, dataset in self.datasets.items()
        )

    def check_in_step(self, brands: Sequence[str] | None = None) -> dict[str, int]:
        """Validate that per-brand row counts match across both datasets and return them."""
        public_counts, sensitive_counts = (
            dict(
                dataset.read(brands, StructType())
                .groupBy(BRAND_PARTITION)
                .count()
                .collect()
            )
            for dataset in self.datasets.values()
        )
        if public_counts != sensitive_counts:
            raise DatasetsOutOfSyncError(
                f"Public rows {public_counts}, sensitive rows {sensitive_counts}"
            )
        return public_counts
