"""Main ETL job: load input files into the public and sensitive datasets.

Each run reads and parses its input once, then performs one aggregation and three writes,
regardless of the number of files, brands and services. Only the counts are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.errors import NothingLoadedError
from placeloom.functions.brands import select_brands
from placeloom.functions.fields import RoleKeywords
from placeloom.operators import schema_inference
from placeloom.operators.census import WHOLE_RUN, Counts, count_items, report_metrics
from placeloom.operators.declared_types import with_declared_types
from placeloom.operators.extract import (
    TYPED_KEYS,
    extract,
    drop_record_keys,
    with_extracted,
)
from placeloom.operators.layout import Layout, column_names_by_origin, layout_metrics
from placeloom.operators.notices import NOTICES, with_notices
from placeloom.operators.provinces import Provinces
from placeloom.operators.transform import derive
from placeloom.runtime import tuning
from placeloom.runtime.session import splitting_at, write_concurrently
from placeloom.runtime.workspace import cached
from placeloom.settings import BRANDS, OPENING_HOURS_KEY, ROLE_WORDS
from placeloom.sinks.store import PlaceStore
from placeloom.sources import mixed, records
from placeloom.sources.folder import with_line_id, read_lines, list_unreadable_files

logger = logging.getLogger(__name__)

# These keys are not passed through, so they are excluded from schema inference.
_KNOWN_KEYS = (*TYPED_KEYS, OPENING_HOURS_KEY)


@dataclass(frozen=True)
class EtlOptions:
    """Per-deployment configuration for the ETL job.

    If `layout` is unset, each run infers its columns from the data. With `flag_per_place`,
    `has_handoverServices` is computed per place instead of per run.

    Unknown fields are stored as strings and the address as a map, so schema drift loses no data.
    `column_types` overrides these columns with SQL types, for example `{"placeId": "bigint"}`.
    With `infer_types`, each unknown field gets a type compatible with all its values in the run.
    If a later run infers a different type, that run writes the field to an additional column.
    """

    known_brands: Sequence[str] = BRANDS
    role_words: RoleKeywords = field(default_factory=ROLE_WORDS.copy)
    provinces: Provinces = field(default_factory=Provinces)
    layout: Layout | None = None
    flag_per_place: bool = False
    column_types: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False


DEFAULT_OPTIONS = EtlOptions()


@dataclass(frozen=True)
class RunReport:
    """Run metrics: record counts, quarantined line counts, and skipped files with reasons."""

    total: int
    missing_postal: int
    missing_coordinates: int
    by_brand: dict[str, int]
    by_province: dict[str, int]
    by_service: dict[str, int]
    bad_lines_by_brand: dict[str, int]
    by_notice: dict[str, int]
    skipped_files: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: Counts) -> RunReport:
        return cls(
            total=counts["total"].get(WHOLE_RUN, 0),
            missing_postal=counts["missing_postal"].get(WHOLE_RUN, 0),
            missing_coordinates=counts["missing_coordinates"].get(WHOLE_RUN, 0),
            by_brand=counts["brand"],
            by_province=counts["province"],
            by_service=counts["service"],
            bad_lines_by_brand=counts["bad_line"],
            by_notice=counts["notice"],
        )

    def log(self) -> None:
        logger.info("%d records, by brand: %s", self.total, self.by_brand)
        logger.info("By province: %s", self.by_province)
        logger.info("By service: %s", self.by_service)
        quality_issues = {
            "records lack a postal code": self.missing_postal,
            "records lack coordinates": self.missing_coordinates,
            "lines go to the quarantine": sum(self.bad_lines_by_brand.values()),
            **{
                f"records have the notice {name}": count
                for name, count in self.by_notice.items()
            },
        }
        for issue, count in quality_issues.items():
            if count:
                logger.warning("%d %s", count, issue)


@dataclass(frozen=True)
class Batch:
    """A batch's transformed `places` (with raw and masked addresses) and its `rejected` lines."""

    places: DataFrame
    rejected: DataFrame
    report: RunReport
    layout: Layout


@contextmanager
def prepare(
    lines: DataFrame, brands: Sequence[str], options: EtlOptions, store: PlaceStore
) -> Iterator[Batch]:
    """Extract, count and transform `lines`, keeping the parsed rows cached within the context.

    Column names from previous runs on `store` are reused, and new ones are registered with it.
    """
    is_rejected = F.col("line_text").isNotNull()
    role_keywords = options.role_words
    parsed_df = (
        records.parse_lines(lines, brands)
        .filter(records.is_record() | records.is_bad_line())
        .withColumn("line_text", F.when(~records.is_record(), F.col("line_text")))
        .transform(with_extracted, unwanted=[OPENING_HOURS_KEY])
        .transform(with_notices, role_keywords)
        .transform(_trim_record, options)
        .transform(derive, options.provinces, role_keywords)
    )
    with cached(parsed_df):
        record_metrics = report_metrics() | {"notice": F.col(NOTICES)}
        if not options.layout:
            record_metrics |= layout_metrics(parsed_df, role_keywords)
        metrics = {
            name: F.when(~is_rejected, items) for name, items in record_metrics.items()
        }
        # This pass populates the cache, so its split size sets the partitioning of later passes.
        with splitting_at(
            lines.sparkSession, tuning.PARSE_BYTES.of(lines.sparkSession)
        ):
            counts = count_items(
                parsed_df, metrics | {"bad_line": F.when(is_rejected, F.array("brand"))}
            )
        report = RunReport.from_counts(counts)
        report.log()

        valid_df = parsed_df.filter(~is_rejected).drop("line_text")
        layout = _build_layout(valid_df, counts, options)
        existing_names = store.column_names.read()
        places = layout.apply(
            valid_df if layout.field_types else valid_df.drop("record"),
            flag_per_place=options.flag_per_place,
            words=role_keywords,
            earlier_names=existing_names,
        )
        store.column_names.add(
            dict(column_names_by_origin(places).items() - existing_names.items())
        )
        reason = records.rejection_reason(F.col("line_text")).alias("reason")
        rejected_df = parsed_df.filter(is_rejected).select(
            *lines.columns, "brand", reason
        )
        yield Batch(
            with_declared_types(places, options.column_types),
            rejected_df,
            report,
            layout,
        )


def _trim_record(extracted_df: DataFrame, options: EtlOptions) -> DataFrame:
    """Prune `record` to the fields needed for type inference, or drop it if inference is off."""
    if options.infer_types:
        return extracted_df.withColumn("record", drop_record_keys(without=_KNOWN_KEYS))
    return extracted_df.drop("record")


def _build_layout(valid_df: DataFrame, counts: Counts, options: EtlOptions) -> Layout:
    inferred_layout = Layout.from_counts(counts)
    layout = replace(
        options.layout or inferred_layout, any_service=inferred_layout.any_service
    )
    if not options.infer_types:
        return layout
    type_counts = schema_inference.count_kinds_by_path(valid_df, without=_KNOWN_KEYS)
    return replace(
        layout,
        field_types=schema_inference.infer_record_type(
            type_counts, strict=True
        ).members,
    )


def check_loaded(
    selected_brands: Sequence[str], records_by_brand: Mapping[str, int]
) -> None:
    """Warn for each selected brand with no records, and raise if no brand has any."""
    for brand in selected_brands:
        if brand not in records_by_brand:
            logger.warning(
                "Skipping %s, which has no records; its stored rows stay", brand
            )
    if not records_by_brand:
        raise NothingLoadedError(
            f"No file of {', '.join(selected_brands)} holds a usable record"
        )


def count_by_brand(df: DataFrame) -> dict[str, int]:
    """Return row counts per brand and log them along with the total."""
    counts = dict(sorted(df.groupBy("brand").count().collect()))
    logger.info("%d records, by brand: %s", sum(counts.values()), counts)
    return counts


def run_lines(
    lines: DataFrame,
    brands: str | Iterable[str],
    store: PlaceStore,
    options: EtlOptions = DEFAULT_OPTIONS,
    before_write: Callable[[str], None] | None = None,
) -> Batch:
    """Overwrite the selected brands in `store` with the records parsed from `lines`.

    Unselected brands and brands with no input records keep their existing rows. The returned
    DataFrames read from the written output. For `before_write`, see `PlaceStore.replace`.
    """
    selected_brands = select_brands(brands, options.known_brands)
    with prepare(lines, selected_brands, options, store) as batch:
        records_by_brand = batch.report.by_brand
        write_concurrently(
            lines.sparkSession,
            partial(store.replace, batch.places, records_by_brand, before_write),
            partial(_replace_quarantine, store, batch),
        )
    check_loaded(selected_brands, records_by_brand)
    return replace(
        batch,
        places=store.read_back(batch.places, records_by_brand),
        rejected=store.quarantine.read(
            batch.report.bad_lines_by_brand, batch.rejected.schema
        ),
    )


def _replace_quarantine(store: PlaceStore, batch: Batch) -> None:
    records_by_brand = batch.report.by_brand
    bad_lines_by_brand = batch.report.bad_lines_by_brand
    if bad_lines_by_brand:
        store.quarantine.replace(batch.rejected)
    store.quarantine.clear(
        records_by_brand.keys() - bad_lines_by_brand.keys(), like=batch.rejected
    )


def run_mixed_lines(
    lines: DataFrame,
    brands: str | Iterable[str],
    store: PlaceStore,
    options: EtlOptions = DEFAULT_OPTIONS,
) -> tuple[Batch, DataFrame]:
    """Like `run_lines`, for mixed JSON Lines and multiline JSON. Also return each file's verdict.

    Blank and unreadable files are skipped and listed in the report. See `mixed.classify_files`.
    """
    selected_brands = select_brands(brands, options.known_brands)
    lines_to_load, verdicts = mixed.classify_files(lines, selected_brands)
    skipped_files = verdicts.filter(
        F.col("verdict").isin(mixed.BLANK, mixed.UNREADABLE)
    )
    skip_reasons = dict(skipped_files.select("file_name", "verdict").collect())
    return (
        _with_skipped_files(
            skip_reasons, run_lines(lines_to_load, selected_brands, store, options)
        ),
        verdicts,
    )


def run_etl(
    spark: SparkSession,
    brands: str | Iterable[str],
    input_folder: str,
    output_folder: str,
    options: EtlOptions = DEFAULT_OPTIONS,
    *,
    multi_line: bool = False,
    mixed_forms: bool = False,
    skip_unreadable: bool = False,
) -> Batch:
    """Run the full ETL job on a directory of `<brand>-*.json` files. See `run_lines`.

    Files are read as JSON Lines or, with `multi_line`, as one document each. With `mixed_forms`,
    the format is detected per file. If `mixed_forms` or `skip_unreadable` is set, files that can't
    be opened are skipped and listed in the report.
    """
    selected_brands = select_brands(brands, options.known_brands)
    store = PlaceStore(spark, output_folder)
    skip_unreadable = skip_unreadable or mixed_forms
    multi_line = multi_line and not mixed_forms
    unreadable_files = (
        list_unreadable_files(spark, input_folder, selected_brands)
        if skip_unreadable
        else []
    )
    read_options = {"multi_line": multi_line, "skip_unreadable": skip_unreadable}
    lines = with_line_id(
        read_lines(spark, input_folder, selected_brands, **read_options)
    )
    if mixed_forms:
        batch, _ = run_mixed_lines(lines, selected_brands, store, options)
    else:
        batch = run_lines(lines, selected_brands, store, options)
    return _with_skipped_files(dict.fromkeys(unreadable_files, "unopened"), batch)


def _with_skipped_files(skip_reasons: Mapping[str, str], batch: Batch) -> Batch:
    for file_name, reason in sorted(skip_reasons.items()):
        logger.warning("Skipped %s as %s", file_name, reason)
    skipped_files = {**batch.report.skipped_files, **skip_reasons}
    return replace(batch, report=replace(batch.report, skipped_files=skipped_files))


def resume(
    lines: DataFrame, store: PlaceStore, options: EtlOptions = DEFAULT_OPTIONS
) -> list[str]:
    """Reload, validate and return the brands that an interrupted run left unfinished.

    Both datasets are rewritten. The input may have changed since the interruption, so writing only
    the missing dataset could leave them permanently out of sync.
    """
    unfinished_brands = store.journal.unfinished_brands()
    if unfinished_brands:
        logger.warning(
            "An earlier run left %s unfinished", ", ".join(unfinished_brands)
        )
        run_lines(lines, unfinished_brands, store, options)
        store.check_in_step(unfinished_brands)
    return unfinished_brands


def run_extract(lines: DataFrame, brands: str | Iterable[str] = BRANDS) -> DataFrame:
    """Run only the extract step: log counts and return typed records for the selected brands."""
    selected_brands = select_brands(brands)
    extracted_df = extract(records.records(lines, selected_brands))
    check_loaded(selected_brands, count_by_brand(extracted_df))
    return extracted_df


def run_load(places: DataFrame, store: PlaceStore) -> DataFrame:
    """Run only the load step: overwrite the matching brands in `store` and return `places`."""
    store.replace(places, count_by_brand(places))
    return places
