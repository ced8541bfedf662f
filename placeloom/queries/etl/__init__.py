"""ETL queries: full runs, individual stages, reloads, failure recovery and maintenance."""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from placeloom.errors import NothingLoadedError
from placeloom.functions.dates import utc_day
from placeloom.functions.fields import exact_column
from placeloom.operators import census, layout
from placeloom.operators.extract import OTHER_FIELDS, extract
from placeloom.operators.layout import FIELD, MASKED_KEY, Layout, text_column
from placeloom.operators.notices import NOTICES
from placeloom.operators.privacy import public_view
from placeloom.operators.transform import derive, with_postal_code
from placeloom.operators.type_widening import WideType
from placeloom.plans import compaction, etl, incremental, replay, screening
from placeloom.runtime.workspace import checkpoint, new_folder
from placeloom.settings import (
    BRANDS,
    BRAND_PARTITION,
    CLOSURES_KEY,
    OPENING_HOURS_KEY,
    PARTNERS_KEY,
    RUN_NO,
)
from placeloom.sinks.store import PlaceStore
from placeloom.sources.records import records
from placeloom.sources.tables import Tables


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately and exercise recovery."""


def _setup(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PlaceStore, etl.EtlOptions]:
    tables = Tables(spark, data_dir)
    return (
        tables.lines(),
        _new_store(spark),
        etl.EtlOptions(provinces=tables.provinces()),
    )


def _new_store(spark: SparkSession) -> PlaceStore:
    return PlaceStore(spark, new_folder(spark, "datasets"))


def _identity_columns(df: DataFrame) -> tuple[Column, Column]:
    place_ref = text_column(df, FIELD, "placeId").alias("place_ref")
    return place_ref, text_column(df, FIELD, "name").alias("place_name")


def etl_public_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL for all brands and return the public dataset with masked addresses."""
    lines, store, options = _setup(spark, data_dir)
    run = etl.run_lines(lines, BRANDS, store, options)
    public = store.public.read(schema=store.views(run.places)["public"].schema)
    place_ref, _ = _identity_columns(public)
    return public.select(
        "brand",
        place_ref,
        "postal_code",
        "province",
        "lat",
        "lon",
        text_column(public, MASKED_KEY, "streetName").alias("street_name"),
        text_column(public, MASKED_KEY, "houseNumber").alias("house_number"),
        layout.flagged_services(public).alias("services"),
        F.col(layout.ANY_SERVICE).alias("has_handover_services"),
    )


def etl_sensitive_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL for all brands and return the sensitive dataset with unmasked addresses."""
    lines, store, options = _setup(spark, data_dir)
    run = etl.run_lines(lines, BRANDS, store, options)
    sensitive = store.sensitive.read(schema=store.views(run.places)["sensitive"].schema)
    place_ref, _ = _identity_columns(sensitive)
    entries = F.transform(
        F.map_entries("address"),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    return sensitive.select(
        BRAND_PARTITION,
        "brand",
        place_ref,
        F.coalesce(F.sort_array(F.array_compact(entries)), F.array()).alias(
            "address_fields"
        ),
        "postal_code",
        "province",
        F.col(PARTNERS_KEY).alias("partners"),
    )


def etl_selected_brands(
    spark: SparkSession, data_dir: str, selection: str = " CLP, 'dats',clp,"
) -> DataFrame:
    """Run the ETL for a raw, user-supplied brand selection and return the resulting places."""
    lines, store, options = _setup(spark, data_dir)
    places = etl.run_lines(lines, selection, store, options).places
    return places.select(
        "brand",
        *_identity_columns(places),
        "postal_code",
        "province",
        F.col("address")["streetName"].alias("address_street"),
        text_column(places, MASKED_KEY, "streetName").alias("street_name"),
        layout.flagged_services(places).alias("services"),
    )


def etl_brand_reload(
    spark: SparkSession,
    data_dir: str,
    reload_brands: str = "clp, dats, cogo",
    since: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Load older lines, reload the selected brands from newer lines, and count the stored rows."""
    lines, store, options = _setup(spark, data_dir)
    is_newer = F.col("delivered_at") >= F.lit(since)
    for batch_filter, brands in ((~is_newer, BRANDS), (is_newer, reload_brands)):
        # An empty run has already warned about each brand and leaves the datasets unchanged.
        with suppress(NothingLoadedError):
            etl.run_lines(lines.filter(batch_filter), brands, store, options)
    stored = store.read_both()
    return stored.groupBy(
        "dataset", "brand", census.province_label().alias("province")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.size(layout.flagged_services(stored))).alias("service_flags"),
    )


def etl_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate a failure between the two dataset writes, resume, and count the stored rows."""

    def inject_failure(dataset: str) -> None:
        if dataset == "sensitive":
            raise _SimulatedFailure

    lines, store, options = _setup(spark, data_dir)
    with suppress(NothingLoadedError):
        etl.run_lines(
            lines.filter(F.col("delivered_at") < F.lit(since)), BRANDS, store, options
        )
    with suppress(_SimulatedFailure):
        etl.run_lines(lines, BRANDS, store, options, before_write=inject_failure)
    etl.resume(lines, store, options)
    stored = store.read_both()
    return stored.groupBy("dataset", "brand").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(text_column(stored, FIELD, "placeId")).alias("place_refs"),
        F.count("postal_code").alias("with_postal"),
    )


def etl_conversion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL and count notices per file for converted, discarded or unresolved values."""
    lines, store, options = _setup(spark, data_dir)
    places = etl.run_lines(lines, BRANDS, store, options).places
    return (
        places.withColumn("notice", F.explode(NOTICES))
        .groupBy("file_name", "notice", "brand")
        .agg(
            F.count("*").alias("record_count"), F.min("line_id").alias("first_line_id")
        )
    )


def etl_typed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL with type inference and profile each stored field by its JSON Pointer."""
    lines, store, options = _setup(spark, data_dir)
    run = etl.run_lines(lines, BRANDS, store, replace(options, infer_types=True))
    inferred_types = run.layout.field_types
    field_structs = [
        field_struct
        for key, name in layout.columns_of_kind(run.places, FIELD).items()
        for field_struct in _flatten_stored_field(
            "",
            key,
            exact_column(name),
            run.places.schema[name].dataType,
            inferred_types[key],
        )
    ]
    ddl = "field_path string, stored_type string, text string, number double"
    is_scalar = ~F.col("stored_type").isin("array", "struct")
    return (
        run.places.select(
            "brand", F.inline(F.array(*field_structs).cast(f"array<struct<{ddl}>>"))
        )
        .dropna(subset="field_path")
        .groupBy("brand", "field_path", "stored_type")
        .agg(
            F.count("*").alias("value_count"),
            F.when(is_scalar, F.count_distinct("text")).alias("distinct_count"),
            F.sum("number").alias("number_sum"),
        )
    )


def _flatten_stored_field(
    parent_pointer: str,
    key: str,
    value: Column,
    stored_type: DataType,
    inferred_type: WideType,
) -> Iterator[Column]:
    """Yield a (path, type, text, number) struct column for a field and each nested field.

    Each struct is null where the field's value is null.
    """
    pointer = f"{parent_pointer}/{key.replace('~', '~0').replace('/', '~1')}"
    type_name = stored_type.simpleString().partition("<")[0]
    # Adding zero normalises -0.0 to 0.0.
    number = value + 0 if type_name in ("bigint", "double") else F.lit(None)
    text = (value if type_name in ("string", "boolean") else number).cast("string")
    field_struct = F.struct(
        F.lit(pointer).alias("field_path"),
        F.lit(type_name).alias("stored_type"),
        text.alias("text"),
        number.cast("double").alias("number"),
    )
    yield F.when(value.isNotNull(), field_struct)
    for index, (child_key, child_type) in enumerate(inferred_type.members.items()):
        field = stored_type[index]
        yield from _flatten_stored_field(
            pointer, child_key, value[field.name], field.dataType, child_type
        )


def etl_mixed_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on mixed JSON Lines and multiline JSON files and return each file's status."""
    _, store, options = _setup(spark, data_dir)
    run, statuses = etl.run_mixed_lines(
        Tables(spark, data_dir).all_lines(), BRANDS, store, options
    )
    is_public = F.col("dataset") == "public"
    by_file = store.read_both(like=run.places).groupBy("file_name")
    counts = by_file.agg(
        F.count_if(is_public).alias("public_rows"),
        F.count_if(~is_public).alias("sensitive_rows"),
        F.count_if(is_public & F.isnotnull("province")).alias("with_province"),
    )
    return statuses.join(counts, "file_name", "left").fillna(0)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, repair and replay quarantined lines, and return the recovered records."""
    lines, store, options = _setup(spark, data_dir)
    etl.run_lines(lines, BRANDS, store, options)
    replay.replay_quarantine(store, options)
    public = store.public.read()
    # If no records were recovered, no file contains these columns.
    if replay.REPAIR not in public.columns:
        missing = {"record_no": "int", replay.REPAIR: "string"}
        public = public.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
        )
    return public.dropna(subset=replay.REPAIR).select(
        "line_id",
        "record_no",
        "brand",
        replay.REPAIR,
        *_identity_columns(public),
        "postal_code",
    )


def etl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run metrics: totals, counts by brand, province and service, and missing values."""
    tables = Tables(spark, data_dir)
    return census.build_run_report(
        derive(extract(records(tables.lines())), tables.provinces())
    )


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from all brand files, normalising their partners and closures."""
    places = etl.run_extract(Tables(spark, data_dir).lines())
    closures = F.col(CLOSURES_KEY).cast(
        "array<struct<from_date:string,till_date:string>>"
    )
    return places.select(
        "brand",
        "file_name",
        *_identity_columns(places),
        F.col(PARTNERS_KEY).alias("partners"),
        closures.alias("closures"),
    )


def extract_multiline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract places from multiline JSON files and quarantine files that aren't valid JSON."""
    tables = Tables(spark, data_dir)
    accepted, _ = screening.screen_documents(
        tables.documents(), new_folder(spark, "quarantine")
    )
    places = tables.provinces().attach(
        with_postal_code(extract(accepted)), "postal_code"
    )
    return places.select(
        "file_name",
        "record_no",
        "brand",
        *_identity_columns(places),
        "postal_code",
        "province",
    )


def transform_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add postal code, province, coordinates, service flags and masked fields to the register."""
    tables = Tables(spark, data_dir)
    places = layout.transform(tables.places(), tables.provinces())
    return places.select(
        "place_id",
        "brand",
        "postal_code",
        "province",
        "lat",
        "lon",
        F.col(layout.ANY_SERVICE).alias("has_handover_services"),
        layout.has_service(places, "pickup").cast("int").alias("has_pickup"),
        layout.has_service(places, "delivery").cast("int").alias("has_delivery"),
        F.size(layout.flagged_services(places)).alias("service_flags"),
        *(
            text_column(places, MASKED_KEY, key).alias(key)
            for key in ("house_number", "phone_number", "street_name")
        ),
    )


def load_split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register to the public and sensitive datasets and return the rows of both."""
    store = _new_store(spark)
    mask_layout = Layout(masked_keys=("street_name", "house_number"))
    places = etl.run_load(mask_layout.apply(Tables(spark, data_dir).places()), store)
    return store.read_both(like=places).select(
        "dataset",
        "place_id",
        BRAND_PARTITION,
        "brand",
        "place_name",
        *mask_layout.masked_keys,
        F.col("address.street_name").alias("address_street"),
        F.col("address.house_number").alias("address_house"),
    )


def brand_slice_read(
    spark: SparkSession,
    data_dir: str,
    brands: tuple[str, ...] = ("okay", "spar"),
    service: str = "pickup",
) -> DataFrame:
    """Write the public dataset, read only the given brand partitions, and filter by service."""
    tables = Tables(spark, data_dir)
    dataset = _new_store(spark).public
    public = public_view(layout.transform(tables.places(), tables.provinces()))
    dataset.replace(public)
    stored = dataset.read(brands, public.schema)
    return stored.filter(layout.has_service(stored, service)).select(
        "place_id",
        BRAND_PARTITION,
        "place_name",
        "postal_code",
        "province",
        "lat",
        "lon",
    )


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = (
        datetime(2024, 5, 1, tzinfo=UTC),
        datetime(2024, 9, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Load files incrementally and report which run loaded each file.

    The load runs once as of each cutoff, then twice over all files.
    """
    lines, store, options = _setup(spark, data_dir)
    files = checkpoint(
        lines.groupBy("file_name").agg(F.min("delivered_at").alias("arrived_at"))
    )
    snapshots = [
        files.filter(F.col("arrived_at") < F.lit(cutoff)) for cutoff in cutoffs
    ]
    for available_files in [*snapshots, files, files]:
        incremental.load_new_files(lines, store, options, available_files)
    return (
        store.public.read()
        .groupBy("file_name", "brand", RUN_NO)
        .agg(
            F.count("*").alias("row_count"), F.count("province").alias("with_province")
        )
    )


def dataset_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records by quarter, compact the dataset, and return row and file counts per brand."""
    lines = Tables(spark, data_dir).lines()
    dataset = _new_store(spark).public
    places = public_view(extract(records(lines), unwanted=[OPENING_HOURS_KEY]))
    for quarter in (1, 2, 3, 4):
        dataset.append(
            places.filter(F.quarter(utc_day(F.col("delivered_at"))) == quarter)
        )
    counts_by_brand = compaction.compact(dataset)
    file_counts = F.map_from_arrays(
        F.lit(list(counts_by_brand)).cast("array<string>"),
        F.lit([list(pair) for pair in counts_by_brand.values()]).cast(
            "array<array<bigint>>"
        ),
    )[F.col("brand")]
    stored = dataset.read(schema=places.schema)
    return stored.groupBy("brand").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_name").alias("source_files"),
        F.count_distinct(F.col(OTHER_FIELDS)["placeId"]).alias("place_refs"),
        file_counts[0].alias("files_before"),
        file_counts[1].alias("files_after"),
    )
