"""Streaming jobs for place updates.

Updates can be duplicated or arrive months late, and none may be dropped. These jobs therefore use
no watermark, and their results are independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.dates import seconds_between, utc_day
from placeloom.functions.lists import service_set
from placeloom.operators import changes
from placeloom.operators.layout import Layout
from placeloom.operators.privacy import public_view
from placeloom.operators.provinces import Provinces
from placeloom.operators.sequences import OrderedGroups, apply_to_ordered_groups
from placeloom.operators.skew import latest_per_key, lookup_join
from placeloom.plans.register import Register
from placeloom.runtime.workspace import cached
from placeloom.sinks.batch_log import BATCH_NO, BatchLog
from placeloom.sources.tables import SCHEMAS
from placeloom.streaming.job import StreamJob, SummaryJob, large_state_settings

_VERSION_SCHEMA = "place_id bigint, changed_at timestamp, update_id bigint"
_CHANGE_COLUMNS = ("place_id", "update_id", "changed_at", "is_removed", "brand")


def _read_place_history(batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return log rows for the batch's places, with each one's earliest batch change as `since`.

    The log is only shuffled if the batch is very large.
    """
    places_df = batch_df.groupBy("place_id").agg(F.min("changed_at").alias("since"))
    return lookup_join(
        log_df,
        places_df,
        ["place_id"],
        spread_by="update_id",
        lookup_rows=batch_df.count(),
    )


class LatestPlaces(StreamJob):
    """Maintain a `Register` of each place's latest state, with the address masked."""

    _COLUMNS = (
        *_CHANGE_COLUMNS,
        "place_name",
        "handover_services",
        "address.postal",
        "address",
    )
    _MASKS = Layout(masked_keys=("street_name", "house_number"))

    def __init__(self, spark: SparkSession, folder: str, rewrite_every: int = 1):
        super().__init__(spark, folder)
        self.register = Register(spark, folder, rewrite_every)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return public_view(self._MASKS.apply(stream_df.select(*self._COLUMNS)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.register.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        if self.register.dataset.brands():
            return self.register.states()
        return self.plan(self.spark.createDataFrame([], SCHEMAS["place_updates"]))


class ProvinceCounts(StreamJob):
    """Track initial and current place counts per brand and province.

    Every move of a place is logged. Each batch looks up the previous area of its places and writes
    deltas of -1 for that area and +1 for the new one. The register is never recounted or rewritten.
    """

    # Batch number of the initial snapshot in both logs. Streaming batches are numbered after it.
    _START = 1
    _AREA = ("brand", "province")

    def __init__(self, spark: SparkSession, folder: str, provinces: Provinces):
        super().__init__(spark, folder)
        self._provinces = provinces
        area_type = "struct<brand: string, province: string>"
        schema = f"{_VERSION_SCHEMA}, area {area_type}, former_area {area_type}"
        self._moves = BatchLog(self.folder / "moves.parquet", schema, key="place_id")
        self._steps = BatchLog(
            self.folder / "count_changes.parquet",
            "brand string, province string, change bigint",
        )

    def start_from(self, places_df: DataFrame) -> None:
        """Load the register snapshot that precedes all updates. Later calls have no effect."""
        baseline_df = self._whereabouts(changes.to_baseline_images(places_df))
        self._note(baseline_df.withColumn("former_area", F.lit(None)), self._START)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        address = F.struct("address.postal").alias("address")
        return stream_df.filter(changes.is_valid_update()).select(
            *_CHANGE_COLUMNS, address
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_no = self._START + 1 + batch_id
        state = F.struct(*changes.VERSION_COLUMNS, "area")
        with (
            cached(
                changes.get_latest_images(self._whereabouts(batch_df))
            ) as incoming_df,
            self._moves.looking_up(incoming_df, before=batch_no) as log_df,
        ):
            history_df = _read_place_history(incoming_df, log_df)
            previous_df = history_df.groupBy("place_id").agg(
                F.max(state).alias("former")
            )
            moves_df = (
                incoming_df.join(previous_df, "place_id", "left")
                .filter(F.isnull("former") | (state > F.col("former")))
                .select(*incoming_df.columns, F.col("former.area").alias("former_area"))
            )
            self._note(moves_df, batch_no)

    def result(self) -> DataFrame:
        start_count = F.sum(
            F.when(F.col(BATCH_NO) == self._START, F.col("change")).otherwise(0)
        )
        return (
            self._steps.read()
            .groupBy(*self._AREA)
            .agg(start_count.alias("start_count"), F.sum("change").alias("end_count"))
            .filter(F.greatest("start_count", "end_count") > 0)
            .withColumn("net_change", F.col("end_count") - F.col("start_count"))
        )

    def _note(self, moves_df: DataFrame, batch_no: int) -> None:
        self._moves.write(moves_df, batch_no)
        deltas = F.array(
            F.struct("area.*", F.lit(1).alias("change")),
            F.struct("former_area.*", F.lit(-1).alias("change")),
        )
        net_deltas_df = (
            self._moves.read()
            .filter(F.col(BATCH_NO) == batch_no)
            .select(F.inline(deltas))
            .dropna()
            .groupBy(*self._AREA)
            .agg(F.sum("change").alias("change"))
        )
        self._steps.write(net_deltas_df, batch_no)

    def _whereabouts(self, images_df: DataFrame) -> DataFrame:
        area = F.when(~F.col("is_removed"), F.struct(*self._AREA)).alias("area")
        return self._provinces.label(images_df).select(
            "place_id", *changes.VERSION_COLUMNS, area
        )


class ServiceChanges(StreamJob):
    """Track the services each update starts and stops, relative to the place's previous update.

    Each batch writes an entry per new update, plus a revised entry for any existing update whose
    predecessor changed because of late-arriving data. Readers see the latest entry per update.
    """

    _UPDATE = ("place_id", *changes.VERSION_COLUMNS, "services")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._entries = BatchLog(
            self.folder / "service_log.parquet",
            f"{_VERSION_SCHEMA}, services array<string>, previous_update_id bigint, "
            "started array<string>, stopped array<string>",
            key="place_id",
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        active_services = F.when(~F.col("is_removed"), F.col("handover_services"))
        return (
            stream_df.filter(changes.is_valid_update())
            .withColumn("services", F.sort_array(service_set(active_services)))
            .select(*self._UPDATE)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_no = batch_id + 1
        with self._entries.looking_up(batch_df, before=batch_no) as log_df:
            self._add(
                batch_df,
                _read_place_history(batch_df, log_df.select(*self._UPDATE)),
                batch_no,
            )

    def _add(self, batch_df: DataFrame, history_df: DataFrame, batch_no: int) -> None:
        # Of the updates that precede all of a place's new ones, only the latest affects the result.
        dedup_key = F.when(F.col("changed_at") >= F.col("since"), F.col("update_id"))
        relevant_df = latest_per_key(
            history_df.withColumn("slot", dedup_key),
            ["place_id", "slot"],
            changes.VERSION_COLUMNS,
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            relevant_df.select(*self._UPDATE, F.lit(False).alias("is_new"))
        )
        with cached(combined_df):
            entries_df = apply_to_ordered_groups(
                combined_df, "place_id", changes.VERSION_COLUMNS, self._revised_entries
            )
            self._entries.write(entries_df, batch_no)

    def _revised_entries(
        self, combined_df: DataFrame, ordered_groups: OrderedGroups
    ) -> DataFrame:
        updates_df = combined_df.groupBy(*self._UPDATE).agg(
            F.min("is_new").alias("is_new")
        )
        lag_columns = {
            "previous_update_id": "update_id",
            "had": "services",
            "follows_new": "is_new",
        }
        return (
            ordered_groups.scan(updates_df, previous=lag_columns)
            .filter(F.col("is_new") | F.col("follows_new"))
            .select(
                *self._UPDATE,
                "previous_update_id",
                F.array_except("services", "had").alias("started"),
                F.array_except("had", "services").alias("stopped"),
            )
        )

    def result(self) -> DataFrame:
        return (
            latest_per_key(
                self._entries.read().drop("services"), ["update_id"], [BATCH_NO]
            )
            .filter((F.size("started") > 0) | (F.size("stopped") > 0))
            .drop(BATCH_NO)
        )


class UpdateWindows(SummaryJob):
    """Count updates, removals and late updates per brand over sliding windows.

    A window starts every UTC midnight. State is kept per day and expanded into windows on write,
    so an update increments one counter instead of seven. All update ids stay in the deduplication
    state, since a duplicate can arrive at any time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, late_seconds: int = 3_600
    ):
        super().__init__(spark, folder)
        self._days = days
        self._late_seconds = late_seconds

    def settings(self) -> dict[str, str]:
        return large_state_settings(self.spark)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        delay_seconds = seconds_between(F.col("changed_at"), F.col("received_at"))
        return (
            stream_df.filter(F.isnotnull("changed_at"))
            .select(
                "update_id",
                "brand",
                "is_removed",
                utc_day(F.col("changed_at")).alias("day"),
                (delay_seconds > self._late_seconds).alias("is_late"),
            )
            .dropDuplicates(["update_id"])
            .groupBy("brand", "day")
            .agg(
                F.count("*").alias("update_count"),
                F.count_if("is_removed").alias("removal_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = F.sequence(F.date_sub("day", self._days - 1), "day")
        count_columns = ("update_count", "removal_count", "late_count")
        windows_df = (
            batch_df.withColumn("window_start", F.explode(window_starts))
            .groupBy("brand", "window_start")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )
        super().store(windows_df, batch_id)
