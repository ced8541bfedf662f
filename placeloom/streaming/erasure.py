"""Apply streaming updates to both datasets while permanently enforcing erasure requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators import changes
from placeloom.operators.extract import union_by_name
from placeloom.operators.privacy import public_view
from placeloom.plans.erasure import remove_places
from placeloom.plans.register import Register
from placeloom.runtime.session import write_concurrently
from placeloom.runtime.workspace import cached
from placeloom.settings import PUBLIC_DATASET, SENSITIVE_DATASET
from placeloom.sinks.batch_log import BATCH_NO, BatchLog
from placeloom.streaming.job import StreamJob

_TOMBSTONE_COLUMNS = ("place_id", "brand", "is_removed", *changes.VERSION_COLUMNS)


def updates_and_requests(updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Union updates and erasure requests into the input stream for `EnforcedErasure`."""
    flagged_requests = requests.select("place_id", F.lit(True).alias("is_request"))
    return union_by_name(
        [updates.withColumn("is_request", F.lit(False)), flagged_requests]
    )


class EnforcedErasure(StreamJob):
    """Maintain a `public` register without addresses and a `sensitive` one without erased places.

    Each batch first logs and applies its erasure requests. Its updates are then anti-joined with
    the full request log, so an erased address is never stored again, even if the place was unknown
    at request time. A removed place leaves only a tombstone with its id, brand and version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.public = Register(spark, folder, name=PUBLIC_DATASET)
        self.sensitive = Register(spark, folder, name=SENSITIVE_DATASET)
        self._requests = BatchLog(
            self.folder / "requests.parquet", "place_id bigint", "place_id"
        )

    def start_from(self, places_df: DataFrame) -> None:
        """Load the register snapshot that precedes all updates. Later calls have no effect."""
        started_marker = self.folder / "_started"
        if not started_marker.exists():
            views = {self.public: public_view(places_df), self.sensitive: places_df}
            load_tasks = (partial(register.load, df) for register, df in views.items())
            write_concurrently(self.spark, *load_tasks)
            started_marker.write_text()

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            changes.is_valid_update() | F.col("is_request") & F.isnotnull("place_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_no = batch_id + 1
        self._requests.write(
            batch_df.filter("is_request").select("place_id").distinct(), batch_no
        )
        updates_df = batch_df.filter(~F.col("is_request")).drop("is_request")
        payload_columns = (
            name for name in updates_df.columns if name not in _TOMBSTONE_COLUMNS
        )
        null_if_removed = {
            name: F.when(~F.col("is_removed"), F.col(name)) for name in payload_columns
        }
        with cached(
            changes.get_latest_images(updates_df).withColumns(null_if_removed)
        ) as latest_df:
            write_concurrently(
                self.spark,
                partial(self.public.accept, public_view(latest_df), batch_no),
                partial(self._update_sensitive, latest_df, batch_no),
            )

    def _update_sensitive(self, latest_df: DataFrame, batch_no: int) -> None:
        if self.sensitive.dataset.brands():
            new_requests_df = self._requests.read().filter(F.col(BATCH_NO) == batch_no)
            remove_places(self.sensitive.dataset, new_requests_df.select("place_id"))
        with self._requests.looking_up(latest_df) as requests_df:
            self.sensitive.accept(
                latest_df.join(requests_df, "place_id", "anti"), batch_no
            )

    def result(self) -> DataFrame:
        """Return the public places with an `in_sensitive` flag and their sensitive `address`."""
        in_sensitive = F.lit(True).alias("in_sensitive")
        sensitive_df = self.sensitive.places().select(
            "place_id", in_sensitive, "address"
        )
        return (
            self.public.places()
            .join(sensitive_df, "place_id", "left")
            .fillna({"in_sensitive": False})
        )
