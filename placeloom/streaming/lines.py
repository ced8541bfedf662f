"""Streaming jobs for delivered lines. None uses a watermark, so late data is never dropped."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.functions.dates import utc_day
from placeloom.functions.lists import service_set
from placeloom.operators.deliveries import classify_lines
from placeloom.operators.layout import Layout
from placeloom.plans.etl import DEFAULT_OPTIONS, EtlOptions, prepare
from placeloom.settings import SERVICES_KEY
from placeloom.sinks.store import PlaceStore
from placeloom.sources.records import RECORD, records
from placeloom.streaming.job import StreamJob, SummaryJob

# Downstream readers need a stable schema across batches. The place id is required for erasure.
STREAM_LAYOUT = Layout(
    services=("delivery", "pickup"),
    masked_keys=("houseNumber", "streetName"),
    fields=("placeId",),
)


class ContinuousEtl(StreamJob):
    """Run the full ETL, appending each batch to both datasets and to the quarantine."""

    def __init__(
        self, spark: SparkSession, folder: str, options: EtlOptions = DEFAULT_OPTIONS
    ):
        super().__init__(spark, folder)
        self.datasets = PlaceStore(spark, folder)
        self._options = replace(options, layout=options.layout or STREAM_LAYOUT)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with prepare(
            batch_df, self._options.known_brands, self._options, self.datasets
        ) as prepared:
            self.datasets.put_run(
                prepared.places, prepared.rejected, batch_id, job="stream"
            )

    def result(self) -> DataFrame:
        return self.datasets.public.read()


class DailyQuality(SummaryJob):
    """Count lines, records, bad lines and missing postal codes per brand and delivery day."""

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return (
            classify_lines(stream_df)
            .groupBy("brand", utc_day(F.col("delivered_at")).alias("delivery_day"))
            .agg(
                F.count("*").alias("line_count"),
                F.count_if("is_record").alias("record_count"),
                F.count_if("is_bad").alias("bad_lines"),
                F.count_if(F.col("is_record") & F.isnull("postal_code")).alias(
                    "missing_postal"
                ),
            )
        )


class NewServices(SummaryJob):
    """Track each service's first occurrence per brand, which adds a column to the brand's datasets.

    Lines read directly from a folder have no id, so `first_line_id` is null for them.
    """

    def plan(self, stream_df: DataFrame) -> DataFrame:
        line_id = (
            F.col("line_id")
            if "line_id" in stream_df.columns
            else F.lit(None).cast("bigint")
        )
        origin = F.struct(
            F.col("delivered_at").alias("first_delivered"),
            line_id.alias("first_line_id"),
            F.col("file_name").alias("first_file"),
        )
        return (
            records(stream_df)
            .withColumn(
                "service", F.explode(service_set(RECORD[SERVICES_KEY].strings()))
            )
            .groupBy("brand", "service")
            .agg(F.min(origin).alias("origin"), F.count("*").alias("record_count"))
            .select("brand", "service", "origin.*", "record_count")
        )
