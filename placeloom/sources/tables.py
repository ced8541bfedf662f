"""Readers for the source Parquet tables, using explicit schemas."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.operators.provinces import RANGE_SCHEMA, Provinces
from placeloom.operators.skew import lookup_join
from placeloom.runtime.tuning import SMALL_INPUT_BYTES, input_bytes
from placeloom.sources.folder import NO_FILE_AGE_LIMIT

_LISTING_SCHEMA = """
    brand string, place_name string, place_type string, floor_m2 int, remarks string,
    address struct<
        city: string, house_number: string, phone_number: string, postal: string,
        street_name: string
    >,
    geo_coordinates struct<latitude: double, longitude: double>,
    handover_services array<string>, selling_partners array<string>,
    temporary_closures array<struct<from_date: string, till_date: string>>
"""

SCHEMAS = {
    "place_lines": "line_id bigint, file_name string, delivered_at timestamp, line_text string",
    "place_files": "file_name string, delivered_at timestamp, file_text string",
    "places": f"""
        place_id bigint, {_LISTING_SCHEMA},
        place_search_opening_hours array<struct<weekday: int, opens: string, closes: string>>
    """,
    "place_updates": f"""
        update_id bigint, place_id bigint, changed_at timestamp, received_at timestamp,
        is_removed boolean, {_LISTING_SCHEMA}
    """,
    "erasure_requests": "erasure_id bigint, place_id bigint, requested_at timestamp",
    "brand_requests": """
        request_id bigint, requested_at timestamp, brands_text string, brands_list array<string>
    """,
    "province_ranges": RANGE_SCHEMA,
}

# Arrival timestamp column for each table that can be streamed.
_ARRIVAL_TIME_COLUMNS = {
    "place_lines": "delivered_at",
    "place_updates": "received_at",
    "erasure_requests": "requested_at",
}

# Unique key column for each raw text table that needs parsing.
_RAW_TEXT_ID_COLUMNS = {"place_lines": "line_id", "place_files": "file_name"}

# File name globs. A file name can't contain a slash, so "/" matches nothing.
_ANY_FILE, _NO_FILE = "*", "/"


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that stores each table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, file_glob: str = _ANY_FILE) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # Spark can only stream a single file if its path is a glob pattern.
        path_glob = f"{self.folder}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **NO_FILE_AGE_LIMIT
        )
        return reader.parquet(path_glob, pathGlobFilter=file_glob)

    def replay(self, name: str, pause_at: datetime) -> Iterator[DataFrame]:
        """Yield streams for two runs of a job: one up to `pause_at`, and one resuming from there.

        The table isn't copied. Both streams union the same two sources: rows that arrived before
        `pause_at`, and the remaining rows. In the first stream, the second source matches no files.
        """
        is_early = F.col(_ARRIVAL_TIME_COLUMNS[name]) < F.lit(pause_at)
        for later_glob in (_NO_FILE, _ANY_FILE):
            early_df = self.stream(name)
            later_df = self.stream(name, later_glob)
            yield self._spread(
                name, early_df.filter(is_early).union(later_df.filter(~is_early))
            )

    def lines(self) -> DataFrame:
        """Read the delivered JSON Lines files, one row per line."""
        return self._spread("place_lines", self.read("place_lines"))

    def documents(self) -> DataFrame:
        """Read the delivered pretty-printed files, one row per file."""
        return self._spread("place_files", self.read("place_files"))

    def all_lines(self) -> DataFrame:
        """Union the lines of both formats, preferring the pretty-printed file if a name is in both.

        In the result, `line_id` only orders lines within a file.
        """
        names_df = self.read("place_files").select("file_name")
        file_count = names_df.count()
        jsonl_df = lookup_join(
            self.lines(),
            names_df,
            ["file_name"],
            spread_by="line_id",
            how="anti",
            lookup_rows=file_count,
        )
        exploded_lines = F.posexplode(F.split("file_text", "\n")).alias(
            "line_id", "line_text"
        )
        return jsonl_df.unionByName(
            self.documents().select("file_name", "delivered_at", exploded_lines)
        )

    def places(self) -> DataFrame:
        """Read the register of place listings."""
        return self.read("places")

    def updates(self) -> DataFrame:
        """Read the register's change records, each a full after-image of one place."""
        return self.read("place_updates")

    def provinces(self) -> Provinces:
        return Provinces.from_table(self.read("province_ranges"))

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition small raw text tables so parsing uses all cores. Others aren't shuffled."""
        threshold_bytes = SMALL_INPUT_BYTES.of(self.spark)
        if (
            name in _RAW_TEXT_ID_COLUMNS
            and input_bytes(self.read(name)) <= threshold_bytes
        ):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, _RAW_TEXT_ID_COLUMNS[name]
            )
        return df
