"""Province lookup by postal code."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.fields import exact_column
from placeloom.functions.text import postal_number
from placeloom.operators.skew import lookup_join
from placeloom.runtime import tuning
from placeloom.runtime.workspace import checkpoint_with_count
from placeloom.settings import PROVINCE_RANGES, UNKNOWN_PROVINCE

RANGE_SCHEMA = "postal_from bigint, postal_till bigint, province string"

_REGISTER_POSTAL = "address.postal"

_Ranges = Sequence[tuple[int, int, str]]


@dataclass(frozen=True)
class Provinces:
    """Non-overlapping postal code ranges, as `(postal_from, postal_till, province)`.

    Ranges that split into a few equal-width bands, such as hundreds, are inlined as an array
    indexed by band, so the lookup runs in the scan stage. Otherwise a range join is used.
    """

    ranges: _Ranges | DataFrame = PROVINCE_RANGES

    @classmethod
    def from_table(cls, df: DataFrame) -> Provinces:
        df = df.select("postal_from", "postal_till", "province")
        inline_limit = tuning.INLINE_BANDS.of(df.sparkSession)
        head = df.take(inline_limit + 1)
        return cls(sorted(map(tuple, head)) if len(head) <= inline_limit else df)

    @property
    def code_count(self) -> int | None:
        """The number of postal codes with a province, or None if the ranges are a DataFrame."""
        if isinstance(self.ranges, DataFrame):
            return None
        return sum(last - first + 1 for first, last, _ in self.ranges)

    def attach(self, df: DataFrame, postal_column: str) -> DataFrame:
        """Add `province` for the string column `postal_column`; null where no range matches."""
        return self._looked_up(df, postal_column).drop("_code")

    def label(self, places: DataFrame) -> DataFrame:
        """Add `province` to register rows, defaulting to 'Unknown'."""
        label = F.coalesce("province", F.lit(UNKNOWN_PROVINCE))
        return self.attach(places, _REGISTER_POSTAL).withColumn("province", label)

    def with_code(
        self, df: DataFrame, postal_column: str = _REGISTER_POSTAL
    ) -> DataFrame:
        """Add `province` and the numeric postal `code`; both are null where no range matches."""
        code = F.when(F.isnotnull("province"), F.col("_code"))
        return self._looked_up(df, postal_column).withColumn("code", code).drop("_code")

    def _looked_up(self, df: DataFrame, postal_column: str) -> DataFrame:
        parsed = df.drop("province").withColumn(
            "_code", postal_number(F.col(postal_column))
        )
        if isinstance(self.ranges, DataFrame):
            return _range_join(parsed, self.ranges)
        bands = _band_starts(self.ranges)
        if len(bands) > tuning.INLINE_BANDS.of(df.sparkSession):
            return _range_join(
                parsed, df.sparkSession.createDataFrame(self.ranges, RANGE_SCHEMA)
            )
        return parsed.withColumn(
            "province", _lookup_by_band(F.col("_code"), self.ranges, bands)
        )


def _band_starts(ranges: _Ranges) -> range:
    """Return the start codes of the widest equal-width bands aligned with all range boundaries."""
    bounds = [bound for first, last, _ in ranges for bound in (first, last + 1)]
    return range(min(bounds), max(bounds), math.gcd(*bounds)) if bounds else range(0)


def _lookup_by_band(code: Column, ranges: _Ranges, bands: range) -> Column:
    province_by_start = {
        start: name
        for first, last, name in ranges
        for start in range(first, last + 1, bands.step)
    }
    names = F.from_json(
        F.lit(json.dumps(list(map(province_by_start.get, bands)))), "array<string>"
    )
    return F.get(names, F.floor((code - bands.start) / bands.step).try_cast("int"))


def _range_join(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join distinct codes to ranges, bucketed by mean range width, then join back to `df`."""
    first = F.col("postal_from")
    last = F.col("postal_till")
    code = F.col("_code")
    bucket_width = max(1, int(ranges.agg(F.avg(last - first + 1)).first()[0]))
    buckets = F.explode(
        F.sequence(F.floor(first / bucket_width), F.floor(last / bucket_width))
    )
    matches, match_count = checkpoint_with_count(
        df.select(code, F.floor(code / bucket_width).alias("bucket"))
        .distinct()
        .join(ranges.withColumn("bucket", buckets), "bucket")
        .filter(code.between(first, last))
        .select(code, "province")
    )
    columns = [exact_column(name) for name in df.columns]
    row_json = F.to_json(F.struct(*columns))
    return lookup_join(
        df, matches, ["_code"], spread_by=row_json, how="left", lookup_rows=match_count
    ).select(*columns, "province")
