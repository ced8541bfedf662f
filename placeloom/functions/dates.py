"""Date and closure interval expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_PERIODS = "array<struct<closed_from:date,closed_till:date,closure_count:int>>"


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def parse_strict_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def closure_span(closure: Column) -> Column:
    """Parse inclusive start and end dates (null if invalid). A missing end defaults to the start."""
    return F.struct(
        parse_strict_date(closure["from_date"]).alias("closed_from"),
        parse_strict_date(F.coalesce(closure["till_date"], closure["from_date"])).alias(
            "closed_till"
        ),
    )


def valid_closure_intervals(closures: Column) -> Column:
    """Return the closure intervals that have valid dates and start <= end."""
    intervals = F.transform(closures, closure_span)
    return F.filter(
        intervals, lambda interval: interval["closed_from"] <= interval["closed_till"]
    )


def closure_invalid_reason(closure: Column) -> Column:
    """Return the reason a closure is invalid, or null if it is valid."""
    interval = closure_span(closure)
    return (
        F.when(closure["from_date"].isNull(), "no_start")
        .when(interval["closed_from"].isNull(), "bad_start")
        .when(interval["closed_till"].isNull(), "bad_end")
        .when(interval["closed_from"] > interval["closed_till"], "reversed")
    )


def merge_closure_intervals(closures: Column) -> Column:
    """Merge a place's overlapping or adjacent closure intervals and count the closures in each.

    All closures for a place are in a single row, so no shuffle is needed.
    """

    def make_interval(start: Column, end: Column, count: Column) -> Column:
        return F.struct(
            start.alias("closed_from"),
            end.alias("closed_till"),
            count.alias("closure_count"),
        )

    def merge_interval(acc: Column, interval: Column) -> Column:
        latest = F.get(acc, 0)  # The accumulator is ordered latest first.
        extended = make_interval(
            latest["closed_from"],
            F.greatest(latest["closed_till"], interval["closed_till"]),
            latest["closure_count"] + 1,
        )
        new_interval = make_interval(
            interval["closed_from"], interval["closed_till"], F.lit(1)
        )
        return F.when(
            F.datediff(interval["closed_from"], latest["closed_till"]) <= 1,
            F.concat(F.array(extended), F.slice(acc, 2, F.size(acc))),
        ).otherwise(F.concat(F.array(new_interval), acc))

    return F.aggregate(
        F.sort_array(valid_closure_intervals(closures)),
        F.array().cast(_PERIODS),
        merge_interval,
    )


def is_closed_on(closures: Column, day: Column) -> Column:
    """Check whether `day` falls within a valid closure interval. Never returns null."""
    intervals = F.transform(closures, closure_span)
    is_closed = F.exists(
        intervals, lambda x: day.between(x["closed_from"], x["closed_till"])
    )
    return F.coalesce(is_closed, F.lit(False))
