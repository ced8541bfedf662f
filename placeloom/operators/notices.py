"""Data quality notices for values that the job converted, discarded or left unresolved."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.fields import MapFields, RoleKeywords
from placeloom.functions.json_values import JsonValue
from placeloom.functions.lists import list_shape
from placeloom.functions.text import parse_double
from placeloom.operators.extract import ADDRESS_TEXT, COORDINATES_TEXT
from placeloom.settings import (
    ADDRESS_KEY,
    CLOSURES_KEY,
    COORDINATES_KEY,
    PARTNERS_KEY,
    ROLE_WORDS,
    SERVICES_KEY,
)
from placeloom.sources.records import RECORD

NOTICES = "notices"


def with_notices(extracted: DataFrame, words: RoleKeywords = ROLE_WORDS) -> DataFrame:
    """Add a `notices` array to extracted rows, which must still have their `record` column.

    Missing or null fields produce no notice.
    """
    hashable_words = tuple((role, tuple(keywords)) for role, keywords in words.items())
    return extracted.withColumn(NOTICES, _build_notices_column(hashable_words))


@cache
def _build_notices_column(words: tuple[tuple[str, tuple[str, ...]], ...]) -> Column:
    """Build the notices expression. Cached to avoid repeating many JVM calls per micro-batch."""
    postal_key = MapFields(F.col(ADDRESS_KEY), dict(words)).first_key("postal")
    coordinates = MapFields(F.col(COORDINATES_KEY), dict(words))
    axis_keys = F.array(
        coordinates.first_key("latitude"), coordinates.first_key("longitude")
    )
    is_axis_missing = F.exists(axis_keys, lambda key: key.isNull())

    def is_unparseable(key: Column) -> Column:
        return (
            coordinates.get(key).isNotNull()
            & parse_double(coordinates.get(key)).isNull()
        )

    has_address = F.isnotnull(ADDRESS_KEY) | F.isnotnull(ADDRESS_TEXT)
    has_coordinates = F.isnotnull(COORDINATES_KEY) | F.isnotnull(COORDINATES_TEXT)
    coordinates_notice = F.when(is_axis_missing, "coordinates_retained").when(
        F.exists(axis_keys, is_unparseable), "coordinate_discarded"
    )
    notices = F.array(
        *_list_field_notices(),
        F.when(has_address & postal_key.isNull(), "postal_key_missing"),
        F.when(has_coordinates, coordinates_notice),
    )
    return F.array_compact(notices)


def _list_field_notices() -> list[Column]:
    def is_single_value(key: str) -> Column:
        return list_shape(RECORD[key]) == "single"

    def contains_kind(key: str, *kinds: str) -> Column:
        return F.exists(
            RECORD[key].elements(), lambda item: JsonValue(item).kind().isin(*kinds)
        )

    unexpected_kinds = ("number", "boolean", "array")
    return [
        F.when(
            is_single_value(PARTNERS_KEY)
            | contains_kind(PARTNERS_KEY, "object", *unexpected_kinds),
            "partners_converted",
        ),
        F.when(contains_kind(CLOSURES_KEY, "string"), "closures_converted"),
        F.when(
            is_single_value(CLOSURES_KEY)
            | contains_kind(CLOSURES_KEY, *unexpected_kinds),
            "closures_discarded",
        ),
        F.when(is_single_value(SERVICES_KEY), "services_discarded"),
    ]
