"""Second transform stage: add the dynamic columns, whose names depend on the data.

These are a 0/1 flag per service, a masked column per house or street field, and a pass-through
column per unknown field. Each stores its origin in column metadata, which Parquet preserves, so
readers can find it even if a name collision forced a suffix.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.fields import (
    RoleKeywords,
    exact_column,
    has_role,
    names_with_role,
    nested_fields,
)
from placeloom.functions.names import ColumnNamer
from placeloom.functions.text import mask
from placeloom.operators.census import Counts, count_items
from placeloom.operators.extract import OTHER_FIELDS
from placeloom.operators.provinces import Provinces
from placeloom.operators.schema_inference import cast_value
from placeloom.operators.transform import SERVICES, derive
from placeloom.operators.type_widening import WideType
from placeloom.settings import (
    ADDRESS_KEY,
    BRAND_PARTITION,
    ID_PARTITION,
    MASKED_ROLES,
    ROLE_WORDS,
    RUN_PARTITION,
    RUN_NO,
)
from placeloom.sources.records import RECORD

# Metadata keys for the three kinds of dynamic column.
SERVICE = "service"
MASKED_KEY = "masked_key"
FIELD = "field"

# Metadata keys that mark a sensitive (house or street) field and record any inferred type.
SECRET, _INFERRED = "secret", "inferred"

ANY_SERVICE = "has_handoverServices"
OTHER_SERVICES = "other_services"

# Overflow column for the house and street fields that a fixed layout doesn't list.
OTHER_ADDRESS_FIELDS = "other_address_fields"

_FLAG_PREFIX = "has_"

# Names reserved for columns that the jobs may add.
_RESERVED_COLUMNS = (
    *(ANY_SERVICE, OTHER_SERVICES, OTHER_FIELDS, OTHER_ADDRESS_FIELDS),
    *(
        BRAND_PARTITION,
        RUN_PARTITION,
        ID_PARTITION,
        RUN_NO,
        "line_id",
        "record_no",
        "repair",
    ),
)


def layout_metrics(df: DataFrame, words: RoleKeywords) -> dict[str, Column]:
    """Return the metric expressions used to infer the layout of `df`."""
    metrics = {MASKED_KEY: nested_fields(df, ADDRESS_KEY, words).keys(*MASKED_ROLES)}
    if SERVICES in df.columns:
        metrics[SERVICE] = F.col(SERVICES)
    if OTHER_FIELDS in df.columns:
        metrics[FIELD] = F.map_keys(OTHER_FIELDS)
    return metrics


@dataclass(frozen=True)
class Layout:
    """The services, address keys and unknown fields that get their own column.

    A layout inferred from the data is `complete`. A fixed layout keeps unlisted services and fields
    in `other_services` and `other_fields`, so no data is lost. Fields are strings unless
    `field_types` specifies another type.
    """

    services: Sequence[str] = ()
    masked_keys: Sequence[str] = ()
    fields: Sequence[str] = ()
    complete: bool = False
    any_service: bool = False
    field_types: Mapping[str, WideType] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: Counts) -> Layout:
        """Build a layout with a column for every item counted in the `layout_metrics`."""
        kinds = (SERVICE, MASKED_KEY, FIELD)
        services, keys, fields = (sorted(counts.get(kind, ())) for kind in kinds)
        return cls(services, keys, fields, complete=True, any_service=bool(services))

    @classmethod
    def discover(cls, df: DataFrame, words: RoleKeywords = ROLE_WORDS) -> Layout:
        """Infer the layout in one pass over `df`."""
        return cls.from_counts(count_items(df, layout_metrics(df, words)))

    def apply(
        self,
        df: DataFrame,
        *,
        flag_per_place: bool = False,
        words: RoleKeywords = ROLE_WORDS,
        earlier_names: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add all the dynamic columns to `df` in a single projection.

        `has_handoverServices` is `any_service` or, with `flag_per_place`, whether the place has a
        service. Only service columns get the `has_` prefix. A field named like a house or street is
        marked as secret, and a masked column takes precedence if their names collide. Columns reuse
        `earlier_names` from `column_names_by_origin`, so all runs can be read as one table.
        """
        earlier_names = earlier_names or {}
        internal_names = (
            SERVICES,
            OTHER_FIELDS,
            ANY_SERVICE,
            "record" if self.field_types else None,
        )
        base_names = [name for name in df.columns if name not in internal_names]
        secret_names = set(
            names_with_role([*base_names, *self.fields], *MASKED_ROLES, words=words)
        )
        unchanged_names = [name for name in base_names if name not in secret_names]
        namer = ColumnNamer(
            [*unchanged_names, *_RESERVED_COLUMNS, *earlier_names.values()]
        )
        columns = [exact_column(name) for name in unchanged_names]

        def add_column(value: Column, preferred_name: str, **origin: str) -> None:
            name = earlier_names.get(_origin_key(origin)) or namer(preferred_name)
            secret_metadata = (
                {SECRET: True} if origin.get(FIELD) in secret_names else {}
            )
            columns.append(value.alias(name, metadata=origin | secret_metadata))

        services = F.col(SERVICES)
        address = nested_fields(df, ADDRESS_KEY)
        if SERVICES in df.columns:
            any_service = (
                F.size(services) > 0 if flag_per_place else F.lit(self.any_service)
            )
            columns.append(any_service.cast("int").alias(ANY_SERVICE))
        for service in self.services:
            flag = F.array_contains(services, service).cast("int")
            add_column(flag, f"{_FLAG_PREFIX}{service}", service=service)
        for key in self.masked_keys:
            add_column(mask(address.get(key)), key, masked_key=key)
        for name in base_names:
            if name in secret_names:
                add_column(exact_column(name), name, field=name)
        for key in self.fields:
            preferred_name = (
                f"field_{key}" if key.lower().startswith(_FLAG_PREFIX) else key
            )
            inferred = self.field_types.get(key)
            if inferred and inferred.kind != "string":
                add_column(
                    cast_value(RECORD[key], inferred),
                    preferred_name,
                    field=key,
                    inferred=str(inferred),
                )
            else:
                add_column(F.col(OTHER_FIELDS)[key], preferred_name, field=key)
        return df.select(
            *columns, *([] if self.complete else self._leftovers(df, words))
        )

    def _leftovers(self, df: DataFrame, words: RoleKeywords) -> list[Column]:
        def filter_unlisted_fields(secret: bool) -> Column:
            def should_include(key: Column, _: Column) -> Column:
                is_secret = has_role(key, *MASKED_ROLES, words=words)
                return ~key.isin(list(self.fields)) & (is_secret == secret)

            return F.map_filter(OTHER_FIELDS, should_include)

        unlisted_services = F.array_except(SERVICES, F.lit(list(self.services)))
        overflow_columns = [
            (SERVICES, F.sort_array(unlisted_services).alias(OTHER_SERVICES)),
            (OTHER_FIELDS, filter_unlisted_fields(secret=False).alias(OTHER_FIELDS)),
            (
                OTHER_FIELDS,
                filter_unlisted_fields(secret=True).alias(OTHER_ADDRESS_FIELDS),
            ),
        ]
        return [column for source, column in overflow_columns if source in df.columns]


def transform(
    places: DataFrame,
    provinces: Provinces | None = None,
    *,
    layout: Layout | None = None,
    words: RoleKeywords = ROLE_WORDS,
) -> DataFrame:
    """Run both transform stages. If `layout` is omitted, infer it in one pass over `places`."""
    derived = derive(places, provinces or Provinces(), words)
    if layout:
        layout = replace(
            layout, any_service=not derived.filter(F.size(SERVICES) > 0).isEmpty()
        )
    return (layout or Layout.discover(derived, words)).apply(derived, words=words)


def _origin_key(metadata: Mapping[str, str]) -> str:
    return json.dumps(
        [metadata.get(part) for part in (SERVICE, MASKED_KEY, FIELD, _INFERRED)]
    )


def column_names_by_origin(df: DataFrame) -> dict[str, str]:
    """Map each dynamic column's serialised origin metadata to its name."""
    names = {_origin_key(column.metadata): column.name for column in df.schema}
    names.pop(_origin_key({}), None)
    return names


def columns_of_kind(df: DataFrame, kind: str) -> dict[str, str]:
    """Map each service or source key to its column name, for dynamic columns of one `kind`."""
    tagged = (column for column in df.schema if kind in column.metadata)
    return dict(sorted((column.metadata[kind], column.name) for column in tagged))


def text_column(df: DataFrame, kind: str, key: str) -> Column:
    """Return the masked or pass-through column for `key`, or null if no record had that key."""
    name = columns_of_kind(df, kind).get(key)
    if name:
        return exact_column(name)
    if kind == FIELD and OTHER_FIELDS in df.columns:
        return F.col(OTHER_FIELDS)[key]
    return F.lit(None).cast("string")


def has_service(df: DataFrame, service: str) -> Column:
    """Return whether a row has `service`. Treat null, in rows that predate the column, as false."""
    name = columns_of_kind(df, SERVICE).get(service)
    is_flagged = exact_column(name) == 1 if name else F.lit(False)
    if OTHER_SERVICES in df.columns:
        return is_flagged | F.array_contains(OTHER_SERVICES, service)
    return is_flagged


def flagged_services(df: DataFrame) -> Column:
    """Rebuild a sorted array of each row's services from its flags and `other_services`."""
    flagged_names = [
        F.when(exact_column(name) == 1, service)
        for service, name in columns_of_kind(df, SERVICE).items()
    ]
    services = F.array_compact(F.array(*flagged_names).cast("array<string>"))
    if OTHER_SERVICES in df.columns:
        services = F.concat(services, F.coalesce(OTHER_SERVICES, F.array()))
    return F.sort_array(services)
