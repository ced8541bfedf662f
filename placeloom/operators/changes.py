"""Change data capture (CDC) for the place register.

Each update is a full row image of one place. Updates can arrive late, duplicated or out of order,
so precedence depends only on `changed_at`, then `update_id`. Baseline register rows have nulls in
both columns, which orders them before any update.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.operators.extract import union_by_name
from placeloom.operators.sequences import OrderedGroups, apply_to_ordered_groups
from placeloom.operators.skew import latest_per_key

VERSION_COLUMNS = ("changed_at", "update_id")

COMPARED_COLUMNS = (
    "address",
    "brand",
    "geo_coordinates",
    "handover_services",
    "place_name",
    "selling_partners",
    "temporary_closures",
)


def is_valid_update() -> Column:
    """Check that an update has a non-null `place_id` and `changed_at`."""
    return F.isnotnull("place_id") & F.isnotnull("changed_at")


def to_baseline_images(places: DataFrame) -> DataFrame:
    """Convert register rows to baseline row images that any update supersedes."""
    return places.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
            "is_removed": F.lit(False),
        }
    )


def get_latest_images(images: DataFrame) -> DataFrame:
    """Return the latest row image for each place."""
    return latest_per_key(images, ["place_id"], VERSION_COLUMNS)


def _union_images(places: DataFrame, updates: DataFrame) -> DataFrame:
    return union_by_name(
        [to_baseline_images(places), updates.filter(is_valid_update())]
    )


def place_history(places: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each place's removal flag, brand, name and postal code."""
    tracked_fields = F.struct(
        "is_removed", "brand", "place_name", "address.postal"
    ).alias("tracked")
    images = _union_images(places, updates).select(
        "place_id", *VERSION_COLUMNS, tracked_fields
    )
    return apply_to_ordered_groups(
        images, "place_id", ["changed_at"], _build_version_history
    )


def _build_version_history(
    images: DataFrame, ordered_groups: OrderedGroups
) -> DataFrame:
    states = latest_per_key(images, ["place_id", "changed_at"], ["update_id"]).drop(
        "update_id"
    )
    changes = (
        ordered_groups.scan(states, previous={"before": "tracked"})
        .filter(~F.col("tracked").eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions = ordered_groups.scan(
        changes, following={"valid_till": "changed_at"}, number="version_no"
    )
    return versions.select(
        "place_id",
        F.col("version_no").cast("int"),
        F.col("changed_at").alias("valid_from"),
        "valid_till",
        "tracked.*",
    )


def snapshot_diff(
    places: DataFrame,
    updates: DataFrame,
    since: datetime,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return the places added, removed or changed by updates made at or after `since`.

    A single aggregation computes the old and new states, which avoids joining the two snapshots.
    """
    image = F.when(~F.col("is_removed"), F.struct(*sorted({"brand", *columns})))
    version = F.struct(*VERSION_COLUMNS)
    is_before_cutoff = F.isnull("changed_at") | (F.col("changed_at") < F.lit(since))
    old, new = F.col("old"), F.col("new")
    column_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in sorted(columns)
    ]
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = F.when(
        change_kind == "changed", F.array_compact(F.array(*column_diffs))
    )
    return (
        _union_images(places, updates)
        .groupBy("place_id")
        .agg(
            F.max_by(image, F.when(is_before_cutoff, version)).alias("old"),
            F.max_by(image, version).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "place_id",
            change_kind.alias("change_kind"),
            old["brand"].alias("old_brand"),
            new["brand"].alias("new_brand"),
            changed_columns.otherwise(F.array()).alias("changed_columns"),
        )
    )
