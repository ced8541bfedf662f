"""Skew-resistant lag, lead and row numbers per key.

A plain window sends all rows for a key to one task. Here, hot keys are range-partitioned into
slices at sampled boundaries, and the window runs per slice. A summary with one row per slice
supplies the row offsets and the first and last rows of adjacent slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placeloom.operators.skew import HotKeys
from placeloom.runtime import tuning
from placeloom.runtime.workspace import checkpoint

# Together with the number of hot keys, this bounds the size of the broadcast summary.
_MAX_CUTS = 10_000

# Sampled boundaries produce uneven slices, so use several slices per task's worth of rows.
_CUTS_PER_TASK = 8

_SEED = 1

# Maps each output column name to the source column to read from the adjacent row.
_Sources = Mapping[str, str]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted by `order`. Requires non-null keys and no ties."""

    key: str
    order: Sequence[str]

    def scan(
        self,
        df: DataFrame,
        *,
        previous: _Sources | None = None,
        following: _Sources | None = None,
        number: str | None = None,
    ) -> DataFrame:
        """Add lag (`previous`), lead (`following`) and 1-based row number (`number`) columns."""
        previous, following = previous or {}, following or {}
        struct_cols = dict.fromkeys(
            [*self.order, *previous.values(), *following.values()]
        )
        new_cols = {name: F.col("_before")[source] for name, source in previous.items()}
        new_cols |= {
            name: F.col("_after")[source] for name, source in following.items()
        }
        new_cols |= {number: F.col("_number").cast("bigint")} if number else {}
        windowed = self._with_neighbours(df, F.struct(*struct_cols))
        return windowed.withColumns(new_cols).select(*df.columns, *new_cols)

    def _with_neighbours(self, df: DataFrame, row: Column) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(*self.order)
        return df.withColumns(
            {
                "_before": F.lag(row).over(window),
                "_after": F.lead(row).over(window),
                "_number": F.row_number().over(window),
            }
        )


@dataclass(frozen=True)
class _SlicedOrderedGroups(OrderedGroups):
    slice_no: Column

    def _with_neighbours(self, df: DataFrame, row: Column) -> DataFrame:
        sliced = checkpoint(df.withColumn("_slice", self.slice_no))
        summary_window = Window.partitionBy(self.key).orderBy("_slice")
        summary = (
            sliced.groupBy(self.key, "_slice")
            .agg(
                F.min(row).alias("head"),
                F.max(row).alias("tail"),
                F.count("*").alias("n"),
            )
            .select(
                self.key,
                "_slice",
                F.lag("tail").over(summary_window).alias("_row_before"),
                F.lead("head").over(summary_window).alias("_row_after"),
                (F.sum("n").over(summary_window) - F.col("n")).alias("_rows_before"),
            )
        )
        slice_window = Window.partitionBy(self.key, "_slice").orderBy(*self.order)
        return sliced.join(F.broadcast(summary), [self.key, "_slice"]).withColumns(
            {
                "_before": F.coalesce(F.lag(row).over(slice_window), "_row_before"),
                "_after": F.coalesce(F.lead(row).over(slice_window), "_row_after"),
                "_number": F.row_number().over(slice_window) + F.col("_rows_before"),
            }
        )


def apply_to_ordered_groups(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    func: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply `func` to regular and hot keys separately and union the results.

    `func` must process each key independently. Rows with regular keys are shuffled only once,
    no matter how often `func` scans or groups them.
    """
    hot_keys = HotKeys.of(df, [key])
    if not hot_keys:
        return func(df.repartition(key), OrderedGroups(key, order))
    regular_result = func(
        df.filter(~hot_keys.is_hot()).repartition(key), OrderedGroups(key, order)
    )
    hot_rows = df.filter(hot_keys.is_hot())
    slice_no = _slice_number(
        hot_rows.select(key, *order), sum(hot_keys.rows_by_hash.values())
    )
    return regular_result.unionByName(
        func(hot_rows, _SlicedOrderedGroups(key, order, slice_no))
    )


def _slice_number(sort_keys: DataFrame, row_estimate: float) -> Column:
    """Return each row's slice index: the number of boundaries at or before its sort key.

    Boundaries are sampled from `sort_keys`. The sample affects balance, not correctness.
    """
    fraction = min(
        1.0,
        _CUTS_PER_TASK / tuning.HOT_KEY_ROWS.of(sort_keys.sparkSession),
        _MAX_CUTS / 2 / row_estimate,
    )
    sort_key = F.struct(*sort_keys.columns)
    sample = sort_keys.sample(fraction, seed=_SEED).limit(_MAX_CUTS)
    bounds_json, num_bounds = sample.agg(
        F.to_json(F.collect_list(sort_key)), F.count("*")
    ).first()
    bounds = F.sort_array(F.from_json(F.lit(bounds_json), ArrayType(sort_keys.schema)))

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in range(num_bounds.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), bisect)
