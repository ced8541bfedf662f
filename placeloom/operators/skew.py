"""Skew-resistant joins and per-key aggregations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.runtime import tuning

# Expected number of sampled rows for a key at the hot-key threshold, when estimating key sizes.
_HOT_KEY_SAMPLE_HITS = 25

_SEED = 1

# One salt per bit of a long, so the salts used by a group fit in a single bitmask.
_NUM_SALTS = 64


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. They affect the query plan, never the result."""

    columns: Sequence[str]
    rows_by_hash: dict[int, float]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect keys with more rows than both `HOT_KEY_ROWS` and an average shuffle partition.

        There are fewer such keys than partitions, so the list is bounded without omitting any.
        """
        threshold = tuning.HOT_KEY_ROWS.of(rows.sparkSession)
        num_partitions = tuning.shuffle_partitions(rows.sparkSession)
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        estimates = dict(
            rows.select(F.xxhash64(*columns).alias("key_hash"))
            .sample(fraction, seed=_SEED)
            .rollup("key_hash")
            .agg((F.count("*") / fraction).alias("row_estimate"))
            .filter(F.col("row_estimate") > threshold)
            .orderBy(F.desc("row_estimate"))
            .take(num_partitions + 1)
        )
        avg_rows = estimates.pop(None, 0) / num_partitions
        return cls(
            columns,
            {key: count for key, count in estimates.items() if count > avg_rows},
        )

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(list(self.rows_by_hash))


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to `lookup` if `row_count` is within the broadcast threshold."""
    is_small = row_count <= tuning.BROADCAST_ROWS.of(lookup.sparkSession)
    return F.broadcast(lookup) if is_small else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str | Column,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup table with few rows per key.

    `lookup` is broadcast if `lookup_rows`, an upper bound on its row count, is small enough.
    Otherwise, hot keys are salted by the hash of `spread_by`, and the matching lookup rows are
    replicated for each salt. `how` is 'inner', 'left', 'semi' or 'anti'.
    """
    spark = rows.sparkSession
    if lookup_rows is not None and lookup_rows <= tuning.BROADCAST_ROWS.of(spark):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    tasks_needed = math.ceil(
        max(hot_keys.rows_by_hash.values()) / tuning.HOT_KEY_ROWS.of(spark)
    )
    num_salts = min(2 * tasks_needed, 2 * tuning.shuffle_partitions(spark))
    row_salt = F.when(
        hot_keys.is_hot(), F.pmod(F.hash(spread_by), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(hot_keys.is_hot(), num_salts - 1).otherwise(0)
    )
    return (
        rows.withColumn("_salt", row_salt)
        .join(lookup.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_group_summary(
    rows: DataFrame,
    key: str,
    *agg_exprs: Column,
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only the groups that satisfy `having`.

    Unlike a window, this avoids sending a whole group to one task. Aggregates are partially
    computed before the shuffle, then joined back using salts derived from `spread_by`.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
    summaries = salted.groupBy(key).agg(
        *agg_exprs, F.expr("bit_or(1L << _salt)").alias("_salts")
    )
    if having is not None:
        summaries = summaries.filter(having)
    salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.getbit("_salts", salt) == 1
    )
    replicated = summaries.withColumn("_salt", F.explode(salts))
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values for each key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"))
        .select(*keys, "_latest.*")
    )
