"""Tests that skew-aware operators match their reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from placeloom.operators.components import connected_components
from placeloom.operators.medians import exact_medians
from placeloom.operators.sequences import apply_to_ordered_groups
from placeloom.operators.skew import HotKeys, lookup_join
from placeloom.runtime.session import session_conf
from tests.builders import (
    make_df,
    collect_groups,
    find_connected_components,
    collect_sorted,
)

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 accounts for about 75% of the rows."""
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 400)
    return spark.range(2_000).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = collect_sorted(
        df.groupBy(F.spark_partition_id()).agg(F.count(F.hash("*")).alias("n")), "n"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    df = skewed.union(
        make_df(spark, "id long, key long", [(n, None) for n in range(50)])
    )
    lookup_df = make_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    with session_conf(spark, AQE_DISABLED_CONF):
        joined_df = lookup_join(
            skewed, spark.range(400).toDF("key"), ["key"], spread_by="id"
        )
        assert largest_task_share(joined_df) < 0.4


def test_detects_all_hot_keys_at_high_cardinality(spark, as_if_large):
    key = F.when(F.col("id") < 36_000, F.col("id") % 1_200).otherwise(F.col("id"))
    df = spark.range(40_000).withColumn("key", key)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys = HotKeys.of(df, ["key"])
    assert df.filter(hot_keys.is_hot()).count() == 36_000


def test_ordered_scan_computes_lag_lead_and_row_number_across_slices(
    spark, skewed, either_size
):
    def scan_groups(df, sequences):
        return sequences.scan(
            df, previous={"a": "id"}, following={"b": "id"}, number="n"
        )

    ids_by_key = {}
    for row_id, key in sorted(skewed.collect()):
        ids_by_key.setdefault(key, []).append(row_id)
    expected = [
        (row_id, key, [None, *ids][index], [*ids, None][index + 1], index + 1)
        for key, ids in ids_by_key.items()
        for index, row_id in enumerate(ids)
    ]
    assert set(
        collect_sorted(apply_to_ordered_groups(skewed, "key", ["id"], scan_groups))
    ) == set(expected)


def test_connected_components_of_chain_star_and_random_graphs(spark, either_size):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(100)] + [(200, 200 + n) for n in range(1, 100)]
    edges += [tuple(rng.sample(range(400, 560), 2)) for _ in range(80)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges + edges[:9] + [(999, 999)])
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_groups(
        components_df, "node", "component"
    ) == find_connected_components(nodes, edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a string, b string", [])).count() == 0


def test_medians_are_exact_for_large_tied_and_tiny_groups(spark, either_size):
    rng = random.Random(1)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(60_000)],
        "tied": [1.0] * 20_000 + [2.0] * 20_000,
        "dense": [51 + rng.random() * 1e-9 for _ in range(5_000)] + [51.0004],
        "odd": [3.0, -1.0, 2.0],
        "single": [5.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(spark, "key string, value double", rows)
    medians_df = exact_medians(df, "key", ["value"], spread_by="value")
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert set(collect_sorted(medians_df)) == expected
