"""Tests for recovery from task failures and executor loss."""

import pytest
from pyspark import TaskContext

from placeloom import run_lines
from placeloom.queries import all_queries, duckdb_sql
from tests.builders import lines, collect_sorted
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_run_recovers_from_task_failures_and_cache_loss(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    source_df = lines(spark, {"clp-1.json": [{}] * 20, "dats-1.json": [{}] * 10})
    failing_df = source_df.mapInArrow(fail_first_attempt, source_df.schema)
    run_lines(
        failing_df,
        "clp,dats",
        store,
        before_write=lambda _: simulate_executor_loss(spark),
    )

    assert rows_read.value > 30
    for dataset in store.datasets.values():
        assert collect_sorted(dataset.read(), "line_id") == collect_sorted(
            source_df, "line_id"
        )


@pytest.mark.parametrize(
    "name", ["place_history", "partner_networks", "nearest_other_brand"]
)
def test_checkpointed_query_recovers_from_executor_loss(
    spark, odd_dir, as_if_large, name
):
    query = all_queries()[name]
    result_df = query(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, duckdb_sql(query), odd_dir)
