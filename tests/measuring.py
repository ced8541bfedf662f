"""Helpers for collecting per-stage input and shuffle metrics from Spark's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    input_bytes: int
    shuffled_bytes: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run `action` and return metrics for each stage of the jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = (
        scala_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return [
        StageMetrics(stage.numTasks(), stage.inputBytes(), stage.shuffleWriteBytes())
        for stage in stages
    ]


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.shuffled_bytes for stage in collect_stage_metrics(spark, action))
