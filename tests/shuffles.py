"""Helpers that measure an action's input and shuffle volume using Spark's stage metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    bytes: int
    rows: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    stages = _collect_stage_metrics(spark, action)
    return ShuffleMetrics(
        sum(s.shuffleWriteBytes() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read by file scans. Spark does not count rows read from checkpoints."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [status_store.lastStageAttempt(stage) for stage in stage_ids]
