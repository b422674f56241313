"""Helpers for reading the stage metrics of a code block's Spark jobs from the status store."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tests.building import work


@dataclass
class ExecutionMetrics:
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    most_rows_shuffled_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Measure the Spark jobs run inside the block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in (
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ):
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.bytes_shuffled += stage.shuffleWriteBytes()
        metrics.rows_written += stage.outputRecords()
        avg_rows_per_task = stage.shuffleWriteRecords() / max(stage.numTasks(), 1)
        metrics.most_rows_shuffled_per_task = max(
            metrics.most_rows_shuffled_per_task, avg_rows_per_task
        )


def make_wide_works(
    count: int = 200, title_length: int = 10_000
) -> tuple[list[dict], int]:
    """Return works with random titles that resist shuffle compression, and the total title size in bytes."""
    rng = random.Random(0)
    return [
        work(f"W{i}", display_name=rng.randbytes(title_length // 2).hex())
        for i in range(count)
    ], count * title_length
