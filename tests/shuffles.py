"""Test helpers for collecting Spark shuffle metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle write and output totals for a ``count_shuffles`` block, populated when it exits."""

    n_bytes: int = 0
    n_rows: int = 0
    n_stored_bytes: int = 0
    n_stored_rows: int = 0


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def count_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Sum the shuffle write and output metrics of the jobs that run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = store.lastStageAttempt(stage_id)
        metrics.n_bytes += stage.shuffleWriteBytes()
        metrics.n_rows += stage.shuffleWriteRecords()
        metrics.n_stored_bytes += stage.outputBytes()
        metrics.n_stored_rows += stage.outputRecords()
