"""Collect shuffle write metrics for a block of code."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark):
    """Yield a counter of shuffled ``bytes`` and ``rows``, populated when the block exits."""
    sc, metrics = spark.sparkContext, Counter()
    job_group = f"shuffled-{uuid.uuid4()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Ignore stages that are no longer in the status store; Spark evicts skipped stages first.
    for stage_id in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )
