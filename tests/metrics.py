"""Collect Spark input and shuffle row counts for a block of code."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def counted_rows(spark):
    """Yield a Counter that is populated with 'read' and 'shuffled' row counts on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages from the status store early.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
