"""Fault injection helpers that simulate job crashes and lost shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from linesift.storage.commits import CommitLog

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def stop(*_arguments, **_options):
    """Raise an injected failure in place of a patched step."""
    raise RuntimeError(INJECTED_FAILURE_MESSAGE)


@contextmanager
def stopped_at_commit(label: str = "run", finished: bool = False):
    """Inject a failure once the labelled commit has written all its tables, and expect the block
    to raise it. Fails just before the commit marker is written, or just after it if `finished`.
    """
    original_commit = CommitLog.commit

    @contextmanager
    def failing_commit(log, commit_label="run"):
        with original_commit(log, commit_label) as name:
            yield name
            if commit_label == label and not finished:
                stop()
        if commit_label == label:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(CommitLog, "commit", failing_commit)
        yield


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss in a local session by dropping all shuffle output as each job starts.

    Yields a function that returns the number of stages Spark has retried so far.
    """
    context = spark.sparkContext
    finished = Event()
    job_ids = set()
    status = context.statusTracker()
    environment = context._jsc.sc().env()

    def drop_shuffle_output() -> None:
        while not finished.wait(0.005):
            # Inject one failure for overlapping jobs, since Spark aborts after a few in a row.
            if (active_job_ids := status.getActiveJobsIds()) and job_ids.isdisjoint(
                active_job_ids
            ):
                environment.mapOutputTracker().removeOutputsOnExecutor(
                    environment.executorId()
                )
                job_ids.update(active_job_ids)

    def count_retried_stages() -> int:
        stages = {
            stage for job_id in job_ids for stage in status.getJobInfo(job_id).stageIds
        }
        return sum(
            info.currentAttemptId > 0
            for info in map(status.getStageInfo, stages)
            if info
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield count_retried_stages
        finally:
            finished.set()
        future.result()
