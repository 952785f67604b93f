"""Tests that jobs recover when shuffle output is lost mid-run, as happens on executor failure."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from courtbook.llm.jobs import JOBS_BY_TOPIC

JOBS = [job for jobs in JOBS_BY_TOPIC.values() for job in jobs]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister each new shuffle's map output once, as soon as any is available."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    dropped_ids, stop_event = set(), Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor("driver")
                    tracker.incrementEpoch()
                    dropped_ids.add(shuffle_id)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
            future.result()


def run_and_count_tasks(
    spark: SparkSession, job: Callable, corpus_dir: str
) -> tuple[Counter, int]:
    """Run the job and return its rows and the number of task attempts."""

    def get_next_task_id() -> int:
        probe_rdd = spark.sparkContext.parallelize([0], 1)
        return probe_rdd.map(lambda _: TaskContext.get().taskAttemptId()).collect()[0]

    first_task_id = get_next_task_id()
    rows = Counter(
        tuple(
            round(value, 6) if isinstance(value, float) else repr(value)
            for value in row
        )
        for row in job(spark, corpus_dir).collect()
    )
    return rows, get_next_task_id() - first_task_id


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_recomputed_shuffles_produce_same_rows(spark, sample_dir, job):
    baseline_rows, baseline_task_count = run_and_count_tasks(spark, job, sample_dir)
    with losing_shuffle_output(spark):
        recovered_rows, task_count = run_and_count_tasks(spark, job, sample_dir)
    assert recovered_rows == baseline_rows
    if task_count <= baseline_task_count:
        pytest.skip("Every shuffle had been read by the time it was lost")
