"""Fault injection helpers that simulate executor loss in a running Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Spark aborts a stage after four attempts fail to fetch their input.
_MAX_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks from a local-mode session."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession, jobs_apart: int) -> Iterator[list[int]]:
    """Simulate a limited number of executor losses while jobs run; yield the affected job IDs."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    affected_job_ids = []

    def inject_failures() -> None:
        target_job_id = None
        while len(affected_job_ids) < _MAX_EXECUTOR_LOSSES and not stop_event.wait(
            0.005
        ):
            if active_job_ids := tracker.getActiveJobsIds():
                latest_job_id = max(active_job_ids)
                target_job_id = target_job_id or latest_job_id + jobs_apart
                if latest_job_id >= target_job_id:
                    simulate_executor_loss(spark)
                    affected_job_ids.append(latest_job_id)
                    target_job_id = None

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()
