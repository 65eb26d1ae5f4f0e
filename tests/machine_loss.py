"""Fault injection helper that simulates repeated worker loss while a job runs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_rows


def collect_with_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[dict]:
    """Collect the rows of ``job``, invalidating all shuffle output once per Spark job to force recomputation.

    Worker loss is injected mid-stage, so the original and recomputed output must be consistent.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    faulted_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_rows(job()))
        while wait([future], timeout=0.005).not_done:
            target_job_ids = set(tracker.getActiveJobsIds()) - faulted_job_ids
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            if target_job_ids and any(
                stage.numCompletedTasks or stage.numTasks == 1 for stage in stages
            ):
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                faulted_job_ids |= target_job_ids
    rows = future.result()
    assert faulted_job_ids, "the job ended before anything was lost"
    return rows
