"""Simulate the effects of executor loss on a running job in a local Spark session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Drop the first map output of each shuffle created in this context, once, as soon as the shuffle completes.

    This forces Spark to rerun that map task and combine its new output with the other tasks' existing output. Yields
    the list of affected shuffle IDs, which is updated while the context is active.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    affected_ids = []
    stop_event = threading.Event()
    tracker = spark_env.mapOutputTracker()
    address = spark_env.blockManager().shuffleServerId()
    statuses = tracker.shuffleStatuses()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    def drop_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            for shuffle_id in get_shuffle_ids().difference(
                preexisting_ids, affected_ids
            ):
                status = statuses.get(shuffle_id)
                if status.isDefined() and _is_complete(status.get()):
                    status.get().removeMapOutput(0, address)
                    tracker.incrementEpoch()
                    affected_ids.append(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
            future.result()


def _is_complete(status) -> bool:
    return (
        status.numAvailableMapOutputs() > 0 and status.findMissingPartitions().isEmpty()
    )
