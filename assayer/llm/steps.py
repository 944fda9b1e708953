"""Helpers for running an operator in steps, each materialized as a table in shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from assayer.session import session_settings
from assayer.sources.sinks import Materializer, scratch_tables

# A step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a scratch table, valid until the block exits.

    Losing an executor then only requires rerunning its tasks for the current step, and only one
    step's shuffle files are on disk at a time.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        spark
    ) as materialize:
        yield materialize


class WorkerBroadcast:
    """A broadcast object that is deserialized once per worker and reused across tasks.

    Unlike a plain broadcast, it also serializes the class, so executors do not need this package.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """The broadcast object, deserialized on first access within a task."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no task can need the object again."""
        self._broadcast.destroy()
