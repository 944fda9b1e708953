"""Shared streaming infrastructure: output directory, checkpointing and exactly-once processing.

After a restart, Spark replays an unfinished micro-batch with the same epoch ID. Every job uses that
ID as the version when writing to a :class:`VersionedTable`, which skips versions that already
exist, so a replay causes neither data loss nor duplicates.

Late rows and duplicates can arrive with unbounded delay, so no job uses a watermark to drop rows or
evict state. All keys seen so far are kept off-heap in the RocksDB state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.session import cached, session_settings
from assayer.sources.versioned import VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_T = TypeVar("_T")
# A job's lookup data: a static value, or a function that reloads it for every micro-batch.
Lookup = _T | Callable[[], _T]


def current(lookup: Lookup[_T]) -> _T:
    """Resolve a lookup to its current value. A DataFrame only sees files that existed at its creation."""
    return lookup() if callable(lookup) else lookup


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one directory.

    ``source`` names the table that defines the input stream's schema.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as deduplication, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch and write its results. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_settings(stream_df.sparkSession, _STATE_SETTINGS):
            return writer.foreachBatch(self._deliver_once).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def table(
        self, name: str, *key_columns: str, indexed_by: str | None = None
    ) -> VersionedTable:
        """Return the named versioned table in the job's output directory."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", key_columns, indexed_by=indexed_by
        )

    def _deliver_once(self, df: DataFrame, epoch_id: int) -> None:
        with cached(df):
            # Stateful operators commit only when fully consumed, so force evaluation even in a
            # replay that writes nothing.
            df.count()
            # Streaming queries disable adaptive query execution. Re-enable it so the batch
            # processing below can split skewed joins.
            with session_settings(
                df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self.deliver(df, epoch_id)


def upsert_aggregates(
    table: VersionedTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    epoch_id: int,
) -> None:
    """Merge a micro-batch's aggregates into ``table``, updating only the affected keys.

    ``updates_df`` holds the micro-batch's per-key aggregates. ``merge_fn`` receives their union with
    the existing rows for the same keys, and returns one row per key.
    """
    if not table.exists(before=epoch_id):
        table.upsert(merge_fn(updates_df), epoch_id)
        return
    with cached(updates_df):
        existing_df = table.read(before=epoch_id, keys=updates_df.select(*table.key))
        table.upsert(
            merge_fn(updates_df.union(existing_df.select(*updates_df.columns))),
            epoch_id,
        )
