"""A versioned Parquet table with atomic, idempotent commits.

Each commit writes its own segment directory, which becomes visible only once Spark has written its
``_SUCCESS`` marker. An interrupted write therefore leaves the previous version readable. Repeating
the latest commit is a no-op, so a stream can safely replay a micro-batch. Concurrent writers are
not supported.

Compaction is tiered: once enough segments accumulate in one tier, the next commit merges them into
a single segment in the next tier. The number of active segments and the write amplification thus
grow only logarithmically with the number of commits. A segment's name includes the oldest version
it covers, so readers find the active segments by scanning back from the newest, without listing
the rest.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, desc, lit, row_number
from pyspark.sql.types import StructType

from assayer.sources.storage import Folder

# Consecutive versions per parent directory ("shelf"). Bounds the size of each directory listing.
SHELF_VERSIONS = 512
# Lookups of up to this many keys use predicate pushdown; larger ones use a semi join.
MAX_FILTER_KEYS = 200

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_VERSION = "_version"
_SCHEMA_FILE = "_schema.json"


class _Segment(NamedTuple):
    """A directory containing versions ``first`` through ``version``."""

    version: int
    first: int
    tier: int
    kind: str
    folder: str


class VersionedTable:
    """A table that supports replace, append and, if it has a key, upsert.

    Upserts are merge-on-read: only changed rows are written, and readers take the latest row per
    key. A commit triggers compaction when a tier has ``compact_after`` segments. With ``indexed_by``,
    the table also tracks which versions contain each value of that column, so lookups read only the
    matching segments.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int = 7,
        indexed_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.key = list(key)
        self._compact_after = compact_after
        self._indexed_by = indexed_by
        self._index = VersionedTable(spark, f"{path}/index") if indexed_by else None

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version, or any version earlier than ``before``, is committed."""
        return any(self._newest_first(before))

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one before a version, optionally filtered to ``keys``."""
        segments = list(self._newest_first(before))
        if not segments:
            raise FileNotFoundError(
                f"no version of a table is stored at {self._folder.path}"
            )
        rows = (
            self._read_steps(segments)
            if keys is None
            else self._read_keys(segments, keys)
        )
        if len(segments) > 1 and any(segment.kind == _UPSERT for segment in segments):
            rows = self._newest_per_key(rows)
        return rows.drop(_VERSION)

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows committed in the given version."""
        segment = next(self._newest_first(before=version + 1), None)
        if not segment or segment.version != version:
            raise FileNotFoundError(
                f"version {version} is not stored at {self._folder.path}"
            )
        return (
            self._read_steps([segment]).filter(col(_VERSION) == version).drop(_VERSION)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Replace the table's contents with ``rows``. Returns the version, by default the next one."""
        return self._commit(rows, _FULL, version)

    def append(self, rows: DataFrame, version: int | None = None) -> int:
        """Append rows. Returns the version, by default the next one."""
        return self._commit(rows, _APPEND, version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Insert or update rows by key. ``rows`` must contain at most one row per key."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        return self._commit(rows, _UPSERT, version)

    def superseded(self) -> list[str]:
        """List the segment directories that neither the current nor the previous version uses."""
        retained = list(self._newest_first())
        retained += self._newest_first(before=retained[0].version) if retained else []
        segments = (
            segment
            for shelf_id in self._shelves()
            for segment in self._steps_on(shelf_id)
        )
        paths = [
            f"{self._folder.path}/{segment.folder}"
            for segment in segments
            if segment not in retained
        ]
        return paths + (self._index.superseded() if self._index else [])

    def _commit(self, rows: DataFrame, kind: str, version: int | None) -> int:
        active_segments = list(self._newest_first())
        next_version = active_segments[0].version + 1 if active_segments else 0
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self._folder.path} is already at version {next_version - 1} and cannot take "
                f"version {version}; was a stream restarted without its checkpoint?"
            )
        if version >= next_version:
            self._write(rows, kind, version, active_segments)
        if self._index:
            index_values = (
                self.read_version(version).select(self._indexed_by).distinct()
            )
            self._index.append(
                index_values.withColumn("step", lit(version).cast("bigint")), version
            )
        return version

    def _write(
        self, rows: DataFrame, kind: str, version: int, active_segments: list[_Segment]
    ) -> None:
        versioned_df = rows.withColumn(_VERSION, lit(version).cast("bigint"))
        tier, fan_in = 0, self._compact_after
        while (
            kind != _FULL
            and [s.tier for s in active_segments[tier * fan_in :][:fan_in]]
            == [tier] * fan_in
        ):
            tier += 1
        to_compact = active_segments[: tier * fan_in]
        if to_compact:
            versioned_df = versioned_df.unionByName(self._read_steps(to_compact))
            if _UPSERT in (kind, *(segment.kind for segment in to_compact)):
                versioned_df = self._newest_per_key(versioned_df)
                kind = _UPSERT
            # Sorting lets filters skip entire row groups. Rebalancing still splits skewed values.
            index_cols = [self._indexed_by] if self._index else []
            versioned_df = versioned_df.hint(
                "rebalance", *index_cols
            ).sortWithinPartitions(*index_cols, _VERSION)

        first_version = (
            0 if kind == _FULL else to_compact[-1].first if to_compact else version
        )
        segment_dir = f"{version // SHELF_VERSIONS:07d}/{version:010d}-{first_version}-{tier}-{kind}-{uuid.uuid4().hex}"
        self._folder.write_text(
            f"{segment_dir}/{_SCHEMA_FILE}", versioned_df.schema.json()
        )
        writer = versioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("append").parquet(
            f"{self._folder.path}/{segment_dir}", compression="zstd"
        )

    def _newest_first(self, before: int | None = None) -> Iterator[_Segment]:
        """Yield the segments of the latest snapshot, or the one before a version, newest first."""
        upper_bound = float("inf") if before is None else before
        for shelf_id in reversed(self._shelves()):
            if shelf_id * SHELF_VERSIONS < upper_bound:
                for segment in reversed(self._steps_on(shelf_id)):
                    if segment.version < upper_bound:
                        yield segment
                        upper_bound = segment.first

    def _shelves(self) -> list[int]:
        return sorted(
            int(path.rsplit("/", 1)[1]) for path in self._folder.glob("[0-9]" * 7)
        )

    def _steps_on(self, shelf_id: int) -> list[_Segment]:
        segments = []
        for marker in self._folder.glob(f"{shelf_id:07d}/*/_SUCCESS"):
            name = marker.split("/")[-2]
            *numeric_parts, kind, _ = name.split("-")
            segments.append(
                _Segment(*map(int, numeric_parts), kind, f"{shelf_id:07d}/{name}")
            )
        return sorted(segments)

    def _read_keys(self, segments: list[_Segment], keys: DataFrame) -> DataFrame:
        if keys.columns != [self._indexed_by] or not self._index.exists():
            rows = self._read_steps(segments)
            return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)

        key_values = [value for (value,) in keys.take(MAX_FILTER_KEYS + 1)]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if len(key_values) <= MAX_FILTER_KEYS:
                return rows.filter(col(self._indexed_by).isin(key_values))
            return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)

        # The index is written after the data, so a failure may have left it one version behind.
        index_version = next(self._index._newest_first()).version
        match_exprs = (
            bool_or(col("step").between(segment.first, segment.version))
            for segment in segments
        )
        match_flags = filter_by_keys(self._index.read()).agg(*match_exprs).first()
        to_scan = [
            s
            for s, has_match in zip(segments, match_flags)
            if has_match or s.version > index_version
        ]
        return (
            filter_by_keys(self._read_steps(to_scan))
            if to_scan
            else self._read_steps(segments[:1]).limit(0)
        )

    def _read_steps(self, segments: Sequence[_Segment]) -> DataFrame:
        schema_json = self._folder.read_text(f"{segments[0].folder}/{_SCHEMA_FILE}")
        reader = self._spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(
            *(f"{self._folder.path}/{segment.folder}" for segment in segments)
        )

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"{self._folder.path} holds upserts, so reading it needs its key"
            )
        # Unlike an aggregate over entire rows, a window shuffles only the columns the reader uses.
        # Repartitioning first avoids the sort that Spark would otherwise add before the shuffle.
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        )
        return (
            rows.repartition(*self.key)
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_age")
        )
