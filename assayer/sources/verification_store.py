"""Verification state persisted between runs: the disk scores table, work list and logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    sha1,
    substring,
    when,
)

from assayer.operators.planning import diff_work_lists
from assayer.sources.drive_models import DriveModels
from assayer.sources.score_lines import (
    ingest_score_lines,
    get_latest_scores,
    merge_scores,
)
from assayer.sources.sinks import append_missing
from assayer.sources.versioned import VersionedTable


def merge_score_lines(
    lines: DataFrame, models: DriveModels, initial_scores: DataFrame, state_dir: str
) -> DataFrame:
    """Upsert raw score lines into the scores table in ``state_dir`` and return the updated table.

    The table is seeded from ``initial_scores``. Invalid lines are quarantined in the ``lines``
    subdirectory. The merge is atomic and idempotent: merging the same lines again leaves all
    values unchanged.
    """
    scores_table = VersionedTable(lines.sparkSession, f"{state_dir}/disk_scores")
    if not scores_table.exists():
        scores_table.replace(initial_scores)
    updates_df = get_latest_scores(
        ingest_score_lines(lines, models, f"{state_dir}/lines").typed
    )
    scores_table.replace(merge_scores(scores_table.read(), updates_df))
    return scores_table.read()


class WorkList:
    """The persisted list of files selected for read-back verification."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, key=["file_id"])

    def exists(self) -> bool:
        """Return whether a work list has been written."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the files currently on the work list."""
        return self._table.read().filter(col("change") != "dropped").drop("change")

    def replace(self, files: DataFrame) -> None:
        """Replace the entire work list."""
        self._table.replace(files.withColumn("change", lit("added")))

    def apply(self, changes: DataFrame) -> DataFrame:
        """Upsert changes idempotently and return the committed rows."""
        return self._table.read_version(self._table.upsert(changes))

    def update_to(self, files: DataFrame) -> DataFrame:
        """Write only the diff between the work list and ``files``, and return those changes."""
        return self.apply(diff_work_lists(self.read(), files))


def log_name() -> Column:
    """Build a batch's log name from its mode, factor and file class."""
    factor = col("factor")
    mode = when(factor > 0, format_string("probabilistic_%d", factor)).otherwise(
        "normal"
    )
    return concat_ws("_", mode, "file_class")


def append_to_logs(report: DataFrame, path: str) -> DataFrame:
    """Append each batch's result to its log unless already present, and return all logs.

    Each log is a partition directory ``log=<name>``. Names that may be invalid on a file system are
    sanitized, truncated and suffixed with a hash for uniqueness; ``log_name`` keeps the original.
    """
    name = col("log_name")
    sanitized = substring(regexp_replace(name, r"[^\w-]", "_"), 1, 100)
    partition_value = when(sanitized == name, name).otherwise(
        concat_ws(".", sanitized, sha1(name))
    )
    entries = report.withColumn("log_name", log_name()).withColumn(
        "log", partition_value
    )
    rebalanced_df = entries.hint("rebalance", "log")
    return append_missing(
        rebalanced_df, path, key=["log_name", "batch_id"], partition_by=["log"]
    )
