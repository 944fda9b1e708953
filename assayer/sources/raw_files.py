"""Read text files as numbered lines, using the ``wine_lines`` and ``score_lines`` schemas."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from assayer.operators.running import add_running_totals
from assayer.sources.delimited import source_path
from assayer.sources.drive_models import DriveModels
from assayer.sources.sinks import Materializer

_BLOCK_KEY = ["path", "block_start"]


def read_numbered_lines(
    spark: SparkSession, path: str, materialize: Materializer
) -> DataFrame:
    """Read a text file, or all files under a directory, and add line numbers.

    Returns ``line_id`` (unique, ordered by file path and then line number), ``path``,
    ``modified_at``, ``line_no`` (one-based within each file) and ``raw_line``. Large files are
    still read in parallel blocks: only the per-block line counts are sorted. ``materialize``
    writes a copy of the lines, which backs the returned DataFrame.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # The row counter depends on how blocks are packed into tasks, so materialize it before using
    # it twice.
    lines = materialize(
        raw_df.select(
            source_path().alias("path"),
            col("_metadata.file_block_start").alias("block_start"),
            col("_metadata.file_modification_time").alias("modified_at"),
            monotonically_increasing_id().alias("counter"),
            col("value").alias("raw_line"),
        )
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.min("counter").alias("first"), count("*").alias("n")
    )
    sort_columns = [col(name) for name in (*_BLOCK_KEY, "first")]
    blocks = add_running_totals(blocks, [], sort_columns, {"lines": col("n")})
    blocks = blocks.withColumn(
        "file_start", F.min("lines_before").over(Window.partitionBy("path"))
    )

    line_id = expr("lines_before + counter - first + 1")
    return lines.join(materialize(blocks), _BLOCK_KEY).select(
        line_id.alias("line_id"),
        "path",
        "modified_at",
        (line_id - col("file_start")).alias("line_no"),
        "raw_line",
    )


def read_wine_files(
    spark: SparkSession, path: str, materialize: Materializer
) -> DataFrame:
    """Read semicolon-separated lab files as raw lines."""
    lines = read_numbered_lines(spark, path, materialize)
    return lines.select(
        "line_id", col("path").alias("file_name"), "line_no", "raw_line"
    )


def read_score_files(
    spark: SparkSession,
    path: str,
    materialize: Materializer,
    models: DriveModels,
    first_disk_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read headerless score files as raw lines.

    The files have no key or timestamp, so ``scored_at`` is the file's modification time and
    ``disk_id`` is the zero-based line index plus the drive model's offset in ``first_disk_ids``
    (default 0). Raises ``ValueError`` if the disk ID ranges of two drive models overlap.
    """
    model = models.named_in("path")
    id_offsets = (
        when(model == name, offset) for name, offset in (first_disk_ids or {}).items()
    )
    disk_id = coalesce(*id_offsets, lit(0)) + col("line_no") - 1
    lines = read_numbered_lines(spark, path, materialize).withColumn("disk_id", disk_id)

    id_ranges = (
        lines.groupBy(model.alias("model"))
        .agg(F.min("disk_id"), F.max("disk_id"))
        .dropna()
    )
    sorted_ranges = sorted(id_ranges.collect(), key=lambda id_range: id_range[1])
    for (prev_model, _, prev_max_id), (next_model, next_min_id, _) in pairwise(
        sorted_ranges
    ):
        if next_min_id <= prev_max_id:
            raise ValueError(
                f"the files of {prev_model} and {next_model} both claim disk {next_min_id}; "
                "give each drive model the id of its first disk"
            )
    return lines.selectExpr(
        "line_id",
        "disk_id",
        "path AS source_path",
        "modified_at AS scored_at",
        "raw_line",
    )
