"""Parse and ingest raw disk-score lines, and upsert them into the disk scores table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, split, struct, when

from assayer.functions.numeric import finite_or_null
from assayer.functions.text import parse_number
from assayer.sources.drive_models import DriveModels
from assayer.sources.ingest import Ingested, ingest

# Zero-based field indexes in a headerless, comma-separated score line.
SCORE_FIELD = 2
FAILED_FIELD = 3

_RECORD_COLUMNS = ("drive_model", "score", "failed", "scored_at")


def parse_score_lines(lines: DataFrame, models: DriveModels) -> DataFrame:
    """Add ``drive_model`` (from the path), ``score``, ``failed`` and ``status`` to every line.

    The status is ``unknown_model`` if no model matches the path, ``bad_score`` if the score is not
    a number in [0, 1], and ``ok`` otherwise. Supports streaming DataFrames.
    """
    fields = split("raw_line", ",", FAILED_FIELD + 2)
    split_df = lines.withColumns(
        {"score": get(fields, SCORE_FIELD), "failed": get(fields, FAILED_FIELD)}
    )
    parsed_df = split_df.select(
        *lines.columns,
        models.named_in("source_path").alias("drive_model"),
        parse_number(col("score")).alias("score"),
        parse_number(col("failed")).eqNullSafe(1.0).cast("int").alias("failed"),
    )
    in_range = col("score").between(0.0, 1.0)
    status = when(col("drive_model").isNull(), "unknown_model").when(in_range, "ok")
    return parsed_df.withColumns(
        {"score": when(in_range, col("score")), "status": status.otherwise("bad_score")}
    )


def ingest_score_lines(
    lines: DataFrame, models: DriveModels, path: str, key: Sequence[str] = ("line_id",)
) -> Ingested:
    """Incrementally ingest new score lines and quarantine invalid ones."""
    return ingest(parse_score_lines(lines, models), path, key)


def get_latest_scores(valid_lines: DataFrame) -> DataFrame:
    """Return each disk's latest line, by ``scored_at`` then ``line_id``, and its ``n_lines`` count.

    If the input already has ``n_lines``, that column is summed, so results can be re-aggregated.
    """
    n_lines = F.sum("n_lines") if "n_lines" in valid_lines.columns else count("*")
    latest_line = F.max(
        struct("scored_at", "line_id", "drive_model", "score", "failed")
    )
    per_disk = valid_lines.groupBy("disk_id").agg(
        n_lines.alias("n_lines"), latest_line.alias("line")
    )
    return per_disk.select("disk_id", "n_lines", "line.*")


def merge_scores(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert one incoming score per disk, never overwriting a newer existing score.

    ``action`` indicates whether a disk was ``inserted``, ``updated`` or ``kept``. Retained scores
    that are not finite are set to null.
    """
    cleaned_df = existing_df.withColumn("score", finite_or_null("score"))
    old_df = cleaned_df.select("disk_id", struct(*_RECORD_COLUMNS).alias("old"))
    new_df = updates_df.select("disk_id", struct(*_RECORD_COLUMNS).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new.scored_at") >= col("old.scored_at"), "updated")
        .otherwise("kept")
    )
    return (
        old_df.join(new_df, "disk_id", "full")
        .withColumn("action", action)
        .withColumn("merged", expr("if(action = 'kept', old, new)"))
        .select("disk_id", "merged.*", "action")
    )
