"""Ingestion of raw lines into typed tables.

Each load writes its tables to ``output``, or to a new work directory by default. Loads are
idempotent: rerunning on the same directory never loads a line twice.
"""

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs.report import describe_rows, finish
from assayer.sources.drive_models import read_drive_models
from assayer.sources.score_lines import ingest_score_lines
from assayer.sources.storage import new_work_folder
from assayer.sources.tables import LABEL, MEASURES, read_table
from assayer.sources.verification_store import merge_score_lines
from assayer.sources.wine_headers import load_by_header
from assayer.sources.wine_lines import infer_file_schemas, ingest_wine_lines


def wine_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw lab lines, quarantine malformed ones, and return every line with its status."""
    lines = read_table(spark, data_dir, "wine_lines")
    result = ingest_wine_lines(lines, output or new_work_folder(spark, "wine-ingest"))
    return result.lines.select("line_id", "file_name", "status", *MEASURES, LABEL)


def wine_load_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw lab files by their header names, and return each file's status, counts and means.

    Use this for labs that reorder or add columns. Non-standard files are logged with their
    headers, which are also saved to the output directory.
    """
    lines = read_table(spark, data_dir, "wine_lines")
    files = load_by_header(lines, output or new_work_folder(spark, "wine-load"))
    nonstandard_files = files.filter("status != 'standard'").select(
        "file_name", "status", "header"
    )
    return finish(
        files.drop("header"),
        describe_rows("Files that are not standard", nonstandard_files),
    ).table


def score_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw score lines, quarantine invalid ones, and return every line with its status."""
    result = ingest_score_lines(
        read_table(spark, data_dir, "score_lines"),
        read_drive_models(spark, data_dir),
        output or new_work_folder(spark, "score-ingest"),
    )
    return result.lines.select(
        "line_id", "disk_id", "drive_model", "score", "failed", "status"
    )


def wine_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lab file and column, with the type that schema inference would assign.

    One non-numeric value makes a whole column a string; this finds where that would happen.
    """
    return infer_file_schemas(read_table(spark, data_dir, "wine_lines"))


def disk_score_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming score lines into a stored copy of the ``disk_scores`` table.

    Each disk's latest valid line is applied unless the existing record is newer. ``action``
    indicates whether the disk was inserted, updated or kept.
    """
    return merge_score_lines(
        read_table(spark, data_dir, "score_lines"),
        read_drive_models(spark, data_dir),
        read_table(spark, data_dir, "disk_scores"),
        output or new_work_folder(spark, "disk-scores"),
    )
