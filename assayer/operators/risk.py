"""Compute per-file corruption risk from disk scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from assayer.functions import probability
from assayer.sources.drive_models import DriveModels

STATUS_OK = "ok"

# Defaults for batches with missing settings.
DEFAULT_FACTOR = 2
DEFAULT_FILE_CLASS = "small"

# Additive aggregates used to derive a batch's error rate.
RISK_SUM_COLUMNS = ("n_files", "total_blocks", "log_survival", "odds")


def calibrate_disks(disk_scores: DataFrame, models: DriveModels) -> DataFrame:
    """Add ``status`` and ``is_error`` to each disk, plus ``probability`` if its status is ok."""
    status = (
        when(~models.is_listed(), "unknown_model")
        .when(~probability.is_probability("score"), "bad_score")
        .otherwise(STATUS_OK)
    )
    return _enrich_disk_scores(disk_scores, models).withColumn("status", status)


def usable_disks(disk_scores: DataFrame, models: DriveModels) -> DataFrame:
    """Return the disks that :func:`calibrate_disks` marks ok, allowing predicate pushdown."""
    valid_scores = disk_scores.filter(
        models.is_listed() & probability.is_probability("score")
    )
    return _enrich_disk_scores(valid_scores, models)


def has_failed(flag_col: str = "failed") -> Column:
    """Return whether a disk actually failed. Only a flag value of 1 counts as a failure."""
    return col(flag_col).eqNullSafe(1)


def filter_ok(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``status`` is ok, and drop that column."""
    return df.filter(col("status") == STATUS_OK).drop("status")


def compute_file_risks(files: DataFrame, disks: DataFrame) -> DataFrame:
    """Inner-join files with a positive size to their disks and add ``risk``.

    Both tables grow with the data, so there is no join hint: Spark broadcasts the disks only
    while they are small, and otherwise splits the skewed partitions of disks with many files.
    """
    valid_files = files.filter(col("size_blocks") > 0)
    risk = probability.file_risk("probability", "size_blocks")
    return valid_files.join(disks, "disk_id").withColumn("risk", risk)


def attach_scores(files: DataFrame, calibrated_disks: DataFrame) -> DataFrame:
    """Left-join files to their disks and add ``status``, plus ``risk`` if the status is ok."""
    status = (
        when(coalesce("size_blocks", lit(0)) <= 0, "bad_size")
        .when(col("disk_id").isNull(), "no_disk")
        .otherwise(coalesce("status", lit("unknown_disk")))
    )
    risk = when(
        col("status") == STATUS_OK, probability.file_risk("probability", "size_blocks")
    )
    joined_df = files.join(calibrated_disks, "disk_id", "left")
    return joined_df.withColumn("status", status).withColumn("risk", risk)


def with_default_settings(df: DataFrame) -> DataFrame:
    """Fill nulls in ``factor`` and ``file_class`` with defaults, if those columns exist."""
    defaults = {"factor": DEFAULT_FACTOR, "file_class": DEFAULT_FILE_CLASS}
    existing_cols = [name for name in defaults if name in df.columns]
    return df.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in existing_cols}
    )


def sum_positive_blocks() -> Column:
    """Return an aggregate that sums ``size_blocks``, treating null and negative sizes as 0."""
    return F.sum(greatest("size_blocks", lit(0)))


def batch_totals(
    files: DataFrame, disk_scores: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count files, blocks, disks and files on failed disks per batch, including empty batches."""
    disk_totals = files.groupBy("batch_id", "disk_id").agg(
        count("*").alias("n_files"), sum_positive_blocks().alias("total_blocks")
    )
    failed_disks = disk_scores.filter(has_failed()).select("disk_id", "failed")
    counts_df = disk_totals.join(failed_disks, "disk_id", "left").select(
        "batch_id",
        "n_files",
        "total_blocks",
        col("disk_id").isNotNull().cast("bigint").alias("n_disks"),
        when(has_failed(), col("n_files")).alias("n_errors"),
    )
    all_batches = counts_df.unionByName(
        batches.select("batch_id"), allowMissingColumns=True
    )
    agg_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns[1:]
    ]
    return all_batches.groupBy("batch_id").agg(*agg_exprs)


def risk_sums(file_risks: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Compute ``RISK_SUM_COLUMNS`` per group. Results are additive across disjoint sets of files."""
    return file_risks.groupBy(*by).agg(
        count("*").alias("n_files"),
        F.sum("size_blocks").alias("total_blocks"),
        F.sum(probability.log_survival("risk")).alias("log_survival"),
        F.sum(probability.to_odds("risk")).alias("odds"),
    )


def add_error_rates(sums_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``exactly_one``, ``error_rate`` and ``within_target`` to each batch's risk sums."""
    joined_df = sums_df.join(batches.select("batch_id", "factor"), "batch_id", "left")
    p_exactly_one = probability.prob_exactly_one_from_sums("log_survival", "odds")
    error_rate = probability.error_rate(p_exactly_one, "total_blocks")
    return with_default_settings(joined_df).select(
        *sums_df.columns,
        p_exactly_one.alias("exactly_one"),
        error_rate.alias("error_rate"),
        probability.within_target(error_rate, "factor").alias("within_target"),
    )


def compute_disk_failure_probabilities(files: DataFrame, disks: DataFrame) -> DataFrame:
    """Compute the probabilities that none, exactly one or at least one of a batch's disks fails."""
    batch_disks = files.select("batch_id", "disk_id").distinct().join(disks, "disk_id")
    return batch_disks.groupBy("batch_id").agg(
        count("*").alias("n_disks"),
        count_if(col("score") == 1).alias("n_certain"),
        probability.none_prob("probability").alias("p_none"),
        probability.exactly_one_prob("probability").alias("p_exactly_one"),
        probability.any_prob("probability").alias("p_any"),
    )


def _enrich_disk_scores(disk_scores: DataFrame, models: DriveModels) -> DataFrame:
    disks = disk_scores.select(
        "disk_id", "drive_model", "score", has_failed().alias("is_error")
    )
    return models.with_probability(disks)
