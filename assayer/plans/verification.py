"""File risks, batch error rates and read-back verification plans.

A file is *rated* if it has a positive size and its disk has a valid score and a known drive
model. Functions that write their result take an ``output`` folder, which defaults to a new work
folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when

from assayer.functions import probability
from assayer.functions.numeric import zero_below
from assayer.operators import planning, risk
from assayer.operators.sketches import approximate_distinct, approximate_quantiles
from assayer.plans.disks import read_calibrated_disks, read_usable_disks
from assayer.session import run_concurrently
from assayer.sources.drive_models import PRESETS, read_drive_models
from assayer.sources.score_lines import (
    get_latest_scores,
    merge_scores,
    parse_score_lines,
)
from assayer.sources.sinks import scratch_tables, materialize_table, write_table
from assayer.sources.storage import new_work_folder
from assayer.sources.tables import read_files, read_table
from assayer.sources.verification_store import WorkList, append_to_logs

SWEEP_FACTORS = (0, 1, 2, 10, 100)
BUDGET_PERCENTAGES = (5, 10, 25, 50)
RISK_LEVELS = (0.5, 0.9, 0.95, 0.99)

_NEGLIGIBLE_PROBABILITY = 1e-300
_RATIOS = ("io_overhead", "capture_rate")


def read_rated_files(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the rated files with their disk columns and computed risk."""
    files = read_files(spark, data_dir, *extra_columns)
    return risk.compute_file_risks(files, read_usable_disks(spark, data_dir))


def read_plan(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Rank the rated files and flag those to verify, using each batch's configured factor."""
    rated_files = read_rated_files(spark, data_dir, *extra_columns)
    return planning.plan_verification(
        rated_files, read_table(spark, data_dir, "batches")
    )


def read_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's settings with its plan's I/O cost and error capture metrics."""
    group_cols = ("batch_id", "factor", "file_class")
    return planning.verification_report(read_plan(spark, data_dir), group_cols)


def file_input_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count all write log rows by batch and validation status, and quarantine unrated files.

    A single pass keeps unrated files as individual rows and aggregates the rest, so only the
    quarantine partition (``quarantined=true``) and one row per batch are written.
    """
    columns = ["file_id", "batch_id", "disk_id", "size_blocks"]
    row_counts = read_table(spark, data_dir, "batch_files").groupBy(*columns).count()
    files = risk.attach_scores(row_counts, read_calibrated_disks(spark, data_dir))

    is_quarantined = col("status") != risk.STATUS_OK
    detail_cols = [
        when(is_quarantined, col(c)).alias(c) for c in columns if c != "batch_id"
    ]
    audit = files.groupBy("batch_id", "status", *detail_cols).agg(
        count("*").alias("n_files"),
        F.sum(col("count") - 1).alias("n_repeats"),
        risk.sum_positive_blocks().alias("total_blocks"),
    )
    path = output or new_work_folder(spark, "file-audit")
    written_df = write_table(
        audit.withColumn("quarantined", is_quarantined), path, ["quarantined"]
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_files", "n_repeats", "total_blocks")
    ]
    return written_df.groupBy("batch_id", "status").agg(*totals)


def file_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated file's risk with its disk's score, failure probability and error flag."""
    return read_rated_files(spark, data_dir).select(
        "file_id",
        "batch_id",
        "disk_id",
        "size_blocks",
        "score",
        "probability",
        "risk",
        "is_error",
    )


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size and number of files on failed disks, including unrated files.

    Configured batches with no files yet have zero totals.
    """
    return risk.batch_totals(
        read_files(spark, data_dir),
        read_table(spark, data_dir, "disk_scores"),
        read_table(spark, data_dir, "batches"),
    )


def batch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's bit error rate assuming no files are verified.

    ``within_target`` flags batches that can skip verification; it is null if that is disabled.
    """
    sums = risk.risk_sums(read_rated_files(spark, data_dir))
    rates = risk.add_error_rates(sums, read_table(spark, data_dir, "batches"))
    return rates.drop("log_survival", "odds")


def batch_disk_failure_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole-disk failure probabilities over each batch's distinct disks.

    Returns the probabilities of no failures, exactly one failure and at least one failure.
    """
    failure_probs = risk.compute_disk_failure_probabilities(
        read_table(spark, data_dir, "batch_files"), read_usable_disks(spark, data_dir)
    )
    prob_cols = ("p_none", "p_exactly_one", "p_any")
    return failure_probs.withColumns(
        {c: zero_below(c, _NEGLIGIBLE_PROBABILITY) for c in prob_cols}
    )


def residual_risk_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative blocks read and the residual error rate after each rated file.

    Files are ranked by descending risk within a batch. Each plan is a point on this tradeoff curve.
    """
    return planning.residual_risk(read_rated_files(spark, data_dir)).select(
        "file_id", "batch_id", "risk", "risk_rank", "read_blocks", "residual_rate"
    )


def verification_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rated file's risk, rank and selection flag as an audit record."""
    plan = read_plan(spark, data_dir).select(
        "file_id", "batch_id", "risk", "risk_rank", "selected"
    )
    return materialize_table(plan, "verification-plan", output)


def files_to_verify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the verification work list, overwriting any existing one.

    The list contains only the selected files, with their paths and read order within each batch.
    """
    work_list = WorkList(spark, output or new_work_folder(spark, "work-list"))
    work_list.replace(planning.work_list(read_plan(spark, data_dir, "file_path")))
    return work_list.read()


def batch_verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files selected, fraction of blocks read and errors caught for each batch."""
    return planning.verification_report(
        read_plan(spark, data_dir), ("batch_id", "factor")
    )


def verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean I/O overhead and capture rate by file class and factor, using stored scores."""
    return planning.summarize_batches(
        read_batch_results(spark, data_dir), ("file_class", "factor")
    )


def factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean batch I/O overhead and capture rate per file class for each of ``SWEEP_FACTORS``.

    Configured batch factors are ignored. Use this to tune the factor for a file class.
    """
    plans = planning.plan_at_factors(
        read_rated_files(spark, data_dir),
        read_table(spark, data_dir, "batches"),
        SWEEP_FACTORS,
    )
    reports = planning.verification_report(plans, ("batch_id", "factor", "file_class"))
    return planning.summarize_batches(reports, ("factor", "file_class"))


def preset_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each batch at the default factor, applying each built-in preset to all disks in turn.

    Differences between a batch's rows show its plan's sensitivity to the assumed failure rate.
    """
    scored = read_table(spark, data_dir, "disk_scores").filter(
        probability.is_probability("score")
    )
    calibrated = array(
        *(probability.calibrate("score", *counts) for counts in PRESETS.values())
    )
    disks = scored.select(
        "disk_id",
        risk.has_failed().alias("is_error"),
        posexplode(calibrated).alias("preset", "probability"),
    ).withColumn("preset", col("preset") + 1)

    group_cols = ("preset", "batch_id")
    plans = planning.plan_verification(
        risk.compute_file_risks(read_files(spark, data_dir), disks), by=group_cols
    )
    return planning.verification_report(plans, group_cols).select(
        *group_cols, "n_files", "n_selected", *_RATIOS
    )


def disk_reread_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the verification read load per disk. High-risk disks can become I/O hotspots."""
    return planning.disk_load(read_plan(spark, data_dir))


def budgeted_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of verifying files in descending risk order, per batch and I/O budget.

    Use this when the constraint is bandwidth rather than a target error rate.
    """
    plans = planning.plan_within_budgets(
        read_rated_files(spark, data_dir), BUDGET_PERCENTAGES
    )
    group_cols = ("batch_id", "budget_pct")
    report = planning.verification_report(
        plans, group_cols, planning.residual_error_rate().alias("residual_rate")
    )
    return report.select(*group_cols, "n_selected", "residual_rate", *_RATIOS)


def ordering_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each batch to its target error rate under three ordering policies: risk, disk and size.

    This compares risk ordering against the two simpler baselines.
    """
    plans = planning.plan_by_policies(
        read_rated_files(spark, data_dir), read_table(spark, data_dir, "batches")
    )
    group_cols = ("policy", "batch_id")
    return planning.verification_report(plans, group_cols).select(
        *group_cols, "n_selected", *_RATIOS
    )


def replan_after_rescore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored work list from the new score lines and return the added and dropped files.

    If ``output`` has no work list yet, it is first initialized from the stored scores.
    """
    models = read_drive_models(spark, data_dir)
    stored_scores = read_table(spark, data_dir, "disk_scores")
    files = read_files(spark, data_dir, "file_path")
    batches = read_table(spark, data_dir, "batches")
    work_list = WorkList(spark, output or new_work_folder(spark, "work-list"))

    def build_work_list(disk_scores: DataFrame) -> DataFrame:
        rated_files = risk.compute_file_risks(
            files, risk.usable_disks(disk_scores, models)
        )
        return planning.work_list(planning.plan_verification(rated_files, batches))

    def initialize_work_list() -> None:
        if not work_list.exists():
            work_list.replace(build_work_list(stored_scores))

    def replan() -> DataFrame:
        valid_lines = risk.filter_ok(
            parse_score_lines(read_table(spark, data_dir, "score_lines"), models)
        )
        return build_work_list(
            materialize(merge_scores(stored_scores, get_latest_scores(valid_lines)))
        )

    with scratch_tables(spark) as materialize:
        _, replanned_df = run_concurrently(spark, initialize_work_list, replan)
        changes = work_list.update_to(replanned_df)
    return changes.filter(col("change") != "moved").select(
        "file_id", "batch_id", "change"
    )


def log_batches(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Append results for batches not yet logged and return all log entries."""
    return append_to_logs(read_batch_results(spark, data_dir), output)


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four approximate file risk quantiles per drive model to identify high-risk models."""
    rated_files = read_rated_files(spark, data_dir)
    quantiles = approximate_quantiles(rated_files, ["drive_model"], "risk", RISK_LEVELS)
    return quantiles.selectExpr(
        "drive_model", "level", "n AS n_files", "quantile AS risk"
    )


def approx_verification_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's inclusive risk threshold for verification; null if no file needs it.

    Writers can apply the threshold to individual files without ranking them. It is conservative
    and may select slightly more files than necessary.
    """
    return planning.verification_cutoffs(
        read_rated_files(spark, data_dir), read_table(spark, data_dir, "batches")
    )


def approx_disks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct disk count and exact log row count per batch.

    The risk model assumes files are independent, which may not hold when the disk count is low.
    """
    per_batch = read_table(spark, data_dir, "batch_files").groupBy("batch_id")
    return per_batch.agg(
        count("*").alias("n_rows"), approximate_distinct("disk_id").alias("n_disks")
    )
