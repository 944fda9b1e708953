"""Calibration and evaluation of disk failure scores."""

from pyspark.sql import DataFrame, SparkSession

from assayer.operators import calibration, risk
from assayer.sources.drive_models import read_drive_models
from assayer.sources.tables import read_table


def read_calibrated_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all disks with their status and calibrated probability."""
    disk_scores = read_table(spark, data_dir, "disk_scores")
    return risk.calibrate_disks(disk_scores, read_drive_models(spark, data_dir))


def read_usable_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disks that have a valid score and a known drive model."""
    disk_scores = read_table(spark, data_dir, "disk_scores")
    return risk.usable_disks(disk_scores, read_drive_models(spark, data_dir))


def calibrated_disk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per disk, with its failure probability or the reason it has none.

    Classifiers are trained on rebalanced data, so a raw score overstates the failure probability by
    orders of magnitude. ``status`` is ``unknown_model``, ``bad_score`` or ``ok``.
    """
    disks = read_calibrated_disks(spark, data_dir)
    return disks.select("disk_id", "drive_model", "status", "probability")


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive model's reliability curve: observed and predicted rates in ten score bins.

    Use it to check how closely raw and calibrated scores match the actual failure rates.
    """
    return calibration.reliability_curve(read_usable_disks(spark, data_dir))


def score_capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve of each drive model's classifier, with one point per distinct score.

    Shows the false positive rate at each threshold. Disks with tied scores are flagged together.
    """
    return calibration.capture_curve(read_usable_disks(spark, data_dir))


def estimate_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive model's failure rate estimated from current scores, and its catalogue rate.

    A gap between the two means that the catalogue's counts are stale.
    """
    drive_models = read_drive_models(spark, data_dir)
    disks = risk.usable_disks(read_table(spark, data_dir, "disk_scores"), drive_models)
    return calibration.estimate_failure_rates(disks, drive_models)


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from score log odds to failure log odds for each drive model.

    Requires observed failures, but unlike calibration from the catalogue's counts it also corrects
    an overconfident or underconfident classifier.
    """
    return calibration.logistic_recalibration(read_usable_disks(spark, data_dir))
