"""Registry of streaming jobs by name, with the lookup tables that each job depends on."""

from functools import partial

from pyspark.sql import SparkSession

from assayer.plans.disks import read_calibrated_disks
from assayer.plans.forests import WINE_FOREST
from assayer.sources.drive_models import read_drive_models
from assayer.sources.tables import read_table
from assayer.streaming import disks, files, live, wines
from assayer.streaming.runner import StreamingJob

# Job name -> (job class, constructor inputs that follow the session and output directory).
JOBS = {
    "file_risks": (files.FileRisks, ["disks"]),
    "hourly_risk": (files.HourlyRisk, ["disks"]),
    "batch_error_rates": (files.BatchErrorRates, ["disks", "batches"]),
    "verification_report": (files.VerificationReports, ["disks", "batches"]),
    "early_verification": (files.EarlyVerification, ["disks", "batches"]),
    "live_verification": (live.LiveVerification, ["drive_models", "batches"]),
    "latest_disk_scores": (disks.LatestDiskScores, ["drive_models"]),
    "wine_scoring": (wines.WineScoring, ["linear_models", "tree_nodes"]),
    "daily_metrics": (wines.DailyMetrics, []),
    "ols_refresh": (wines.LeastSquaresRefresh, []),
    "forest_retraining": (wines.ForestRetraining, ["forest"]),
}


def create_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> StreamingJob:
    """Create the named job, with its checkpoint and output tables under ``output_dir``.

    Lookup tables are reloaded for every micro-batch, so the job picks up rows added while it runs.
    """
    job_class, inputs = JOBS[name]
    return job_class(
        spark, output_dir, *(_resolve_input(spark, data_dir, item) for item in inputs)
    )


def _resolve_input(spark: SparkSession, data_dir: str, name: str) -> object:
    match name:
        case "disks":
            return partial(read_calibrated_disks, spark, data_dir)
        case "drive_models":
            return partial(read_drive_models, spark, data_dir)
        case "forest":
            return WINE_FOREST
    return partial(read_table, spark, data_dir, name)
