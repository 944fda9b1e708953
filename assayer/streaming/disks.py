"""Streaming job that ingests raw disk score lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.operators.risk import STATUS_OK, filter_ok
from assayer.session import run_concurrently
from assayer.sources.drive_models import DriveModels
from assayer.sources.score_lines import get_latest_scores, parse_score_lines
from assayer.streaming.runner import Lookup, StreamingJob, current, upsert_aggregates


class LatestDiskScores(StreamingJob):
    """Upsert each disk's latest valid score, calibrated, into ``scores``; ``quarantine`` invalid lines."""

    source = "score_lines"

    def __init__(
        self, spark: SparkSession, output_dir: str, models: Lookup[DriveModels]
    ) -> None:
        super().__init__(spark, output_dir)
        self._models = models
        self.scores = self.table("scores", "disk_id")
        self.quarantine = self.table("quarantine")

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        models = current(self._models)
        df = parse_score_lines(df, models)

        def merge_scores(scores_df: DataFrame) -> DataFrame:
            return models.with_probability(get_latest_scores(scores_df))

        run_concurrently(
            self.spark,
            lambda: upsert_aggregates(
                self.scores, get_latest_scores(filter_ok(df)), merge_scores, epoch_id
            ),
            lambda: self.quarantine.append(
                df.filter(col("status") != STATUS_OK), epoch_id
            ),
        )
