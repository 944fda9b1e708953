"""Streaming jobs that consume the file write log.

``disks`` is the calibrated disk lookup table (see :func:`assayer.operators.risk.calibrate_disks`).
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from assayer.functions.clock import utc_hour
from assayer.functions.probability import within_target
from assayer.operators import planning, risk
from assayer.session import cached, run_concurrently
from assayer.sources.sinks import scratch_tables
from assayer.streaming.runner import Lookup, StreamingJob, current, upsert_aggregates

_FILE_COLUMNS = ("file_id", "batch_id", "disk_id", "size_blocks", "written_at")
_RATED_FILE_COLUMNS = ("file_id", "batch_id", "size_blocks", "risk", "is_error")

TableLookup = Lookup[DataFrame]


class _FileJob(StreamingJob):
    """Base job that deduplicates files, rates their risk and appends unrated ones to ``quarantine``."""

    source = "batch_files"

    def __init__(
        self, spark: SparkSession, output_dir: str, disks: TableLookup
    ) -> None:
        super().__init__(spark, output_dir)
        self._disks = disks
        self.quarantine = self.table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_FILE_COLUMNS).dropDuplicates(["file_id"])

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        with cached(self._score(df)) as scored_df:
            unrated_df = scored_df.filter(col("status") != risk.STATUS_OK).select(
                *_FILE_COLUMNS, "status"
            )
            run_concurrently(
                self.spark,
                lambda: self._take(risk.filter_ok(scored_df), epoch_id),
                lambda: self.quarantine.append(unrated_df, epoch_id),
            )

    def _score(self, files_df: DataFrame) -> DataFrame:
        scored_df = risk.attach_scores(files_df, current(self._disks))
        return scored_df.select(
            *_FILE_COLUMNS, "drive_model", "is_error", "status", "risk"
        )

    @abstractmethod
    def _take(self, rated_df: DataFrame, epoch_id: int) -> None:
        """Update the job's output tables with the rated files of one micro-batch."""


class FileRisks(_FileJob):
    """Append each rated file to ``risks`` exactly once."""

    def __init__(
        self, spark: SparkSession, output_dir: str, disks: TableLookup
    ) -> None:
        super().__init__(spark, output_dir, disks)
        self.risks = self.table("risks")

    def _take(self, rated_df: DataFrame, epoch_id: int) -> None:
        self.risks.append(rated_df.select(*_FILE_COLUMNS, "risk"), epoch_id)


class BatchErrorRates(_FileJob):
    """Incrementally update each batch's per-bit error rate in ``rates`` using running sums."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        disks: TableLookup,
        batches: TableLookup,
    ) -> None:
        super().__init__(spark, output_dir, disks)
        self._batches = batches
        self.rates = self.table("rates", "batch_id")

    def _take(self, rated_df: DataFrame, epoch_id: int) -> None:
        def compute_rates(partial_df: DataFrame) -> DataFrame:
            sums_df = partial_df.groupBy("batch_id").agg(
                *(F.sum(c).alias(c) for c in risk.RISK_SUM_COLUMNS)
            )
            return risk.add_error_rates(sums_df, current(self._batches))

        upsert_aggregates(self.rates, risk.risk_sums(rated_df), compute_rates, epoch_id)


class HourlyRisk(_FileJob):
    """Aggregate write volume and expected errors by hour and drive model into ``hours``."""

    _KEY = ("hour_start", "drive_model")

    def __init__(
        self, spark: SparkSession, output_dir: str, disks: TableLookup
    ) -> None:
        super().__init__(spark, output_dir, disks)
        self.hours = self.table("hours", *self._KEY)

    def _take(self, rated_df: DataFrame, epoch_id: int) -> None:
        per_file_df = rated_df.filter(col("written_at").isNotNull()).select(
            utc_hour("written_at").alias("hour_start"),
            "drive_model",
            lit(1).alias("n_files"),
            col("size_blocks").alias("total_blocks"),
            col("risk").alias("expected_errors"),
            col("risk").alias("max_risk"),
        )
        upsert_aggregates(self.hours, self._add_up(per_file_df), self._add_up, epoch_id)

    def _add_up(self, partial_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("n_files", "total_blocks", "expected_errors")
        ]
        return partial_df.groupBy(*self._KEY).agg(
            *sums, F.max("max_risk").alias("max_risk")
        )


class _PlanningJob(_FileJob):
    """Base job that accumulates rated files in ``files``, to plan each batch over its files to date."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        disks: TableLookup,
        batches: TableLookup,
    ) -> None:
        super().__init__(spark, output_dir, disks)
        self._batches = batches
        self.files = self.table("files", indexed_by="batch_id")

    def _take(self, rated_df: DataFrame, epoch_id: int) -> None:
        self.files.append(
            rated_df.select(*_RATED_FILE_COLUMNS, lit(epoch_id).alias("arrived_in")),
            epoch_id,
        )
        with scratch_tables(self.spark) as materialize:
            # Materializing the IDs gives Spark size statistics, so it can broadcast a small table.
            batch_ids_df = materialize(
                self.files.read_version(epoch_id).select("batch_id").distinct()
            )
            self._replan(batch_ids_df, epoch_id)

    @abstractmethod
    def _replan(self, batch_ids_df: DataFrame, epoch_id: int) -> None:
        """Replan the batches affected by a micro-batch, reading only the directories that contain them."""


class VerificationReports(_PlanningJob):
    """Replan every batch affected by a micro-batch and upsert the results into ``plan`` and ``report``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        disks: TableLookup,
        batches: TableLookup,
    ) -> None:
        super().__init__(spark, output_dir, disks, batches)
        self.plan = self.table("plan", "file_id")
        self.report = self.table("report", "batch_id")

    def _replan(self, batch_ids_df: DataFrame, epoch_id: int) -> None:
        files_df = self.files.read(keys=batch_ids_df)
        plan_df = planning.plan_verification(files_df, current(self._batches))
        self.plan.upsert(
            plan_df.select(*_RATED_FILE_COLUMNS, "factor", "risk_rank", "selected"),
            epoch_id,
        )
        stored_plan_df = self.plan.read_version(epoch_id)
        self.report.upsert(
            planning.verification_report(stored_plan_df, ("batch_id", "factor")),
            epoch_id,
        )


class EarlyVerification(_PlanningJob):
    """Append high-risk files to ``choices`` while their batch is still being written.

    After each micro-batch, the job selects the fewest additional files, in descending risk order,
    that bring each partial batch within its target. A batch therefore meets its target whenever it
    ends. The trade-off is that selections are final, and some would have been unnecessary had the
    complete batch been known.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        disks: TableLookup,
        batches: TableLookup,
    ) -> None:
        super().__init__(spark, output_dir, disks, batches)
        self.choices = self.table("choices", indexed_by="batch_id")

    def _replan(self, batch_ids_df: DataFrame, epoch_id: int) -> None:
        files_df = self.files.read(keys=batch_ids_df)
        if self.choices.exists(before=epoch_id):
            # Previously selected files still count toward the batch size but add no residual risk.
            previous_df = self.choices.read(epoch_id, batch_ids_df).select(
                "file_id", "chosen_in"
            )
            residual_risk = when(col("chosen_in").isNull(), col("risk")).otherwise(0.0)
            files_df = files_df.join(previous_df, "file_id", "left").withColumn(
                "risk", residual_risk
            )
        selected_df = planning.plan_verification(
            files_df, current(self._batches)
        ).filter("selected")
        chosen_in = lit(epoch_id).alias("chosen_in")
        self.choices.append(
            selected_df.select("file_id", "batch_id", "risk", chosen_in), epoch_id
        )

    def summary(self) -> DataFrame:
        """Return the cost and effectiveness of verification for each batch.

        ``n_early`` counts the files selected before the batch's last files arrived.
        """
        choices_df = self.choices.read().select("file_id", "chosen_in")
        files_df = self.files.read().join(choices_df, "file_id", "left")
        report_df = planning.verification_report(
            files_df.withColumn("selected", col("chosen_in").isNotNull()),
            planning.BATCH_KEY,
            planning.residual_error_rate().alias("residual_rate"),
            F.max("arrived_in").alias("last_arrival"),
        )
        epoch_counts_df = self.choices.read().groupBy("batch_id", "chosen_in").count()
        timing_df = epoch_counts_df.groupBy("batch_id").agg(
            F.sum("count").alias("n_chosen"),
            F.max(struct("chosen_in", "count")).alias("last"),
        )
        joined_df = report_df.join(timing_df, "batch_id", "left").join(
            current(self._batches).select("batch_id", "factor"), "batch_id", "left"
        )
        n_early_sql = (
            "coalesce(n_chosen - if(last.chosen_in = last_arrival, last.count, 0), 0)"
        )
        return risk.with_default_settings(joined_df).select(
            "batch_id",
            "factor",
            "n_files",
            "n_selected",
            expr(n_early_sql).alias("n_early"),
            "io_overhead",
            "capture_rate",
            "residual_rate",
            within_target("residual_rate", "factor").alias("within_target"),
        )
