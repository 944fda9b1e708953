"""Verification planning over two input streams: disk scores and the file write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from assayer.operators import planning, risk
from assayer.session import cached, run_concurrently
from assayer.sources.drive_models import DriveModels
from assayer.sources.sinks import scratch_tables
from assayer.streaming.disks import LatestDiskScores
from assayer.streaming.runner import Lookup, StreamingJob, current

_FILE_KEY = ("file_id", "batch_id")
_DETAIL_COLUMNS = ("disk_id", "size_blocks", "file_path")


class LiveVerification(StreamingJob):
    """Maintain each file's verification decision in ``plan``, regardless of arrival order.

    Each micro-batch replans the batches that have new files, files on a rescored disk, or a changed
    factor. A file whose disk has no score yet is marked ``unrated``, with a ``reason``, until the
    score arrives. The nested ``disks`` job stores the latest scores and quarantines invalid lines.

    A file is replanned many times, but its disk, size and path are immutable. They are stored once,
    in ``files``, and :meth:`work_list` joins them to the selected files.
    """

    source = "batch_files"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: Lookup[DriveModels],
        batches: Lookup[DataFrame],
    ) -> None:
        super().__init__(spark, output_dir)
        self._models, self._batches = models, batches
        self.disks = LatestDiskScores(spark, f"{output_dir}/disks", models)
        self.files = self.table("files", indexed_by="batch_id")
        self.plan = self.table("plan", "file_id")
        self._holdings = self.table("holdings", indexed_by="disk_id")
        self._factors = self.table("factors", "batch_id")

    @staticmethod
    def both(score_lines_df: DataFrame, write_log_df: DataFrame) -> DataFrame:
        """Union both sources into the job's input stream, so they share a single checkpoint."""
        files_df = write_log_df.select(*_FILE_KEY, *_DETAIL_COLUMNS).dropDuplicates(
            ["file_id"]
        )
        lines_df = score_lines_df.selectExpr("struct(*) AS line")
        return files_df.selectExpr("struct(*) AS file").unionByName(
            lines_df, allowMissingColumns=True
        )

    def work_list(self) -> DataFrame:
        """Return the files currently selected for verification, ranked by descending risk per batch."""
        df = (
            self.plan.read()
            .withColumn("selected", expr("status = 'selected'"))
            .drop(*_DETAIL_COLUMNS)
        )
        return planning.work_list(
            df.join(self.files.read().select("file_id", *_DETAIL_COLUMNS), "file_id")
        )

    def deliver(self, df: DataFrame, epoch_id: int) -> None:
        lines_df, files_df = (
            df.dropna(subset=column).select(f"{column}.*")
            for column in ("line", "file")
        )
        disk_batches_df = files_df.select("disk_id", "batch_id").dropna().distinct()
        run_concurrently(
            self.spark,
            lambda: self.disks.deliver(lines_df, epoch_id),
            lambda: self.files.append(files_df, epoch_id),
            lambda: self._holdings.append(disk_batches_df, epoch_id),
        )

        batches = current(self._batches)
        with scratch_tables(self.spark) as materialize:
            affected_files_df = self.files.read(
                keys=materialize(self._touched(batches, epoch_id))
            )
            disk_scores_df = self.disks.scores.read(
                keys=affected_files_df.select("disk_id").distinct()
            )
            disks_df = materialize(
                risk.calibrate_disks(disk_scores_df, current(self._models))
            )
            scored_df = risk.attach_scores(affected_files_df, disks_df)
            with cached(
                scored_df.select(
                    *_FILE_KEY, "size_blocks", "status", "risk", "is_error"
                )
            ) as risk_df:
                self.plan.upsert(_compute_decisions(risk_df, batches), epoch_id)
        applied_df = self.plan.read_version(epoch_id).select("batch_id", "factor")
        self._factors.upsert(applied_df.dropna().distinct(), epoch_id)

    def _touched(self, batches: DataFrame, epoch_id: int) -> DataFrame:
        rescored_df = self.disks.scores.read_version(epoch_id).select("disk_id")
        batch_ids_df = self.files.read_version(epoch_id).select("batch_id")
        batch_ids_df = batch_ids_df.union(
            self._holdings.read(keys=rescored_df).select("batch_id")
        )
        if self._factors.exists(before=epoch_id):
            applied_df = self._factors.read(before=epoch_id).withColumnRenamed(
                "factor", "applied"
            )
            settings_df = risk.with_default_settings(
                applied_df.join(batches, "batch_id", "left")
            )
            batch_ids_df = batch_ids_df.union(
                settings_df.filter("factor != applied").select("batch_id")
            )
        return batch_ids_df.distinct()


def _compute_decisions(scored_df: DataFrame, batches: DataFrame) -> DataFrame:
    planned_df = planning.plan_verification(
        risk.filter_ok(scored_df), batches
    ).selectExpr(
        *(*_FILE_KEY, "risk", "is_error", "factor", "risk_rank"),
        "if(selected, 'selected', 'skipped') AS status",
    )
    unrated_df = scored_df.filter(col("status") != risk.STATUS_OK)
    pending_df = unrated_df.selectExpr(
        *_FILE_KEY, "'unrated' AS status", "status AS reason"
    )
    return planned_df.unionByName(pending_df, allowMissingColumns=True)
