"""Verification job that builds work lists and logs from raw score lines and the write log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from assayer.jobs.report import JobResult, describe_counts, describe_rows, finish
from assayer.operators import planning, risk
from assayer.session import cached, run_concurrently
from assayer.sources.drive_models import DriveModels
from assayer.sources.score_lines import get_latest_scores, parse_score_lines
from assayer.sources.sinks import scratch_tables
from assayer.sources.tables import deduplicate_files
from assayer.sources.verification_store import WorkList, append_to_logs
from assayer.sources.versioned import VersionedTable

_DECISION = ("is_error", "factor", "file_class", "risk_rank", "selected")


def plan_and_log(
    score_lines: DataFrame,
    write_log: DataFrame,
    batches: DataFrame,
    models: DriveModels,
    output: str,
    factor: int | None = None,
    file_class: str | None = None,
) -> JobResult:
    """Select the files to verify in each batch, and report mean cost and errors detected.

    Uses the latest valid score line for each disk. ``factor`` and ``file_class``, if given,
    override the per-batch settings.

    Under ``output``, the tables ``work_list``, ``summary``, ``invalid_lines`` and ``unrated_files``
    are replaced on each run. ``logs`` contains one append-only log per mode, factor and file class,
    with one entry per batch. Logging is idempotent: a rerun only appends missing entries.
    """
    spark = write_log.sparkSession
    files = deduplicate_files(write_log, "file_path")

    def publish(df: DataFrame, table_name: str) -> DataFrame:
        table = VersionedTable(spark, f"{output}/{table_name}")
        return table.read_version(table.replace(df))

    def quarantine_rows(
        df: DataFrame, columns: list[str], table_name: str
    ) -> dict[str, int]:
        quarantined = publish(
            df.filter(col("status") != risk.STATUS_OK).select(*columns, "status"),
            table_name,
        )
        return dict(sorted(quarantined.groupBy("status").count().collect()))

    def build_and_publish_plan(rated_files: DataFrame) -> DataFrame:
        plan = planning.plan_verification(rated_files, batches, factor)
        if file_class is not None:
            plan = plan.withColumn("file_class", lit(file_class))
        plan = plan.withColumn("file_path", when(col("selected"), col("file_path")))
        plan = materialize(plan.select(*files.columns, *_DECISION))
        report, _ = run_concurrently(
            spark,
            lambda: materialize(
                planning.verification_report(plan, ("batch_id", "factor", "file_class"))
            ),
            lambda: WorkList(spark, f"{output}/work_list").replace(
                planning.work_list(plan)
            ),
        )
        mean_metrics = planning.summarize_batches(
            report, ("file_class", "factor")
        ).drop("n_selected")
        # Log a batch only after its files have been committed to the work list.
        return run_concurrently(
            spark,
            lambda: publish(mean_metrics, "summary"),
            lambda: append_to_logs(report, f"{output}/logs"),
        )[0]

    with scratch_tables(spark) as materialize, cached(
        parse_score_lines(score_lines, models)
    ) as parsed_lines:
        disk_scores = materialize(
            risk.calibrate_disks(
                get_latest_scores(risk.filter_ok(parsed_lines)), models
            )
        )
        scored_files = risk.attach_scores(files, disk_scores)
        scored_files = materialize(
            scored_files.select(*files.columns, "status", "risk", "is_error")
        )
        summary, invalid_counts, unrated_counts = run_concurrently(
            spark,
            lambda: build_and_publish_plan(risk.filter_ok(scored_files)),
            lambda: quarantine_rows(parsed_lines, score_lines.columns, "invalid_lines"),
            lambda: quarantine_rows(scored_files, files.columns, "unrated_files"),
        )

    return finish(
        summary,
        describe_counts("Invalid score lines", invalid_counts),
        describe_counts("Unrated files", unrated_counts),
        describe_rows(
            "Means over this run's batches", summary.orderBy("file_class", "factor")
        ),
    )
