"""Test streaming jobs on micro-batches of the edge-case tables, injecting one failure per job."""

import math
import os
import random
import shutil
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import date_trunc

from assayer import cli
from assayer.functions.clock import utc_day
from assayer.operators import evaluation, forest, stored_models
from assayer.plans import ingestion_sql, verification, verification_sql
from assayer.plans.disks import read_calibrated_disks
from assayer.plans.forests import WINE_FOREST
from assayer.session import session_settings, create_local_dataframe
from assayer.sources import tables
from assayer.sources.drive_models import read_drive_models
from assayer.sources.versioned import VersionedTable
from assayer.streaming import catalogue, disks, files, wines
from tests import awkward_tables, solvers
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    january_timestamp,
    collect_by_key,
    get_executed_plan,
    run_sql,
    write_rows,
)


@pytest.fixture
def feed(spark, awkward, tmp_path, monkeypatch):
    """Run a job over three micro-batches, failing after the second's first commit, then resuming."""

    def create_stream(name: str):
        table = pq.read_table(f"{awkward}/{name}.parquet")
        batch_size = math.ceil(table.num_rows / 3)
        (tmp_path / name).mkdir()
        for part in range(3):
            pq.write_table(
                table.slice(part * batch_size, batch_size),
                tmp_path / name / f"{part}.parquet",
            )
        return tables.stream_table(
            spark, f"{tmp_path}/{name}", name, files_per_delivery=1
        )

    def run_with_restart(job, *names: str):
        original_commit = VersionedTable._commit
        write_counter = count()
        stream = (
            job.both(*map(create_stream, names))
            if len(names) > 1
            else create_stream(*names)
        )

        def commit_and_fail_once(table, changes, kind, version):
            result = original_commit(table, changes, kind, version)
            if version == 1 and next(write_counter) == 0:
                raise RuntimeError("stopped")
            return result

        monkeypatch.setattr(VersionedTable, "_commit", commit_and_fail_once)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.catch_up(stream)
        job.catch_up(stream)
        return job

    return run_with_restart


@pytest.fixture
def on_files(spark, awkward, tmp_path, feed):
    def run(job_class, *static_tables: str):
        static_dfs = [tables.read_table(spark, awkward, name) for name in static_tables]
        job = job_class(
            spark, f"{tmp_path}/job", read_calibrated_disks(spark, awkward), *static_dfs
        )
        return feed(job, "batch_files")

    return run


def test_file_risks(spark, awkward, on_files):
    job = on_files(files.FileRisks)
    risks_df = job.risks.read()
    expected = verification.read_rated_files(spark, awkward, "written_at")
    assert_same_rows(risks_df, expected.select(*risks_df.columns))
    n_files = tables.read_files(spark, awkward).count()
    assert (
        len(collect_by_key(job.quarantine.read(), "file_id"))
        == n_files - risks_df.count()
    )


def test_micro_batch_uses_skew_join_for_hot_disk(spark, awkward, tmp_path):
    plans = []

    class FileRisksSpy(files.FileRisks):
        def deliver(self, batch_df, micro_batch_id):
            plans.append(get_executed_plan(self._score(batch_df)))

    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward}/batch_files.parquet", tmp_path / "inbox")
    job = FileRisksSpy(spark, f"{tmp_path}/job", read_calibrated_disks(spark, awkward))
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        job.catch_up(tables.stream_table(spark, f"{tmp_path}/inbox", "batch_files"))
    assert "SortMergeJoin(skew=true) [disk_id" in plans[0]


def test_batch_error_rates(awkward, on_files):
    rates_df = (
        on_files(files.BatchErrorRates, "batches")
        .rates.read()
        .drop("log_survival", "odds")
    )
    assert_same_rows(rates_df, run_sql(verification_sql.BATCH_ERROR_RATES, awkward))


def test_hourly_risk(spark, awkward, on_files):
    hourly_df = on_files(files.HourlyRisk).hours.read()
    rated_df = verification.read_rated_files(spark, awkward, "written_at").dropna(
        subset="written_at"
    )
    expected = rated_df.groupBy(date_trunc("hour", "written_at"), "drive_model").agg(
        F.count("*"), F.sum("size_blocks"), F.sum("risk"), F.max("risk")
    )
    assert_same_rows(hourly_df, expected.toDF(*hourly_df.columns))


def test_verification_reports(awkward, on_files):
    job = on_files(files.VerificationReports, "batches")
    report = run_sql(verification_sql.BATCH_VERIFICATION_REPORT, awkward)
    assert_same_rows(job.report.read(), report)
    plan = run_sql(verification_sql.VERIFICATION_PLAN, awkward)
    assert_same_rows(job.plan.read().select(*plan.column_names), plan)


def test_early_verification_meets_target_after_every_micro_batch(on_files):
    job = on_files(files.EarlyVerification, "batches")
    chosen_in = {
        key: row.chosen_in
        for key, row in collect_by_key(job.choices.read(), "file_id").items()
    }
    summary = collect_by_key(job.summary(), "batch_id")
    files_by_batch = defaultdict(list)
    for file in collect_by_key(job.files.read(), "file_id").values():
        files_by_batch[file.batch_id].append(file)
        assert chosen_in.get(file.file_id, math.inf) >= file.arrived_in

    for batch_id, batch_files in files_by_batch.items():
        row, last_micro_batch_id = summary[batch_id], max(
            file.arrived_in for file in batch_files
        )
        selections = [
            chosen_in[file.file_id] for file in batch_files if file.file_id in chosen_in
        ]
        assert (row.n_files, row.n_selected) == (len(batch_files), len(selections))
        assert row.n_early == sum(
            micro_batch_id < last_micro_batch_id for micro_batch_id in selections
        )
        if row.factor <= 0:
            assert not selections
            continue
        assert row.within_target
        for micro_batch_id in {file.arrived_in for file in batch_files}:
            written_files = [
                file for file in batch_files if file.arrived_in <= micro_batch_id
            ]
            unverified_risks = np.array(
                [
                    f.risk
                    for f in written_files
                    if chosen_in.get(f.file_id, 9) > micro_batch_id
                ]
            )
            error_prob = np.prod(1 - unverified_risks) * np.sum(
                unverified_risks / (1 - unverified_risks)
            )
            assert (
                error_prob / (8 * sum(file.size_blocks for file in written_files))
                <= 1.1e-15 / row.factor
            )
    assert 0 < sum(row.n_early for row in summary.values()) < len(chosen_in)
    assert len(chosen_in) < 0.6 * sum(map(len, files_by_batch.values()))


def test_cli_resumes_job_regardless_of_file_age(spark, awkward, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, modified_at in (
        ("first.parquet", january_timestamp(31)),
        ("old-copy.parquet", january_timestamp(1)),
    ):
        input_path = shutil.copy(
            f"{awkward}/batch_files.parquet", tmp_path / "inbox" / name
        )
        os.utime(input_path, (modified_at.timestamp(),) * 2)
        cli.main(
            [
                "follow",
                "batch_error_rates",
                f"{tmp_path}/inbox",
                awkward,
                f"{tmp_path}/job",
            ]
        )
    rates = VersionedTable(spark, f"{tmp_path}/job/rates", ["batch_id"])
    expected = run_sql(verification_sql.BATCH_ERROR_RATES, awkward)
    assert rates.read_version(1).isEmpty()
    assert_same_rows(rates.read().select(*expected.column_names), expected)


def test_latest_disk_scores(spark, awkward, tmp_path, feed):
    job = disks.LatestDiskScores(
        spark, f"{tmp_path}/job", read_drive_models(spark, awkward)
    )
    feed(job, "score_lines")
    expected = run_sql(f"WITH {ingestion_sql.SCORE_LINES} FROM latest", awkward)
    assert_same_rows(job.scores.read().select(*expected.column_names), expected)
    invalid = run_sql(
        f"FROM ({ingestion_sql.SCORE_FILE_INGEST}) WHERE status <> 'ok'", awkward
    )
    assert_same_rows(job.quarantine.read().select(*invalid.column_names), invalid)


def test_wine_scoring(spark, awkward, tmp_path, feed):
    models = [
        tables.read_table(spark, awkward, name)
        for name in ("linear_models", "tree_nodes")
    ]
    job = feed(wines.WineScoring(spark, f"{tmp_path}/job", *models), "wine_samples")
    complete_df = tables.read_complete_wines(spark, awkward)
    assert_same_rows(
        job.predictions.read(),
        stored_models.score_linear_and_forest(complete_df, *models),
    )
    n_incomplete = tables.read_wines(spark, awkward).count() - complete_df.count()
    assert len(collect_by_key(job.quarantine.read(), "sample_id")) == n_incomplete


def test_daily_metrics(spark, awkward, tmp_path, feed):
    job = feed(wines.DailyMetrics(spark, f"{tmp_path}/job"), "holdout_predictions")
    predictions_df = tables.read_predictions(spark, awkward).dropna(subset="scored_at")
    dated_df = predictions_df.withColumn("scored_on", utc_day("scored_at"))
    expected = evaluation.regression_metrics(
        dated_df, ["run_id", "scored_on"], "quality"
    )
    assert_same_rows(job.days.read(), expected.drop("mse"))


def test_least_squares_refresh(spark, awkward, tmp_path, feed):
    job = feed(wines.LeastSquaresRefresh(spark, f"{tmp_path}/job"), "wine_lines")
    valid_pdf = (
        run_sql(ingestion_sql.WINE_FILE_INGEST, awkward)
        .to_pandas()
        .query("status == 'ok'")
    )
    intercept, weights = solvers.ridge(
        valid_pdf[list(tables.MEASURES)].values, valid_pdf["quality"].values
    )

    coefficients = collect_by_key(job.coefficients.read(), "term")
    actual = [coefficients[term].weight for term in ("intercept", *tables.MEASURES)]
    assert actual == pytest.approx([intercept, *weights])
    row_counts = [
        job.coefficients.read_version(version).first().n for version in range(3)
    ]
    assert row_counts[0] < row_counts[1] < row_counts[2] == len(valid_pdf)


def test_retrained_forest_is_promoted_only_if_better(spark, tmp_path):
    rng, sample_ids = random.Random(0), count()

    def ingest_samples(day: int, size: int, quality_offset: int = 0) -> None:
        samples = (awkward_tables.generate_wine(rng) for _ in range(size))
        rows = [
            (
                next(sample_ids),
                1,
                "",
                january_timestamp(day),
                *x,
                quality + quality_offset,
            )
            for x, quality in samples
        ]
        write_rows(tmp_path / "inbox" / f"{day}.parquet", "wine_samples", rows)
        job.catch_up(tables.stream_table(spark, f"{tmp_path}/inbox", "wine_samples"))

    policy = wines.RetrainingPolicy(growth=0.5, min_recent=100)
    job = wines.ForestRetraining(
        spark, f"{tmp_path}/job", replace(WINE_FOREST, max_depth=5), policy
    )
    assert job.serving_model() is None
    ingest_samples(day=20, size=30)
    ingest_samples(day=25, size=1_000)
    # Late-arriving samples with deliberately wrong labels degrade the next candidate model.
    ingest_samples(day=1, size=1_000, quality_offset=3)
    # Too few new samples to trigger retraining.
    ingest_samples(day=26, size=300)

    decisions = sorted(job.decisions.read().collect())
    outcomes = [(row.promoted, row.serving_delivery) for row in decisions]
    assert outcomes == [(True, 0), (True, 1), (False, 1)]
    assert decisions[2].incumbent_rmse == pytest.approx(decisions[1].candidate_rmse)
    predictions_df = forest.predict(job.serving_model(), job.wines.read_version(1))
    assert evaluation.regression_metrics(predictions_df, [], "quality").first().r2 > 0.5


@pytest.mark.parametrize(
    ("min_recent", "expected"), [(10, 15 * 10 + 1), (250, 25 * 10 + 1), (900, 311)]
)
def test_single_future_timestamp_does_not_shift_recent_window(
    spark, tmp_path, min_recent, expected
):
    timestamps = [january_timestamp(day) for day in range(1, 32) for _ in range(10)] + [
        january_timestamp(1).replace(year=2026)
    ]
    holdout_df = create_local_dataframe(
        spark, [(ts,) for ts in timestamps], "tested_at timestamp"
    )
    policy = wines.RetrainingPolicy(recent=timedelta(days=13), min_recent=min_recent)
    job = wines.ForestRetraining(spark, str(tmp_path), WINE_FOREST, policy)
    assert job._recent_wines(holdout_df).count() == expected


@pytest.fixture
def add(tmp_path):
    """Seed one drive model and one batch, and return a function that appends rows atomically."""
    file_counter = count()

    def append_rows(name: str, *rows: tuple) -> None:
        staging_path = tmp_path / f"{name}.parquet" / ".new"
        write_rows(staging_path, name, rows)
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))

    append_rows("drive_models", ("M", 0, 10_000, 1, 2, 1))
    append_rows("batches", (1, "small", 2, january_timestamp(1)))
    return append_rows


def test_running_job_picks_up_new_disks_and_batches_without_rereading_old_batches(
    spark, tmp_path, add
):
    add("disk_scores", (1, "M", 0.1, 0, january_timestamp(1)))
    add("batch_files", (10, 1, 1, 50, None, None), (11, 1, 99, 50, None, None))
    job = catalogue.create_job(
        spark, "verification_report", str(tmp_path), f"{tmp_path}/job"
    )
    stream = tables.stream_table(
        spark, f"{tmp_path}/batch_files.parquet", "batch_files"
    )
    query = job.start(stream, every="100 milliseconds")
    try:
        query.processAllAvailable()
        for file in job.files.read().inputFiles():
            Path(file.removeprefix("file://")).write_text(
                "damaged on purpose, to fail any read"
            )
        add("disk_scores", (2, "M", 0.1, 1, january_timestamp(2)))
        add("batches", (2, "small", 100, january_timestamp(2)))
        add("batch_files", (20, 2, 2, 50, None, None))
        query.processAllAvailable()
    finally:
        query.stop()
    report_df = job.report.read().select("batch_id", "factor", "n_files", "n_caught")
    assert sorted(report_df.collect()) == [(1, 2, 1, 0), (2, 100, 1, 1)]
    assert job.quarantine.read().select("file_id", "status").collect() == [
        (11, "unknown_disk")
    ]


def test_live_verification_reflects_new_scores_files_and_settings(spark, tmp_path, add):
    def run_and_get_statuses() -> list[tuple]:
        scores_path, files_path = (
            f"{tmp_path}/{name}.parquet" for name in ("score_lines", "batch_files")
        )
        cli.main(
            [
                "follow",
                "live_verification",
                files_path,
                str(tmp_path),
                job.folder,
                "--scores",
                scores_path,
            ]
        )
        return [
            row[1:]
            for row in sorted(
                job.plan.read().select("file_id", "status", "reason").collect()
            )
        ]

    job = catalogue.create_job(
        spark, "live_verification", str(tmp_path), f"{tmp_path}/job"
    )
    selected = ("selected", None)
    skipped = ("skipped", None)
    add(
        "score_lines",
        (1, 1, "M.csv", january_timestamp(2), "a,b,0.99,0"),
        (2, 3, "M.csv", january_timestamp(2), "a,b,0.1,0"),
    )
    add(
        "batch_files", *((disk, disk, disk, 50, f"/{disk}", None) for disk in (1, 2, 3))
    )
    assert run_and_get_statuses() == [selected, ("unrated", "unknown_disk"), skipped]

    add(
        "score_lines",
        (3, 1, "M.csv", january_timestamp(3), "a,b,0.01,0"),
        (4, 2, "M.csv", january_timestamp(1), "a,b,0.9,1"),
    )
    add("batches", (3, "small", 100, january_timestamp(1)))
    assert run_and_get_statuses() == [skipped, selected, selected]
    assert sorted(row.file_path for row in job.work_list().collect()) == ["/2", "/3"]


def test_live_verification_stores_file_metadata_once(spark, tmp_path, add):
    add("score_lines", (1, 7, "M.csv", january_timestamp(2), "a,b,0.99,0"))
    add("batch_files", (5, 1, 7, 50, "/5", None))
    job = catalogue.create_job(
        spark, "live_verification", str(tmp_path), f"{tmp_path}/job"
    )
    inputs = (
        tables.read_table(spark, str(tmp_path), name)
        for name in ("score_lines", "batch_files")
    )
    job.deliver(job.both(*inputs), 0)
    assert not {"disk_id", "size_blocks", "file_path"} & set(job.plan.read().columns)
    assert job.work_list().collect() == [(5, 1, 1, 7, 50, "/5", False)]
