"""Command-line interface for running jobs: ``python -m assayer JOB ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs import training
from assayer.jobs.forest_refresh import refresh_forests
from assayer.jobs.training_run import TrainingRun
from assayer.jobs.verification import plan_and_log
from assayer.session import get_session, create_local_dataframe
from assayer.sources.delimited import read_by_header
from assayer.sources.drive_models import DriveModels
from assayer.sources.raw_files import read_score_files, read_wine_files
from assayer.sources.sinks import scratch_tables
from assayer.sources.tables import (
    FILES_PER_TRIGGER,
    LABEL,
    SCHEMAS,
    read_with_table_schema,
    stream_table,
)
from assayer.streaming import catalogue
from assayer.streaming.live import LiveVerification

TRAINING_JOBS = {
    "elastic-net": training.train_elastic_net,
    "compare-linear": training.compare_linear_models,
    "tune-forest": training.tune_forest_depth,
    "explain-forest": training.explain_forest,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    args = _build_parser().parse_args(argv)
    spark = get_session(f"assayer {args.job}", args.master)
    print(args.run(spark, args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayer", description="Run a job.")
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    subparsers = parser.add_subparsers(dest="job", required=True)

    for name, job in TRAINING_JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        command.add_argument(
            "input", help="a lab file, a folder of them, or a .parquet of lines"
        )
        command.add_argument("output", help="a new folder for the results")
        command.add_argument(
            "--any-columns",
            action="store_true",
            help="find each file's columns by its header, text included; no line may be damaged",
        )
        command.add_argument(
            "--label", default=LABEL, help="with --any-columns: what to predict"
        )
        command.add_argument(
            "--id", help="with --any-columns: the column that identifies a row"
        )
        command.set_defaults(run=_run_train)

    command = subparsers.add_parser("verify", help=plan_and_log.__doc__.splitlines()[0])
    command.add_argument(
        "scores", help="a score file, a folder of them, or a .parquet of lines"
    )
    command.add_argument("write_log", help="the written files, as Parquet")
    command.add_argument(
        "output", help="the folder that keeps the work list and the logs"
    )
    command.add_argument("--batches", help="the batches' settings, as Parquet")
    command.add_argument(
        "--drive-models", help="the catalogue, as Parquet; by default the presets"
    )
    command.add_argument(
        "--factor", type=int, help="one factor for all batches; 0 reads nothing"
    )
    command.add_argument(
        "--file-class", help="one file class for all batches, to name their logs"
    )
    command.add_argument(
        "--first-disk",
        nargs=2,
        action="append",
        default=[],
        metavar=("MODEL", "ID"),
        help="the disk that the first line of a drive model's score files stands for; by default 0",
    )
    command.set_defaults(run=_run_verify)

    command = subparsers.add_parser(
        "refresh-forests", help=refresh_forests.__doc__.splitlines()[0]
    )
    command.add_argument("samples", help="the wine samples, as Parquet")
    command.add_argument("forests", help="the stored forests' nodes, as Parquet")
    command.add_argument(
        "output", help="a new folder for the refreshed forests and the scores"
    )
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser("follow", help="Start or resume a streaming job.")
    command.add_argument("name", choices=catalogue.JOBS)
    command.add_argument(
        "inbox", help="the folder into which Parquet files are delivered"
    )
    command.add_argument("tables", help="the folder of the stored tables")
    command.add_argument(
        "output", help="the folder that keeps the checkpoint and the results"
    )
    command.add_argument(
        "--scores", help="for live_verification: the inbox of the score lines"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-delivery", type=int, help="take at most this many at once"
    )
    command.set_defaults(run=_run_follow, files_per_delivery=FILES_PER_TRIGGER)
    return parser


def _run_train(spark: SparkSession, args: argparse.Namespace) -> str:
    if args.any_columns:
        input_df = read_by_header(spark, args.input)
        run = TrainingRun.from_columns(input_df, args.output, args.label, args.id)
    else:
        with scratch_tables(spark) as materialize:
            lines = _read_if_parquet(spark, args.input, "wine_lines")
            lines = lines or read_wine_files(spark, args.input, materialize)
            run = TrainingRun.from_lines(lines, args.output)
    return TRAINING_JOBS[args.job](run).report


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> str:
    batches = create_local_dataframe(spark, [], SCHEMAS["batches"])
    if args.batches:
        batches = read_with_table_schema(spark, args.batches, "batches")
    models = DriveModels.presets()
    if args.drive_models:
        models = DriveModels.from_table(
            read_with_table_schema(spark, args.drive_models, "drive_models")
        )
    write_log = read_with_table_schema(spark, args.write_log, "batch_files")
    first_disk_ids = {model: int(disk_id) for model, disk_id in args.first_disk}
    overrides = {"factor": args.factor, "file_class": args.file_class}
    with scratch_tables(spark) as materialize:
        lines = _read_if_parquet(spark, args.scores, "score_lines")
        lines = lines or read_score_files(
            spark, args.scores, materialize, models, first_disk_ids
        )
        return plan_and_log(
            lines, write_log, batches, models, args.output, **overrides
        ).report


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> str:
    samples = read_with_table_schema(spark, args.samples, "wine_samples")
    stored_nodes = read_with_table_schema(spark, args.forests, "tree_nodes")
    return refresh_forests(samples, stored_nodes, args.output).report


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> str:
    job = catalogue.create_job(spark, args.name, args.tables, args.output)
    stream = stream_table(spark, args.inbox, job.source, args.files_per_delivery)
    if isinstance(job, LiveVerification):
        if not args.scores:
            raise SystemExit("live_verification needs --scores")
        scores = stream_table(
            spark, args.scores, "score_lines", args.files_per_delivery
        )
        stream = job.both(scores, stream)
    job.start(stream, args.every).awaitTermination()
    return f"{args.output} is up to date with {args.inbox}"


def _read_if_parquet(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame | None:
    return (
        read_with_table_schema(spark, path, table_name)
        if path.rstrip("/").endswith(".parquet")
        else None
    )
