import math
import random
from functools import partial

import numpy as np
import pytest

from assayer import cli
from assayer.operators.splits import random_split
from assayer.plans import ingestion_sql
from assayer.sources.drive_models import DriveModels
from assayer.sources.raw_files import read_score_files
from assayer.sources.sinks import scratch_tables
from assayer.sources.storage import Folder, get_shared_folder
from assayer.sources.tables import MEASURES, read_table
from assayer.sources.verification_store import WorkList
from assayer.sources.versioned import VersionedTable
from tests import awkward_tables
from tests.support import data_dir, run_sql, write_rows


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def good_lines(folder) -> tuple[np.ndarray, np.ndarray]:
    sql = (
        f"FROM ({ingestion_sql.WINE_FILE_INGEST}) WHERE status = 'ok' ORDER BY line_id"
    )
    pdf = run_sql(sql, folder).to_pandas()
    return pdf[list(MEASURES)].to_numpy(), pdf["quality"].to_numpy(float)


def test_cli_trains_on_lab_file(spark, tmp_path, capsys):
    # Synthetic lab results; the last line is deliberately malformed.
    rng = random.Random(0)
    wines = (awkward_tables.generate_wine(rng) for _ in range(200))
    lines = [";".join(map(str, [*measures, quality])) for measures, quality in wines]
    (tmp_path / "lab.csv").write_text(
        "\n".join([awkward_tables.HEADER, *lines, "7;NA"])
    )

    cli.main(["compare-linear", f"{tmp_path}/lab.csv", f"{tmp_path}/out"])
    stdout = capsys.readouterr().out
    assert (
        "Lines: 1 field_count, 1 header, 200 ok" in stdout
        and "Best lasso alpha" in stdout
    )
    assert stdout == (tmp_path / "out" / "report.txt").read_text()


def test_cli_infers_columns_from_header(spark, tmp_path, capsys):
    lines = [f"{n % 7};{3 + n % 5};{n % 5 / 2}" for n in range(120)]
    (tmp_path / "lab.csv").write_text(
        "\n".join(['"weight";"quality";"free SO2"', *lines, "1;5;"])
    )

    cli.main(
        ["explain-forest", "--any-columns", f"{tmp_path}/lab.csv", f"{tmp_path}/out"]
    )
    stdout = capsys.readouterr().out
    assert "Lines: 1 incomplete, 120 ok" in stdout and "Accuracy: 100.0%" in stdout
    importances_df = spark.read.parquet(f"{tmp_path}/out/importances").select(
        "feature", "rounded"
    )
    assert dict(importances_df.collect()) == {"free SO2": 1.0, "weight": 0.0}


def test_cli_plans_verification_from_score_file_with_preset(spark, tmp_path, capsys):
    # Synthetic scores: disk 0 is healthy, and disk 1 is high-risk and has failed.
    (tmp_path / "ST4000DM000.csv").write_text("a,b,0.01,0\na,b,0.99,1\n")
    files = [(10, 1, 0, 300, "/sound", None), (11, 1, 1, 100, "/weak", None)]
    write_rows(tmp_path / "log.parquet", "batch_files", files)

    paths = [f"{tmp_path}/{name}" for name in ("ST4000DM000.csv", "log.parquet", "out")]
    cli.main(["verify", *paths])
    assert capsys.readouterr().out.split()[-5:] == ["small", "2", "1", "0.25", "1.0"]
    assert (
        WorkList(spark, f"{tmp_path}/out/work_list").read().first().file_path == "/weak"
    )

    cli.main(
        [
            "verify",
            *paths[:2],
            f"{tmp_path}/off",
            "--factor",
            "0",
            "--file-class",
            "large",
        ]
    )
    assert capsys.readouterr().out.split()[-5:] == ["large", "0", "1", "0.0", "0.0"]
    assert (tmp_path / "off" / "logs" / "log=normal_large").is_dir()


def test_cli_writes_separate_log_and_summary_per_factor(spark, tmp_path, capsys):
    # Synthetic scores: disk 0 is healthy, and disk 1 is high-risk and has failed.
    (tmp_path / "ST4000DM000.csv").write_text("a,b,0.01,0\na,b,0.99,1\n")
    files = [(10, 1, 0, 300, "/sound", None), (11, 1, 1, 100, "/weak", None)]
    write_rows(tmp_path / "log.parquet", "batch_files", files)
    paths = [f"{tmp_path}/{name}" for name in ("ST4000DM000.csv", "log.parquet", "out")]
    shared_folder = Folder(spark, get_shared_folder(spark))
    shared_paths_before = shared_folder.glob("assayer/*/*")

    for factor, ratios in [
        ("0", ["0.0", "0.0"]),
        ("10", ["0.25", "1.0"]),
        ("10", ["0.25", "1.0"]),
    ]:
        cli.main(["verify", *paths, "--factor", factor])
        assert capsys.readouterr().out.splitlines()[-1].split() == [
            "small",
            factor,
            "1",
            *ratios,
        ]
        assert VersionedTable(spark, f"{tmp_path}/out/summary").read().count() == 1
    log_rows = (
        spark.read.parquet(f"{tmp_path}/out/logs")
        .select("log_name", "batch_id")
        .collect()
    )
    assert sorted(log_rows) == [("normal_small", 1), ("probabilistic_10_small", 1)]
    assert shared_folder.glob("assayer/*/*") == shared_paths_before


def test_disk_ids_must_be_unique_across_drive_models(spark, tmp_path):
    # The scores are synthetic.
    (tmp_path / "ST4000DM000.csv").write_text("a,b,0.01,0\na,b,0.99,1\n")
    (tmp_path / "ST12000NM0007.csv").write_text("a,b,0.02,0\na,b,0.03,0\n")
    with scratch_tables(spark) as materialize:
        read_scores = partial(
            read_score_files, spark, str(tmp_path), materialize, DriveModels.presets()
        )
        with pytest.raises(ValueError, match="both claim disk 0"):
            read_scores()
        lines_by_disk = dict(
            read_scores({"ST12000NM0007": 100}).select("disk_id", "raw_line").collect()
        )
    assert lines_by_disk == {
        0: "a,b,0.01,0",
        1: "a,b,0.99,1",
        100: "a,b,0.02,0",
        101: "a,b,0.03,0",
    }
