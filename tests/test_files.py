"""Tests for reading text files. All file contents are synthetic, and some are deliberately malformed."""

import pytest
from pyspark.sql.functions import col

from assayer.functions.numeric import finite_or_null
from assayer.plans import ingestion
from assayer.session import session_settings
from assayer.sources import delimited, raw_files
from assayer.sources.drive_models import read_drive_models
from assayer.sources.sinks import scratch_tables
from assayer.sources.tables import MEASURES, read_table, read_wines
from assayer.sources.wine_lines import ingest_wine_lines
from tests.support import assert_same_rows


def test_line_numbers_are_preserved_across_partitions_and_files(spark, tmp_path):
    files = {
        "a b+c.csv": [f"line {n}\r" for n in range(500)],
        "sub/z.csv": ["x", "", "y\rz"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ), scratch_tables(spark) as materialize:
        rows = sorted(
            raw_files.read_wine_files(spark, str(tmp_path), materialize).collect()
        )

    assert [row.line_id for row in rows] == list(range(1, 504))
    assert [row[1:] for row in rows] == [
        (f"file:{tmp_path}/{name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    text = '"fixed acidity";"note";"quality"\n7.4;süß;6\n7;;5\n'
    (tmp_path / "wines.csv").write_text(text, "utf-8")
    df = delimited.read_delimited(spark, str(tmp_path))
    assert df.dtypes == [
        ("fixed acidity", "double"),
        ("note", "string"),
        ("quality", "int"),
    ]
    assert df.collect() == [(7.4, "süß", 6), (7.0, None, 5)]


def test_wine_export_round_trips_exactly(spark, awkward, tmp_path):
    wines_df = read_wines(spark, awkward)
    delimited.write_wine_folder(wines_df, f"{tmp_path}/wines", rows_per_file=100)
    headers = [
        path.read_text().splitlines()[0] for path in tmp_path.glob("wines/*.csv")
    ]
    assert len(headers) >= 7 and len(set(headers)) == 1
    assert (
        headers[0].startswith('sample_id;"fixed acidity";') and ';"pH";' in headers[0]
    )

    expected_df = wines_df.select(
        "sample_id", *(finite_or_null(m).alias(m) for m in MEASURES), "quality"
    )
    assert_same_rows(
        delimited.read_wine_folder(spark, f"{tmp_path}/wines"), expected_df, tolerance=0
    )

    swapped_header = headers[0].replace('"density";"pH"', '"pH";"density"')
    (tmp_path / "wines" / "swapped.csv").write_text(f"{swapped_header}\n1{';1' * 12}\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_wine_folder(spark, f"{tmp_path}/wines").select(
            "sample_id"
        ).collect()


def test_drive_model_is_inferred_from_score_folder_name(spark, awkward, tmp_path):
    models = read_drive_models(spark, awkward)
    folder = tmp_path / "AB1X scores"
    listed_df = read_table(spark, awkward, "disk_scores").filter(models.is_listed())
    delimited.write_score_folders(listed_df, str(folder))

    actual_df = delimited.read_score_folders(spark, str(folder), models)
    expected_df = listed_df.withColumn("score", finite_or_null("score"))
    expected_df = expected_df.join(
        read_table(spark, awkward, "drive_models"), "drive_model"
    )
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns), tolerance=0)

    (folder / "ab1").mkdir()
    (folder / "ab1" / "scores.csv").write_text("1,x,0.5,0\n")
    with pytest.raises(Exception, match="no listed drive model is named in: ab1"):
        delimited.read_score_folders(spark, str(folder), models).collect()


def test_resumed_ingest_does_not_duplicate_lines(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "wine_lines")
    ingest_wine_lines(lines_df.filter(col("line_no") < 20), f"{tmp_path}/resumed")
    resumed = ingest_wine_lines(lines_df, f"{tmp_path}/resumed")
    assert_same_rows(
        resumed.lines, ingest_wine_lines(lines_df, f"{tmp_path}/at-once").lines
    )

    counts = resumed.counts()
    assert counts.keys() == {"ok", "blank", "header", "field_count", "bad_value"}
    assert spark.read.parquet(f"{tmp_path}/resumed/table=typed").count() == counts["ok"]
    quarantine_df = resumed.quarantine.select(*lines_df.columns)
    assert (
        quarantine_df.intersect(lines_df).count()
        == counts["field_count"] + counts["bad_value"]
    )


def test_disk_score_upsert_is_idempotent(spark, awkward, tmp_path):
    first_df = ingestion.disk_score_upsert(spark, awkward, str(tmp_path))
    second_df = ingestion.disk_score_upsert(spark, awkward, str(tmp_path))
    assert_same_rows(first_df.drop("action"), second_df.drop("action"), tolerance=0)
    assert {row.action for row in first_df.collect()} == {"inserted", "updated", "kept"}
    assert {row.action for row in second_df.collect()} == {"updated", "kept"}
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines/table=quarantine")
    assert {row.status for row in quarantine_df.collect()} == {
        "unknown_model",
        "bad_score",
    }
