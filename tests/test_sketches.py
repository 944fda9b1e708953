import numpy as np
import pytest

from assayer.operators import sketches
from assayer.plans import (
    preparation,
    scoring,
    scoring_sql,
    verification,
    verification_sql,
)
from assayer.session import create_local_dataframe
from assayer.sources.tables import MEASURES
from tests.support import assert_same_rows, collect_by_key, data_dir, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_dir(request.param)


def assert_is_quantile(
    estimate: float, values, level: float, relative_error: float
) -> None:
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimate) + 1
    max_rank = np.searchsorted(values, estimate, "right")
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank, "the answer is not one of the values"
    assert min_rank - tolerance <= level * len(values) <= max_rank + tolerance


def test_risk_quantiles(spark, folder):
    files = run_sql(
        f"WITH {verification_sql.RATED} SELECT drive_model, risk FROM rated", folder
    )
    risks = dict(list(files.to_pandas().groupby("drive_model")["risk"]))
    rows = verification.approx_risk_quantiles(spark, folder).collect()
    assert len(rows) == len(risks) * len(verification.RISK_LEVELS)
    for row in rows:
        assert row.n_files == len(risks[row.drive_model])
        assert_is_quantile(row.risk, risks[row.drive_model], row.level, 0.001)


def test_error_quantiles(spark, folder):
    predictions = run_sql(
        f"WITH {scoring_sql.PREDICTIONS} FROM used", folder
    ).to_pandas()
    errors = dict(list(predictions["error"].abs().groupby(predictions["run_id"])))
    rows = collect_by_key(scoring.approx_error_quantiles(spark, folder), "run_id")
    assert {run: row.n for run, row in rows.items()} == {
        run: len(e) for run, e in errors.items()
    }
    for run, row in rows.items():
        for name, level in scoring.ERROR_LEVELS.items():
            assert_is_quantile(row[name], errors[run], level, 0.002)


def test_split_candidates(spark, folder):
    wines = run_sql("SELECT DISTINCT * FROM wine_samples", folder).to_pandas()
    rows = collect_by_key(
        preparation.approx_split_candidates(spark, folder), "feature", "cut_no"
    )
    assert rows.keys() == {
        (feature, cut_no) for feature in MEASURES for cut_no in range(1, 32)
    }
    for (feature, cut_no), row in rows.items():
        values = wines[feature][np.isfinite(wines[feature])]
        assert row.n == len(values)
        assert_is_quantile(row.threshold, values, cut_no / 32, 0.001)


def test_disks_per_batch(spark, folder):
    sql = "SELECT batch_id, count(*), count(DISTINCT disk_id) FROM batch_files GROUP BY batch_id"
    exact_counts = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    rows = collect_by_key(
        verification.approx_disks_per_batch(spark, folder), "batch_id"
    )
    assert len(rows) == len(exact_counts)
    for batch_id, n_rows, n_disks in exact_counts:
        assert rows[batch_id].n_rows == n_rows
        assert abs(rows[batch_id].n_disks - n_disks) <= 0.05 * n_disks


def test_approximate_distinct_ignores_row_order_and_duplicates(spark):
    base_df = spark.range(0, 60_000, 1, 1).selectExpr("id % 20 AS team", "id")
    inputs = (base_df, base_df.union(base_df.where("id < 9000")).repartition(7))
    assert_same_rows(
        *(df.groupBy("team").agg(sketches.approximate_distinct("id")) for df in inputs)
    )


def test_approximate_distinct_is_zero_for_all_null_keys(spark):
    df = create_local_dataframe(spark, [(None,), (None,)], "key bigint")
    assert df.agg(sketches.approximate_distinct("key")).first()[0] == 0


def test_bootstrap_intervals_match_row_level_resampling(spark):
    rng = np.random.default_rng(0)
    errors = {
        "normal": rng.normal(0, 0.7, 400),
        "heavy tails": rng.standard_t(2, 150),
        "one outlier": np.append(rng.normal(0, 0.5, 120), 500.0),
        "two close outliers": np.append(rng.normal(0, 0.5, 120), [33.0, 44.0]),
        "narrow": rng.uniform(1.01, 1.02, 100),
        "mostly exact": np.append(np.zeros(95), [1.0, 1.0, 1.0, 2.0, 1.0]),
        "one row": np.array([0.3]),
        "all equal": np.full(200, 0.7),
    }
    rows = [(run, 0, float(error)) for run in errors for error in errors[run]]
    df = create_local_dataframe(spark, rows, "run string, label int, prediction double")
    intervals_df = sketches.bootstrap_rmse(df, ["run"], "label")

    for run, row in collect_by_key(intervals_df, "run").items():
        abs_errors = np.abs(errors[run])
        resampled_rmse = np.sqrt(
            np.mean(rng.choice(abs_errors**2, (20_000, len(abs_errors))), axis=1)
        )
        quantiles = np.quantile(resampled_rmse, [0.005, 0.06, 0.94, 0.995])
        assert (row.n, row.rmse) == (
            len(abs_errors),
            pytest.approx(np.sqrt(np.mean(abs_errors**2))),
        )
        assert abs_errors.min() <= row.rmse_low <= row.rmse_high <= abs_errors.max()
        assert quantiles[0] - 1e-9 <= row.rmse_low <= quantiles[1] + 1e-9, run
        assert quantiles[2] - 1e-9 <= row.rmse_high <= quantiles[3] + 1e-9, run
    assert_same_rows(
        intervals_df, sketches.bootstrap_rmse(df.repartition(5), ["run"], "label")
    )
