import numpy as np
import pytest

from assayer.operators import calibration
from assayer.session import create_local_dataframe
from assayer.sources.drive_models import ClassCounts, DriveModels
from tests.support import collect_by_key

DISKS_SCHEMA = "drive_model string, score double, is_error boolean"
COUNTS = ClassCounts(pop=10_000, pos=10, sample_pop=40, sample_pos=10)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def test_estimated_rates_maximise_the_likelihood(spark):
    rng = np.random.default_rng(0)
    failed = rng.random(30_000) < 0.03
    log_likelihood_ratio = rng.normal(np.where(failed, 2.0, -2.0), 2.0)
    scores = {
        "mixed": [*sigmoid(log_likelihood_ratio + np.log(1 / 3)).tolist(), 0.0, 1.0],
        "all low": [0.1, 0.2, 0.0],
        "all high": [0.9, 0.6, 1.0],
        "no evidence": [0.25, 0.25],
        "certain": [1.0, 0.0, 0.0, 0.0, 0.0],
    }
    disks_df = create_local_dataframe(
        spark, [(m, s, False) for m in scores for s in scores[m]], DISKS_SCHEMA
    )
    models = DriveModels((name, COUNTS) for name in scores)
    rates = collect_by_key(
        calibration.estimate_failure_rates(disks_df, models), "drive_model"
    )

    expected_rates = {"all low": 0, "all high": 1, "no evidence": 0.25, "certain": 0.2}
    assert {
        name: rates[name].estimated_rate for name in expected_rates
    } == pytest.approx(expected_rates)
    assert (rates["mixed"].n_disks, rates["mixed"].listed_rate) == (30_002, 0.001)

    score, rate = np.array(scores["mixed"]), 0.5
    for _ in range(2_000):
        weighted = rate * score / 0.25
        rate = np.mean(weighted / (weighted + (1 - rate) * (1 - score) / 0.75))
    assert rates["mixed"].estimated_rate == pytest.approx(rate, rel=1e-9)


def test_recalibration_converges_to_optimum_of_unaggregated_data(spark):
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 1.5, 30_000)
    cases = {
        "usual": (sigmoid(log_odds), rng.random(30_000) < sigmoid(0.8 * log_odds - 3)),
        "no failures": (rng.random(50), np.zeros(50, bool)),
        "separable": (np.linspace(0.01, 0.99, 200), np.linspace(0.01, 0.99, 200) > 0.7),
        "one disk": (np.array([1e-200]), np.array([True])),
    }
    rows = [(m, float(s), bool(f)) for m, case in cases.items() for s, f in zip(*case)]
    rows += [("usual", 0.0, True), ("usual", 1.0, False), ("only ends", 1.0, True)]
    disks_df = create_local_dataframe(spark, rows, DISKS_SCHEMA)
    fits = collect_by_key(calibration.logistic_recalibration(disks_df), "drive_model")

    assert fits.keys() == cases.keys()
    for name, (score, failed) in cases.items():
        fit = fits[name]
        design = np.column_stack([np.ones(len(score)), np.log(score / (1 - score))])
        coefficients = np.array([fit.intercept, fit.slope])
        gradient = (
            design.T @ (sigmoid(design @ coefficients) - failed) + 0.02 * coefficients
        )
        log_loss = np.mean(
            np.logaddexp(0, np.where(failed, -1, 1) * (design @ coefficients))
        )
        assert (fit.n_disks, fit.n_failed) == (len(score), failed.sum())
        assert np.abs(gradient).max() < 1e-7
        assert fit.log_loss == pytest.approx(log_loss, rel=1e-9)


def test_drive_models_rejects_single_class_sample():
    with pytest.raises(ValueError, match="both failed and sound"):
        DriveModels([("model", COUNTS._replace(sample_pos=40))])
