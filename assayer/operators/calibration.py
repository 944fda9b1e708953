"""Evaluate disk failure scores against observed failures and recalibrate them.

Every public function takes a DataFrame of calibrated disks with the columns ``drive_model``,
``score``, ``probability`` and ``is_error``.

Both fits scan the input once. Spark aggregates each drive model's disks into narrow log-odds bins,
whose count is bounded by the range of a double, and the solver iterates over the bins. Each bin is
represented by two points matching its mean and variance, so the error of summing over bins instead
of disks is third order in the bin width, about 1e-11 per disk.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    signum,
    stddev_pop,
)

from assayer.functions.metrics import safe_ratio
from assayer.operators.running import add_running_totals
from assayer.sources.drive_models import DriveModels

_BINS_PER_LOG_ODDS = 1024
# Sentinel magnitude for scores of 0 or 1; exceeds the log odds of any double strictly between them.
_MAX_LOG_ODDS = 800.0
_MIN_RATE = 1e-6
_MAX_STEPS = 200


def reliability_curve(disks: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute the observed failure rate and mean scores per drive model and score band."""
    band = least(floor(col("score") * n_bands), lit(n_bands - 1)).cast("int")
    return disks.groupBy("drive_model", band.alias("band")).agg(
        count("*").alias("n_disks"),
        count_if("is_error").alias("n_failed"),
        (count_if("is_error") / count("*")).alias("failure_rate"),
        avg("score").alias("mean_score"),
        avg("probability").alias("mean_probability"),
    )


def capture_curve(disks: DataFrame) -> DataFrame:
    """Compute the ROC curve per drive model, with each distinct score as an inclusive threshold."""
    counts_df = disks.groupBy("drive_model", col("score").alias("threshold")).agg(
        count_if("is_error").alias("failed"), count_if(~col("is_error")).alias("sound")
    )
    count_cols = {name: col(name) for name in ("failed", "sound")}
    cumulative_df = add_running_totals(
        counts_df, ["drive_model"], [-col("threshold")], count_cols
    )
    true_positives = expr("failed_before + failed")
    false_positives = expr("sound_before + sound")
    return cumulative_df.select(
        "drive_model",
        "threshold",
        (true_positives + false_positives).alias("n_flagged"),
        true_positives.alias("n_caught"),
        safe_ratio(true_positives, "failed_total", if_empty=1.0).alias("capture_rate"),
        safe_ratio(false_positives, "sound_total", if_empty=0.0).alias(
            "false_alarm_rate"
        ),
    )


def estimate_failure_rates(disks: DataFrame, models: DriveModels) -> DataFrame:
    """Estimate each drive model's failure rate from its scores by maximum likelihood.

    Failure labels are not used, so this works before any failure is observed. Estimates below 1e-6
    are reported as 0.
    """
    counts_by_model = models.by_name

    def estimate(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        counts = counts_by_model[key[0]]
        if bins["lowest"].min() == bins["highest"].max() == counts.sample_rate:
            rate = counts.sample_rate
        else:
            rate = _max_likelihood_rate(
                *_bins_to_weighted_points(bins), counts.sample_rate
            )
        return pd.DataFrame([(key[0], bins["n"].sum(), counts.true_rate, rate)])

    schema = (
        "drive_model string, n_disks bigint, listed_rate double, estimated_rate double"
    )
    return _bin_log_odds(disks).groupBy("drive_model").applyInPandas(estimate, schema)


def logistic_recalibration(disks: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit a logistic regression of observed failures on the score's log odds, per drive model.

    The fit minimises the summed log loss plus ``penalty * (intercept^2 + slope^2)``, which has a
    unique solution even for a drive model with no failures. Scores of 0 and 1 have no finite log
    odds and are excluded.
    """

    def fit(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        log_odds, weights = _bins_to_weighted_points(bins)
        failed = np.tile(bins["is_error"].to_numpy(bool), 2)
        solution = _fit_logistic(log_odds, failed, weights, penalty)
        n_failed = bins["n"][bins["is_error"]].sum()
        return pd.DataFrame([(key[0], bins["n"].sum(), n_failed, *solution)])

    schema = (
        "drive_model string, n_disks bigint, n_failed bigint, intercept double, slope double, "
        "log_loss double"
    )
    bins_df = _bin_log_odds(disks.where("score > 0 AND score < 1"), "is_error")
    return bins_df.groupBy("drive_model").applyInPandas(fit, schema)


def _bin_log_odds(disks: DataFrame, *extra_group_cols: str) -> DataFrame:
    score = col("score")
    saturated_log_odds = signum(score - 0.5) * _MAX_LOG_ODDS
    log_odds = coalesce(log(score) - log1p(-score), saturated_log_odds)
    bin_no = floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin_no")
    return disks.groupBy("drive_model", *extra_group_cols, bin_no).agg(
        count("*").alias("n"),
        avg(log_odds).alias("centre"),
        stddev_pop(log_odds).alias("spread"),
        F.min(score).alias("lowest"),
        F.max(score).alias("highest"),
    )


def _bins_to_weighted_points(bins: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return two log-odds points per bin (mean +/- standard deviation) and their weights."""
    mean = bins["centre"].to_numpy()
    stddev = bins["spread"].to_numpy()
    return np.concatenate([mean - stddev, mean + stddev]), np.tile(
        bins["n"].to_numpy() / 2, 2
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _max_likelihood_rate(
    log_odds: np.ndarray, weights: np.ndarray, sample_rate: float
) -> float:
    """Find the rate by bisection on the log-likelihood gradient, which decreases with the rate."""
    log_likelihood_ratio = log_odds - np.log(sample_rate / (1 - sample_rate))
    p_failed = _sigmoid(log_likelihood_ratio)
    p_healthy = _sigmoid(-log_likelihood_ratio)

    def gradient(rate: float) -> float:
        with np.errstate(divide="ignore", over="ignore"):
            return np.sum(
                weights
                * (p_failed - p_healthy)
                / (rate * p_failed + (1 - rate) * p_healthy)
            )

    low, high = _MIN_RATE, 1.0
    if gradient(low) < 0:
        return 0.0
    if gradient(high) >= 0:
        return 1.0
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return middle


def _fit_logistic(
    log_odds: np.ndarray, failed: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[float, float, float]:
    """Fit with the damped Newton method and return the intercept, slope and mean log loss."""
    design = np.column_stack([np.ones_like(log_odds), log_odds])
    sign = np.where(failed, -1.0, 1.0)

    def log_loss(coefficients: np.ndarray) -> float:
        return np.sum(weights * np.logaddexp(0.0, sign * (design @ coefficients)))

    def objective(coefficients: np.ndarray) -> float:
        return log_loss(coefficients) + penalty * coefficients @ coefficients

    solution = np.zeros(2)
    for _ in range(_MAX_STEPS):
        fitted = _sigmoid(design @ solution)
        gradient = design.T @ (weights * (fitted - failed)) + 2 * penalty * solution
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design
        step = np.linalg.solve(hessian + 2 * penalty * np.eye(2), gradient)
        max_objective = objective(solution) * (1 + 1e-12)
        while objective(solution - step) > max_objective:
            step /= 2
        solution -= step
        if np.abs(step).max() < 1e-11:
            return solution[0], solution[1], log_loss(solution) / weights.sum()
    raise ArithmeticError(f"the logistic fit did not converge in {_MAX_STEPS} steps")
