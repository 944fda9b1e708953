"""Evaluate past tuning runs using their logged holdout predictions.

All analyses deduplicate the predictions and exclude those that are non-finite or have no label.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from assayer.functions.metrics import absolute_error
from assayer.operators import evaluation, sketches
from assayer.sources.tables import LABEL, read_predictions, read_table

ERROR_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_RUN = ("run_id",)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per run across all folds. R2 is null if the label is constant."""
    return evaluation.regression_metrics(read_predictions(spark, data_dir), _RUN, LABEL)


def mape_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAPE and accuracy (100 - MAPE) per run, skipping rows whose label is 0."""
    return evaluation.mape_accuracy(read_predictions(spark, data_dir), _RUN, LABEL)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted F1 per run, with predictions rounded to the nearest grade."""
    return evaluation.weighted_f1(read_predictions(spark, data_dir), _RUN, LABEL)


def grade_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix, one row per observed (label, rounded prediction) pair.

    On the diagonal, ``share_of_true`` is recall and ``share_of_predicted`` is precision.
    """
    return evaluation.confusion_matrix(read_predictions(spark, data_dir), _RUN, LABEL)


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-validation scores per run, weighting folds equally regardless of size."""
    scores = evaluation.fold_scores(read_predictions(spark, data_dir), _RUN, LABEL)
    return evaluation.cv_summary(scores, _RUN)


def best_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run per search: lowest mean RMSE, or highest mean for other metrics.

    Near ties are broken by lowest grid index. Runs with no scored folds are excluded.
    """
    runs = read_table(spark, data_dir, "tuning_runs")
    scored = runs.join(cv_score_summary(spark, data_dir), "run_id")
    candidates = scored.select(
        *runs.columns, evaluation.mean_score().alias("mean_score")
    )
    return evaluation.best_params(
        candidates, ("search_id", "metric"), ("grid_index", "run_id")
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 predictions ranked by absolute error, for error analysis."""
    predictions = read_predictions(spark, data_dir)
    worst = evaluation.worst_predictions(predictions, _RUN, "prediction_id", LABEL)
    return worst.select(
        "run_id", "error_rank", "prediction_id", LABEL, "prediction", "abs_error"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute error per run."""
    error_quantiles = sketches.quantiles(
        absolute_error(LABEL, "prediction"), list(ERROR_LEVELS.values())
    )
    quantile_cols = [
        error_quantiles[i].alias(name) for i, name in enumerate(ERROR_LEVELS)
    ]
    per_run = read_predictions(spark, data_dir).groupBy(*_RUN)
    return per_run.agg(count("*").alias("n"), *quantile_cols)


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per run with a 95% bootstrap confidence interval.

    If two runs' intervals overlap substantially, their difference may be due to chance.
    """
    return sketches.bootstrap_rmse(read_predictions(spark, data_dir), _RUN, LABEL)
