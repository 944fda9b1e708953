"""Evaluate predictions against labels per group. Pass ``by=()`` to evaluate all rows together."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    stddev_pop,
    when,
)

from assayer.functions import metrics
from assayer.functions.numeric import round_to_class
from assayer.operators.selection import first_near_best

# Model selection metrics, mapped to 1 if higher is better and -1 if lower is better.
METRIC_DIRECTIONS = {"neg_mse": 1, "rmse": -1, "r2": 1}
# Scores within this tolerance are treated as tied.
SCORE_TOLERANCE = 1e-9


def regression_metrics(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group."""
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        metrics.mse(label_col, prediction_col).alias("mse"),
        metrics.rmse(label_col, prediction_col).alias("rmse"),
        metrics.mae(label_col, prediction_col).alias("mae"),
        metrics.r2(label_col, prediction_col).alias("r2"),
    )


def mape_accuracy(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute MAPE and accuracy (100 - MAPE) per group. Zero labels are counted as skipped."""
    metrics_df = df.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(col(label_col) == 0).alias("n_skipped"),
        metrics.mape(label_col, prediction_col).alias("mape"),
    )
    return metrics_df.withColumn("accuracy", 100 - col("mape"))


def confusion_matrix(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Count (label, rounded prediction) pairs per group, with row- and column-normalised shares."""
    n = col("n")
    return _grade_counts(df, by, label_col, prediction_col).withColumns(
        {
            "share_of_true": n / F.sum(n).over(Window.partitionBy(*by, label_col)),
            "share_of_predicted": n
            / F.sum(n).over(Window.partitionBy(*by, "predicted_grade")),
        }
    )


def weighted_f1(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute the support-weighted F1 score of the rounded predictions per group."""
    confusion_df = _grade_counts(df, by, label_col, prediction_col).withColumn(
        "true_grade", col(label_col).cast("double")
    )
    # Unpivot so each cell counts once toward its true grade and once toward its predicted grade.
    unpivot_expr = expr(
        "stack(2, true_grade, n, 0L, if(true_grade = predicted_grade, n, 0L),"
        " predicted_grade, 0L, n, 0L) AS (grade, actual, predicted, correct)"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("actual", "predicted", "correct")]
    grade_totals_df = (
        confusion_df.select(*by, unpivot_expr).groupBy(*by, "grade").agg(*agg_exprs)
    )
    return grade_totals_df.groupBy(*by).agg(
        F.sum("actual").alias("n"),
        count_if(col("actual") > 0).alias("n_grades"),
        F.sum("correct").alias("n_correct"),
        expr("sum(actual * (2 * correct / (actual + predicted))) / sum(actual)").alias(
            "f1"
        ),
    )


def fold_scores(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Compute the metrics in ``METRIC_DIRECTIONS`` per group and non-null ``fold``."""
    metrics_df = regression_metrics(
        df.filter("fold IS NOT NULL"), [*by, "fold"], label_col, prediction_col
    )
    return metrics_df.select(
        *by, "fold", "n", (0.0 - col("mse")).alias("neg_mse"), "rmse", "r2"
    )


def cv_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of each group's fold scores."""
    agg_exprs = [count("*").alias("n_folds")]
    for metric in METRIC_DIRECTIONS:
        agg_exprs.append(avg(metric).alias(f"{metric}_mean"))
        agg_exprs.append(stddev_pop(metric).alias(f"{metric}_std"))
    return scores.groupBy(*by).agg(*agg_exprs)


def mean_score() -> Column:
    """Select the :func:`cv_summary` mean for the metric named in the row's ``metric`` column."""
    cases = [
        when(col("metric") == name, col(f"{name}_mean")) for name in METRIC_DIRECTIONS
    ]
    return coalesce(*cases)


def best_params(
    candidates: DataFrame, by: Sequence[str], tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return each search's ``n_runs`` and best candidate by ``mean_score`` for its ``metric``.

    Ties are broken by taking the first candidate ordered by ``tiebreak_cols``. Candidates with a
    null score are excluded.
    """
    lower_is_better = [name for name, sign in METRIC_DIRECTIONS.items() if sign < 0]
    sign = when(col("metric").isin(lower_is_better), -1).otherwise(1)
    scored_df = candidates.filter(col("mean_score").isNotNull())
    signed_df = scored_df.withColumn("merit", sign * col("mean_score"))
    best_df = first_near_best(
        signed_df, by, "merit", lambda best: best - SCORE_TOLERANCE, tiebreak_cols
    )
    detail_cols = candidates.drop(*by).columns
    return best_df.select(*by, col("n_entrants").alias("n_runs"), *detail_cols)


def worst_predictions(
    df: DataFrame,
    by: Sequence[str],
    key_col: str,
    label_col: str,
    prediction_col: str = "prediction",
    limit: int = 20,
) -> DataFrame:
    """Return the ``limit`` rows with the largest ``abs_error`` per group, with their ``error_rank``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    error_window = Window.partitionBy(*by).orderBy(desc("abs_error"), key_col)
    return (
        df.withColumn("abs_error", metrics.absolute_error(label_col, prediction_col))
        .withColumn("error_rank", row_number().over(error_window))
        .filter(col("error_rank") <= limit)
    )


def preview(
    df: DataFrame, columns: Sequence[str], limit: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows for inspection, deterministically if ``order_by`` is unique."""
    return (df.orderBy(*order_by) if order_by else df).select(*columns).limit(limit)


def _grade_counts(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    grade = round_to_class(prediction_col).alias("predicted_grade")
    return df.groupBy(*by, label_col, grade).agg(count("*").alias("n"))
