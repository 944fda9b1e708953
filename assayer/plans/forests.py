"""Regression trees and random forests trained on the rated wines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assayer.functions import metrics
from assayer.jobs.report import describe_rows, finish
from assayer.operators import evaluation, forest, hashed_linear, linear, splits
from assayer.operators.deep_forest import grow_deep_forest
from assayer.operators.moments import collect_fold_moments
from assayer.operators.tree_levels import grow_exact_tree
from assayer.plans.linear_models import WINE_DESIGN, read_folded_wines
from assayer.sources.sinks import scratch_tables, materialize_table, write_table
from assayer.sources.storage import Folder, new_work_folder
from assayer.sources.tables import (
    LABEL,
    MEASURES,
    filter_rated_wines,
    read_rated_wines,
    read_table,
)

WINE_FOREST = forest.ForestSpec(MEASURES, LABEL, key="sample_id")


def regression_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 regression tree showing which measures and thresholds separate quality grades.

    No resampling or binning is used, so the tree is deterministic for a given dataset. Node ``k``
    has children ``2k`` and ``2k + 1``, and leaves have no feature.
    """
    nodes = grow_exact_tree(
        read_rated_wines(spark, data_dir), MEASURES, LABEL, max_depth=3
    )
    return nodes.selectExpr(
        "int(node_no) AS node_no",
        "feature",
        "threshold",
        "n_draws AS n_samples",
        "mean AS mean_quality",
        "mse",
    )


def small_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, interpretable forest and return its nodes, numbered as in a single tree.

    Comparing its trees shows how stable the top splits are. ``n_draws`` counts a wine once per
    occurrence in the tree's bootstrap sample.
    """
    model = forest.fit_forest(read_rated_wines(spark, data_dir), WINE_FOREST.readable())
    return forest.tree_nodes(spark, model).selectExpr(
        "tree_no",
        "int(node_no) AS node_no",
        "feature",
        "threshold",
        "n_draws",
        "mean AS mean_quality",
        "mse",
    )


def trained_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on all rated wines and rank the measures by feature importance."""
    model = forest.fit_forest(read_rated_wines(spark, data_dir), WINE_FOREST)
    return forest.ranked_importances(spark, model)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a forest and a linear model for each rated wine.

    Evaluating the two columns shows how much the forest improves on the much cheaper linear model.
    """
    wines = read_folded_wines(spark, data_dir).select(
        "sample_id", "fold", LABEL, *MEASURES
    )
    with scratch_tables(spark) as materialize:
        wines = materialize(wines)
        fold_moments = collect_fold_moments(wines, WINE_DESIGN)
        ols_prediction = linear.cross_validate(
            linear.fit_ols, fold_moments
        ).out_of_fold_prediction()
        scored = forest.predict_out_of_fold(
            wines, WINE_FOREST, list(fold_moments), "forest_prediction"
        )
        columns = [
            "sample_id",
            "fold",
            LABEL,
            ols_prediction.alias("ols_prediction"),
            "forest_prediction",
        ]
        return materialize_table(scored.select(*columns), "out-of-fold")


def hashed_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a forest on the feature-hashed measures and vineyard, and score every rated wine.

    Each row also has the RMSE on the 20% test set and the vineyard hash slots' share of the total
    split gain. A wine has at most one of those slots, so they are treated as a single categorical
    feature instead of a vector of the hash width. Writes the forest, the predictions and a report
    with twenty test predictions to the output directory.
    """
    samples = read_table(spark, data_dir, "wine_samples")
    hashed_samples, feature_cols = hashed_linear.with_slot_columns(
        samples, MEASURES, "vineyard"
    )
    rated_wines = splits.random_split(
        filter_rated_wines(hashed_samples).fillna(-1, "slot"), "sample_id"
    )
    spec = replace(WINE_FOREST, features=feature_cols, category="slot")
    is_test = (col("split") == splits.TEST).alias("is_test")
    output_dir = output or new_work_folder(spark, "hashed-forest")

    with scratch_tables(spark) as materialize:
        wines = materialize(
            rated_wines.select("sample_id", LABEL, is_test, *spec.inputs)
        )
        model = grow_deep_forest(
            wines.filter("NOT is_test"), spec, f"{output_dir}/forest"
        )
        scored = write_table(
            model.predict(wines, [LABEL, "is_test"]), f"{output_dir}/predictions"
        )
    test_predictions = scored.filter("is_test")
    rmse = test_predictions.agg(metrics.rmse(LABEL, "prediction")).first()[0]
    importance = (
        model.ranked_importances().filter("feature = 'slot'").first().importance
    )

    metric_cols = {
        "test_rmse": lit(rmse).cast("double"),
        "vineyard_importance": lit(importance),
    }
    preview = evaluation.preview(
        test_predictions, [LABEL, "prediction"], 20, ["sample_id"]
    )
    result = finish(
        scored.withColumns(metric_cols), describe_rows("Test predictions", preview)
    )
    Folder(spark, output_dir).write_text(
        "report.txt", f"{result.report}\n\nTest RMSE: {rmse}\n"
    )
    return result.table
