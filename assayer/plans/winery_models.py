"""Batch scoring and inspection of each winery's stored linear and forest models."""

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.numeric import round_to_class
from assayer.operators import stored_models, tree_inspection
from assayer.sources.sinks import materialize_table
from assayer.sources.tables import (
    MEASURES,
    read_complete_wines,
    read_rated_wines,
    read_table,
    read_wines,
)


def linear_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each wine with its winery's linear model and write the prediction and rounded grade.

    Wines that cannot be scored are retained, with the reason in ``status``.
    """
    models = read_table(spark, data_dir, "linear_models")
    scored = stored_models.score_linear(read_wines(spark, data_dir), models)
    grade = round_to_class("prediction").alias("grade")
    predictions = scored.select("sample_id", "winery_id", "status", "prediction", grade)
    return materialize_table(predictions, "linear-scores", output)


def forest_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each wine with its winery's forest and write the mean, min and max tree prediction.

    Wines with a missing feature or no forest are retained with a null prediction.
    """
    scored = stored_models.score_forest(
        read_wines(spark, data_dir), _read_tree_nodes(spark, data_dir)
    )
    return materialize_table(scored, "forest-scores", output)


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear and forest model errors on current wines for each winery that has both.

    Ties go to the linear model, which is cheaper to serve.
    """
    return stored_models.compare_models(
        read_rated_wines(spark, data_dir),
        read_table(spark, data_dir, "linear_models"),
        _read_tree_nodes(spark, data_dir),
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each wine that has a forest and no missing features.

    ``base`` (the mean at the root nodes) and the ``contributions`` sum to the prediction.
    """
    wines = read_complete_wines(spark, data_dir)
    return stored_models.explain_predictions(wines, _read_tree_nodes(spark, data_dir))


def node_statistics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each node's label statistics on current wines, alongside its stored mean.

    Nodes whose mean has drifted, or that receive no samples, indicate a need for retraining.
    """
    wines = read_rated_wines(spark, data_dir)
    return stored_models.refresh_node_statistics(
        wines, _read_tree_nodes(spark, data_dir)
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored tree's RMSE and the cumulative ensemble RMSE on current wines.

    Once the ensemble RMSE plateaus, additional trees only add compute time.
    """
    wines = read_rated_wines(spark, data_dir)
    return stored_models.compute_forest_size_curve(
        wines, _read_tree_nodes(spark, data_dir)
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized impurity-based importances of all 11 features for each winery's forest."""
    gains = tree_inspection.split_gains(_read_tree_nodes(spark, data_dir), "winery_id")
    importances = tree_inspection.feature_importances(gains, ["winery_id"], MEASURES)
    return tree_inspection.rank_importances(importances, MEASURES)


def tree_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tree's depth and its node, leaf and distinct split feature counts.

    ``mean_leaf_depth`` is the mean decision path length over the training samples.
    """
    return tree_inspection.tree_shapes(_read_tree_nodes(spark, data_dir), "winery_id")


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds on each split feature along each stored leaf's decision path.

    Leaves with contradictory conditions are marked as unreachable.
    """
    return tree_inspection.leaf_rules(_read_tree_nodes(spark, data_dir), MEASURES)


def _read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")
