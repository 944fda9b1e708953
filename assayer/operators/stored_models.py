"""Score each winery's wines with its stored linear model and stored forest.

The model tables grow with the number of wineries, so neither gets a broadcast hint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, row_number, when

from assayer.functions import metrics
from assayer.functions.numeric import all_finite, dot
from assayer.operators.evaluation import SCORE_TOLERANCE
from assayer.operators.tree_inspection import with_path_credits
from assayer.operators.tree_paths import compute_subtree_sums, with_parents
from assayer.operators.tree_walk import find_leaves
from assayer.sources.sinks import scratch_tables, materialize_table
from assayer.sources.tables import LABEL, MEASURES

_NEGLIGIBLE_CONTRIBUTION = 1e-9


def score_linear(
    wines: DataFrame, models: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add ``status`` (``no_model``, ``incomplete`` or ``ok``) and, if ok, the prediction."""
    is_complete = all_finite(MEASURES)
    status = when(col("intercept").isNull(), "no_model").when(is_complete, "ok")
    prediction = when(is_complete, dot(MEASURES, "weights", start="intercept"))
    return wines.join(models, "winery_id", "left").select(
        *wines.columns,
        status.otherwise("incomplete").alias("status"),
        prediction.alias(output_col),
    )


def score_forest(
    wines: DataFrame, nodes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each wine's ``n_trees`` and mean (``prediction``), ``lowest`` and ``highest`` leaf value.

    The last three are null for a wine with no matching tree or a missing measure.
    """
    flagged = wines.withColumn("complete", all_finite(MEASURES))
    leaves = _find_wine_leaves(
        flagged, nodes, ["sample_id", "complete", *keep], ["mean_quality"]
    )
    tree_prediction = when(col("complete"), col("mean_quality"))
    return leaves.groupBy("sample_id", *keep).agg(
        count("mean_quality").alias("n_trees"),
        avg(tree_prediction).alias("prediction"),
        F.min(tree_prediction).alias("lowest"),
        F.max(tree_prediction).alias("highest"),
    )


def score_linear_and_forest(
    wines: DataFrame, models: DataFrame, nodes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``linear_prediction`` and ``forest_prediction`` per wine, null if that model is missing."""
    keep = ["winery_id", *keep, "linear_prediction"]
    scored = score_forest(score_linear(wines, models, "linear_prediction"), nodes, keep)
    return scored.select(
        "sample_id", *keep, col("prediction").alias("forest_prediction")
    )


def compare_models(
    rated_wines: DataFrame, models: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each model's RMSE and MAE and the ``winner`` for every winery that has both models."""
    scored = score_linear_and_forest(rated_wines, models, nodes, keep=[LABEL])
    scored_by_both = scored.filter(
        "linear_prediction IS NOT NULL AND forest_prediction IS NOT NULL"
    )
    error_metrics = [
        metric(LABEL, f"{model_type}_prediction").alias(
            f"{model_type}_{metric.__name__}"
        )
        for metric in (metrics.rmse, metrics.mae)
        for model_type in ("linear", "forest")
    ]
    forest_wins = col("linear_rmse") - col("forest_rmse") > SCORE_TOLERANCE
    winery_metrics = scored_by_both.groupBy("winery_id").agg(
        count("*").alias("n"), *error_metrics
    )
    return winery_metrics.withColumn(
        "winner", when(forest_wins, "forest").otherwise("linear")
    )


def explain_predictions(complete_wines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Decompose each forest ``prediction`` into a ``base`` value and per-measure ``contributions``.

    Each split's contribution is attributed to the measure it tests. Contributions depend only on
    the leaf reached, so they are computed once per leaf instead of once per wine.
    """
    contribution_cols = [f"credit_{i}" for i in range(len(MEASURES))]
    contributions_sql = ", ".join(
        f"if(abs({c}) < {_NEGLIGIBLE_CONTRIBUTION}, 0D, {c})" for c in contribution_cols
    )
    with scratch_tables(nodes.sparkSession) as materialize:
        node_contributions = materialize(
            with_path_credits(nodes.drop("n_samples", "mse"), MEASURES)
        )
        means = (
            _find_matched_wine_leaves(
                complete_wines,
                node_contributions,
                ["sample_id"],
                ["mean_quality", *contribution_cols],
            )
            .groupBy("sample_id")
            .agg(
                *(
                    expr(f"avg({name}) AS {name}")
                    for name in ["mean_quality", *contribution_cols]
                )
            )
        )
        explanations = means.selectExpr(
            "sample_id",
            f"mean_quality - ({' + '.join(contribution_cols)}) AS base",
            f"array({contributions_sql}) AS contributions",
            "mean_quality AS prediction",
        )
        return materialize_table(explanations, "contributions")


def refresh_node_statistics(rated_wines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Recompute each node's label count, mean and variance from the wines that reach it.

    Wines are aggregated only at the leaves; the sums are then rolled up to the split nodes.
    """
    aggregations = {
        "n": "count(*)",
        "total": "sum(grade)",
        "squares": "sum(grade * grade)",
    }
    leaf_stats = (
        _find_matched_wine_leaves(rated_wines, nodes, [LABEL], ["node_id"])
        .withColumn("grade", col(LABEL).cast("double"))
        .groupBy("node_id")
        .agg(*(expr(f"double({sql}) AS {name}") for name, sql in aggregations.items()))
    )
    nodes_with_parents = with_parents(nodes).select(
        "tree_id", "node_id", "parent_id", "mean_quality"
    )
    node_stats = nodes_with_parents.join(leaf_stats, "node_id", "left").fillna(
        0.0, list(aggregations)
    )
    return compute_subtree_sums(nodes, node_stats, list(aggregations)).selectExpr(
        "node_id",
        "tree_id",
        "mean_quality AS stored_mean",
        "bigint(n) AS new_n",
        "try_divide(total, n) AS new_mean",
        "try_divide(greatest(n * squares - total * total, 0), n * n) AS new_mse",
    )


def compute_forest_size_curve(rated_wines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each tree's RMSE and that of its winery's cumulative ensemble, in ``tree_id`` order."""
    keep = ["sample_id", "winery_id", LABEL]
    tree_predictions = _find_matched_wine_leaves(
        rated_wines, nodes, keep, ["tree_id", "mean_quality"]
    )
    # Each window partition holds one wine's predictions, regardless of how many wines its winery has.
    running_window = Window.partitionBy("sample_id").orderBy("tree_id")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_predictions = tree_predictions.withColumns(
        {
            "n_trees": row_number().over(running_window),
            "forest": avg("mean_quality").over(running_window),
        }
    )
    return cumulative_predictions.groupBy("tree_id", "winery_id", "n_trees").agg(
        count("*").alias("n"),
        metrics.rmse(LABEL, "mean_quality").alias("tree_rmse"),
        metrics.rmse(LABEL, "forest").alias("forest_rmse"),
    )


def _find_wine_leaves(
    wines: DataFrame, nodes: DataFrame, keep: Sequence[str], leaf_columns: Sequence[str]
) -> DataFrame:
    return find_leaves(
        wines,
        nodes,
        MEASURES,
        key="sample_id",
        owner="winery_id",
        keep=keep,
        leaf_columns=leaf_columns,
    )


def _find_matched_wine_leaves(
    wines: DataFrame, nodes: DataFrame, keep: Sequence[str], leaf_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`_find_wine_leaves`, but drop wines with no matching tree."""
    return _find_wine_leaves(wines, nodes, keep, leaf_columns).filter(
        col(leaf_columns[0]).isNotNull()
    )
