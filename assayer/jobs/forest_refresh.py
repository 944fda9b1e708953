"""Retrain each winery's random forest and replace the stored model if the new one is better."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from assayer.functions import metrics
from assayer.jobs.report import JobResult, describe_counts, finish
from assayer.operators import splits, tree_levels
from assayer.operators.evaluation import SCORE_TOLERANCE
from assayer.operators.forest import ForestSpec
from assayer.operators.running import with_rank
from assayer.operators.skew import look_up
from assayer.operators.tree_walk import find_leaves
from assayer.session import run_concurrently
from assayer.sources.sinks import scratch_tables, write_table
from assayer.sources.tables import LABEL, MEASURES, filter_rated_wines

WINERY_FOREST_SPEC = ForestSpec(MEASURES, LABEL, key="sample_id")


def refresh_forests(
    samples: DataFrame,
    stored: DataFrame,
    output: str,
    spec: ForestSpec = WINERY_FOREST_SPEC,
) -> JobResult:
    """Train a forest on each winery's samples and promote it if it outperforms the stored one.

    Both models are evaluated on a 20% holdout of the rated wines. If a winery has no stored forest,
    the new one is promoted without comparison. :mod:`tree_levels` trains all forests together, so
    large wineries are distributed across tasks, and each forest depends only on its winery's data.

    Writes three tables under ``output``: ``tree_nodes.parquet`` (the selected forest per winery),
    ``contests`` (error metrics per winery) and ``predictions`` (both models' predictions for every
    wine), which is also returned.
    """
    spark = samples.sparkSession
    rated = splits.random_split(
        filter_rated_wines(samples.filter("winery_id IS NOT NULL")), "sample_id"
    )
    is_test = (col("split") == splits.TEST).alias("is_test")
    keep_cols = ["sample_id", "winery_id", LABEL, "is_test"]

    with scratch_tables(spark) as materialize:
        wines = materialize(rated.select(*keep_cols[:-1], is_test, *MEASURES))
        train = wines.filter("NOT is_test").withColumnRenamed("winery_id", "forest")
        train_counts = materialize(
            with_rank(materialize(train.groupBy("forest").count()), [], [col("forest")])
        )
        trained_nodes = tree_levels.grow_forests(train, train_counts, spec, materialize)
        new_nodes = materialize(
            _to_tree_nodes(materialize(trained_nodes), train_counts, stored, spec)
        )

        all_nodes = new_nodes.withColumn("is_new", lit(True)).unionByName(
            stored.select(*new_nodes.columns, lit(False).alias("is_new"))
        )
        traversal_kwargs = {
            "key": "sample_id",
            "owner": "winery_id",
            "keep": keep_cols,
            "add_up": "mean_quality",
        }
        leaves = find_leaves(
            wines,
            all_nodes,
            MEASURES,
            **traversal_kwargs,
            leaf_columns=["is_new", "mean_quality"],
        )
        prediction_exprs = (
            expr(
                f"sum(if({condition}, mean_quality, null)) / sum(if({condition}, n_added, null)) AS {name}_prediction"
            )
            for name, condition in (("stored", "NOT is_new"), ("new", "is_new"))
        )
        scored = materialize(leaves.groupBy(*keep_cols).agg(*prediction_exprs))
        comparisons = write_table(_compare_forests(scored), f"{output}/contests")
        decisions = comparisons.select("winery_id", "replaced")
        selected_nodes = look_up(all_nodes, decisions, ["winery_id"], "left").filter(
            "is_new = (replaced IS TRUE)"
        )
        predictions = look_up(scored, decisions, ["winery_id"]).select(
            *scored.columns, "replaced"
        )
        saved_predictions, _ = run_concurrently(
            spark,
            lambda: write_table(predictions, f"{output}/predictions"),
            lambda: write_table(
                selected_nodes.select(*new_nodes.columns),
                f"{output}/tree_nodes.parquet",
            ),
        )

    outcome_counts = comparisons.groupBy(
        expr("if(replaced, 'replaced', 'kept')")
    ).count()
    return finish(
        saved_predictions,
        describe_counts("Forests", dict(sorted(outcome_counts.collect()))),
    )


def _to_tree_nodes(
    trained_nodes: DataFrame,
    train_counts: DataFrame,
    stored: DataFrame,
    spec: ForestSpec,
) -> DataFrame:
    """Convert trained nodes to the ``tree_nodes`` schema, assigning unused node and tree IDs."""
    ids_per_tree = 2 << spec.max_depth
    first_id = _find_free_id_range(
        stored, train_counts.count() * spec.n_trees * ids_per_tree
    )
    indexed_nodes = look_up(
        trained_nodes, train_counts.select("forest", "rows_before"), ["forest"]
    )
    tree_id = (
        lit(first_id)
        + (col("rows_before") * spec.n_trees + col("tree_no")) * ids_per_tree
    )
    return tree_levels.name_features(
        indexed_nodes.withColumn("tree_id", tree_id), MEASURES
    ).selectExpr(
        "tree_id + node_no AS node_id",
        "tree_id",
        "forest AS winery_id",
        "node_no = 1 AS is_root",
        "feature",
        "threshold",
        "if(feature IS NULL, null, tree_id + 2 * node_no) AS left_id",
        "if(feature IS NULL, null, tree_id + 2 * node_no + 1) AS right_id",
        "n_draws AS n_samples",
        "mean AS mean_quality",
        "mse",
    )


def _find_free_id_range(stored: DataFrame, count: int) -> int:
    """Return the first of ``count`` consecutive unused IDs. Stored IDs may have any value."""
    block_bits = max(count.bit_length(), 1)
    ids = stored.selectExpr("explode(array(node_id, tree_id)) AS id")
    used_blocks = ids.selectExpr(f"shiftright(id, {block_bits}) AS block").distinct()
    candidates = used_blocks.selectExpr("block + 1 AS block").union(
        stored.sparkSession.range(1)
    )
    free_blocks = candidates.filter("block >= 0").join(
        used_blocks, "block", "left_anti"
    )
    return free_blocks.agg(F.min("block")).first()[0] << block_bits


def _compare_forests(scored: DataFrame) -> DataFrame:
    test_label = when(col("is_test"), col(LABEL))
    stored_rmse, new_rmse = (
        metrics.rmse(test_label, f"{name}_prediction") for name in ("stored", "new")
    )
    is_better = coalesce(stored_rmse - new_rmse > SCORE_TOLERANCE, lit(False))
    should_replace = (F.count("new_prediction") > 0) & (
        (F.count("stored_prediction") == 0) | is_better
    )
    return scored.groupBy("winery_id").agg(
        count_if("is_test").alias("n_test"),
        stored_rmse.alias("stored_rmse"),
        new_rmse.alias("new_rmse"),
        should_replace.alias("replaced"),
    )
