"""Tests for data movement, caching and tree traversal in forest training and scoring."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, expr, lit

from assayer.functions import draws
from assayer.operators import forest, tree_walk
from assayer.session import create_local_dataframe
from assayer.sources.tables import SCHEMAS
from tests.support import assert_rows, assert_same_rows
from tests.test_forests import SPEC, make_synthetic_data


def test_numpy_bootstrap_counts_match_spark(spark):
    count_col = draws.poisson_count(draws.uniform_draw("bootstrap", 42, "id", lit(999)))
    key_col = draws.shuffle_key("bootstrap", 42, "id")
    keys, counts = spark.range(-5_000, 5_000).select(key_col, count_col).toArrow()
    assert draws.resample_counts(keys.to_numpy(), 999).tolist() == counts.to_pylist()


@pytest.mark.parametrize(("tree_nodes", "n_parts"), [(10, 2), (0, 5)])
def test_find_leaves_sums_leaf_values_within_each_task(
    spark, monkeypatch, tree_nodes, n_parts
):
    monkeypatch.setattr(tree_walk, "MAX_TREE_NODES", tree_nodes)
    leaves = [
        (tree, tree, 1, True, None, None, None, None, 1, float(tree), 0.0)
        for tree in (4, 5, 7)
    ]
    df = create_local_dataframe(
        spark, [(1, 1, 0.5), (2, 2, 0.5)], "id bigint, winery_id bigint, ph double"
    )
    traversal_kwargs = {
        "key": "id",
        "owner": "winery_id",
        "keep": ["id"],
        "leaf_columns": ["mean_quality"],
    }
    nodes_df = create_local_dataframe(spark, leaves, SCHEMAS["tree_nodes"])
    partial_sums_df = tree_walk.find_leaves(
        df, nodes_df, ["ph"], **traversal_kwargs, add_up="mean_quality"
    )
    assert partial_sums_df.count() == n_parts
    assert_rows(
        partial_sums_df.groupBy("id").sum("mean_quality", "n_added"),
        [(1, 16.0, 3), (2, None, 0)],
    )


def test_large_folds_cache_input_once_and_fit_sequentially(spark, monkeypatch):
    df = make_synthetic_data(spark, 15 * spark.sparkContext.defaultParallelism, seed=9)[
        0
    ]
    cached_counts, active_fits, fit_calls = [], [], []
    original_cached = forest.cached
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, train_df):
        active_fits.append(regressor)
        fit_calls.append((len(active_fits), regressor.getCacheNodeIds()))
        model = original_fit(regressor, train_df)
        active_fits.remove(regressor)
        return model

    monkeypatch.setattr(forest, "_PARTITION_ROWS", (4, 4))
    monkeypatch.setattr(
        forest,
        "cached",
        lambda table: cached_counts.append(table.count()) or original_cached(table),
    )
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    forest.predict_out_of_fold(
        df.withColumn("fold", col("id") % 5), replace(SPEC, max_depth=4), range(5)
    )
    assert cached_counts == [df.count()]
    assert fit_calls == [(1, True)] * 5


def test_out_of_fold_predictions_match_standalone_fits(spark, monkeypatch):
    # Holding out the large last fold leaves fewer training partitions than holding out any other fold.
    monkeypatch.setattr(forest, "_PARTITION_ROWS", (100, 100))
    df = make_synthetic_data(spark, 300, seed=10)[0].withColumn(
        "fold", expr("least(id div 60, 2)")
    )
    # Integer-valued labels sum exactly in any order, so ties between splits are broken consistently.
    df = df.withColumn("y", expr("rint(4 * y)"))
    spec = replace(SPEC, max_depth=5, feature_share=2 / 3)
    predictions_df = forest.predict_out_of_fold(df, spec, range(3))
    monkeypatch.setattr(forest, "_UNCACHED_DEPTH", spec.max_depth)
    for fold in range(3):
        is_held_out = col("fold") == fold
        standalone_model = forest.fit_forest(df.filter(~is_held_out), spec)
        assert_same_rows(
            predictions_df.filter(is_held_out),
            forest.predict(standalone_model, df.filter(is_held_out)),
        )
