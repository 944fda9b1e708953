import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from assayer.operators import forest
from assayer.operators.stored_models import score_forest
from assayer.plans import forests
from assayer.plans.common_sql import WINES
from assayer.session import create_local_dataframe
from assayer.sources.tables import MEASURES, read_rated_wines, read_table
from tests import solvers
from tests.support import collect_by_key, data_dir, run_sql

FEATURES = ["step", "wave", "noise"]
SPEC = forest.ForestSpec(
    FEATURES, "y", "id", n_trees=6, max_depth=30, feature_share=1.0
)


def load_rated_wines(folder: str) -> tuple[np.ndarray, np.ndarray]:
    table = run_sql(f"WITH {WINES} FROM rated_wines", folder)
    return np.array(table["measures"].to_pylist()), table["quality"].to_numpy().astype(
        float
    )


def make_synthetic_data(spark, n_rows: int, seed: int):
    """Return ``(df, x, y)`` with a label that is constant for low ``step`` and depends on ``wave`` otherwise."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, (n_rows, 3))
    y = np.where(x[:, 0] < -0.2, -3.0, np.cos(4 * x[:, 1]) + rng.normal(0, 0.1, n_rows))
    rows = [(key, *row) for key, row in enumerate(np.column_stack([x, y]).tolist())]
    schema = "id bigint, step double, wave double, noise double, y double"
    return create_local_dataframe(spark, rows, schema), x, y


def traverse_tree(
    nodes: dict, features: list[str], x: np.ndarray, node_no: int = 1, mask=None
):
    """Yield each node of a tree with the mask of the rows that reach it."""
    mask = np.ones(len(x), bool) if mask is None else mask
    node = nodes[node_no]
    yield node, mask
    if node["feature"] is not None:
        goes_left = x[:, features.index(node["feature"])] <= node["threshold"]
        yield from traverse_tree(nodes, features, x, 2 * node_no, mask & goes_left)
        yield from traverse_tree(nodes, features, x, 2 * node_no + 1, mask & ~goes_left)


def group_nodes_by_tree(nodes_df) -> dict[int, dict]:
    trees = {}
    for (tree_no, node_no), node in collect_by_key(
        nodes_df, "tree_no", "node_no"
    ).items():
        trees.setdefault(tree_no, {})[node_no] = node
    return trees


def test_exact_tree_selects_highest_gain_splits(spark, awkward, small_tasks):
    x, y = load_rated_wines(awkward)
    nodes = collect_by_key(forests.regression_tree_nodes(spark, awkward), "node_no")
    visited = list(traverse_tree(nodes, list(MEASURES), x))
    assert len(visited) == len(nodes)
    for node, mask in visited:
        assert node[3:] == pytest.approx((mask.sum(), y[mask].mean(), y[mask].var()))
        gains = solvers.split_gains(x[mask], y[mask], np.ones(mask.sum()))
        best_gain = max(gains, default=[0])[0]
        if node.node_no >= 8 or best_gain <= 1e-9:
            assert (node.feature, node.threshold) == (None, None)
        else:
            _, feature_index, threshold = next(
                split for split in gains if split[0] >= best_gain * (1 - 1e-9)
            )
            assert (node.feature, node.threshold) == (
                MEASURES[feature_index],
                threshold,
            )


def test_small_forest_node_stats_are_consistent_with_bootstrap_sampling(spark):
    folder = data_dir("sf0.01")
    x, y = load_rated_wines(folder)
    best_gain = max(solvers.split_gains(x, y, np.ones(len(y))))[0]
    trees = group_nodes_by_tree(forests.small_forest_nodes(spark, folder))
    assert sorted(trees) == list(range(10))

    for nodes in trees.values():
        masks = {
            node.node_no: mask for node, mask in traverse_tree(nodes, list(MEASURES), x)
        }
        assert masks.keys() == nodes.keys() and max(nodes) <= 15
        children_sse = sum(
            masks[child_no].sum() * y[masks[child_no]].var() for child_no in (2, 3)
        )
        assert len(y) * y.var() - children_sse >= 0.8 * best_gain
        for node_no, mask in masks.items():
            node, n_rows = nodes[node_no], mask.sum()
            if n_rows >= 100:
                assert abs(node.n_draws - n_rows) <= 5 * math.sqrt(n_rows)
                assert abs(node.mean_quality - y[mask].mean()) <= 5 * y[
                    mask
                ].std() / math.sqrt(n_rows)
            if node.feature is not None:
                left = nodes[2 * node_no]
                right = nodes[2 * node_no + 1]
                sample_counts = [left.n_draws, right.n_draws]
                mean = np.average(
                    [left.mean_quality, right.mean_quality], weights=sample_counts
                )
                assert (sum(sample_counts), mean) == (
                    node.n_draws,
                    pytest.approx(node.mean_quality),
                )
                assert (
                    np.average([left.mse, right.mse], weights=sample_counts) < node.mse
                )


def test_cross_validated_forest_outperforms_ols(spark):
    folder = data_dir("sf0.01")
    pdf = (
        forests.cross_validate_forest(spark, folder).toPandas().sort_values("sample_id")
    )
    rmses = [
        solvers.rmse(pdf["quality"], pdf[f"{model}_prediction"])
        for model in ("forest", "ols")
    ]
    assert (
        len(pdf) == len(load_rated_wines(folder)[1])
        and pdf["fold"].is_monotonic_increasing
    )
    assert 0.75 <= rmses[0] / rmses[1] <= 0.98
    assert (
        pdf["forest_prediction"]
        .between(pdf["quality"].min(), pdf["quality"].max())
        .all()
    )


def test_hashed_forest_outperforms_ols_with_low_vineyard_importance(spark):
    folder = data_dir("sf0.01")
    wines_df = read_rated_wines(spark, folder).select("sample_id", *MEASURES)
    pdf = forests.hashed_forest(spark, folder).join(wines_df, "sample_id").toPandas()
    train, test = (pdf[pdf["is_test"] == is_test] for is_test in (False, True))
    intercept, weights = solvers.ridge(
        train[list(MEASURES)].values, train["quality"].values
    )
    linear_rmse = solvers.rmse(
        test["quality"], intercept + test[list(MEASURES)].values @ weights
    )
    assert pdf["test_rmse"][0] == pytest.approx(
        solvers.rmse(test["quality"], test["prediction"])
    )
    assert 0.75 <= pdf["test_rmse"][0] / linear_rmse <= 0.98
    assert 0 < pdf["vineyard_importance"][0] < 0.2


def test_trained_forest_ranks_informative_features_highest(spark, awkward):
    rows = (
        forests.trained_forest_importances(spark, awkward)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in rows[:2]] == ["alcohol", "volatile_acidity"]
    assert (len(rows), sum(row.importance for row in rows)) == (11, pytest.approx(1))


def test_tuning_selects_depth_with_lowest_rmse(spark):
    tuned = forest.tune_forest(
        make_synthetic_data(spark, 800, seed=3)[0], SPEC, depths=(5, 1)
    )
    assert tuned.rmse_by_depth[5] < tuned.rmse_by_depth[1]
    assert tuned.best_depth == tuned.model.stages[-1].getMaxDepth() == 5
    importances_by_rank = collect_by_key(
        forest.ranked_importances(spark, tuned.model), "importance_rank"
    )
    assert [importances_by_rank[rank].feature for rank in (1, 2, 3)] == FEATURES


@pytest.mark.parametrize("grow", [forest.fit_forest])
def test_empty_training_set_raises(spark, grow):
    with pytest.raises(ValueError, match="at least one training row"):
        grow(make_synthetic_data(spark, 0, seed=0)[0], SPEC)
