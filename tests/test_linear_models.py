from functools import partial

import numpy as np
import pytest

from assayer.operators import linear
from assayer.operators.moments import DesignSpec, collect_moments
from assayer.plans.common_sql import WINES
from assayer.session import create_local_dataframe
from assayer.sources.tables import MEASURES, read_wines
from tests import solvers
from tests.support import data_dir, run_sql

TERMS = [*MEASURES, "intercept"]
SOLVERS = {
    "ols": solvers.ridge,
    "ridge": partial(solvers.ridge, alpha=1.0),
    "lasso": partial(solvers.lasso, alpha=1.0),
}


class Wines:
    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.table = run_sql(
            f"WITH {WINES} FROM rated_wines ORDER BY sample_id", folder
        )
        self.x = np.array(self.table["measures"].to_pylist())
        self.y = self.table["quality"].to_numpy().astype(float)
        self.folds = np.array_split(np.arange(len(self.y)), 5)

    def held_out(self, solver) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the true labels and out-of-fold predictions for each fold."""
        models = [
            solver(np.delete(self.x, fold, axis=0), np.delete(self.y, fold))
            for fold in self.folds
        ]
        return [
            (self.y[fold], b + self.x[fold] @ w)
            for fold, (b, w) in zip(self.folds, models)
        ]


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def wines(request, awkward) -> Wines:
    return Wines(awkward if request.param == "awkward" else data_dir(request.param))


def assert_weights(actual: list[float], expected: tuple[float, np.ndarray]) -> None:
    """Assert that the weights and intercept match approximately; expected zeros must be exact."""
    assert actual == pytest.approx([*expected[1], expected[0]], rel=1e-7, abs=0)


def compute_moments(spark, x: np.ndarray, y: np.ndarray):
    feature_cols = [f"x {i}" for i in range(x.shape[1])]
    schema = ", ".join(f"`{name}` double" for name in [*feature_cols, "y"])
    df = create_local_dataframe(spark, np.column_stack([x, y]).tolist(), schema)
    return collect_moments(df, DesignSpec(feature_cols, "y"))


def test_fits_handle_constant_duplicate_and_large_offset_features(spark):
    rng = np.random.default_rng(4)
    a, b, noise = rng.normal(size=(3, 300))
    x = np.column_stack([np.full(300, 0.1), a, a, 1e9 + b])
    y = 2 * a - b + 0.1 * noise
    moments = compute_moments(spark, x, y)

    _, (weight_a, weight_b) = solvers.ridge(x[:, 2:], y)
    assert linear.fit_ols(moments).weights == pytest.approx(
        [0, weight_a / 2, weight_a / 2, weight_b], abs=1e-7
    )
    expected = solvers.elastic_net(x[:, 1:], y)[1]
    assert linear.fit_elastic_net(moments).weights == pytest.approx(
        [0, *expected], abs=1e-7
    )
    assert all(
        fit(moments).weights[0] == 0 for fit in (linear.fit_ridge, linear.fit_lasso)
    )


@pytest.mark.parametrize("n", [1, 40])
def test_constant_label_yields_intercept_only_model(spark, n):
    moments = compute_moments(
        spark, np.random.default_rng(5).normal(size=(n, 3)), np.full(n, 7.0)
    )
    for fit in (
        linear.fit_ols,
        linear.fit_ridge,
        linear.fit_lasso,
        linear.fit_elastic_net,
    ):
        model = fit(moments)
        assert (model.intercept, model.weights) == (7.0, (0.0, 0.0, 0.0))
        assert model.score(moments) == (n, 0.0, None)


def test_non_converging_fit_raises(monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 3)
    slow_solver = partial(
        linear.minimise_penalised, lambda v: 1e-3 * (v - 1), 1.0, np.zeros(1)
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        slow_solver()
    assert 0 < slow_solver(stop_after=3)[0] < 0.1
