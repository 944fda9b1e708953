"""Least squares, ridge, lasso and elastic net, fitted and cross-validated from moments.

Spark computes the :mod:`moments` once. After that, the cost of each model, regularisation strength
and fold depends only on the number of features, so a grid search reads no more rows than one fit.
Intercepts are never penalised, and constant features always get a weight of 0.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, when

from assayer.functions.columns import double_literal, quoted
from assayer.functions.numeric import feature_array_sql
from assayer.operators.evaluation import SCORE_TOLERANCE
from assayer.operators.moments import (
    MOMENT_COLUMNS,
    DesignSpec,
    Moments,
    covariances,
    group_moments,
)
from assayer.session import create_local_dataframe

# Default hyperparameters: the lasso search grid, and the elastic net's regularisation strength,
# L1 ratio and iteration limit.
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)
ELASTIC_NET_STRENGTH = 0.03
ELASTIC_NET_L1_RATIO = 0.8
ELASTIC_NET_ITERATIONS = 1250

MAX_ITERATIONS = 100_000
_NEGLIGIBLE_WEIGHT = 1e-9


class RegressionScore(NamedTuple):
    """Regression metrics over ``n`` rows. ``r2`` is ``None`` if the label is constant."""

    n: int
    mse: float
    r2: float | None


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, on the original scale, fitted on ``n`` rows."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    n: int

    def coefficients(self) -> list[tuple[str, float]]:
        """Return (term, weight) pairs, with the intercept last."""
        return [*zip(self.features, self.weights), ("intercept", self.intercept)]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with columns ``term``, ``weight`` and ``n``."""
        rows = [(term, weight, self.n) for term, weight in self.coefficients()]
        return create_local_dataframe(
            spark, rows, "term string, weight double, n bigint"
        )

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (
            f"{double_literal(w)} * {quoted(f)}"
            for f, w in zip(self.features, self.weights)
        )
        return expr(" + ".join([double_literal(self.intercept), *terms]))

    def to_pipeline(self) -> PipelineModel:
        """Export feature assembly and scoring as built-in MLlib stages that save and load together.

        The stages add ``features`` and ``prediction``, both null for rows with a missing value.
        """
        terms = (
            f"{double_literal(w)} * features[{i}]" for i, w in enumerate(self.weights)
        )
        prediction = " + ".join([double_literal(self.intercept), *terms])
        select_exprs = (
            f"{feature_array_sql(self.features)} AS features",
            f"{prediction} AS prediction",
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {sql} FROM __THIS__")
            for sql in select_exprs
        ]
        return PipelineModel(stages)

    def score(self, rows: Moments) -> RegressionScore:
        """Evaluate the model from precomputed moments, without rescanning the data."""
        residual_weights = np.append(self.weights, -1.0)
        bias = self.intercept + rows.means @ residual_weights
        mse = float(
            max(residual_weights @ rows.covariance @ residual_weights, 0.0) + bias**2
        )
        label_variance = float(rows.covariance[-1, -1])
        return RegressionScore(
            rows.n, mse, 1 - mse / label_variance if label_variance else None
        )


@dataclass(frozen=True)
class CrossValidationResult:
    """The model and validation score for each held-out fold."""

    models: dict[int, LinearModel]
    scores: dict[int, RegressionScore]

    def out_of_fold_prediction(self) -> Column:
        """Predict each row with the model fitted without its ``fold``."""
        fold_col = col("fold")
        cases = [
            when(fold_col == fold, model.prediction())
            for fold, model in self.models.items()
        ]
        return coalesce(*cases, lit(None).cast("double"))

    @property
    def neg_mse_mean(self) -> float | None:
        """The unweighted mean of the negative MSE across folds."""
        return _summarize_non_null(
            np.mean, [-score.mse for score in self.scores.values()]
        )

    @property
    def r2_mean(self) -> float | None:
        """The unweighted mean of R2 across folds where it is defined."""
        return _summarize_non_null(
            np.mean, [score.r2 for score in self.scores.values()]
        )

    @property
    def r2_std(self) -> float | None:
        """The population standard deviation of R2 across folds where it is defined."""
        return _summarize_non_null(np.std, [score.r2 for score in self.scores.values()])


def fit_ols(rows: Moments) -> LinearModel:
    """Minimise the sum of squared errors (SSE)."""
    return _fit_penalized(rows, l1=0.0, l2=0.0)


def fit_ridge(rows: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise ``SSE + alpha * sum(w^2)`` on the unscaled features."""
    return _fit_penalized(rows, l1=0.0, l2=alpha / max(rows.n, 1))


def fit_lasso(rows: Moments, alpha: float = 1.0) -> LinearModel:
    """Minimise ``SSE / 2n + alpha * sum|w|`` on the unscaled features."""
    return _fit_penalized(rows, l1=alpha, l2=0.0)


def fit_elastic_net(
    rows: Moments,
    strength: float = ELASTIC_NET_STRENGTH,
    l1_ratio: float = ELASTIC_NET_L1_RATIO,
    max_iterations: int = ELASTIC_NET_ITERATIONS,
) -> LinearModel:
    """Minimise MLlib's elastic net objective, which penalises the standardised weights."""
    stddev = np.sqrt(np.diag(rows.covariance))
    l1, l2 = elastic_net_penalties(strength, l1_ratio, stddev[-1])
    return _fit_penalized(rows, l1 * stddev[:-1], l2 * stddev[:-1] ** 2, max_iterations)


def elastic_net_penalties(
    strength: float, l1_ratio: float, label_stddev: float
) -> tuple[float, float]:
    """Return ``(l1, l2)`` for ``SSE / 2n + l1 * sum|v| + l2 * sum(v^2) / 2``, with standardised ``v``."""
    return strength * l1_ratio, strength * (1 - l1_ratio) / (label_stddev or 1.0)


def cross_validate(
    fit: Callable[[Moments], LinearModel], folds: Mapping[int, Moments]
) -> CrossValidationResult:
    """Hold out each fold in turn, fit on the rest and score on the held-out fold."""
    models = {
        fold: fit(
            Moments.total(
                moments.design, (folds[other] for other in folds if other != fold)
            )
        )
        for fold, moments in folds.items()
    }
    return CrossValidationResult(
        models, {fold: models[fold].score(folds[fold]) for fold in folds}
    )


def tune_lasso(
    folds: Mapping[int, Moments], alphas: Sequence[float] = LASSO_ALPHAS
) -> tuple[dict[float, CrossValidationResult], float]:
    """Cross-validate each alpha. Return the results and the lowest alpha with the best mean R2."""
    results = {
        alpha: cross_validate(partial(fit_lasso, alpha=alpha), folds)
        for alpha in alphas
    }
    r2_by_alpha = {
        a: -np.inf if cv.r2_mean is None else cv.r2_mean for a, cv in results.items()
    }
    best_r2 = max(r2_by_alpha.values())
    return results, min(
        alpha for alpha in alphas if r2_by_alpha[alpha] >= best_r2 - SCORE_TOLERANCE
    )


def fit_ridge_per_group(
    rows: DataFrame, design: DesignSpec, by: Sequence[str], alpha: float = 1.0
) -> DataFrame:
    """Fit one ridge model per group, returning ``n``, ``intercept`` and ``weights``.

    ``alpha`` must be positive. Rows are aggregated to moments map-side, so a group's raw rows are
    never shuffled to one task. Tasks then solve whole batches of groups at once. Weights below 1e-9
    in magnitude are reported as 0.
    """
    n_features = len(design.features)

    @arrow_udf("array<double>")
    def solve(moments: pa.Array) -> pa.Array:
        n, *arrays = moments.flatten()
        means, *second_moments = (
            array.flatten().to_numpy().reshape(len(n), -1) for array in arrays
        )
        scatter = covariances(*second_moments) * n.to_numpy()[:, None, None]
        gram = scatter[:, :n_features, :n_features] + alpha * np.eye(n_features)
        weights = np.linalg.solve(gram, scatter[:, :n_features, n_features:])[:, :, 0]
        intercept = means[:, n_features] - np.sum(
            means[:, :n_features] * weights, axis=1
        )
        weights[np.abs(weights) < _NEGLIGIBLE_WEIGHT] = 0.0
        flat_coefs = np.column_stack([intercept, weights]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat_coefs.size + 1, n_features + 1), flat_coefs
        )

    solution = solve(struct("n", *MOMENT_COLUMNS))
    solutions_df = group_moments(rows, design, by).withColumn("solution", solution)
    return solutions_df.select(
        *by,
        "n",
        col("solution")[0].alias("intercept"),
        F.slice("solution", 2, n_features).alias("weights"),
    )


def minimise_penalised(
    gradient: Callable[[np.ndarray], np.ndarray],
    lipschitz: float,
    l1: np.ndarray,
    stop_after: int | None = None,
) -> np.ndarray:
    """Minimise a convex quadratic plus ``sum(l1 * |v|)``.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with gradient-based
    adaptive restart (O'Donoghue and Candes, 2015). ``lipschitz`` is an upper bound on the Hessian's
    eigenvalues. Weights removed by the L1 penalty are exactly 0. Raises ``ArithmeticError`` if it
    does not converge, unless ``stop_after`` sets an explicit iteration limit.
    """
    current = lookahead = np.zeros(len(l1))
    momentum_steps = 0
    for _ in range(stop_after or MAX_ITERATIONS):
        prox_input = lookahead - gradient(lookahead) / lipschitz
        previous = current
        current = prox_input - np.clip(prox_input, -l1 / lipschitz, l1 / lipschitz)
        if np.abs(current - lookahead).max(initial=0) <= 1e-14 * np.abs(prox_input).max(
            initial=0
        ):
            return current
        momentum_steps = (
            0
            if (lookahead - current) @ (current - previous) > 0
            else momentum_steps + 1
        )
        lookahead = current + momentum_steps / (momentum_steps + 3) * (
            current - previous
        )
    if stop_after is None:
        raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")
    return current


def _fit_penalized(
    rows: Moments,
    l1: np.ndarray | float,
    l2: np.ndarray | float,
    stop_after: int | None = None,
) -> LinearModel:
    """Minimise ``SSE / 2n + sum(l1 * |w|) + sum(l2 * w^2) / 2`` with diagonal preconditioning."""
    n_features = len(rows.design.features)
    nonconstant = np.flatnonzero(np.diag(rows.covariance)[:n_features])
    hessian = (rows.covariance[:n_features, :n_features] + l2 * np.eye(n_features))[
        np.ix_(nonconstant, nonconstant)
    ]
    scale = np.sqrt(np.diag(hessian))
    hessian, rhs = (
        hessian / np.outer(scale, scale),
        rows.covariance[nonconstant, n_features] / scale,
    )
    l1 = np.broadcast_to(l1, n_features)[nonconstant] / scale

    if l1.any():
        lipschitz = np.linalg.eigvalsh(hessian)[-1]
        solution = minimise_penalised(
            lambda v: hessian @ v - rhs, lipschitz, l1, stop_after
        )
    else:
        solution = np.linalg.lstsq(hessian, rhs, rcond=1e-12)[0]
    weights = np.zeros(n_features)
    weights[nonconstant] = solution / scale
    intercept = float(rows.means[n_features] - rows.means[:n_features] @ weights)
    return LinearModel(
        tuple(rows.design.features), intercept, tuple(weights.tolist()), rows.n
    )


def _summarize_non_null(
    statistic: Callable, values: list[float | None]
) -> float | None:
    non_null = [value for value in values if value is not None]
    return float(statistic(non_null)) if non_null else None
