"""In-memory reference solvers that operate on raw rows, used to validate models fitted in Spark."""

import numpy as np


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Fit ridge regression by least squares on a design matrix augmented with the L2 penalty."""
    augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(augmented, np.append(y - y.mean(), np.zeros(x.shape[1])))[
        0
    ]
    return y.mean() - x.mean(axis=0) @ weights, weights


def lasso(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    return _coordinate_descent(x, y, np.full(x.shape[1], alpha), np.zeros(x.shape[1]))


def elastic_net(
    x: np.ndarray, y: np.ndarray, reg_param: float = 0.03
) -> tuple[float, np.ndarray]:
    x_std = x.std(axis=0)
    return _coordinate_descent(
        x, y, reg_param * 0.8 * x_std, reg_param * 0.2 * x_std**2 / y.std()
    )


def r2(y: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((y - predicted) ** 2) / np.var(y)


def rmse(y: np.ndarray, predicted: np.ndarray) -> float:
    return np.sqrt(np.mean((y - predicted) ** 2))


def split_gains(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[tuple]:
    """Return (gain, feature index, threshold) for every split, ordered by feature and threshold."""

    def sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    parent_sse, gains = sse(np.ones(len(y), bool)), []
    for feature_index, column in enumerate(x.T):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            left = column <= threshold
            gains.append(
                (parent_sse - sse(left) - sse(~left), feature_index, threshold)
            )
    return gains


def _coordinate_descent(x, y, l1, l2) -> tuple[float, np.ndarray]:
    centred = (x - x.mean(axis=0)).T.copy()
    residual = y - y.mean()
    weights = np.zeros(x.shape[1])
    variance = x.var(axis=0)
    for _ in range(100_000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(variance):
            rho = centred[j] @ residual / len(y) + variance[j] * weights[j]
            new_weight = np.sign(rho) * max(abs(rho) - l1[j], 0) / (variance[j] + l2[j])
            residual -= centred[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs((weights - previous_weights) * np.sqrt(variance)).max() < 1e-13:
            break
    return y.mean() - x.mean(axis=0) @ weights, weights
