"""Sufficient statistics for linear models: counts, means and covariances.

Moments are computed for all folds or groups in a single pass. Each group is centred on its own
mean, which avoids catastrophic cancellation and keeps groups independent. Moments are mergeable:
a fold's training set is the merge of the other folds, and streams can update them incrementally.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from assayer.functions.columns import quoted

MOMENT_COLUMNS = ("means", "products", "lowest", "highest")
MOMENTS_SCHEMA = "n bigint, " + ", ".join(
    f"{name} array<double>" for name in MOMENT_COLUMNS
)

_FIELDS = ("n", *MOMENT_COLUMNS)


@dataclass(frozen=True)
class DesignSpec:
    """Feature and label columns of a linear model."""

    features: Sequence[str]
    label: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the label column."""
        return (*self.features, self.label)


@dataclass(frozen=True, eq=False)
class Moments:
    """Moments of a dataset, with the minimum and maximum of each column.

    ``products`` holds the upper triangle of the population covariance matrix in row-major order.
    """

    design: DesignSpec
    n: int
    means: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def total(cls, design: DesignSpec, partials: Iterable) -> "Moments":
        """Merge ``Moments`` instances or :func:`group_moments` rows that share a design."""
        non_empty = [
            [getattr(partial, name) for name in _FIELDS]
            for partial in partials
            if partial.n
        ]
        if non_empty:
            return cls(design, *_merge_moments(non_empty))
        n_cols = len(design.columns)
        zeros = np.zeros(n_cols)
        return cls(design, 0, zeros, np.zeros(n_cols * (n_cols + 1) // 2), zeros, zeros)

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix, with exact zeros for constant columns."""
        return covariances(self.products[None], self.lowest[None], self.highest[None])[
            0
        ]

    def as_row(self) -> tuple:
        """Return the moments as a tuple matching ``MOMENTS_SCHEMA``."""
        return self.n, *(getattr(self, name) for name in MOMENT_COLUMNS)


def group_moments(
    df: DataFrame, design: DesignSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``MOMENTS_SCHEMA`` columns for each group. All input values must be finite."""
    values = [f"double({quoted(name)})" for name in design.columns]
    pairs = [f"{values[i]}, {values[j]}" for i, j in zip(*np.triu_indices(len(values)))]
    agg_specs = zip(
        MOMENT_COLUMNS,
        ("avg", "covar_pop", "min", "max"),
        (values, pairs, values, values),
    )
    agg_exprs = [
        expr(f"array({', '.join(f'{function}({arg})' for arg in arguments)}) AS {name}")
        for name, function, arguments in agg_specs
    ]
    return df.groupBy(*by).agg(count("*").alias("n"), *agg_exprs)


def collect_moments(df: DataFrame, design: DesignSpec) -> Moments:
    """Compute the moments of all rows and collect them to the driver."""
    return Moments.total(design, _collect_group_moments(df, design, "0").values())


def collect_fold_moments(df: DataFrame, design: DesignSpec) -> dict[int, Moments]:
    """Compute the moments of each ``fold`` and collect them to the driver."""
    return _collect_group_moments(df, design, "fold")


def covariances(products: np.ndarray, mins: np.ndarray, maxs: np.ndarray) -> np.ndarray:
    """Build covariance matrices from stacked moments, with zeros for constant columns."""
    n_groups, n_cols = mins.shape
    row_idx, col_idx = np.triu_indices(n_cols)
    matrices = np.empty((n_groups, n_cols, n_cols))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = products
    non_constant = mins < maxs
    return matrices * (non_constant[:, :, None] & non_constant[:, None, :])


def _collect_group_moments(
    df: DataFrame, design: DesignSpec, group_expr: str
) -> dict[int, Moments]:
    """Collect moments by a low-cardinality integer key in one pass, shuffling one row per task and group.

    Uses one matrix product per Arrow batch instead of one aggregate per column pair.
    """
    values = (
        f"double({quoted(name)}) AS x{i}" for i, name in enumerate(design.columns)
    )
    schema = f"part bigint, {MOMENTS_SCHEMA}"
    partials_df = df.selectExpr(f"bigint({group_expr}) AS part", *values).mapInArrow(
        _compute_partial_moments, schema
    )
    merged_df = partials_df.repartition("part").mapInArrow(
        _merge_partial_moments, schema
    )
    return {
        group_id: Moments(design, n, *map(np.array, stats))
        for group_id, n, *stats in sorted(merged_df.collect())
    }


def _compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple]:
        group_ids, *columns = (column.to_numpy() for column in batch.columns)
        values = np.stack(columns)
        triu_idx = np.triu_indices(len(columns))
        for group_id in np.unique(group_ids):
            group_values = values.compress(group_ids == group_id, axis=1)
            n = group_values.shape[1]
            mins = group_values.min(axis=1)
            maxs = group_values.max(axis=1)
            means = np.clip(group_values.mean(axis=1), mins, maxs)
            group_values -= means[:, None]
            yield group_id, n, means, (group_values @ group_values.T)[
                triu_idx
            ] / n, mins, maxs

    return _merge_groups(chain.from_iterable(map(compute_batch_moments, batches)))


def _merge_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_groups(row.values() for batch in batches for row in batch.to_pylist())


def _merge_groups(partials: Iterable[Iterable]) -> Iterator[pa.RecordBatch]:
    """Incrementally merge partial moments by group ID, the first field of each record."""
    totals = {}
    for group_id, *moments in partials:
        totals[group_id] = (
            _merge_moments([totals[group_id], moments])
            if group_id in totals
            else moments
        )
    for group_id, moments in totals.items():
        yield pa.record_batch(
            [[value] for value in (group_id, *moments)], ["part", *_FIELDS]
        )


def _merge_moments(partials: Sequence[Sequence]) -> tuple:
    """Merge partial moments into one tuple. Inputs and output follow ``MOMENTS_SCHEMA``."""
    n, means, products, mins, maxs = map(np.array, zip(*partials))
    row_idx, col_idx = np.triu_indices(means.shape[1])
    weights = n / n.sum()
    mins = mins.min(axis=0)
    maxs = maxs.max(axis=0)
    pooled_mean = np.clip(weights @ means, mins, maxs)
    between_products = (means - pooled_mean)[:, row_idx] * (means - pooled_mean)[
        :, col_idx
    ]
    return (
        int(n.sum()),
        pooled_mean,
        weights @ (products + between_products),
        mins,
        maxs,
    )
