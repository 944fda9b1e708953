"""Approximate aggregations whose state size is independent of group size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    log2,
    percentile_approx,
    posexplode,
    var_pop,
)

from assayer.functions.columns import ColumnOrName, double_array
from assayer.functions.draws import shuffle_key
from assayer.functions.metrics import absolute_error

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^13 HyperLogLog registers give about 1% standard error, and near-exact counts at low cardinality.
_DISTINCT_PRECISION = 13

_ERROR_BANDS_PER_DOUBLING = 2


def approximate_distinct(key: str) -> Column:
    """Return an order-independent aggregate that estimates the number of distinct non-null keys."""
    sketch = hll_sketch_agg(key, _DISTINCT_PRECISION)
    # The estimate of an unmerged sketch depends on insertion order. A union, even with itself,
    # makes the estimate depend only on the registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def quantiles(column: ColumnOrName, levels: Sequence[float]) -> Column:
    """Return an aggregate for the approximate quantile at each level, without interpolation."""
    return percentile_approx(column, double_array(levels), QUANTILE_ACCURACY)


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, levels: Sequence[float]
) -> DataFrame:
    """Return ``level_no`` (1-based), ``level``, ``n`` and ``quantile`` for each group and level."""
    quantiles_df = df.groupBy(*by).agg(
        count(value_col).alias("n"), quantiles(value_col, levels).alias("quantiles")
    )
    exploded_df = quantiles_df.select(
        *by, "n", posexplode("quantiles").alias("place", "quantile")
    )
    level = double_array(levels)[col("place")]
    return exploded_df.select(
        *by, (col("place") + 1).alias("level_no"), level.alias("level"), "n", "quantile"
    )


def bootstrap_rmse(
    predictions: DataFrame,
    by: Sequence[str],
    label: str,
    prediction: str = "prediction",
    confidence: float = 0.95,
    n_resamples: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n``, exact ``rmse`` and a bootstrap interval (``rmse_low``, ``rmse_high``) per group.

    Row-level resampling would cost ``n_resamples`` times the row count. Instead, Spark aggregates
    each group's squared errors into log-scale buckets, and each resample draws multinomial bucket
    counts. Rare large errors get their own buckets, which preserves the effect of heavy tails.
    """
    error = absolute_error(label, prediction)
    squared_error = error * error
    bucket_id = floor(log2(error) * _ERROR_BANDS_PER_DOUBLING).alias("band_no")
    buckets_df = predictions.groupBy(*by, bucket_id).agg(
        count("*").alias("count"),
        avg(squared_error).alias("mean"),
        var_pop(squared_error).alias("variance"),
        F.min(error).alias("smallest"),
        F.max(error).alias("largest"),
    )
    groups_df = buckets_df.groupBy(*by).agg(
        F.sum("count").alias("n"),
        expr("sqrt(sum(count * mean) / sum(count))").alias("rmse"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        expr("sort_array(collect_list(struct(band_no, count, mean, variance)))").alias(
            "bands"
        ),
    )
    interval_levels = ((1 - confidence) / 2, (1 + confidence) / 2)

    @arrow_udf("array<double>")
    def compute_interval(buckets: pa.Array, seeds: pa.Array) -> pa.Array:
        flattened = buckets.flatten()
        stats = np.stack(
            [flattened.field(name).to_numpy() for name in ("count", "mean", "variance")]
        )
        stats_by_group = np.split(
            stats, np.cumsum(buckets.value_lengths().to_numpy())[:-1], axis=1
        )
        bounds = [
            np.quantile(
                _resample_rmse(*group_stats, n_resamples, group_seed),
                interval_levels,
                method="nearest",
            )
            for group_stats, group_seed in zip(
                stats_by_group, seeds.to_numpy().view(np.uint64)
            )
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    intervals_df = groups_df.withColumn(
        "bounds", compute_interval("bands", shuffle_key("bootstrap", seed, *by))
    )
    return intervals_df.select(
        *by,
        "n",
        "rmse",
        expr("least(greatest(bounds[0], smallest), largest)").alias("rmse_low"),
        expr("least(greatest(bounds[1], smallest), largest)").alias("rmse_high"),
    )


def _resample_rmse(
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    n_resamples: int,
    seed: int,
) -> np.ndarray:
    """Return the RMSE of each resample, modelling within-bucket variance as Gaussian noise."""
    n = counts.sum()
    # Buckets at or below the mean are too similar to affect the tails, so pool them into one.
    is_low = np.arange(len(means)) <= np.searchsorted(means[1:], counts @ means / n)
    low_mean = np.average(means[is_low], weights=counts[is_low])
    low_variance = np.average(
        variances[is_low] + (means[is_low] - low_mean) ** 2, weights=counts[is_low]
    )
    counts = np.append(counts[~is_low], counts[is_low].sum())
    means = np.append(means[~is_low], low_mean)
    variances = np.append(variances[~is_low], low_variance)

    rng = np.random.default_rng(seed)
    draws = rng.multinomial(int(n), counts / n, size=n_resamples)
    sse = draws @ means + np.sqrt(draws @ variances) * rng.standard_normal(n_resamples)
    return np.sqrt(np.maximum(sse, 0.0) / n)
