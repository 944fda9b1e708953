"""Elastic net regression on hashed features from a few numeric columns and one text column.

Each row sets the numeric columns' hash slots and at most one other, so text slots are mutually
exclusive. The moments of the full feature vector can therefore be derived from the numeric columns'
moments and their means per text slot, whose count is bounded by the hash width. An iterative fit
would instead scan the data once per iteration and regularisation strength.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from assayer.functions.columns import quoted
from assayer.operators import linear
from assayer.operators.features import HASH_WIDTH, name_slots, with_text_slot
from assayer.operators.moments import DesignSpec, Moments, collect_moments
from assayer.session import cached

# Cap the hash width because a model has one weight per slot and is collected and broadcast.
MAX_WIDTH = 1 << 22


@dataclass(frozen=True, eq=False)
class HashedModel:
    """A linear model over the numeric slots, plus the non-zero weights of the text slots."""

    numeric: linear.LinearModel
    slots: np.ndarray
    slot_weights: np.ndarray

    def predict(self, hashed_df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the model's prediction to a DataFrame from :func:`with_slot_columns`."""
        weights = pa.table({"slot": self.slots, "_weight": self.slot_weights})
        weights_df = broadcast(hashed_df.sparkSession.createDataFrame(weights))
        prediction = self.numeric.prediction() + coalesce("_weight", lit(0.0))
        return (
            hashed_df.join(weights_df, "slot", "left")
            .withColumn(output, prediction)
            .drop("_weight")
        )


def with_slot_columns(
    df: DataFrame, numeric_cols: Sequence[str], text_col: str, width: int = HASH_WIDTH
) -> tuple[DataFrame, list[str]]:
    """Add the hashed features as columns. Return the DataFrame and the numeric slot column names.

    Each numeric slot becomes a column summing all features that hash to it, including a colliding
    text value. ``slot`` holds the text's slot, or null if it collides with a numeric slot.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"the hash width must not exceed {MAX_WIDTH}")
    cols_by_slot = defaultdict(list)
    for name, slot in zip(numeric_cols, name_slots(numeric_cols, width)):
        cols_by_slot[slot].append(quoted(name))
    slot_exprs = {
        f"slot_{slot}": expr(" + ".join([*names, f"double(slot <=> {slot})"]))
        for slot, names in cols_by_slot.items()
    }
    text_only_slot = when(~col("slot").isin(list(cols_by_slot)), col("slot"))
    hashed_df = with_text_slot(df, text_col, width).withColumns(
        {**slot_exprs, "slot": text_only_slot}
    )
    return hashed_df, list(slot_exprs)


def fit_hashed_elastic_nets(
    hashed_df: DataFrame,
    design: DesignSpec,
    strengths: Sequence[float],
    l1_ratio: float = linear.ELASTIC_NET_L1_RATIO,
) -> list[HashedModel]:
    """Fit one model per regularisation strength, reusing the same moments."""
    moments = collect_moments(hashed_df, design)
    means = array(*(avg(quoted(name)) for name in design.columns)).alias("means")
    slot_stats_df = (
        hashed_df.filter("slot IS NOT NULL")
        .groupBy("slot")
        .agg(count("*").alias("n"), means)
    )
    # A slot present in every row is a constant feature, so its weight stays 0.
    slot_stats = (
        slot_stats_df.filter(col("n") < moments.n)
        .toArrow()
        .sort_by("slot")
        .combine_chunks()
    )
    return [_solve(moments, slot_stats, strength, l1_ratio) for strength in strengths]


def fit_mixed_elastic_net(
    hashed_df: DataFrame, label_col: str
) -> tuple[LinearRegressionModel, int]:
    """Fit the default elastic net with MLlib on ``features`` hashed from any number of text columns.

    Return the model and the number of non-constant slots.
    """
    regression = LinearRegression(
        labelCol=label_col,
        regParam=linear.ELASTIC_NET_STRENGTH,
        elasticNetParam=linear.ELASTIC_NET_L1_RATIO,
        maxIter=linear.ELASTIC_NET_ITERATIONS,
        tol=1e-9,
    )
    with cached(hashed_df.select("features", label_col)) as train_df:
        summary_df = train_df.select(
            Summarizer.metrics("min", "max").summary(col("features"))
        )
        min_values, max_values = summary_df.first()[0]
        return regression.fit(train_df), int(
            np.sum(min_values.toArray() < max_values.toArray())
        )


def _solve(
    moments: Moments, slot_stats: pa.Table, strength: float, l1_ratio: float
) -> HashedModel:
    n_features = len(moments.design.features)
    n = max(moments.n, 1)
    stddev = np.sqrt(np.diag(moments.covariance))
    nonconstant = np.flatnonzero(stddev[:n_features])
    numeric_cov = moments.covariance[np.ix_(nonconstant, nonconstant)]

    slot_freq = slot_stats["n"].to_numpy() / n
    slot_means = (
        slot_stats["means"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features + 1)
    )
    cross_cov = slot_freq[:, None] * (slot_means - moments.means)
    text_numeric_cov = cross_cov[:, nonconstant]
    label_cov = np.concatenate(
        [moments.covariance[nonconstant, n_features], cross_cov[:, n_features]]
    )
    scale = np.concatenate([stddev[nonconstant], np.sqrt(slot_freq * (1 - slot_freq))])
    l1, l2 = linear.elastic_net_penalties(strength, l1_ratio, stddev[n_features])

    def gradient(w_standardised: np.ndarray) -> np.ndarray:
        w_numeric, w_text = np.split(w_standardised / scale, [len(nonconstant)])
        numeric_term = numeric_cov @ w_numeric + w_text @ text_numeric_cov
        text_term = text_numeric_cov @ w_numeric + slot_freq * (
            w_text - slot_freq @ w_text
        )
        return (
            np.concatenate([numeric_term, text_term]) - label_cov
        ) / scale + l2 * w_standardised

    # The correlation matrix of mutually exclusive indicators has no eigenvalue above 2.
    correlations = numeric_cov / np.outer(stddev[nonconstant], stddev[nonconstant])
    lipschitz = np.linalg.eigvalsh(correlations).max(initial=0.0) + 2 + l2
    solution = (
        linear.minimise_penalised(gradient, lipschitz, np.full(len(scale), l1)) / scale
    )

    weights = np.zeros(n_features)
    w_text = solution[len(nonconstant) :]
    weights[nonconstant] = solution[: len(nonconstant)]
    intercept = float(
        moments.means[n_features]
        - moments.means[:n_features] @ weights
        - slot_freq @ w_text
    )
    model = linear.LinearModel(
        tuple(moments.design.features), intercept, tuple(weights), moments.n
    )
    return HashedModel(
        model, slot_stats["slot"].to_numpy()[w_text != 0], w_text[w_text != 0]
    )
