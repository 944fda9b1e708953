"""Depth-limited random forests built on MLlib.

The depth limit bounds the model size regardless of the data. For trees that grow until their
leaves are pure, see :mod:`deep_forest`.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct, when

from assayer.functions import metrics
from assayer.operators.splits import assign_folds
from assayer.operators.tree_inspection import rank_importances
from assayer.session import cached, run_concurrently, create_local_dataframe
from assayer.sources.storage import scratch_folder

# (min, max) rows per partition. Every partition adds its own histograms to each MLlib shuffle, so
# extra partitions only help once each has the minimum number of rows.
_PARTITION_ROWS = (25_000, 2_000_000)
# Each running fit caches its bootstrap samples, so cap concurrency at this many tasks per core.
_TASKS_PER_CORE = 3
# Up to this depth, traversing the trees from the root at every level is as fast as caching node IDs.
_UNCACHED_DEPTH = 3


@dataclass(frozen=True)
class ForestSpec:
    """Input columns and hyperparameters for a random forest.

    All values must be finite. ``key`` names the unique column used for bootstrap sampling. For
    forests stored as tables, ``category`` may name an int column whose non-negative values are
    treated as one-hot features; -1 means the row has no category.
    """

    features: Sequence[str]
    label: str
    key: str = "id"
    n_trees: int = 20
    max_depth: int = 10
    feature_share: float = 1 / 3
    max_bins: int = 32
    seed: int | None = 42
    category: str | None = None

    @property
    def inputs(self) -> list[str]:
        """The feature columns, followed by the category column if set."""
        return [*self.features, self.category] if self.category else list(self.features)

    @property
    def features_per_node(self) -> int:
        """The number of candidate features per split: ``feature_share`` of the total, rounded up."""
        return math.ceil(round(len(self.features) * self.feature_share, 9))

    def readable(self) -> "ForestSpec":
        """Return a spec for an interpretable forest on the same columns: ten trees of depth 3."""
        return replace(self, n_trees=10, max_depth=3, feature_share=1.0, max_bins=128)


class TunedForest(NamedTuple):
    """The mean validation RMSE per depth, the best depth, and the model refitted on all rows."""

    rmse_by_depth: dict[int, float]
    best_depth: int
    model: PipelineModel


def fit_forest(
    rows: DataFrame, spec: ForestSpec, n_rows: int | None = None
) -> PipelineModel:
    """Fit a pipeline of a feature assembler and a random forest regressor.

    Pass ``n_rows``, if known, to avoid a count over the input.
    """
    return fit_at_depths(rows, spec, [spec.max_depth], n_rows)[0]


def fit_at_depths(
    rows: DataFrame, spec: ForestSpec, depths: Sequence[int], n_rows: int | None = None
) -> list[PipelineModel]:
    """Fit one forest per depth limit, sharing one cached copy of the training data."""
    n_partitions = _choose_partition_count(rows.count() if n_rows is None else n_rows)
    with cached(_prepare_training_rows(rows, spec, n_partitions)) as train_df:
        return _fit_forests(
            rows.sparkSession,
            [(train_df, depth) for depth in depths],
            spec,
            n_partitions,
        )


def predict(
    model: PipelineModel, rows: DataFrame, output: str = "prediction"
) -> DataFrame:
    """Add the mean of the trees' predictions as the ``output`` column."""
    return (
        model.transform(rows).drop("_features").withColumnRenamed("_prediction", output)
    )


def predict_out_of_fold(
    folds_df: DataFrame,
    spec: ForestSpec,
    folds: Sequence[int],
    output: str = "prediction",
) -> DataFrame:
    """Predict each ``fold`` with a forest fitted on the other folds."""
    if not folds:
        return folds_df.withColumn(output, lit(None).cast("double"))
    fold_sizes = dict(folds_df.groupBy("fold").count().dropna().collect())
    models = _fit_without_folds(folds_df, spec, fold_sizes, folds, [spec.max_depth])
    predictions = [
        predict(
            models[fold, spec.max_depth], folds_df.filter(col("fold") == fold), output
        )
        for fold in folds
    ]
    return reduce(DataFrame.union, predictions)


def tune_forest(
    rows: DataFrame, spec: ForestSpec, depths: Sequence[int] = (2, 10), n_folds: int = 2
) -> TunedForest:
    """Choose the depth with the lowest mean RMSE over random folds. Ties go to the lower depth."""
    folds_df = assign_folds(rows, spec.key, n_folds, spec.seed)
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    n_rows = sum(fold_sizes.values())
    models = _fit_without_folds(folds_df, spec, fold_sizes, sorted(fold_sizes), depths)

    def evaluate_fold(fold: int) -> Row:
        scored_df = folds_df.filter(col("fold") == fold)
        for depth in depths:
            scored_df = predict(models[fold, depth], scored_df, f"_depth_{depth}")
        return scored_df.agg(
            *(metrics.rmse(spec.label, f"_depth_{depth}") for depth in depths)
        ).first()

    fold_rmses = run_concurrently(
        rows.sparkSession,
        *(partial(evaluate_fold, fold) for fold in sorted(fold_sizes)),
    )
    mean_rmses = [fmean(rmses[i] for rmses in fold_rmses) for i in range(len(depths))]
    _, best_depth = min(zip(mean_rmses, depths))
    model = fit_forest(rows, replace(spec, max_depth=best_depth), n_rows)
    return TunedForest(dict(zip(depths, mean_rmses)), best_depth, model)


def ranked_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per feature with its importance, rounded importance and rank."""
    assembler, forest = model.stages
    values = [[forest.featureImportances.toArray().tolist()]]
    importances_df = create_local_dataframe(spark, values, "importances array<double>")
    return rank_importances(importances_df, assembler.getInputCols())


def tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per node of every tree, read from a saved copy of the model.

    A tree's root has ``node_no`` 1, and node ``k`` has the children ``2k`` (value at most the
    threshold) and ``2k + 1``. ``feature`` and ``threshold`` are null on leaves.
    """
    with scratch_folder(spark) as temp_dir:
        model.stages[-1].save(f"{temp_dir}/model")
        raw_nodes_df = spark.read.parquet(f"{temp_dir}/model/data").select(
            "treeID", "nodeData.*"
        )
        # Safe to collect: the nodes are no larger than the model, which is already on the driver.
        return spark.createDataFrame(
            _extract_numbered_nodes(raw_nodes_df, model).toArrow()
        )


def _fit_without_folds(
    folds_df: DataFrame,
    spec: ForestSpec,
    fold_sizes: Mapping[int, int],
    folds: Sequence[int],
    depths: Sequence[int],
) -> dict[tuple[int, int], PipelineModel]:
    """Fit a forest per (held-out fold, depth), matching :func:`fit_forest` on the other folds.

    Filtering out a fold preserves the partitioning and order of the remaining rows, so all fits
    with the same partition count share one cached copy of the data.
    """
    fits_by_partition_count = defaultdict(list)
    models = {}
    # Start the slowest (deepest) fits first.
    for depth in sorted(depths, reverse=True):
        for fold in folds:
            fits_by_partition_count[
                _choose_partition_count(
                    sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
                )
            ].append((fold, depth))
    for n_partitions, fit_keys in fits_by_partition_count.items():
        with cached(
            _prepare_training_rows(folds_df, spec, n_partitions, "fold")
        ) as prepared_df:
            fits = [
                (prepared_df.filter(col("fold") != fold), depth)
                for fold, depth in fit_keys
            ]
            models.update(
                zip(
                    fit_keys,
                    _fit_forests(folds_df.sparkSession, fits, spec, n_partitions),
                )
            )
    return models


def _choose_partition_count(n_rows: int) -> int:
    if not n_rows:
        raise ValueError("a forest needs at least one training row")
    min_rows, max_rows = _PARTITION_ROWS
    return math.ceil(max(math.sqrt(n_rows / min_rows), n_rows / max_rows))


def _build_assembler(spec: ForestSpec) -> VectorAssembler:
    return VectorAssembler(inputCols=list(spec.features), outputCol="_features")


def _prepare_training_rows(
    rows: DataFrame, spec: ForestSpec, n_partitions: int, *keep: str
) -> DataFrame:
    """Return the feature vector, label and ``keep`` columns, partitioned and sorted by key.

    MLlib's bootstrap sampling depends on partitioning and row order, so fixing both makes training
    deterministic across runs and task retries.
    """
    partitioned_df = rows.repartition(n_partitions, spec.key).sortWithinPartitions(
        spec.key
    )
    return (
        _build_assembler(spec)
        .transform(partitioned_df)
        .select("_features", spec.label, *keep)
    )


def _fit_forests(
    spark: SparkSession,
    fits: Sequence[tuple[DataFrame, int]],
    spec: ForestSpec,
    n_partitions: int,
) -> list[PipelineModel]:
    """Concurrently fit one forest per (prepared training data, depth limit) pair."""

    def fit(train_df: DataFrame, depth: int) -> PipelineModel:
        regressor = RandomForestRegressor(
            featuresCol="_features",
            labelCol=spec.label,
            predictionCol="_prediction",
            numTrees=spec.n_trees,
            maxDepth=depth,
            featureSubsetStrategy=str(spec.features_per_node),
            maxBins=spec.max_bins,
            minInfoGain=1e-12,
            seed=spec.seed,
            cacheNodeIds=depth > _UNCACHED_DEPTH,
            # The node ID cache has a short lineage, and checkpointing would write all of it out.
            checkpointInterval=-1,
        )
        return PipelineModel([_build_assembler(spec), regressor.fit(train_df)])

    max_concurrency = math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / n_partitions
    )
    return run_concurrently(
        spark, *(partial(fit, *args) for args in fits), at_once=max_concurrency
    )


def _extract_numbered_nodes(raw_nodes_df: DataFrame, model: PipelineModel) -> DataFrame:
    assembler, forest = model.stages
    # Saved IDs are in preorder, so a descendant is in the right subtree if its ID is at least the
    # right child's. Descending from the root one level at a time builds up each node's number.
    descend_sql = """(at, level) -> CASE
        WHEN at.id = node.id THEN at
        WHEN node.id < nodes[at.id].rightChild THEN (nodes[at.id].leftChild AS id, 2 * at.no AS no)
        ELSE (nodes[at.id].rightChild AS id, 2 * at.no + 1 AS no) END"""
    levels_sql = f"sequence(0, {forest.getMaxDepth()})"
    numbered_nodes_sql = f"""transform(nodes, node ->
        (aggregate({levels_sql}, (0 AS id, 1L AS no), {descend_sql}).no AS node_no, node AS node))"""
    fields = [
        "id",
        "leftChild",
        "rightChild",
        "split",
        "rawCount",
        "prediction",
        "impurity",
    ]
    nodes_df = (
        raw_nodes_df.groupBy("treeID")
        .agg(sort_array(collect_list(struct(*fields))).alias("nodes"))
        .selectExpr("treeID", f"inline({numbered_nodes_sql})")
        .select("treeID", "node_no", "node.*")
    )
    is_split = col("leftChild") >= 0
    return nodes_df.select(
        col("treeID").alias("tree_no"),
        "node_no",
        get(lit(assembler.getInputCols()), "split.featureIndex").alias("feature"),
        when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        col("rawCount").alias("n_draws"),
        col("prediction").alias("mean"),
        col("impurity").alias("mse"),
    )
