"""Exact top-k search by inner product, on a pivot-distance index (iDistance).

Each vector is keyed by its nearest pivot and its distance to it. Sorted by that key, consecutive
vectors form *annuli* around the pivots, and consecutive annuli form *shards* of bounded size. By the
triangle inequality, a query at distance ``d`` from a pivot is at least ``|d - r|`` from a vector at
distance ``r``, which gives an upper bound on the scores in an annulus or a shard.

Each query is first run against its home shard, the one its own key falls in. The k-th score there
is the threshold for pruning other shards, and the scan within a shard stops at the first annulus
whose bound is below the threshold. Pruning is effective on clustered data and saves nothing on
uniformly distributed high-dimensional data. The result is exact either way.
"""

from collections.abc import Callable
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from assayer.llm.annuli import as_matrix, distances, score_bound, search_shard
from assayer.llm.steps import stored_steps
from assayer.sources.sinks import materialize_table

MAX_PIVOTS = 128
# Maximum sample size for fitting pivots. The choice of pivots affects performance, not results.
PIVOT_SAMPLE = 4_096
# Each task compares one shard of at most SHARD_ROWS vectors with about QUERY_BLOCK queries.
SHARD_ROWS = 8_192
QUERY_BLOCK = 2_048

_FOUND = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if it is not a finite 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(embedding, quantize_component)


class PivotIndex(NamedTuple):
    """The pivots, the indexed ``vectors``, and ``rings``: statistics for each (shard, pivot)."""

    pivots: np.ndarray
    vectors: DataFrame
    rings: DataFrame


def build_index(vectors_df: DataFrame) -> PivotIndex:
    """Build an index over ``vec_id`` and the integer array ``vector`` in the shared directory.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. Identical vectors are spread over as many
    shards as needed.
    """
    valid_df = _prepare_vectors(vectors_df)
    pivots = _fit_pivots(valid_df)
    keyed_df = valid_df.withColumn("distances", _pivot_distances(pivots)).selectExpr(
        *valid_df.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS pivot",
        "array_min(distances) AS radius",
    )
    with stored_steps(vectors_df.sparkSession) as materialize:
        sorted_df = materialize(keyed_df).orderBy("pivot", "radius", "vec_id")
        shard_id = expr(f"monotonically_increasing_id() div {SHARD_ROWS}")
        indexed_df = materialize_table(
            sorted_df.withColumn("shard", shard_id), "pivot-index"
        )
    rings_df = indexed_df.groupBy("shard", "pivot").agg(
        F.min("radius").alias("inner"),
        F.max("radius").alias("outer"),
        F.max("square").alias("top"),
    )
    return PivotIndex(pivots, indexed_df, materialize_table(rings_df, "pivot-rings"))


def search_top_k(queries_df: DataFrame, index: PivotIndex, k: int) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Queries are preprocessed as in :func:`build_index`. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties are broken by ascending id. If a query has fewer than ``k``
    candidates, all are returned. Scores above 9.2e18 in magnitude saturate at the 64-bit limit.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with stored_steps(queries_df.sparkSession) as materialize:
        queries_df = materialize(
            _prepare_vectors(queries_df).withColumnRenamed("vec_id", "query_id")
        )
        n_blocks = queries_df.count() // QUERY_BLOCK + 1
        queries_df = queries_df.withColumn(
            "block", pmod(F.hash("query_id"), lit(n_blocks))
        )

        def probe_shards(probes_df: DataFrame) -> DataFrame:
            query_groups = probes_df.join(queries_df.drop("block"), "query_id").groupBy(
                "shard", "block"
            )
            tile_keys_df = probes_df.selectExpr("shard", "block AS tile").distinct()
            vector_groups = index.vectors.join(tile_keys_df, "shard").groupBy(
                "shard", "tile"
            )
            return query_groups.cogroup(vector_groups).applyInArrow(
                _make_shard_search(index.pivots, k), _FOUND
            )

        proximity_key = struct("distance", "gap", xxhash64("query_id", "shard"))
        bounds_by_query = _compute_ring_bounds(queries_df, index, n_blocks).groupBy(
            "query_id", "block"
        )
        home_shards_df = materialize(
            bounds_by_query.agg(min_by("shard", proximity_key).alias("shard"))
        )
        home_results_df = materialize(
            probe_shards(home_shards_df.withColumn("floor", lit(None).cast("long")))
        )

        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        query_thresholds_df = queries_df.join(
            home_shards_df.selectExpr("query_id", "shard AS home"), "query_id"
        ).join(home_results_df.groupBy("query_id").agg(kth_score), "query_id", "left")
        probe_filter = "shard != home AND (floor IS NULL OR bound >= floor)"
        probes_df = _compute_ring_bounds(query_thresholds_df, index, n_blocks).filter(
            probe_filter
        )
        other_results_df = probe_shards(
            materialize(
                probes_df.select("query_id", "block", "shard", "floor").distinct()
            )
        )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = home_results_df.unionByName(other_results_df).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = ranked_df.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return materialize_table(top_k_df, "neighbours")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and squared norm ``square`` for valid rows, one per id."""
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_df = typed_df.filter(col("vec_id").isNotNull() & squared_norm.isNotNull())
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


def _fit_pivots(vectors_df: DataFrame) -> np.ndarray:
    """Run a few k-means iterations on a sample and return the centroids."""
    sample = (
        vectors_df.orderBy(xxhash64("vec_id"))
        .limit(PIVOT_SAMPLE)
        .select("vector")
        .toArrow()
    )
    points = as_matrix(sample["vector"]).astype(np.float64)
    if not len(points):
        return np.zeros((1, 1))
    pivots = points[: min(MAX_PIVOTS, 2 * isqrt(len(points)))].copy()
    for _ in range(5):
        assignments = distances(points, pivots).argmin(axis=1)
        for pivot_id in np.unique(assignments):
            pivots[pivot_id] = points[assignments == pivot_id].mean(axis=0)
    return pivots


def _pivot_distances(pivots: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distance_matrix = distances(as_matrix(vectors), pivots)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, distance_matrix.ravel())

    return compute_distances("vector")


def _compute_ring_bounds(
    queries_df: DataFrame, index: PivotIndex, n_blocks: int
) -> DataFrame:
    """Compute the distance lower bound ``gap`` and score upper ``bound`` per query and ring."""
    distances_df = queries_df.select("*", posexplode(_pivot_distances(index.pivots)))
    distances_df = distances_df.withColumnsRenamed(
        {"pos": "pivot", "col": "distance"}
    ).drop("vector")
    rings_df = index.rings.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    gap = expr("greatest(`inner` - distance, distance - `outer`, 0D)")
    bound = score_bound(col("square"), col("top"), gap, col("distance") + col("outer"))
    return distances_df.join(rings_df, ["pivot", "block"]).withColumns(
        {"gap": gap, "bound": bound}
    )


def _make_shard_search(
    pivots: np.ndarray, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda queries, shard: search_shard(queries, shard, pivots, k)
