import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assayer.llm import annuli, neighbours, queries
from assayer.llm.neighbours import build_index, search_top_k
from assayer.session import create_local_dataframe
from tests.llm.corpus import collect_sorted_rows
from tests.support import data_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_k_ids = sorted(
            (n for n in scores if n != query_id), key=lambda n: (-scores[n], n)
        )[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return results


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 6))
    centres *= 1_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[np.arange(count) % 12] + rng.normal(0, 8, (count, 6))
    return centres, points.astype(np.int64)


def test_matches_brute_force_with_duplicates_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 30)
    monkeypatch.setattr(annuli, "ANNULUS_ROWS", 4)
    points = generate_clustered_vectors(400)[1].tolist()
    edge_cases = [
        [],
        [0] * 6,
        [5],
        [1] * 9,
        [2**31 + 1, 3],
        [2**31 + 1, 2],
        [-(2**31), 1],
    ]
    vectors = dict(enumerate([*edge_cases, *points, *[points[0]] * 200], start=-7)) | {
        902: [0, 0, 2**50 + 1]
    }
    invalid_rows = [(900, None), (901, [1, None]), (None, points[0])]
    rows = [*vectors.items(), (3, vectors[3]), (4, [10**6]), *invalid_rows]
    df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": lit(1), "pivot": lit("x")}
    )

    index = build_index(df)
    assert index.vectors.groupBy("shard").count().agg(F.max("count")).first()[0] <= 50
    result_df = search_top_k(df.filter("vec_id < 5 OR vec_id % 9 = 0"), index, 5)
    assert collect_sorted_rows(result_df, "*") == brute_force_neighbours(
        vectors, [n for n in vectors if n < 5 or n % 9 == 0], 5
    )


def test_bounds_prune_most_annuli_for_clustered_vectors(monkeypatch):
    pivots, points = generate_clustered_vectors(6_000)
    distances = annuli.distances(points, pivots)
    scored_counts = []
    original_offer = annuli._TopKAccumulator.offer
    shard = pa.table({"vec_id": np.arange(len(points)), "vector": list(points)})
    shard = shard.append_column("square", [(points**2).sum(axis=1) * 1.0])
    query_table = shard[:24].rename_columns({"vec_id": "query_id"})
    shard = shard.append_column("pivot", [distances.argmin(1)]).append_column(
        "radius", [distances.min(1)]
    )
    monkeypatch.setattr(
        annuli._TopKAccumulator,
        "offer",
        lambda *args: (scored_counts.append(args[3].size), original_offer(*args)),
    )
    annuli.search_shard(
        query_table.append_column("floor", pa.nulls(24, pa.int64())), shard, pivots, 5
    )
    assert 0 < sum(scored_counts) < 0.15 * 24 * len(points)


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {n: [n, 1] for n in range(count)}
    df = create_local_dataframe(spark, vectors.items(), VECTORS_SCHEMA)
    assert collect_sorted_rows(
        search_top_k(df, build_index(df), 5), "*"
    ) == brute_force_neighbours(vectors, vectors, 5)


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    values = [0.999, -0.001, None, math.nan, -math.inf, 3e38]
    df = create_local_dataframe(spark, [(values,)], "embedding array<float>")
    (quantized,) = df.select(neighbours.quantize(col("embedding"), 256)).first()
    assert quantized == [255, -1, None, None, None, None]


def test_nearest_vectors_matches_brute_force_on_stored_embeddings(spark):
    stored = collect_sorted_rows(
        queries.read(spark, data_dir("sf0.1"), "embeddings"), "vec_id", "embedding"
    )
    vectors = {n: [math.floor(256 * x) for x in embedding] for n, embedding in stored}
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0], 5)
    assert (
        collect_sorted_rows(queries.nearest_vectors(spark, data_dir("sf0.1")), "*")
        == expected
    )
