from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest

from assayer.operators import hashed_linear
from assayer.operators.moments import DesignSpec
from assayer.plans import preparation
from assayer.plans.common_sql import WINES
from assayer.session import create_local_dataframe
from assayer.sources.tables import MEASURES
from tests.solvers import elastic_net
from tests.support import collect_by_key, run_sql

WIDTH = 1 << 18
UINT32_MASK = 0xFFFFFFFF


def murmur3(term: str, seed: int = 42) -> int:
    """Compute the 32-bit x86 MurmurHash3, following the published algorithm."""

    def rotate_left(word: int, bits: int) -> int:
        return (word << bits | word >> (32 - bits)) & UINT32_MASK

    data, state = term.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & UINT32_MASK, 15)
            * 0x1B873593
            & UINT32_MASK
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & UINT32_MASK
    return state ^ state >> 16


def reference_hash_features(
    row: dict, numeric_cols, width: int = WIDTH
) -> dict[int, float]:
    values = defaultdict(float)
    for name in numeric_cols:
        if row[name] is not None and np.isfinite(row[name]):
            values[murmur3(name) % width] += row[name]
    if row["vineyard"] is not None:
        values[murmur3("vineyard=" + row["vineyard"]) % width] += 1
    return {bucket: values[bucket] for bucket in sorted(values) if values[bucket]}


def fit_predict_dense(
    rows: list[dict], numeric_cols, width: int, reg_param: float
) -> np.ndarray:
    vectors = [reference_hash_features(row, numeric_cols, width) for row in rows]
    buckets = sorted(set().union(*vectors))
    x = np.array(
        [[vector.get(bucket, 0.0) for bucket in buckets] for vector in vectors]
    )
    intercept, weights = elastic_net(
        x, np.array([row["quality"] for row in rows], float), reg_param
    )
    return intercept + x @ weights


def test_murmur3_matches_known_buckets():
    assert [murmur3(name) % WIDTH for name in ("alcohol", "fixed_acidity")] == [
        216062,
        6625,
    ]


def test_hashed_features(spark, awkward):
    wines = run_sql(f"WITH {WINES} FROM wines", awkward).to_pylist()
    rows = collect_by_key(preparation.hashed_features(spark, awkward), "sample_id")
    assert len(rows) == len(wines)
    for wine in wines:
        row = rows[wine["sample_id"]]
        expected = reference_hash_features(wine, MEASURES)
        assert (row.slots, row.amounts) == (list(expected), list(expected.values()))
        assert row.quality == wine["quality"]


def test_collisions_at_each_width(spark, awkward):
    vineyards = run_sql("SELECT DISTINCT vineyard FROM wine_samples", awkward)[
        "vineyard"
    ]
    terms = [
        *MEASURES,
        *(f"vineyard={name}" for name in vineyards.drop_null().to_pylist()),
    ]
    rows = collect_by_key(preparation.hash_width_collisions(spark, awkward), "width")
    assert sorted(rows) == [1 << bits for bits in range(4, 19)]
    for width, row in rows.items():
        bucket_counts = Counter(murmur3(term) % width for term in terms)
        collides = [bucket_counts[murmur3(term) % width] > 1 for term in terms]
        collision_stats = (
            sum(collides),
            sum(collides[: len(MEASURES)]),
            max(bucket_counts.values()),
        )
        assert tuple(row) == (width, len(terms), len(bucket_counts), *collision_stats)


@pytest.mark.parametrize("n_texts", [0, 1, 12])
def test_hashed_elastic_net_handles_colliding_constant_and_null_categories(
    spark, n_texts
):
    width, rng = 8, np.random.default_rng(2)

    def find_colliding_suffix(prefix: str, term: str) -> str:
        return next(
            f"{n}"
            for n in count()
            if (murmur3(f"{prefix}{n}") - murmur3(term)) % 8 == 0
        )

    colliding_col = "b" + find_colliding_suffix("b", "a")
    colliding_category = find_colliding_suffix("vineyard=", "c")
    categories = ["t", colliding_category, *map(str, range(100, 110))][:n_texts] or [
        None
    ]
    numeric_cols = ["a", colliding_col, "c"]
    values = rng.normal(size=(200, 4))
    rows = [
        (n, *x[:3], categories[n % len(categories)], x.sum() + n % len(categories))
        for n, x in enumerate(values)
    ]
    schema = f"id int, a double, {colliding_col} double, c double, vineyard string, quality double"
    df = create_local_dataframe(spark, rows, schema)

    hashed_df, columns = hashed_linear.with_slot_columns(
        df, numeric_cols, "vineyard", width
    )
    design = DesignSpec(columns, "quality")
    [model] = hashed_linear.fit_hashed_elastic_nets(hashed_df, design, [0.01])
    actual = [
        row.prediction for row in model.predict(hashed_df).orderBy("id").collect()
    ]
    expected = fit_predict_dense(
        [row.asDict() for row in df.collect()], numeric_cols, width, 0.01
    )
    assert actual == pytest.approx(expected, abs=1e-7)
