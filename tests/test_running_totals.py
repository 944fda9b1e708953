import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from assayer.operators import running, slicing
from assayer.session import session_settings, create_local_dataframe
from tests.awkward_tables import ids, pick_skewed_key
from tests.support import collect_by_key


@pytest.fixture
def rows() -> list[tuple]:
    """Generate skewed rows: a third have a null group key, and a third share one sort value."""
    rng = random.Random(1)
    return [
        (
            key,
            pick_skewed_key(rng, [None, *range(25)]),
            pick_skewed_key(rng, [0.5, rng.random()]),
            key % 7,
        )
        for key in ids(rng, 1_200)
    ]


def create_input_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "key bigint, team int, value double, amount bigint"
    )


@pytest.mark.parametrize("by", [["team"], []])
@pytest.mark.parametrize(
    ("slice_rows", "max_slices"), [(32_768, 32_768), (16, 32_768), (16, 5)]
)
def test_running_totals_are_exact_for_any_slice_size(
    spark, rows, monkeypatch, by, slice_rows, max_slices
):
    monkeypatch.setattr(slicing, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(slicing, "MAX_SLICES", max_slices)
    order = [col("value"), col("key")]
    sums = {"amount": col("amount")}
    maxima = {"top": col("key")}
    totals_df = running.add_running_totals(
        create_input_df(spark, rows), by, order, sums, maxima=maxima
    )
    actual = collect_by_key(totals_df, "key")

    groups = defaultdict(list)
    for key, team, _, amount in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[team if by else None].append((key, amount))
    assert len(actual) == len(rows)
    for group_rows in groups.values():
        keys, amounts = zip(*group_rows)
        for index, key in enumerate(keys):
            assert actual[key].amount_before == sum(amounts[:index])
            assert actual[key].amount_total == sum(amounts)
            assert actual[key].top_before == max(keys[:index], default=None)


def test_group_data_is_joined_to_every_slice(spark, rows, small_tasks):
    rows = [(key, team or 0, *rest) for key, team, *rest in rows]
    names_df = create_local_dataframe(
        spark, [(0, "hot"), (1, "light"), (99, "absent")], "team int, name string"
    )
    ranked_rows = running.with_rank(
        create_input_df(spark, rows), ["team"], [col("key")], names_df
    ).collect()
    assert len(ranked_rows) == len(rows)
    assert all(row.name == {0: "hot", 1: "light"}.get(row.team) for row in ranked_rows)


def test_skewed_group_with_ties_is_spread_across_partitions(spark):
    df = spark.range(600_000).select("id", expr("int(id < 0)").alias("team"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = running.with_rank(df, ["team"], [col("team"), col("id")])
        partition_stats_df = ranked_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), expr("every(rows_before = id)").alias("exact")
        )
        partitions = partition_stats_df.collect()
    assert all(partition.exact for partition in partitions)
    assert max(partition.n for partition in partitions) < 250_000


def test_rank_supports_large_slice_counts(spark, monkeypatch):
    monkeypatch.setattr(slicing, "SLICE_ROWS", 16)
    df = spark.range(270_000).select("id", expr("int(id < 0)").alias("team"))
    names_df = create_local_dataframe(spark, [(0, "hot")], "team int, name string")
    ranked_df = running.with_rank(df, ["team"], [col("id")], names_df)
    assert ranked_df.filter("rows_before = id AND name = 'hot'").count() == 270_000


@pytest.mark.parametrize("by", [["team"], []])
def test_empty_input_returns_no_rows(spark, by):
    assert (
        running.with_rank(create_input_df(spark, []), by, [col("key")]).collect() == []
    )
