import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from assayer.operators import tree_paths, tree_walk
from assayer.plans import winery_models, winery_models_sql
from assayer.session import session_settings, create_local_dataframe
from assayer.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

NODE_SCHEMA = (
    "node_id bigint, tree_id bigint, owner bigint, is_root boolean, feature string, "
    "threshold double, left_id bigint, right_id bigint"
)
LEAF_SPLIT_FIELDS = (None, None, None, None)
TREE_NODES = [
    (1, 1, 7, True, "x", 1.0, 2, 3),
    (2, 1, 7, False, *LEAF_SPLIT_FIELDS),
    (3, 1, 7, False, "y", 0.0, 4, 5),
    (4, 1, 7, False, "x", None, 8, 9),
    (5, 1, 7, False, *LEAF_SPLIT_FIELDS),
    (6, 2, 7, True, *LEAF_SPLIT_FIELDS),
]


def traverse_trees(df, nodes_df):
    return tree_walk.find_leaves(
        df,
        nodes_df,
        ["x", "y"],
        key="id",
        owner="owner",
        keep=["id"],
        leaf_columns=["node_id"],
    )


@pytest.mark.parametrize("largest_tree_in_a_task", [1_000, 2])
def test_in_memory_and_join_traversal_find_same_leaves(
    spark, monkeypatch, largest_tree_in_a_task
):
    monkeypatch.setattr(tree_walk, "MAX_TREE_NODES", largest_tree_in_a_task)
    rows = [(1, 7, 1.0, 9.0), (2, 7, 1.5, 0.0), (3, 7, None, float("nan"))]
    rows += [(4, 8, 0.0, 0.0), (5, None, 0.0, 0.0)]
    df = create_local_dataframe(
        spark, rows, "id bigint, owner bigint, x double, y double"
    )
    leaves_df = traverse_trees(
        df, create_local_dataframe(spark, TREE_NODES, NODE_SCHEMA)
    )
    leaf_ids_df = leaves_df.groupBy("id").agg(sort_array(collect_list("node_id")))
    assert dict(leaf_ids_df.collect()) == {
        1: [2, 6],
        2: [4, 6],
        3: [5, 6],
        4: [],
        5: [],
    }


def test_skewed_owner_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(tree_walk, "TILE_PAIRS", 1_000)
    monkeypatch.setattr(tree_walk, "MAX_BROADCAST_OWNERS", 0)
    df = spark.range(20_000).selectExpr(
        "id", "7 + id div 20000 AS owner", "0D AS x", "0D AS y"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        leaves_df = traverse_trees(
            df, create_local_dataframe(spark, TREE_NODES, NODE_SCHEMA)
        )
        partition_sizes = [
            row[1] for row in leaves_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 12_000


def test_traversal_raises_on_cycle(spark):
    nodes_df = create_local_dataframe(
        spark, [(1, 1, 7, True, "x", 1.0, 1, 1)], NODE_SCHEMA
    )
    df = create_local_dataframe(
        spark, [(1, 7, 0.0, 0.0)], "id bigint, owner bigint, x double, y double"
    )
    with pytest.raises(PySparkException, match="cycle"):
        traverse_trees(df, nodes_df).collect()


@pytest.mark.parametrize("name", ["tree_shapes", "leaf_rules"])
def test_oversized_tree_paths_match_sql_reference(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(tree_walk, "MAX_TREE_NODES", 20)
    expected = run_sql(getattr(winery_models_sql, name.upper()), awkward)
    assert_same_rows(getattr(winery_models, name)(spark, awkward), expected)


def test_oversized_tree_subtree_sums_match_in_memory_result(
    spark, awkward, monkeypatch
):
    nodes_df = read_table(spark, awkward, "tree_nodes")
    parent_links_df = tree_paths.with_parents(nodes_df).select(
        "tree_id", "node_id", "parent_id", "mse"
    )
    expected = tree_paths.compute_subtree_sums(
        nodes_df, parent_links_df, ["mse"]
    ).toArrow()
    monkeypatch.setattr(tree_walk, "MAX_TREE_NODES", 20)
    assert_same_rows(
        tree_paths.compute_subtree_sums(nodes_df, parent_links_df, ["mse"]), expected
    )
