"""Traversal of decision trees stored as a node table.

A node table has ``node_id`` (unique), ``tree_id``, ``is_root``, and ``feature``, ``threshold``,
``left_id`` and ``right_id``; a node with a null in any of the last four is a leaf. Rows are joined
to trees on the ``owner`` column. Each row traverses every matching tree, going left when its
feature value is at most the threshold.

Neither side is assumed to be small. Each owner's cross product of rows and trees is partitioned
into tiles of bounded size, and each task traverses a batch of tiles with vectorized operations, to
any depth. Trees too large for a task are traversed with joins instead, one level at a time.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from assayer.functions.columns import quoted
from assayer.operators.skew import look_up
from assayer.sources.storage import checkpoint

# Maximum size of a tree that is loaded into a single task.
MAX_TREE_NODES = 1_000_000
# Target tile size, in row-tree pairs, trees and nodes.
TILE_PAIRS = 50_000
TILE_TREES = 64
TILE_NODES = 100_000
# Broadcast the skewed owners (those with multiple tiles) up to this count; use a regular join above it.
MAX_BROADCAST_OWNERS = 500_000

_LINKS = ("node_id", "is_root", "threshold", "left_id", "right_id")


def is_split() -> Column:
    """Return whether a node has a split condition and two children."""
    return expr(
        "feature IS NOT NULL AND threshold IS NOT NULL"
        " AND left_id IS NOT NULL AND right_id IS NOT NULL"
    )


def feature_index(features: Sequence[str]) -> Column:
    """Return the zero-based index of the node's ``feature`` in ``features``."""
    return (array_position(lit(list(features)), col("feature")) - 1).cast("int")


def feature_value(features: Sequence[str], place: str) -> Column:
    """Return the row's value for the feature whose index is in the column named by ``place``."""
    cases = " ".join(f"WHEN {i} THEN {quoted(name)}" for i, name in enumerate(features))
    return expr(f"CASE {place} {cases} END")


def find_leaves(
    rows: DataFrame,
    nodes: DataFrame,
    features: Sequence[str],
    *,
    key: str,
    owner: str,
    keep: Sequence[str],
    leaf_columns: Sequence[str],
    add_up: str | None = None,
) -> DataFrame:
    """For each row and matching tree, return the ``keep`` columns and the leaf's ``leaf_columns``.

    As in a left join, rows with no matching tree are returned with null leaf columns. ``key`` must
    be unique in ``rows``. Missing feature values go to the right child.

    ``add_up`` names a double leaf column to pre-aggregate. Within each task, a row's leaves are
    grouped by the other leaf columns, giving the sum and its number of terms, ``n_added``.
    """
    rows = rows.select(*dict.fromkeys([key, owner, *keep, *features]))
    split_feature = (
        when(is_split(), feature_index(features)).otherwise(-1).alias("_tested")
    )
    nodes = nodes.select(
        *dict.fromkeys([owner, "tree_id", *_LINKS, *leaf_columns]), split_feature
    )

    tree_sizes = nodes.groupBy(owner, "tree_id").agg(count("*").alias("n_nodes"))
    tiles = checkpoint(_compute_tiles_per_owner(rows, tree_sizes, owner))
    stats = tiles.selectExpr(
        "coalesce(sum(work), 0) AS work",
        "coalesce(max(_row_lanes * _tree_lanes), 1) AS most_tiles",
        "count_if(_row_lanes * _tree_lanes > 1) AS n_busy",
        "coalesce(max(largest_tree), 0) AS largest_tree",
    ).first()

    join_results = []
    if stats.largest_tree > MAX_TREE_NODES:
        oversized_trees = tree_sizes.filter(col("n_nodes") > MAX_TREE_NODES).select(
            "tree_id"
        )
        oversized_tree_nodes = checkpoint(
            nodes.join(oversized_trees, "tree_id", "left_semi")
        )
        join_results = _traverse_with_joins(rows, oversized_tree_nodes, features, owner)
        nodes = nodes.join(oversized_trees, "tree_id", "left_anti")

    skewed_owners = tiles.filter("_row_lanes * _tree_lanes > 1").select(
        owner, "_row_lanes", "_tree_lanes"
    )
    if stats.n_busy <= MAX_BROADCAST_OWNERS:
        skewed_owners = broadcast(skewed_owners)
    n_tasks = max(stats.most_tiles, math.ceil(stats.work / TILE_PAIRS))
    row_groups, node_groups = _assign_tasks(
        rows, nodes, skewed_owners, key, owner, n_tasks
    )

    def traverse(row_table: pa.Table, node_table: pa.Table) -> pa.Table:
        row_indices, leaf_indices = _traverse_in_task(
            row_table, node_table, features, owner
        )
        leaves = pa.table(
            {"_row": row_indices}
            | {name: node_table[name].take(leaf_indices) for name in leaf_columns}
        )
        leaves = _sum_leaf_values(leaves, add_up) if add_up else leaves
        columns = {name: row_table[name].take(leaves["_row"]) for name in keep}
        return pa.table(columns | {name: leaves[name] for name in leaf_output_cols})

    leaf_output_cols = [*leaf_columns, "n_added"] if add_up else leaf_columns
    if add_up:
        join_results = [
            df.withColumn("n_added", col(add_up).isNotNull().cast("bigint"))
            for df in join_results
        ]
    dtypes = {"n_added": "bigint", **dict(rows.dtypes), **dict(nodes.dtypes)}
    schema = ", ".join(
        f"{quoted(name)} {dtypes[name]}" for name in [*keep, *leaf_output_cols]
    )
    task_results = row_groups.cogroup(node_groups).applyInArrow(traverse, schema)
    return reduce(
        DataFrame.union,
        (df.select(*keep, *leaf_output_cols) for df in join_results),
        task_results,
    )


def find_indices(ids: pa.ChunkedArray, value_set: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each id in ``value_set``, or -1 if it is null or not found."""
    return (
        pc.index_in(ids, value_set=value_set).fill_null(-1).to_numpy().astype(np.intp)
    )


def _sum_leaf_values(leaves: pa.Table, amount: str) -> pa.Table:
    grouped = leaves.group_by(
        [name for name in leaves.column_names if name != amount], use_threads=False
    )
    sums = grouped.aggregate([(amount, "sum"), (amount, "count")])
    return sums.rename_columns({f"{amount}_sum": amount, f"{amount}_count": "n_added"})


def _compute_tiles_per_owner(
    rows: DataFrame, tree_sizes: DataFrame, owner: str
) -> DataFrame:
    """Compute each owner's number of row and tree buckets (``_*_lanes``). A tile pairs one of each."""
    fits_in_task = f"n_nodes <= {MAX_TREE_NODES}"
    owner_stats = (
        rows.select(owner, lit(None).cast("bigint").alias("n_nodes"))
        .union(tree_sizes.select(owner, "n_nodes"))
        .groupBy(owner)
        .agg(
            expr("double(count_if(n_nodes IS NULL))").alias("n_rows"),
            expr(f"greatest(count_if({fits_in_task}), 1)").alias("n_trees"),
            expr(f"sum(if({fits_in_task}, n_nodes, 0))").alias("n_nodes"),
            F.max("n_nodes").alias("largest_tree"),
        )
    )
    n_tree_buckets = f"ceil(greatest(n_trees / {TILE_TREES}, n_nodes / {TILE_NODES}))"
    # Nodes are replicated to every row bucket, so large trees get more rows per tile.
    pairs_per_bucket = f"greatest({TILE_PAIRS} * _tree_lanes, 4 * n_nodes)"
    n_row_buckets = f"greatest(ceil(n_rows * n_trees / {pairs_per_bucket}), 1)"
    return (
        owner_stats.withColumn("_tree_lanes", expr(f"least({n_tree_buckets}, n_trees)"))
        .withColumn("_row_lanes", expr(n_row_buckets))
        .withColumn("work", expr("n_rows * n_trees + n_nodes * _row_lanes"))
    )


def _assign_tasks(
    rows: DataFrame,
    nodes: DataFrame,
    skewed_owners: DataFrame,
    key: str,
    owner: str,
    n_tasks: int,
) -> tuple:
    """Group rows and nodes by task. An owner's tiles get consecutive task ids, so they never collide."""

    def group_by_task(
        df: DataFrame,
        bucket_hash: Column,
        bucket_col: str,
        other_bucket_col: str,
        base_hash: Column,
    ):
        with_bucket_counts = df.join(skewed_owners, owner, "left").fillna(
            1, ["_row_lanes", "_tree_lanes"]
        )
        replicated = with_bucket_counts.select(
            "*",
            pmod(bucket_hash, col(f"{bucket_col}s")).alias(bucket_col),
            expr(
                f"explode(sequence(0L, {other_bucket_col}s - 1)) AS {other_bucket_col}"
            ),
        )
        task_id = (
            pmod(base_hash, n_tasks) + expr("_row_lane * _tree_lanes + _tree_lane")
        ) % n_tasks
        return replicated.select(*df.columns, task_id.alias("_task")).groupBy("_task")

    # Rows with a null owner match no tree, so they can be assigned to any task.
    row_base_hash = when(col(owner).isNull(), xxhash64(key)).otherwise(xxhash64(owner))
    return (
        group_by_task(rows, xxhash64(key), "_row_lane", "_tree_lane", row_base_hash),
        group_by_task(
            nodes, xxhash64("tree_id"), "_tree_lane", "_row_lane", xxhash64(owner)
        ),
    )


def _traverse_in_task(
    rows: pa.Table, nodes: pa.Table, features: Sequence[str], owner: str
) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of row and leaf indices. The leaf index is null if no tree matches."""
    roots = pa.table({"owner": nodes[owner], "node": np.arange(nodes.num_rows)})
    pairs = pa.table({"owner": rows[owner], "row": np.arange(rows.num_rows)}).join(
        roots.filter(nodes["is_root"]),
        "owner",
        join_type="left outer",
        use_threads=False,
    )
    row_indices = pairs["row"].to_numpy()
    node_indices = pairs["node"].fill_null(-1).to_numpy().copy()

    feature_matrix = np.column_stack([rows[name].to_numpy() for name in features])
    split_feature = nodes["_tested"].to_numpy()
    threshold = nodes["threshold"].to_numpy()
    child_ids = pa.chunked_array(
        nodes["left_id"].chunks + nodes["right_id"].chunks, pa.int64()
    )
    left, right = np.split(find_indices(child_ids, nodes["node_id"]), 2)

    active = np.flatnonzero(node_indices >= 0)
    for _ in range(nodes.num_rows + 1):
        active = active[split_feature[node_indices[active]] >= 0]
        if not active.size:
            return row_indices, pa.array(node_indices, mask=node_indices < 0)
        current_nodes = node_indices[active]
        goes_left = (
            feature_matrix[row_indices[active], split_feature[current_nodes]]
            <= threshold[current_nodes]
        )
        node_indices[active] = np.where(
            goes_left, left[current_nodes], right[current_nodes]
        )
    raise ValueError("the child links of a tree form a cycle")


def _traverse_with_joins(
    rows: DataFrame, nodes: DataFrame, features: Sequence[str], owner: str
) -> list[DataFrame]:
    """Join rows to the leaves they reach, returning one DataFrame per depth."""
    active_rows = rows.join(nodes.filter("is_root").select(owner, "node_id"), owner)
    goes_left = feature_value(features, "_tested") <= col("threshold")
    child_id = when(goes_left, col("left_id")).otherwise(col("right_id"))
    leaves_by_depth = []
    while not active_rows.isEmpty():
        level = checkpoint(look_up(active_rows, nodes.drop(owner), ["node_id"]))
        leaves_by_depth.append(level.filter("_tested < 0"))
        active_rows = level.filter("_tested >= 0").select(
            *rows.columns, child_id.alias("node_id")
        )
    return leaves_by_depth
