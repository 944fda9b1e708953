"""Path and subtree aggregations for trees stored as a node table.

Both use pointer jumping: every node points to an ancestor, and each pass doubles the pointer's
distance, so a tree of depth ``d`` takes ``log2(d)`` passes. Trees that fit in a task are
batched into tasks that run all passes on arrays after one shuffle. Oversized trees
run the same passes as joins.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, pmod, struct, xxhash64

from assayer.operators import tree_walk
from assayer.operators.skew import look_up
from assayer.sources.storage import checkpoint

TASK_NODES = 10_000

# Enough for any depth that fits in a 64-bit integer.
_MAX_PASSES = 64
_CYCLE = "the child links of a tree form a cycle"


def get_child_edges(nodes: DataFrame, *parent_columns: str) -> DataFrame:
    """Return ``node_id``, ``went_left``, ``parent_id`` and ``parent_*`` for each child of a split."""
    return nodes.where(tree_walk.is_split()).selectExpr(
        "node_id AS parent_id",
        *(f"{name} AS parent_{name}" for name in parent_columns),
        "stack(2, left_id, true, right_id, false) AS (node_id, went_left)",
    )


def with_parents(nodes: DataFrame, *parent_columns: str) -> DataFrame:
    """Add the columns of :func:`get_child_edges`; they are null for nodes without a parent."""
    return nodes.join(get_child_edges(nodes, *parent_columns), "node_id", "left")


def compute_path_totals(
    nodes: DataFrame,
    nodes_with_parents: DataFrame,
    sum_cols: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace double columns with their sum or maximum over each node and all its ancestors.

    ``nodes_with_parents`` has one row per node, with ``tree_id``, ``node_id`` and ``parent_id``.
    ``sum_cols`` must not contain nulls; nulls in ``maxima`` columns are ignored.
    """
    reducers = {**dict.fromkeys(sum_cols, np.add), **dict.fromkeys(maxima, np.fmax)}

    def run_local_pass(
        values: dict[str, np.ndarray], descendants: np.ndarray, ancestors: np.ndarray
    ) -> None:
        for name, column in values.items():
            column[descendants] = reducers[name](column[descendants], column[ancestors])

    def run_join_pass(state: DataFrame) -> DataFrame:
        updates = {
            name: expr(f"{name} + coalesce(_above.{name}, 0)") for name in sum_cols
        }
        updates |= {name: greatest(name, f"_above.{name}") for name in maxima}
        return _jump_pointers(state, list(reducers)).withColumns(updates).drop("_above")

    return _run_pointer_jumping(
        nodes, nodes_with_parents, list(reducers), run_local_pass, run_join_pass
    )


def compute_subtree_sums(
    nodes: DataFrame, nodes_with_parents: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_path_totals`, but sum over each node and all its descendants."""

    def run_local_pass(
        values: dict[str, np.ndarray], descendants: np.ndarray, ancestors: np.ndarray
    ) -> None:
        for column in values.values():
            np.add.at(column, ancestors, column[descendants])

    def run_join_pass(state: DataFrame) -> DataFrame:
        sums_struct = struct(*(F.sum(name).alias(name) for name in sum_cols)).alias(
            "_below"
        )
        descendant_sums = state.groupBy(col("_link").alias("node_id")).agg(sums_struct)
        updates = {
            name: expr(f"{name} + coalesce(_below.{name}, 0)") for name in sum_cols
        }
        joined = _jump_pointers(state, []).join(descendant_sums, "node_id", "left")
        return joined.withColumns(updates).drop("_above", "_below")

    return _run_pointer_jumping(
        nodes, nodes_with_parents, list(sum_cols), run_local_pass, run_join_pass
    )


def _run_pointer_jumping(
    nodes: DataFrame,
    nodes_with_parents: DataFrame,
    value_cols: list[str],
    run_local_pass: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], None],
    run_join_pass: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    tree_sizes = nodes.groupBy("tree_id").count()
    n_nodes, max_tree_size = tree_sizes.agg(F.sum("count"), F.max("count")).first()
    n_tasks = max(1, math.ceil((n_nodes or 0) / TASK_NODES))
    columns = nodes_with_parents.columns

    def run_passes(table: pa.Table) -> pa.Table:
        values = {name: table[name].to_numpy().copy() for name in value_cols}
        for descendants, ancestors in _iter_pointer_jumps(
            tree_walk.find_indices(table["parent_id"], table["node_id"])
        ):
            run_local_pass(values, descendants, ancestors)
        updated = {
            name: pa.array(column, from_pandas=True) for name, column in values.items()
        }
        return pa.table({name: updated.get(name, table[name]) for name in columns})

    def aggregate_in_tasks(df: DataFrame) -> DataFrame:
        task_groups = df.withColumn(
            "_task", pmod(xxhash64("tree_id"), n_tasks)
        ).groupBy("_task")
        return task_groups.applyInArrow(
            run_passes, nodes_with_parents.schema.toNullable()
        )

    if (max_tree_size or 0) <= tree_walk.MAX_TREE_NODES:
        return aggregate_in_tasks(nodes_with_parents)

    oversized_trees = tree_sizes.where(col("count") > tree_walk.MAX_TREE_NODES).select(
        "tree_id"
    )
    state = nodes_with_parents.join(oversized_trees, "tree_id", "left_semi").withColumn(
        "_link", col("parent_id")
    )
    for _ in range(_MAX_PASSES):
        state = checkpoint(state)
        if state.where("_link IS NOT NULL").isEmpty():
            small_tree_totals = aggregate_in_tasks(
                nodes_with_parents.join(oversized_trees, "tree_id", "left_anti")
            )
            return small_tree_totals.union(state.select(*columns))
        state = run_join_pass(state)
    raise ValueError(_CYCLE)


def _iter_pointer_jumps(
    pointers: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pass, yield the indices of nodes that still have a pointer and of their targets."""
    for _ in range(_MAX_PASSES):
        descendants = np.flatnonzero(pointers >= 0)
        if not descendants.size:
            return
        ancestors = pointers[descendants]
        yield descendants, ancestors
        pointers[descendants] = pointers[ancestors]
    raise ValueError(_CYCLE)


def _jump_pointers(state: DataFrame, value_cols: list[str]) -> DataFrame:
    """Advance each ``_link`` to its target's ``_link``, adding the old target's values as ``_above``."""
    ancestor_struct = struct("_link", *value_cols).alias("_above")
    ancestors = state.select(col("node_id").alias("_link"), ancestor_struct)
    joined = look_up(state.where("_link IS NOT NULL"), ancestors, ["_link"], "left")
    all_nodes = joined.unionByName(
        state.where("_link IS NULL"), allowMissingColumns=True
    )
    return all_nodes.withColumn("_link", col("_above._link"))
