"""Connected components for graphs of any size, using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from assayer.llm.words import combine_hashes
from assayer.operators.skew import look_up
from assayer.sources.sinks import Materializer

# Approximate number of edges a task contracts at a time.
TASK_EDGES = 500_000


def propagate_min_labels(
    nodes: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign each ``node`` the minimum ``label`` in its connected component, given edges ``(a, b)``."""
    with_roots = nodes.join(
        _find_component_roots(edges.select("a", "b"), materialize, level=0),
        "node",
        "left",
    )
    with_roots = materialize(with_roots.select("node", "label", "root"))
    connected = with_roots.filter("root IS NOT NULL")
    min_labels = materialize(
        connected.groupBy("root").agg(F.min("label").alias("label"))
    )
    relabelled = look_up(connected.drop("label"), min_labels, ["root"])
    return materialize(
        with_roots.filter("root IS NULL").unionByName(relabelled).drop("root")
    )


def _find_component_roots(
    edges: DataFrame, materialize: Materializer, level: int
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its connected component.

    Each task contracts its local components to a single node each. Nodes seen by multiple tasks
    create edges between their local roots, which form the graph for the next level. Roots are chosen
    pseudo-randomly, so even a long chain shrinks by a constant fraction at each level.
    """
    local_roots = materialize(
        edges.mapInArrow(
            partial(_contract_partition, level=level), "node long, root long, draw long"
        )
    )
    parents = materialize(
        local_roots.groupBy("node").agg(min_by("root", "draw").alias("root"))
    )
    conflicts = (
        local_roots.selectExpr("node", "root AS a")
        .join(parents, "node")
        .filter("a != root")
    )
    root_edges = materialize(conflicts.selectExpr("a", "root AS b").distinct())
    if root_edges.isEmpty():
        return parents
    next_roots = _find_component_roots(root_edges, materialize, level + 1).selectExpr(
        "node AS root", "root AS top"
    )
    joined = look_up(parents, next_roots, ["root"], "left")
    return materialize(joined.selectExpr("node", "coalesce(top, root) AS root"))


def _contract_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= TASK_EDGES:
            yield _contract_edges(np.hstack(buffer), level)
            buffer = []
    if buffer:
        yield _contract_edges(np.hstack(buffer), level)


def _contract_edges(edges: np.ndarray, level: int) -> pa.RecordBatch:
    """Map each node in ``edges`` to the node with the lowest hash (``draw``) in its local component."""
    endpoints = edges.ravel()
    hashes = combine_hashes(endpoints.view(np.uint64), level).view(np.int64)
    unique_hashes, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    (a, b), root = inverse.reshape(2, -1), np.arange(len(unique_hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        [nodes, nodes[root], unique_hashes[root]], ["node", "root", "draw"]
    )
