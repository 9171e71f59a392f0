"""Connected components of a graph given as a table of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the longest path.
Each partition contracts its edges locally before every iteration, which saves most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from chemledger.scaling.joins import join_groups
from chemledger.session import materialize

_EDGES_AT_ONCE = 2_000_000


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Given edges (a, b), label nodes 0 to ``size`` - 1 with the smallest ID in their component."""
    labels = np.arange(size)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        a, b = labels[a], labels[b]
        is_unmerged = a != b
        a, b = a[is_unmerged], b[is_unmerged]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows for edges given as two columns of 64-bit node IDs.

    Each component is identified by its smallest node, which has no row of its own in the output.
    """
    parent_edges = edges.toDF("a", "b").filter("a != b")
    parent_edges = parent_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        parent_edges = parent_edges.hint("rebalance").mapInArrow(
            _contract_partition, "node bigint, parent bigint"
        )
        parent_edges = materialize(parent_edges)
        if _is_star_forest(parent_edges):
            return parent_edges.toDF("node", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= _EDGES_AT_ONCE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[label_components(len(nodes), *np.split(node_indices, 2))]
    is_child = parents != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_groups(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = join_groups(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_checks = endpoints.groupBy("id").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS tangled")
    )
    return node_checks.filter("tangled").isEmpty()
