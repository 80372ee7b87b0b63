"""Connected components of a graph of hashes, computed in a few passes.

Each task uses NumPy to find the components of a bounded block of edges. A node that appears in several blocks connects
their local roots. These cross-block edges, far fewer than the original edges, are the input to the next pass. Duplicate
clusters are small or star-shaped, so most converge after two passes of one shuffle each.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set

from marginbook.llm.tables import stored
from marginbook.operators.joins import null_safe_join

_BATCHES_PER_BLOCK = 100


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's nodes with their local root, the smallest node reachable within that block."""
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(block)
        nodes, edges = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        parent = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch([nodes, nodes[parent]], ["item", "leader"])


def assign_component(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Set ``leader`` to the component root of the node in ``column``, or to the node itself if it has no component."""
    joined = null_safe_join(df, components.toDF(column, "followed"), [column], "left")
    return joined.withColumn("leader", coalesce("followed", column)).drop("followed")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``item`` in the undirected ``edges`` (``a``, ``b``) to ``leader``, its component's smallest node."""
    local_roots = edges.select("a", "b").mapInArrow(
        _find_local_roots, "item long, leader long"
    )
    # The collected sets stay small: a node has one root per block, not per edge.
    roots_by_node = stored(
        local_roots.groupBy("item").agg(collect_set("leader").alias("leaders"))
    )
    min_roots = roots_by_node.selectExpr("item", "array_min(leaders) AS leader")
    root_edges = roots_by_node.filter("size(leaders) > 1").selectExpr(
        "array_min(leaders) AS a", "leaders"
    )
    if root_edges.isEmpty():
        return min_roots
    root_edges = (
        root_edges.selectExpr("a", "explode(leaders) AS b")
        .filter("a != b")
        .hint("rebalance", "a")
    )
    return assign_component(min_roots, "leader", connected_components(root_edges))
