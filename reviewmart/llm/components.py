"""Distributed connected components for graphs of any size and shape.

Alternates small-star and large-star steps (Kiveris et al. 2014) in their partition-aware form (Park
et al. 2016). Each node is hashed to a partition (the ``home`` columns), and one task per partition
contracts the edges it receives. A node links to the smallest node of its component in its own
partition, and only that node links to the component's minimum. This avoids skew: even a component
containing most of the nodes is never collected in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from reviewmart.llm.arrays import hash_integers
from reviewmart.llm.batches import task_count
from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats

_EDGES_PER_HOME = 500_000
_STATE_SCHEMA = "node bigint, parent bigint, node_home int, parent_home int, root bigint, at_home boolean, settled boolean"


def connected_components(edges_df: DataFrame, node: str) -> Measured:
    """Label each connected id, in the column named by ``node``, with ``component_id``: its smallest reachable id.

    ``edges_df`` has two integer columns. Edge direction, duplicates, self-loops and edges with a null are ignored.
    """
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    edges = checkpoint_with_stats(
        pairs_df.selectExpr(
            "bigint(greatest(one, other)) AS node",
            "bigint(least(one, other)) AS parent",
        )
    )
    if not edges.rows:
        return edges.select(f"node AS {node}", "parent AS component_id")
    num_partitions = task_count(edges_df, edges.rows, _EDGES_PER_HOME)

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _contract_to_stars(batch, num_partitions).to_batches()

    def small_star(partition_edges: pa.Table) -> pa.Table:
        return _contract_to_stars(partition_edges, num_partitions)

    def large_star(key: tuple, partition_edges: pa.Table) -> pa.Table:
        return _contract_to_stars(partition_edges, num_partitions, key[0].as_py())

    def group_by_partition(forest_df: DataFrame, partition_expr: str) -> GroupedData:
        return (
            forest_df.selectExpr("node", "parent", f"{partition_expr} AS home")
            .repartitionById(num_partitions, "home")
            .groupBy("home")
        )

    forest_df = edges.frame.mapInArrow(contract_batches, _STATE_SCHEMA)
    while True:
        small_star_df = group_by_partition(forest_df, "node_home").applyInArrow(
            small_star, _STATE_SCHEMA
        )
        state = checkpoint_with_stats(
            group_by_partition(
                small_star_df, "explode(array_distinct(array(node_home, parent_home)))"
            ).applyInArrow(large_star, _STATE_SCHEMA),
            {"labels": "at_home"},
            expected_rows=edges.rows,
            unsettled="count_if(NOT settled)",
        )
        if not state.figures["unsettled"]:
            return state.part("labels").select(
                f"node AS {node}", "root AS component_id"
            )
        forest_df = state.frame.filter("node != parent")


def find_local_roots(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to ``count`` - 1 over the edges (one[i], other[i])."""
    root = np.arange(count)
    while (roots_differ := root[one] != root[other]).any():
        one = root[one[roots_differ]]
        other = root[other[roots_differ]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_to_stars(
    edges: pa.Table | pa.RecordBatch, num_partitions: int, partition_id: int = -1
) -> pa.Table:
    """Replace edges with two-level trees that preserve connectivity.

    The task for ``partition_id`` receives every edge of that partition's nodes, and emits rows for those
    nodes and their children. It has converged (``settled``) if no node has two parents and all children
    from other partitions link directly to roots. Once every partition has converged, the roots are final.
    """
    ids, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    child, parent = endpoints.reshape(2, -1)
    root = find_local_roots(child, parent, len(ids))
    node_partition = (hash_integers(ids) % np.uint64(num_partitions)).astype(np.int32)

    any_parent = np.empty(len(ids), np.int64)
    any_parent[child] = parent
    converged = np.all(
        (any_parent[child] == parent)
        & ((node_partition[child] == partition_id) | (root[child] == parent))
    )

    output_mask = (
        node_partition == partition_id
        if partition_id >= 0
        else root != np.arange(len(ids))
    )
    output_mask[child] = True
    nodes = np.flatnonzero(output_mask)
    _, first_indices, group_ids = np.unique(
        root[nodes] * num_partitions + node_partition[nodes],
        return_index=True,
        return_inverse=True,
    )
    partition_roots = nodes[first_indices][group_ids]
    parents = np.where(partition_roots == nodes, root[nodes], partition_roots)
    return pa.table(
        {
            "node": ids[nodes],
            "parent": ids[parents],
            "node_home": node_partition[nodes],
            "parent_home": node_partition[parents],
            "root": ids[root[nodes]],
            "at_home": node_partition[nodes] == partition_id,
            "settled": np.full(len(nodes), converged),
        }
    )
