"""Connected components of arbitrarily large graphs, using distributed union-find."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextcover.llm.frames import Stage
from nextcover.operators.skew import LookupTable
from nextcover.runtime import distribute_package

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an edge list (two long columns) with its ``component``, the id of one member node.

    Edges are partitioned round-robin, so high-degree nodes cause no skew, and each task runs union-find on its own
    edges. A node assigned different roots in different tasks creates edges between those roots. This contracted graph
    is solved recursively until it fits in one task. Roots are chosen in hashed node order, which contracts long chains
    in a logarithmic number of rounds.
    """
    distribute_package()
    edges = stage(edges.toDF("a", "b").filter("a != b").distinct())
    n_partitions = max(1, ceil(edges.count() / edges_per_task))
    roots = edges.repartition(n_partitions).mapInArrow(
        _find_local_components, "node long, root long, priority long"
    )
    if n_partitions == 1:
        return stage(roots.selectExpr("node", "root AS component"))
    # A node has at most one row per task, which bounds the size of each window partition.
    parents = stage(
        roots.withColumn(
            "parent", F.min_by("root", "priority").over(Window.partitionBy("node"))
        )
    )
    parent_components = connected_components(
        parents.select("root", "parent"), stage, edges_per_task
    ).toDF("parent", "component")
    labelled = LookupTable(parent_components).attach(
        parents.select("node", "parent").distinct(), ["parent"]
    )
    return stage(
        labelled.selectExpr("node", "coalesce(component, parent) AS component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    priority, first_idx, inverse_idx = np.unique(
        _splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    root_idx = _union_find(len(first_idx), *inverse_idx.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root_idx], "priority": priority[root_idx]}
    )


def _splitmix64(nodes: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mix based on the SplitMix64 finalizer."""
    mixed = nodes.view(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed.view(np.int64)


def _union_find(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root by vectorized union-find: link larger roots to smaller ones, then compress all paths."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
