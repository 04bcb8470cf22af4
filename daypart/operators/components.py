"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node, and every task computes its local components, labelling each with
one of its nodes. Local components that share a node are linked by an edge in the next, much smaller graph.
Nodes are ranked by a hash that is reseeded every iteration, so even a long chain shrinks by a constant factor
and the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypart.operators.frames import never_broadcast
from daypart.session import checkpoint_to_shared_dir

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches a task processes at a time, which bounds its memory regardless of skew.
_BATCHES_PER_CHUNK = 100

# A contracted graph with at most this many edges is processed in a single partition.
_SMALL_GRAPH_MAX_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges in the string or integer columns ``a`` and ``b``.

    Each component is labelled with one of its nodes.
    """
    levels, edge_count = [], math.inf
    while edge_count:
        partitioned_edges = (
            edges.repartition(1)
            if edge_count <= _SMALL_GRAPH_MAX_EDGES
            else _partition_by_node(edges)
        )
        # Checkpoint before the shuffle, because a retried task may group its edges differently.
        local_components = checkpoint_to_shared_dir(
            _find_local_components(partitioned_edges, seed=len(levels))
        )
        # A node has about one group per task that processed it, regardless of its degree.
        memberships = local_components.groupBy("node").agg(
            F.collect_set("group").alias("groups")
        )
        labels = checkpoint_to_shared_dir(
            memberships.withColumn("component", F.array_min("groups"))
        )
        levels.append(labels.select("node", "component"))
        edges = (
            labels.select(F.explode("groups").alias("a"), F.col("component").alias("b"))
            .filter("a != b")
            .distinct()
        )
        edge_count = edges.count()

    components = levels.pop()
    for level in reversed(levels):
        parent_labels = checkpoint_to_shared_dir(
            components.toDF("component", "_merged")
        )
        components = level.join(
            never_broadcast(parent_labels), "component", "left"
        ).select("node", F.coalesce("_merged", "component").alias("component"))
    return components


def _partition_by_node(edges: DataFrame) -> DataFrame:
    bidirectional_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(F.inline(bidirectional_edges)).hint("rebalance", "a")


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its local component label (``group``), once per task that processed it."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked_edges.mapInArrow(
        _label_edge_batches, f"node {node_type}, group {node_type}"
    )


def _label_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {"node": nodes, "group": nodes.take(find_component_roots(a, b, len(nodes)))}
        )


def find_component_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node in each node's component, for nodes 0 to ``node_count - 1`` and edges ``a[i]``-``b[i]``."""
    roots = np.arange(node_count)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
