"""Distributed connected components for graphs of any size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.batches import Batches, map_batches
from tallycast.placement import broadcast_if_small, materialize

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "parent": pa.int64()})


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, pointing each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], schema=EDGE_SCHEMA
    )


def _contract_partition(batches: Batches) -> Batches:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield contract_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or both a parent and a child, along with their ``lowest`` parent."""
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("roles")
    )
    return node_stats.filter("lowest IS NOT NULL AND roles > 1").select(
        F.col("node").alias("parent"), "lowest"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges between ``node`` and ``parent``.

    The smallest node itself has no output row. Each iteration contracts the edges within each partition and then
    applies pointer jumping, similar to large-star/small-star (Kiveris et al. 2014), so a chain converges in a
    logarithmic number of iterations. Edges are partitioned by child node to spread large components over all tasks.
    """
    edges = materialize(edges.select("node", "parent"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        edges = materialize(
            map_batches(
                edges.repartition(num_partitions, "node"),
                _contract_partition,
                EDGE_SCHEMA,
            )
        )
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        with_grandparents = edges.join(
            broadcast_if_small(unconverged), "parent", "left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
