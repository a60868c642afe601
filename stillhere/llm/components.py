"""Find the connected components of an edge list in a logarithmic number of rounds, without collecting any component.

Each round contracts the edges within each partition, then runs the large-star and small-star steps of Kiveris et al.,
*Connected Components in MapReduce and Beyond* (2014). Each step is a materialized aggregation followed by a join, so
skew from high-degree nodes is handled by map-side aggregation and adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stillhere.llm.batches import Columns, map_partitions
from stillhere.sources.scratch import ScratchSpace


def connected_components(
    edges: DataFrame,
    max_edges: int,
    scratch: ScratchSpace,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two long columns and is read once. Ordering, duplicates, self-loops and nulls have no effect.
    ``max_edges`` is an upper bound on the edge count and only sets the partition count for the first contraction.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = edges.repartition(max_edges // edges_per_task + 1)
    while True:
        edges = scratch.save(
            map_partitions(
                edges,
                partial(_contract_partition, most=edges_per_task),
                "node long, root long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, scratch), scratch)
        edges = edges.coalesce(edges.count() // edges_per_task + 1)


def _contract_partition(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[Columns]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.array(batch.columns))
        if (n_edges := n_edges + len(batch)) >= most:
            yield _contract(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract(np.hstack(buffer))


def _contract(endpoints: np.ndarray) -> Columns:
    """Connect each node directly to the smallest node in its local component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(endpoints.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parent]
    return nodes[roots != nodes], roots[roots != nodes]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.selectExpr(
        "inline(array((node AS node, 1 AS up), (root AS node, 0 AS up)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(up) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .count()
        == 0
    )


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = scratch.save(
        edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("lowest"))
    )
    new_edges = edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return scratch.save(new_edges.distinct())


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = scratch.save(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return scratch.save(new_edges.distinct())
