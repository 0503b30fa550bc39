"""Distributed connected components for graphs of any size, with bounded work per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.frames import materialize
from weirwatch.runtime import release

EDGES_PER_TASK = 500_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component. ``edges`` has two bigint columns.

    Each iteration contracts every partition's edges into star graphs, then points each node at its grandparent. If a
    node has different parents in different partitions, those parents are linked to the smallest one. Path lengths
    halve each time, so the number of iterations is logarithmic.
    Edges are partitioned by their larger endpoint, which avoids skew by spreading a huge component across all tasks.
    """
    edges = materialize(edges.toDF("node", "root").distinct())
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned_edges = edges.repartition(n_tasks)
    while True:
        star_edges = materialize(
            partitioned_edges.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        release(edges)
        if n_tasks == 1:
            return star_edges
        parents = materialize(
            star_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        shortcut_edges = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        conflicting_parents = star_edges.join(parents, "node").filter(
            F.col("root") != F.col("parent")
        )
        edges = materialize(
            shortcut_edges.union(
                conflicting_parents.select("root", "parent", F.lit(True)).distinct()
            )
        )
        release(star_edges, parents)
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
        partitioned_edges = edges.drop("moved").repartition(n_tasks, "node")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
