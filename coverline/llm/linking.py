"""Group nodes into connected components from verified edges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from coverline.operators.components import connected_components
from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize

# One million edges, or tens of megabytes, at the default Arrow batch size.
BATCHES_PER_FOREST = 100


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint in ``edges(node, neighbour)``.

    Each component is labelled by an arbitrary member. Every task first merges its local edges in
    chunks of bounded size. Edges with the same neighbour share a partition unless there are too
    many, so this resolves most components. A node that ends up in several trees connects their
    roots, and only those cross-tree edges are contracted across tasks.
    """
    rebalanced = edges.hint("rebalance", "neighbour")
    trees = materialize(
        rebalanced.mapInArrow(_iter_spanning_forests, "node bigint, root bigint")
    )
    min_roots = trees.groupBy("node").agg(F.min("root").alias("first"))
    root_edges = splittable_join(trees, min_roots, ["node"]).select("root", "first")
    root_labels = connected_components(root_edges.toDF("node", "neighbour"), [])
    return materialize(
        with_component(min_roots, root_labels, "first", "component").drop("first")
    )


def with_component(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    """Add the component of column ``node`` as ``name``. An isolated node is its own component."""
    labels = components.select(col("node").alias(node), col("component").alias("label"))
    labelled = splittable_join(rows, labels, [node], "left")
    return labelled.withColumn(name, coalesce("label", node)).drop("label")


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_FOREST)):
        yield _build_spanning_forest(
            np.hstack([np.stack(batch.columns) for batch in chunk])
        )


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Run union-find with path compression, attaching each edge's larger root to the smaller."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
