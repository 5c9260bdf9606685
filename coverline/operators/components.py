"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from coverline.runtime import LoopCheckpointer, materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(keys, node, component)`` labels for the graph ``edges(keys, node, neighbour)``.

    Nodes share a label if and only if a path connects them within the same key. The label is an
    arbitrary node of the component. Nodes with no edge to another node are omitted.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. This shrinks the graph by a constant fraction, so even a long chain takes a
    logarithmic number of iterations. Neighbours are aggregated, never collected into a list.
    """
    mappings: list[DataFrame] = []
    checkpointer = LoopCheckpointer()
    edges = checkpointer.advance(_deduplicate_edges(edges, keys))
    while not edges.isEmpty():
        endpoints = array("node", "neighbour")
        min_endpoint = least(
            *[
                _with_hash_rank(endpoint, len(mappings))
                for endpoint in ("node", "neighbour")
            ]
        )
        mapping = materialize(
            edges.select(
                *keys, explode(endpoints).alias("node"), min_endpoint.alias("choice")
            )
            .groupBy(*keys, "node")
            .agg(F.min("choice")["node"].alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("node", "neighbour"):
            edges = _relabel(edges, endpoint, mapping, keys)
        edges = checkpointer.advance(_deduplicate_edges(edges, keys))

    labels = (
        mappings.pop()
        if mappings
        else edges.withColumnRenamed("neighbour", "component")
    )
    while mappings:
        labels = checkpointer.advance(
            _relabel(mappings.pop(), "component", labels, keys)
        )
    return labels


def _with_hash_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
    )


def _deduplicate_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = (least("node", "neighbour"), greatest("node", "neighbour"))
    undirected = edges.select(*keys, *endpoints).toDF(*keys, "node", "neighbour")
    return undirected.where("node != neighbour").distinct()


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace ``column`` with its component label, leaving unmatched values unchanged."""
    lookup = labels.select(
        *keys, col("node").alias(column), col("component").alias("_label")
    )
    joined = df.join(lookup, [*keys, column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
