"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.joins import join_summary
from almoner.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its `component`, labelled by the component's lowest id.

    `edge_list` has two id columns. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): every node merges into the member of
    its neighbourhood with the lowest hash. Each iteration shrinks the graph by a constant factor,
    so even a long chain converges in O(log n) iterations, and a high-degree node only needs an
    ordinary aggregation.
    """
    edges = materialize(_simplify_edges(edge_list.toDF("a", "b")))
    mappings = []
    for seed in itertools.count():
        mappings.append(materialize(_merge_into_neighbour(edges, seed)))
        for endpoint in ("a", "b"):
            edges = _remap_nodes(edges, endpoint, mappings[-1])
        edges = materialize(_simplify_edges(edges))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _remap_nodes(mapping, "merged_into", labels)
    labels = materialize(labels) if mappings else labels
    component_ids = labels.groupBy("merged_into").agg(F.min("node").alias("component"))
    return join_summary(labels, component_ids, ["merged_into"]).select(
        "node", "component"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            min_hash_endpoint.alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("merged_into"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it merged into, if any."""
    joined_df = join_summary(df, mapping.toDF(column, "_next"), [column])
    return joined_df.withColumn(column, F.coalesce("_next", column)).select(*df.columns)
