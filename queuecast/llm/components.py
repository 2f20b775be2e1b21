"""Compute connected components with DataFrame joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import Arrays, join_skewed_aggregate, map_batches
from queuecast.storage.folders import stage, stage_measuring

#: Number of edges a task buffers before contracting them.
_MAX_CONTRACTION_EDGES = 1_000_000


def connected_components(edges_df: DataFrame, contract: bool = False) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its smallest reachable node, as ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. The iteration
    count is roughly logarithmic in the longest path. Neighbours are reduced to their minimum before each shuffle and
    never collected, so nodes can have any degree. Each step is materialised in the shared folder. Self-loops and
    edges with a null endpoint are ignored, and nodes with no other edges are omitted.

    Args:
        contract: Contract each task's edges into stars first, to reduce the number of iterations. Requires Python
            on the executors and node IDs of type long.
    """
    graph_df, num_edges = stage_measuring(_deduplicate_edges(edges_df), F.count("*"))
    if contract:
        graph_df = stage(
            map_batches(
                graph_df.coalesce(1 + num_edges // _MAX_CONTRACTION_EDGES),
                _contract_edges,
                "high long, low long",
            )
        )
    while True:
        symmetric_edges_df = graph_df.select(
            F.inline(F.array(_edge_struct("high", "low"), _edge_struct("low", "high")))
        )
        nodes_df = symmetric_edges_df.groupBy("a").agg(
            F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("degree")
        )
        is_unconverged = (F.col("least") < F.col("a")) & (F.col("degree") > 1)
        nodes_df, num_unconverged = stage_measuring(
            nodes_df, F.count_if(is_unconverged)
        )
        if not num_unconverged:
            return nodes_df.select(
                F.col("a").alias("node"), F.col("least").alias("component")
            )
        large_star_df = graph_df.join(nodes_df, graph_df.low == nodes_df.a).select(
            "high", F.col("least").alias("low")
        )
        graph_df = stage(_small_star(large_star_df))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= _MAX_CONTRACTION_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> Arrays:
    """Connect each node to the smallest node reachable through ``edges``, using root hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    star_edges_df = join_skewed_aggregate(edges_df, min_neighbour_df, "high").select(
        F.inline(F.array(_edge_struct("high", "least"), _edge_struct("low", "least")))
    )
    return _deduplicate_edges(star_edges_df)


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    valid_edges_df = edges_df.where(F.col("a") != F.col("b"))
    return valid_edges_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()


def _edge_struct(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
