"""Follow parent links to their roots by pointer doubling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.joins import lookup_join
from queuecast.session import register
from queuecast.storage.folders import stage_measuring


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest.

    Each iteration replaces a node's current ancestor with that ancestor's ancestor, so a chain of n links takes about
    log2(n) iterations. Only nodes that have not reached their root are rewritten. Parent and child ids tend to be
    close, so most of each path is compressed up front, within batches of neighbouring ids.

    Args:
        links: One row (``node``, ``parent``), both bigint, per node that has a parent. Must be acyclic.
            Each link adds its ``length`` to the depth, or 1 if that column is absent.
    """
    register(links.sparkSession)
    length = F.col("length") if "length" in links.columns else F.lit(1)
    weighted_links = links.select("node", "parent", length.cast("int").alias("length"))
    sorted_links = weighted_links.repartitionByRange("node").sortWithinPartitions(
        "node"
    )
    compressed_paths = sorted_links.mapInArrow(
        _compress_paths_in_batches, "node long, root long, depth int"
    )
    paths, n_unresolved = stage_measuring(
        compressed_paths.withColumn("done", F.lit(False)), F.count("*")
    )
    resolved: list[DataFrame] = []
    while n_unresolved:
        next_hops = reduce(DataFrame.unionByName, resolved, paths).toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        extended_paths = lookup_join(paths, next_hops, ["root"]).select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        staged, n_unresolved = stage_measuring(
            extended_paths, F.count_if(~F.col("done"))
        )
        resolved.append(staged.where("done"))
        paths = staged.where(~F.col("done"))
    return reduce(DataFrame.unionByName, resolved or [paths]).drop("done")


def find_terminal_links(
    parents: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow links within one task. ``parents`` holds the index of each link's next link, or -1 if it has none.

    Returns, for each link, the index of the last link on its path and the total path length, including both end links.
    """
    parents, lengths, terminals = (
        parents.copy(),
        lengths.copy(),
        np.arange(len(parents)),
    )
    while (unresolved := np.flatnonzero(parents >= 0)).size:
        next_hops = parents[unresolved]
        lengths[unresolved] += lengths[next_hops]
        terminals[unresolved], parents[unresolved] = (
            terminals[next_hops],
            parents[next_hops],
        )
    return terminals, lengths


def _compress_paths_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to its nearest ancestor that has no row in the same batch. Batches must be sorted by node."""
    for batch in batches:
        nodes, parents, lengths = (column.to_numpy() for column in batch.columns)
        parent_indices = np.searchsorted(nodes, parents).clip(max=len(nodes) - 1)
        terminals, depths = find_terminal_links(
            np.where(nodes[parent_indices] == parents, parent_indices, -1), lengths
        )
        yield pa.record_batch(
            {"node": nodes, "root": parents[terminals], "depth": depths}
        )
