"""Exact Jaccard set similarity join using recursive Voronoi partitioning; see ``pivots`` for a single step.

A region that fits in one task is joined entirely in that task. A larger region is hash-partitioned into chunks that share
the same pivots, and its cells become the regions of the next Spark job. Between jobs, a region is only a list of IDs.

Unrelated sets are all at a distance of nearly 1 from any pivot, so distance windows alone would replicate each set to
every cell. The initial regions are therefore built by prefix filtering on rare shingles, which never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.llm.frames import Arrays, map_batches
from queuecast.llm.pivots import (
    BOTH,
    LEFT,
    MAX_PIVOTS,
    RIGHT,
    Chunk,
    SimilarityJoinSpec,
)
from queuecast.llm.sieves import BloomFilteredTable
from queuecast.llm.texts import combine_hashes
from queuecast.storage.folders import delete_staged, stage, stage_measuring

_OUTPUT_BATCH_ROWS = 10_000
_ROUNDING_TOLERANCE = 1e-9
#: Each row is an edge, a match count, or a region assignment for the next level.
_OUTPUT_SCHEMA = (
    "node long, partner long, depth int, links long, region long, side int, size long"
)


class _RegionMember(NamedTuple):
    """A set assigned to a chunk of a region. ``divided`` is the side to split for pivot rows, and 0 otherwise."""

    region: int
    chunk: int
    node: int
    side: int
    divided: int
    weight: int
    shingles: np.ndarray


def assign_initial_regions(sets: DataFrame, spec: SimilarityJoinSpec) -> DataFrame:
    """Return ``region``, ``node``, ``side`` and ``size`` for sets that may have a match. Matching sets share a region.

    A match is missing at most ``spec.spare(size)`` of a set's shingles, so their *prefixes* (the ``spare + 1`` rarest
    shingles of each) must overlap. Shingles that occur in exactly the same sets form a group, identified by ``kind``.
    Regions are the connected components of the graph linking each set to the groups in its prefix. A set contains either
    all or none of a group's shingles, so one representative per group is enough to find those sets.

    The rarest shingles are those unique to a set (``own``), which count toward every union but no intersection. If twice
    as many would put a set below the threshold, it can only match sets with fewer unique shingles. No two such sets can
    match each other, so they only need to be on one side of the join.
    """
    size = F.col("size")
    tokens = sets.select(
        "node", "shingles", F.size("shingles").cast("long").alias("size")
    )
    tokens = tokens.select("node", "size", F.explode("shingles").alias("token"))
    shingle_groups = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("kind")
    )
    shingle_groups = shingle_groups.where(F.col("holders") > 1).groupBy(
        "holders", "kind"
    )
    representatives = BloomFilteredTable(
        shingle_groups.agg(F.min("token").alias("token"), F.count("*").alias("count")),
        "token",
    )
    node_groups = representatives.join(tokens)
    node_window = Window.partitionBy("node")
    n_unique = size - F.sum("count").over(node_window)
    n_rarer = (
        n_unique
        + F.sum("count").over(node_window.orderBy("holders", "kind"))
        - F.col("count")
    )
    side = F.when(
        spec.links(size - n_unique, size + n_unique) | F.lit(spec.count_links), BOTH
    ).otherwise(RIGHT)
    ranked_groups = node_groups.select(
        "node",
        "size",
        "kind",
        side.alias("side"),
        n_rarer.alias("rarer"),
        n_unique.alias("own"),
    )
    prefix_groups = stage(ranked_groups.where(F.col("rarer") <= spec.spare(size)))
    delete_staged(representatives.table)
    regions = connected_components(
        prefix_groups.select("node", "kind").toDF("a", "b"), contract=True
    ).toDF("node", "region")
    return stage(
        prefix_groups.where(F.col("rarer") == F.col("own"))
        .join(regions, "node")
        .select("region", "node", "side", "size")
    )


def join_regions(
    sets: DataFrame, members: DataFrame, spec: SimilarityJoinSpec
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join within each region.

    Args:
        sets: A staged table with a unique ``node``, a ``weight`` and ``shingles``, a non-empty array of distinct longs.
        members: A staged table of region assignments, as returned by ``assign_initial_regions``.

    Returns:
        Edges ``(a, b, depth)`` with the same connected components as the full match graph, where ``depth`` is the
        recursion depth of the region in which the edge was found; and, if ``spec.count_links``, partial counts
        ``(node, links)`` that sum to the total weight of each node's matches.
    """
    level_results = []
    for level in count():
        region_stats, n_oversized = stage_measuring(
            _compute_region_stats(members, spec), F.count_if(F.col("chunks") > 1)
        )
        assignments = _partition_into_chunks(
            members.join(region_stats, "region"), level, with_pivots=n_oversized > 0
        )
        # The first level needs nearly all sets. Later levels need only those in oversized regions, so use a Bloom filter.
        joined_df = (
            BloomFilteredTable(assignments, "node").join(sets)
            if level
            else sets.join(assignments, "node")
        )
        sorted_df = joined_df.repartition("region", "chunk").sortWithinPartitions(
            "region", "chunk", "node", "divided"
        )
        level_results.append(
            stage(
                map_batches(
                    sorted_df.select(*_RegionMember._fields),
                    partial(_process_partition, spec, level),
                    _OUTPUT_SCHEMA,
                )
            )
        )
        if not n_oversized:
            break
        members = level_results[-1].where(F.col("region").isNotNull())
    results = reduce(DataFrame.union, level_results)
    edges = (
        results.where(F.col("partner").isNotNull())
        .select("node", "partner", "depth")
        .toDF("a", "b", "depth")
    )
    return edges, results.where(F.col("links").isNotNull()).select("node", "links")


def _is_on_side(side: int | Column) -> Column:
    return F.col("side").bitwiseAND(side) > 0


def _compute_region_stats(members: DataFrame, spec: SimilarityJoinSpec) -> DataFrame:
    """Return the required number of chunks and the larger side for each region that has a candidate pair."""
    load = F.greatest(
        F.lit(1 / spec.region_sets),
        F.least(F.col("size") / spec.region_shingles, F.lit(0.5)),
    )
    region_sizes = members.groupBy("region").agg(
        F.count("*").alias("sets"),
        F.sum(load).alias("load"),
        *(
            F.sum(F.when(_is_on_side(side), load)).alias(name)
            for side, name in ((LEFT, "left"), (RIGHT, "right"))
        ),
    )
    return region_sizes.where(
        (F.col("sets") > 1) & F.col("left").isNotNull() & F.col("right").isNotNull()
    ).select(
        "region",
        F.ceil(F.col("load") - _ROUNDING_TOLERANCE).alias("chunks"),
        F.when(F.col("left") >= F.col("right"), LEFT).otherwise(RIGHT).alias("larger"),
    )


def _partition_into_chunks(
    members: DataFrame, level: int, with_pivots: bool
) -> DataFrame:
    """Hash-partition regions into chunks. All chunks of an oversized region get pivots sampled from its larger side."""
    node_hash = F.xxhash64("node", F.lit(level))
    assignments = members.select(
        "region",
        "node",
        "side",
        F.pmod(node_hash, "chunks").alias("chunk"),
        F.lit(0).alias("divided"),
    )
    if not with_pivots:
        return assignments
    return assignments.union(
        members.where((F.col("chunks") > 1) & _is_on_side(F.col("larger")))
        .withColumn(
            "drawn",
            F.row_number().over(
                Window.partitionBy("region").orderBy(node_hash, "node")
            ),
        )
        .where((F.col("drawn") <= MAX_PIVOTS) & (F.col("drawn") <= 2 * F.col("chunks")))
        .select(
            "region",
            "node",
            "side",
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)),
            "larger",
        )
    )


def _process_partition(
    spec: SimilarityJoinSpec, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Arrays]:
    chunks = groupby(
        _read_members(batches), key=lambda member: (member.region, member.chunk)
    )
    rows = (
        row for _, members in chunks for row in _process_chunk(members, spec, level)
    )
    while output_rows := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        yield [list(column) for column in zip(*output_rows)]


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_RegionMember]:
    for batch in batches:
        *fields, sets = batch.columns
        shingles = np.split(
            sets.flatten().to_numpy(), np.cumsum(sets.value_lengths().to_numpy())[:-1]
        )
        yield from map(
            _RegionMember, *(field.to_pylist() for field in fields), shingles
        )


def _process_chunk(
    members: Iterator[_RegionMember], spec: SimilarityJoinSpec, level: int
) -> Iterator[tuple]:
    """Join a whole region, or assign the sets in one chunk of an oversized region to the next level's cells.

    The slack evenly distributes sets that are roughly equidistant from the pivots. It doubles at each level, so every
    region soon fits in a single task.
    """
    # Deduplicate by node: a pivot that is also a member of this chunk appears twice, and its pivot row sorts last.
    *fields, sets = zip(*{member.node: member for member in members}.values())
    region_ids, chunk_ids, nodes, sides, split_sides, weights = map(np.array, fields)
    chunk = Chunk(nodes, weights, sets, spec)
    if split_sides.any():
        slack = max(1 - spec.threshold, 0.02) * 2.0 ** (level - 1)
        for cell_id, cell in chunk.divide(
            sides,
            np.flatnonzero(split_sides),
            split_sides.max(),
            level,
            slack,
            chunk_ids[0] == 0,
        ):
            child_region_id = combine_hashes(
                region_ids[:1], np.array([cell_id + 1])
            ).view(np.int64)[0]
            yield from (
                (nodes[i], None, None, None, child_region_id, cell[i], len(sets[i]))
                for i in np.flatnonzero(cell)
            )
    else:
        chunk.join(sides, level)
    yield from ((*edge, None, None, None, None) for edge in chunk.edges)
    yield from (
        (nodes[i], None, None, chunk.links[i], None, None, None)
        for i in np.flatnonzero(chunk.links)
    )
