"""Pivot-based Voronoi partitioning for a set similarity join within one task (after Jacox and Samet, 2008).

A region assigns each of its sets to the left side, the right side or (often) both, and represents all left-right pairs.
A few sets from one side are chosen as pivots, compared with every set in the region and then removed. These comparisons
are the only source of matches. Each remaining set on that side is assigned to the cell of a nearest pivot. Each set on
the other side is replicated to every cell whose distance window contains it: by the triangle inequality, no other cell
can contain a match. Each cell is then processed recursively as a new region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.llm.texts import (
    combine_hashes,
    distinct,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
)

LEFT, RIGHT, BOTH = 1, 2, 3
MAX_PIVOTS = 16

_WINDOW_MARGIN = 1e-4

_Counts = TypeVar("_Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityJoinSpec:
    """Match threshold and per-task size limits for a similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to match. The comparison uses integer arithmetic.
        count_links: Evaluate every pair in order to count each set's matches. If false, pairs already connected
            through a pivot are skipped, which avoids quadratic cost on large groups of near-duplicates.
        region_sets: Maximum number of sets joined in one task.
        region_shingles: Approximate maximum number of shingles joined in one task.
    """

    threshold: float = 0.8
    count_links: bool = False
    region_sets: int = 512
    region_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.region_sets < 2:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a region must take two sets"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def links(self, intersection_size: _Counts, union_size: _Counts) -> _Counts:
        numerator, denominator = self.ratio
        return denominator * intersection_size >= numerator * union_size

    def spare(self, size: _Counts) -> _Counts:
        """Return the maximum number of shingles in a set of this size that a matching set can be missing."""
        numerator, denominator = self.ratio
        scaled = size * (denominator - numerator)
        return (
            F.call_function("div", scaled, F.lit(denominator))
            if isinstance(size, Column)
            else scaled // denominator
        )


class Chunk:
    """A batch of sets, encoded as bitsets over the shingles that occur more than once, and the matches found so far.

    A region is represented as an array of side bitmasks, one per set, with 0 for sets outside the region.

    Attributes:
        edges: A ``(node, pivot, region depth)`` tuple for each match that merged two connected components.
        links: For each set, the total weight of its right-side matches, if ``count_links`` is enabled.
    """

    def __init__(
        self,
        nodes: np.ndarray,
        weights: np.ndarray,
        sets: Sequence[np.ndarray],
        spec: SimilarityJoinSpec,
    ):
        self._nodes = nodes
        self._weights = weights
        self._spec = spec
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids = distinct(np.concatenate(sets))
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        n_bitset_words = int(is_shared.sum()) // 64 + 1
        set_ids = offsets_to_segment_ids(counts_to_offsets(self._sizes))[shared_mask]
        bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        self._bits = np.zeros((len(sets), n_bitset_words), dtype=np.uint64)
        np.add.at(
            self._bits.ravel(),
            set_ids * n_bitset_words + (bit_indices >> 6),
            np.uint64(1) << (bit_indices & 63).astype(np.uint64),
        )
        self._components = np.arange(len(sets))
        self.edges: list[tuple[int, int, int]] = []
        self.links = np.zeros(len(sets), dtype=np.int64)

    def join(self, region: np.ndarray, depth: int) -> None:
        """Split a region until no candidate pairs remain. Splitting the smaller side takes the fewest steps."""
        stack = [(region, depth)]
        while stack:
            region, depth = stack.pop()
            members = np.flatnonzero(region)
            has_candidate_pairs = (
                len(members) > 1
                if self._spec.count_links
                else np.ptp(self._components[members]) > 0
            )
            if has_candidate_pairs:
                split_side = min(
                    LEFT, RIGHT, key=lambda side: np.count_nonzero(region & side)
                )
                candidates = np.flatnonzero(region & split_side)
                sample_keys = mix64(
                    self._nodes[candidates].astype(np.uint64) + np.uint64(depth)
                )
                pivots = np.sort(
                    candidates[
                        np.argsort(sample_keys)[
                            : min(math.isqrt(len(members)), MAX_PIVOTS)
                        ]
                    ]
                )
                stack += [
                    (cell, depth + 1)
                    for _, cell in self.divide(region, pivots, split_side, depth)
                ]

    def divide(
        self,
        region: np.ndarray,
        pivots: np.ndarray,
        split_side: int,
        depth: int,
        slack: float = 0,
        count_pivot_pairs: bool = True,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Evaluate all pairs that involve a pivot, and yield ``(cell_id, cell)`` for the cells of the remaining sets.

        Sets that match a pivot form its *inner* cell. Its window is twice the join radius, and sets already connected to
        the pivot need not be replicated to it. The pivot's other sets form its *outer* cell. Pivots in the same connected
        component share one outer cell, since their windows would contain the same sets.

        Args:
            pivots: Indices of the pivot sets, in ascending order.
            slack: A set is assigned by hash to any pivot at most this much farther than its nearest, and windows widen by
                the same amount. Zero implies that the chunk holds the whole region, so cells missing a side are skipped.
            count_pivot_pairs: Whether to count pairs of two pivots. Only one chunk per region should do so.
        """
        members = np.flatnonzero(region)
        intersection_sizes, union_sizes = self._overlaps(members, pivots)
        matches = self._spec.links(intersection_sizes, union_sizes)
        is_pivot = np.isin(members, pivots)
        self._connect(members, pivots, matches, depth)
        if self._spec.count_links:
            self._count(
                region,
                members,
                pivots,
                matches & (~is_pivot | count_pivot_pairs)[:, None],
                is_pivot,
            )
            matches = np.zeros_like(matches)
        non_pivots = members[~is_pivot]
        pivot_components = _label_components(matches[is_pivot])
        matches = matches[~is_pivot]
        if len(non_pivots) < (1 if slack else 2):
            return

        distances = (1 - intersection_sizes / union_sizes)[~is_pivot]
        window_width = 2 * (1 - self._spec.threshold) + _WINDOW_MARGIN
        excess_distances = distances - distances.min(axis=1, keepdims=True)
        in_inner_cell = matches.any(axis=1)
        tiebreakers = combine_hashes(
            self._nodes[non_pivots, None] + depth, self._nodes[None, pivots]
        ) >> np.uint64(1)
        eligible = (excess_distances <= slack) & (matches | ~in_inner_cell[:, None])
        assigned_pivots = np.where(eligible, tiebreakers.astype(np.int64), -1).argmax(
            axis=1
        )
        in_window = excess_distances <= window_width + slack
        copy_to_outer = in_window @ (
            pivot_components[:, None] == np.arange(len(pivots))
        )
        copy_to_inner = (
            in_window
            & (distances <= window_width)
            & ~(matches @ (pivot_components[:, None] == pivot_components))
        )

        cells = np.zeros((2 * len(pivots), len(region)), dtype=region.dtype)
        cells[:, non_pivots] = np.hstack([copy_to_outer, copy_to_inner]).T * (
            region[non_pivots] & ~split_side
        )
        cells[
            np.where(
                in_inner_cell,
                len(pivots) + assigned_pivots,
                pivot_components[assigned_pivots],
            ),
            non_pivots,
        ] |= (
            region[non_pivots] & split_side
        )
        cell_sides = np.bitwise_or.reduce(cells, axis=1)
        yield from (
            (int(cell_id), cells[cell_id])
            for cell_id in np.flatnonzero(
                cell_sides > 0 if slack else cell_sides == BOTH
            )
        )

    def _overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes."""
        bits = self._bits[rows]
        intersection_sizes = np.stack(
            [
                np.bitwise_count(bits & other).sum(axis=1, dtype=np.int64)
                for other in self._bits[columns]
            ],
            1,
        )
        return (
            intersection_sizes,
            self._sizes[rows, None] + self._sizes[columns] - intersection_sizes,
        )

    def _connect(
        self, members: np.ndarray, pivots: np.ndarray, matches: np.ndarray, depth: int
    ) -> None:
        for pivot, is_match in zip(pivots, matches.T):
            neighbors = members[
                is_match & (self._components[members] != self._components[pivot])
            ]
            if len(neighbors):
                component_ids, first_indices = np.unique(
                    self._components[neighbors], return_index=True
                )
                self.edges += [
                    (node, int(self._nodes[pivot]), depth)
                    for node in self._nodes[neighbors[first_indices]].tolist()
                ]
                self._components[np.isin(self._components, component_ids)] = (
                    self._components[pivot]
                )

    def _count(
        self,
        region: np.ndarray,
        members: np.ndarray,
        pivots: np.ndarray,
        matches: np.ndarray,
        is_pivot: np.ndarray,
    ) -> None:
        on_left = region & LEFT > 0
        right_weights = self._weights * (region & RIGHT > 0)
        matches = matches & (members[:, None] != pivots)
        self.links[members] += on_left[members] * (matches @ right_weights[pivots])
        self.links[pivots] += on_left[pivots] * (
            (right_weights[members] * ~is_pivot) @ matches
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the lowest vertex index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        new_labels = new_labels[new_labels]
        if (new_labels == labels).all():
            return labels
        labels = new_labels
