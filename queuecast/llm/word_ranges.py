"""Represent ranges of word indices in a batch of texts, and remove those ranges from the texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from queuecast.llm.frames import Arrays
from queuecast.llm.texts import (
    TextBatch,
    list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

#: The Spark type of one text's ranges.
RANGES_TYPE = "array<struct<start:int, end:int>>"


@dataclass(frozen=True)
class WordRanges:
    """Range ``i`` covers the words ``[starts[i], ends[i])`` of text ``owners[i]``. ``owners`` is sorted ascending."""

    n_texts: int
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> WordRanges:
        """Build ranges from one list of structs per text. A null list is treated as empty."""
        flat = lists.flatten()
        counts = lists.value_lengths().fill_null(0).to_numpy()
        endpoints = (
            flat.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
        )
        return cls(
            len(lists), offsets_to_segment_ids(counts_to_offsets(counts)), *endpoints
        )

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.n_texts + 1))

    def as_lists(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Return one list of structs per text, with extra ``fields`` per range. Hashes become Spark's signed longs."""
        extra_arrays = (
            (
                values.view(np.int64)
                if getattr(values, "dtype", None) == np.uint64
                else values
            )
            for values in fields.values()
        )
        endpoints = self.starts.astype(np.int32), self.ends.astype(np.int32)
        return list_array(
            pa.StructArray.from_arrays(
                [*endpoints, *extra_arrays], ["start", "end", *fields]
            ),
            self.offsets,
        )

    def where(self, selection: np.ndarray) -> WordRanges:
        return WordRanges(
            self.n_texts,
            self.owners[selection],
            self.starts[selection],
            self.ends[selection],
        )

    def merged(self) -> WordRanges:
        """Return the ranges sorted, with overlapping or adjacent ranges merged."""
        sorted_ranges = self.where(np.argsort(self._on_one_line()[0]))
        starts, ends = sorted_ranges._on_one_line()
        group_starts = np.flatnonzero(
            starts > np.append(-1, np.maximum.accumulate(ends))[:-1]
        )
        return WordRanges(
            self.n_texts,
            sorted_ranges.owners[group_starts],
            sorted_ranges.starts[group_starts],
            np.maximum.reduceat(sorted_ranges.ends, group_starts),
        )

    def overlaps(self, other: WordRanges) -> np.ndarray:
        """Count the words of each range in ``other`` that are covered by these ranges, which must already be merged."""
        starts = np.append(-1, self._on_one_line()[0])
        sizes = np.append(0, self.sizes)
        endpoints = np.stack(other._on_one_line())
        preceding = np.searchsorted(starts, endpoints, side="right") - 1
        covered_before = counts_to_offsets(sizes)[preceding] + np.minimum(
            endpoints - starts[preceding], sizes[preceding]
        )
        return covered_before[1] - covered_before[0]

    def _on_one_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and ends with the text index in the high 32 bits, so that different texts never overlap."""
        return (self.owners << 32) + self.starts, (self.owners << 32) + self.ends


def remove_word_ranges(column: pa.Array, ranges: WordRanges) -> Arrays:
    """Remove the already merged ``ranges``. Return the texts and their counts of ranges, removed words and kept words."""
    texts, offsets = TextBatch(column), ranges.offsets
    words, results = texts.words, column.to_pylist()
    for row in np.flatnonzero(np.diff(offsets)):
        (row_start, row_end), range_slice = words.offsets[row : row + 2], slice(
            *offsets[row : row + 2]
        )
        parts, position = [], texts.bounds[row]
        for start, end in zip(
            row_start + ranges.starts[range_slice], row_start + ranges.ends[range_slice]
        ):
            if start > row_start:
                parts.append(texts.cut(position, words.ends[start - 1]))
            if start > row_start and end < row_end:
                separators = [
                    texts.cut(words.ends[word_index - 1], words.starts[word_index])
                    for word_index in (start, end)
                ]
                parts.append(max(separators, key=lambda separator: "\n" in separator))
            position = words.starts[end] if end < row_end else texts.bounds[row + 1] - 1
        results[row] = "".join([*parts, texts.cut(position, texts.bounds[row + 1] - 1)])
    n_removed = segment_sums(ranges.sizes, offsets)
    return results, np.diff(offsets), n_removed, np.diff(words.offsets) - n_removed
