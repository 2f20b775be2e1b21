"""Store a batch of texts as one byte array, so a task can split and hash words and lines without a Python loop."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into one hash per ordered pair."""
    return mix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, dtype=np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment. Unsigned 64-bit hashes are reinterpreted as Spark's signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow array with one byte string per segment of ``data``."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts, each followed by a line feed. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        """Build the byte buffer, lowercasing ASCII letters if ``lower`` is set."""
        filled = pc.fill_null(column.cast(pa.string()), "")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(filled) if lower else filled, "", "\n"
        )
        self.bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        size = self.bounds[-1]
        self._padded = np.zeros(size + 8, dtype=np.uint8)
        self._padded[:size] = np.frombuffer(
            terminated.buffers()[2] or b"", dtype=np.uint8, count=size
        )
        self.data = self._padded[:size]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that are part of a word (anything but ASCII whitespace)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    @cached_property
    def words(self) -> ByteSpans:
        return self.runs(self.in_word)

    @cached_property
    def lines(self) -> ByteSpans:
        """Byte spans delimited by line feeds. An empty text has one line."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends + 1])[:-1]
        return ByteSpans(starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def eights(self) -> np.ndarray:
        """A strided view of the eight bytes starting at each byte offset, as a little-endian uint64."""
        return np.ndarray(
            len(self.data) + 1, dtype="<u8", buffer=self._padded, strides=(1,)
        )

    def runs(self, mask: np.ndarray) -> ByteSpans:
        """Return the maximal byte spans where ``mask`` is true. The mask must be false at every line feed."""
        transitions = np.flatnonzero(np.diff(mask, prepend=False))
        return ByteSpans(
            transitions[::2],
            transitions[1::2],
            np.searchsorted(transitions[::2], self.bounds),
        )

    def hashes(self, spans: ByteSpans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        sizes = spans.ends - spans.starts
        hashes = mix64(
            self.eights[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        long_spans = np.flatnonzero(sizes > 8)
        counts = (sizes[long_spans] - 1) // 8
        chunk_indices = concat_ranges(np.ones_like(counts), counts)
        starts = np.repeat(spans.starts[long_spans], counts) + 8 * chunk_indices
        chunks = (
            self.eights[starts]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(spans.ends[long_spans], counts) - starts, 8)
            ]
        )
        hashes[long_spans] += segment_sums(
            combine_hashes(chunk_indices, chunks), counts_to_offsets(counts)
        )
        return combine_hashes(sizes, hashes)

    def cut(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode(errors="replace")


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``width`` consecutive words in each segment. A shorter non-empty segment is a single shingle.

    Returns the hashes, in text order and including duplicates, and their segment offsets.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    # Compute the polynomial rolling hash starting at each word by repeatedly doubling the window size.
    rolling, window_size = word_hashes.copy(), 1
    for bit in bin(width)[3:]:
        for suffix_hashes, count in ((rolling, window_size), (word_hashes, 1))[
            : 1 + int(bit)
        ]:
            rolling[:-window_size] = (
                rolling[:-window_size]
                * np.uint64(pow(int(_HASH_MULTIPLIER), count, 2**64))
                + suffix_hashes[window_size:]
            )
            window_size += count
    hashes = rolling[concat_ranges(offsets[:-1], counts)]
    shingle_offsets = counts_to_offsets(counts)
    short_segments = np.flatnonzero((sizes > 0) & (sizes < width))
    word_indices = concat_ranges(offsets[short_segments], sizes[short_segments])
    positional_hashes = combine_hashes(
        word_indices - np.repeat(offsets[short_segments], sizes[short_segments]),
        word_hashes[word_indices],
    )
    hashes[shingle_offsets[short_segments]] = segment_sums(
        positional_hashes, counts_to_offsets(sizes[short_segments])
    )
    return mix64(hashes), shingle_offsets
