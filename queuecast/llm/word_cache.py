"""A bounded, array-backed cache of token ids, so that a worker does not re-encode words it has already seen."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from queuecast.llm.texts import distinct, counts_to_offsets, concat_ranges

_SLOT_DTYPE = np.dtype(
    [("word", np.uint64), ("start", np.uint32), ("count", np.uint32)]
)


class WordCache:
    """A direct-mapped cache keyed by word hash. A collision evicts the older word; id pool overflow clears the cache."""

    def __init__(self, slots: int = 1 << 22, pool: int = 1 << 24) -> None:
        self._slots = np.zeros(slots, _SLOT_DTYPE)
        self._pool = np.zeros(pool, np.int32)
        self._capacity = pool
        self._filled = 0

    def ids_of(
        self,
        word_hashes: np.ndarray,
        encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids for ``word_hashes``, and the per-word offsets into them.

        Args:
            encode: Returns token ids and offsets for the words at the given indices. Receives one index per distinct
                uncached word.
        """
        slots = (word_hashes % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots.take(slots)
        miss_indices = np.flatnonzero(
            (entries["word"] != word_hashes) | (entries["count"] == 0)
        )
        if len(miss_indices):
            new_hashes, inverse = distinct(word_hashes[miss_indices])
            encode_indices = np.zeros(len(new_hashes), np.int64)
            new_entries = np.zeros(len(new_hashes), _SLOT_DTYPE)
            encode_indices[inverse] = miss_indices
            ids, offsets = encode(encode_indices)
            new_entries["word"], new_entries["start"], new_entries["count"] = (
                new_hashes,
                self._store(ids) + offsets[:-1],
                np.diff(offsets),
            )
            self._slots.put(slots[encode_indices], new_entries)
            entries.put(miss_indices, new_entries.take(inverse))
        counts = entries["count"].astype(np.int64)
        ids = self._pool.take(concat_ranges(entries["start"].astype(np.int64), counts))
        if self._filled > self._capacity:
            self._slots["count"], self._pool, self._filled = (
                0,
                np.zeros(self._capacity, np.int32),
                0,
            )
        return ids, counts_to_offsets(counts)

    def _store(self, ids: np.ndarray) -> int:
        start, self._filled = self._filled, self._filled + len(ids)
        if self._filled > self._capacity:
            self._pool = np.concatenate([self._pool[:start], ids])
        else:
            self._pool[start : self._filled] = ids
        return start
