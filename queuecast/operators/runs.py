"""Find the runs of equal keys in the Arrow batches of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The (column name, value) pairs that identify one sender.
Key = tuple[tuple[str, Any], ...]


def iter_key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[Key, int, int]]:
    """Yield the key, start and exclusive stop of each run of consecutive rows with equal ``keys``. Nulls compare equal."""
    if not batch.num_rows:
        return
    run_ends = [
        pc.run_end_encode(batch.column(name)).run_ends.to_numpy() for name in keys
    ]
    stops = np.unique(np.concatenate([*run_ends, [batch.num_rows]])).tolist()
    starts = [0, *stops[:-1]]
    values = [batch.column(name).take(starts).to_pylist() for name in keys]
    for start, stop, *key in zip(starts, stops, *values):
        yield tuple(zip(keys, key)), start, stop
