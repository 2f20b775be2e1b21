"""Vectorised CRC-32 (IEEE) over batches of byte strings.

Strings of equal length are stacked into a matrix, and their CRC registers are updated one column at a time. A long
string would produce a single very wide row, so it is split into chunks that are batched with the short strings.
Because CRC is linear, the chunk checksums can then be combined into the checksum of the full string.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from queuecast.llm.texts import counts_to_offsets, concat_ranges

#: The generator polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = 0xEDB88320
_CHUNK_BYTES = 64


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of ``data[offsets[i] : offsets[i + 1]]`` for each ``i``."""
    chunk_counts = np.maximum(-(-np.diff(offsets) // _CHUNK_BYTES), 1)
    chunks_after = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = np.repeat(offsets[1:], chunk_counts) - chunks_after * _CHUNK_BYTES
    starts = np.maximum(ends - _CHUNK_BYTES, np.repeat(offsets[:-1], chunk_counts))
    checksums = _checksums_by_length(data, starts, (ends - starts).astype(np.uint8))
    non_final_indices = np.flatnonzero(chunks_after)
    for power in range(int(chunks_after.max(initial=0)).bit_length()):
        advance_indices = non_final_indices[
            chunks_after[non_final_indices] >> power & 1 == 1
        ]
        checksums[advance_indices] = _advance(checksums[advance_indices], power)
    return np.bitwise_xor.reduceat(checksums, counts_to_offsets(chunk_counts)[:-1])


def _checksums_by_length(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    checksums = np.zeros(len(starts), dtype=np.uint32)
    indices_by_length = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(np.bincount(lengths))[:-1]
    )
    for length, indices in enumerate(indices_by_length):
        if length and len(indices):
            matrix = np.lib.stride_tricks.sliding_window_view(data, length)[
                starts[indices]
            ]
            registers = np.full(len(indices), 0xFFFFFFFF, dtype=np.uint32)
            for column in matrix.T:
                registers = _update_crc(registers, column)
            checksums[indices] = ~registers
    return checksums


def _update_crc(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _crc_lookup_table().take(registers.astype(np.uint8) ^ byte) ^ (
        registers >> 8
    )


@cache
def _crc_lookup_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


def _advance(registers: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC registers after processing ``2 ** power`` chunks of zero bytes."""
    return np.bitwise_xor.reduce(
        [
            row[registers >> 8 * byte_index & 0xFF]
            for byte_index, row in enumerate(_advance_table(power))
        ]
    )


@cache
def _advance_table(power: int) -> np.ndarray:
    """Build the 4 x 256 lookup table for ``_advance``, indexed by register byte position and byte value."""
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    if power:
        return _advance(_advance(registers, power - 1), power - 1)
    for _ in range(_CHUNK_BYTES):
        registers = _update_crc(registers, 0)
    return registers
