"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy hashes that change only where the text changes."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import Arrays, add_columns
from queuecast.llm.texts import ByteSpans, TextBatch, mix64, counts_to_offsets

#: The block size is the smallest power of two expected to split a text into at most this many chunks.
TARGET_CHUNKS = 64

_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), dtype=np.uint8
)
_WINDOW_BYTES = 7
#: Signatures are compared in sections of this length. Only repetitive text produces more than one section.
_SECTION = 4 * TARGET_CHUNKS


def add_fingerprint(
    docs: DataFrame,
    text_column: str = "text",
    name: str = "fingerprint",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a fingerprint column called ``name``, without a shuffle.

    The format is ``<block size>:<signature>:<signature at twice the block size>``. A chunk ends wherever the rolling
    hash of the last seven bytes is a multiple of the block size, and each chunk contributes one signature character.
    Chunks cover the whole text and their number is not capped, so repetitive text can produce a long signature.

    Identical texts have identical fingerprints, and null or empty text maps to ``2::``. Returns one row per input row.

    Args:
        keep: Input columns to retain. Defaults to all columns.
    """
    return add_columns(
        docs, text_column, _compute_fingerprints, f"`{name}` string", keep
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1: ``1 - edit distance / longer signature length``.

    Signatures are compared at each common block size and the highest score is returned. The result is 0 if there is no
    common block size, 1 for identical fingerprints, and null if either input is null.

    Signatures longer than 256 characters are compared section by section. This keeps the cost linear rather than
    quadratic in their length, and may overestimate the distance but never underestimates it.
    """
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = _parse_fingerprint(
        left
    ), _parse_fingerprint(right)
    return (
        F.when(
            size_a == size_b,
            F.greatest(
                _edit_similarity(fine_a, fine_b), _edit_similarity(coarse_a, coarse_b)
            ),
        )
        .when(size_a == 2 * size_b, _edit_similarity(fine_a, coarse_b))
        .when(size_b == 2 * size_a, _edit_similarity(coarse_a, fine_b))
        .when(size_a != size_b, 0.0)
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    parts = F.split(fingerprint, ":")
    return parts[0].cast("long"), parts[1], parts[2]


def _edit_similarity(left: Column, right: Column) -> Column:
    def section_distance(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(
            F.coalesce(F.levenshtein(a, b), F.length(a), F.length(b))
        )

    sections = (
        F.regexp_extract_all(signature, F.lit(f".{{1,{_SECTION}}}"), 0)
        for signature in (left, right)
    )
    edit_distance = F.aggregate(
        F.zip_with(*sections, section_distance), F.lit(0), lambda acc, x: acc + x
    )
    return 1 - edit_distance / F.greatest(F.length(left), F.length(right), F.lit(1))


def _compute_fingerprints(column: pa.Array) -> Arrays:
    texts = TextBatch(column)
    # Entry i is the hash of the window starting at byte i; the shift drops the eighth byte.
    rolling_hashes = (mix64(texts.eights << np.uint64(8)) >> np.uint64(32)).astype(
        np.uint32
    )
    block_sizes, boundaries = [], []
    for start, end in zip(texts.bounds[:-1].tolist(), (texts.bounds[1:] - 1).tolist()):
        block_size = max(
            2, 1 << (max(end - start - 1, 0) // TARGET_CHUNKS).bit_length()
        )
        window_hashes = rolling_hashes[start : max(start, end - _WINDOW_BYTES)]
        fine_triggers = np.flatnonzero(window_hashes & (block_size - 1) == 0)
        # A run of NUL bytes hashes to 0, which would trigger a boundary at every byte regardless of block size.
        fine_triggers = fine_triggers[window_hashes[fine_triggers] != 0]
        for triggers in (
            fine_triggers,
            fine_triggers[window_hashes[fine_triggers] & block_size == 0],
        ):
            split_points = triggers + start + _WINDOW_BYTES
            boundaries.append(
                np.concatenate([[start], split_points, [end]])
                if end > start
                else np.array([start])
            )
        block_sizes.append(block_size)
    offsets = counts_to_offsets([len(b) - 1 for b in boundaries])
    chunks = ByteSpans(
        np.concatenate([b[:-1] for b in boundaries]),
        np.concatenate([b[1:] for b in boundaries]),
        offsets,
    )
    signature_chars = (
        _ALPHABET[texts.hashes(chunks) % len(_ALPHABET)].tobytes().decode()
    )
    signatures = [
        signature_chars[start:end] for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return [
        [
            f"{size}:{fine}:{coarse}"
            for size, fine, coarse in zip(
                block_sizes, signatures[::2], signatures[1::2]
            )
        ]
    ]
