"""Pack documents into training sequences with little padding, by shortest-pack-first histogram packing (Krell et al., 2021).

``split_into_pieces`` tokenises the texts, ``place_pieces`` assigns each piece a sequence and offset, and
``build_sequences`` assembles the sequences. Packing is planned from the length histogram, so the plan has at most three
patterns per possible length regardless of corpus size.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.llm.byte_pairs import default_vocabulary_path, encoder_of
from queuecast.llm.frames import (
    Arrays,
    map_batches,
    quoted,
    scratch_work,
    slice_batches,
    unused_name,
)
from queuecast.llm.positions import with_position
from queuecast.llm.texts import (
    binary_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from queuecast.storage.folders import stage

ID_BYTES = 4

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_SLOTS_TYPE = pa.struct(
    dict.fromkeys(
        ("length", "first_rank", "end_rank", "repeats", "first_sequence", "offset"),
        pa.int64(),
    )
)


@dataclass(frozen=True)
class PackingSpec:
    """Maximum sequence length, end-of-document token id and padding token id."""

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or min(self.end_id, self.pad_id) < 0:
            raise ValueError("A sequence must hold an id, and ids are not negative")


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: ``filled`` tokens in ``runs`` of (length, repeats), longest pieces first."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def with_piece(self, length: int, count: int) -> PackingPattern:
        last_length, repeats = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.filled + length, runs, count)


def pack_documents(
    docs: DataFrame,
    spec: PackingSpec = PackingSpec(),
    vocabulary_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run all three steps and return the output of ``build_sequences``. Deterministic even with null or duplicate ids."""
    pieces = split_into_pieces(
        docs, spec, vocabulary_path, text_column, keep=[id_column]
    )
    return build_sequences(
        place_pieces(pieces, spec, [id_column, "start", "ids"]), spec, id_column
    )


def split_into_pieces(
    docs: DataFrame,
    spec: PackingSpec = PackingSpec(),
    vocabulary_path: str | None = None,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each text, append the end token, and split it into full-length pieces and a remainder, without a shuffle.

    Each piece has the ``keep`` columns, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``.
    A document that fits in one sequence is never split. A null or empty text yields just the end token. Duplicate rows
    are treated as separate documents, and empty input returns no pieces.

    Args:
        vocabulary_path: Path to a local file in the tokenizers library's format; it is broadcast to the executors.
    """
    tokenizer_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    passthrough_columns = [
        name for name in keep if name.lower() not in piece_schema.names
    ]

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in slice_batches(batches, text_column):
            ids, offsets = encoder_of(broadcast_tokenizer.value).encode(
                batch.column(text_column), spec.end_id
            )
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // spec.capacity)
            doc_indices, starts = (
                offsets_to_segment_ids(counts_to_offsets(piece_counts)),
                concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * spec.capacity,
            )
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            values = binary_array(ids.astype("<u4").view(np.uint8), bounds * ID_BYTES)
            yield [
                *(batch.column(name).take(doc_indices) for name in passthrough_columns),
                starts,
                np.diff(bounds),
                doc_tokens[doc_indices],
                values,
            ]

    projected = docs.select(
        *map(quoted, dict.fromkeys([*passthrough_columns, text_column]))
    )
    return map_batches(
        projected,
        encode_and_split,
        StructType(
            [*(projected.schema[name] for name in passthrough_columns), *piece_schema]
        ),
    )


def place_pieces(
    pieces: DataFrame, spec: PackingSpec = PackingSpec(), order: Sequence[str] = ()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any DataFrame with a ``length`` column. Both are zero-based with no gaps.

    Pieces are ranked by descending length, with ties broken by ``order``, and assigned to the plan's slots by rank. The
    result is deterministic if ``order`` breaks all ties. Ranking uses a range sort, which also splits the most frequent
    length across partitions.

    Raises:
        ValueError: If a length is null, below 1 or above the capacity.
    """
    spark = pieces.sparkSession
    rank_column = unused_name("rank")
    slot_column = unused_name("slot")
    with scratch_work(spark):
        staged, length = stage(pieces), F.col("length")
        histogram = dict(
            staged.groupBy(F.when(length.between(1, spec.capacity), length))
            .count()
            .collect()
        )
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} piece(s) have no length from 1 to {spec.capacity}"
            )
        ranked = with_position(
            staged, [length.desc(), *map(quoted, order)], rank_column, lasting=True
        )
    slots = pa.array(
        list(_slots(shortest_pack_first(histogram, spec.capacity), histogram)),
        _SLOTS_TYPE,
    )
    run = F.col(slot_column)
    index_in_run = F.col(rank_column) - run["first_rank"]
    join_condition = (
        (length == run["length"])
        & (index_in_run >= 0)
        & (F.col(rank_column) < run["end_rank"])
    )
    assigned = ranked.join(
        F.broadcast(spark.createDataFrame(pa.table({slot_column: slots}))),
        join_condition,
    )
    sequence_id = run["first_sequence"] + F.call_function(
        "div", index_in_run, run["repeats"]
    )
    offset = run["offset"] + index_in_run % run["repeats"] * length
    return assigned.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        rank_column, slot_column
    )


def build_sequences(
    placed_pieces: DataFrame,
    spec: PackingSpec = PackingSpec(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids``, and ``pieces`` for building attention masks.

    Sequences are padded to the capacity, except those whose length is a power of two, which are batched unpadded. Pieces
    that fill a whole sequence skip the shuffle.
    """
    piece_struct = F.struct("offset", "length", quoted(id_column), "start", "ids")
    is_full = F.col("length") == spec.capacity
    grouped_pieces = (
        placed_pieces.where(~is_full)
        .groupBy("sequence_id")
        .agg(F.sum("length"), F.sort_array(F.collect_list(piece_struct)))
    )
    full_pieces = placed_pieces.where(is_full).select(
        "sequence_id", "length", F.array(piece_struct)
    )
    sequences = grouped_pieces.union(full_pieces).toDF(
        "sequence_id", "n_tokens", "pieces"
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(
        spec.capacity
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(spec.pad_id.to_bytes(ID_BYTES, "little")),
    )
    pieces = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", ids.alias("ids"), pieces.alias("pieces")
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Invert ``build_sequences``: return one row per piece with its sequence, offset and unpadded ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    first_byte, n_bytes = (
        (F.col(name) * ID_BYTES).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.col("ids").substr(first_byte + 1, n_bytes))


def position_ids(pieces: Column | str = "pieces") -> Column:
    """Return the position id of each token in a sequence, restarting at 0 for every piece. Padding is excluded."""
    return F.flatten(
        F.transform(
            pieces, lambda piece: F.sequence(F.lit(0), piece["length"].cast("int") - 1)
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, adding each to the shortest sequence or starting a new one if it does not fit.

    All sequences that share a pattern are updated in one step, so the running time does not depend on the counts.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.with_piece(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        # No existing sequence has room for the remaining pieces, so fill each new one before starting the next.
        n_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, n_full), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), count),
                )
    return sorted(patterns, reverse=True)


def _slots(
    patterns: Sequence[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """For each run of each pattern, yield the rank range of its pieces and the sequence and offset of the first one."""
    lengths = sorted(histogram, reverse=True)
    next_rank = dict(
        zip(
            lengths,
            counts_to_offsets([histogram[length] for length in lengths]).tolist(),
        )
    )
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += length * repeats
        first_sequence += pattern.count
