"""Encode and decode texts with a SentencePiece BPE vocabulary that uses byte fallback."""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from queuecast.llm.frames import Arrays, add_columns
from queuecast.llm.texts import (
    ByteSpans,
    TextBatch,
    list_array,
    counts_to_offsets,
    concat_ranges,
)
from queuecast.llm.word_cache import WordCache

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_NO_MERGE = np.float32(-np.inf)
_SLICE_BYTES = 4 << 20
#: Segments of up to this many characters use the vectorised merge; longer ones are merged individually with a heap.
_LOCKSTEP_CHARS = 48

codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class EncodingMismatch(RuntimeError):
    """Raised when ids or decoded text differ from the sentencepiece library's, meaning the vocabulary is unsupported."""


def default_model_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
    check_every: int = 32,
) -> DataFrame:
    """Add ``ids``, the token ids of the full text with no BOS or EOS token, without a shuffle.

    A null or empty text yields no ids, and empty input returns no rows. When scores tie, the leftmost pair merges first.

    Every word is validated: the first time a worker encounters it, the sentencepiece library also encodes and decodes
    it, and any difference fails the job with ``EncodingMismatch``.

    Args:
        model_path: Path to a local vocabulary file; it is broadcast to the executors.
        keep: The columns to pass through. Defaults to all.
        round_trip: Also add ``decoded``, the text decoded from the ids.
        check_every: Also validate every nth text of each Arrow batch end to end, starting with the first. This
            covers word splitting.
    """
    model = _broadcast_model(docs, model_path)

    def encode(texts: pa.Array) -> Arrays:
        vocabulary = _load_vocabulary(model.value)
        strings = pc.fill_null(texts, "").to_pylist()
        ids = vocabulary.encode(strings)
        vocabulary.check(strings[::check_every], ids[::check_every])
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_columns(docs, text_column, encode, schema, keep, _SLICE_BYTES)


def decode_ids(
    df: DataFrame,
    model_path: str | None = None,
    ids_column: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``decoded``, the text decoded from the ids. Null lists count as empty; each invalid UTF-8 byte becomes U+FFFD."""
    model = _broadcast_model(df, model_path)
    return add_columns(
        df,
        ids_column,
        lambda ids: [_load_vocabulary(model.value).decode(ids)],
        "decoded string",
        keep,
    )


class Vocabulary:
    """BPE encoder and decoder for one model. Uses sentencepiece only to load it, normalise texts and validate results.

    A symbol is either a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, model: bytes) -> None:
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.size = processor.get_piece_size()
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(self.size)]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            dtype=np.int32,
        )
        if not processor.is_byte(int(self._byte_ids[0])):
            raise ValueError("The vocabulary has no pieces for bytes")
        if any(
            re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in piece_to_id
        ):
            raise ValueError("The vocabulary has pieces that span words")

        self._symbol_of_char = np.arange(
            self.size, self.size + 0x110000, dtype=np.int32
        )
        self._merges: dict[int, tuple[float, int]] = {}
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self._symbol_of_char[ord(piece)] = piece_id
            for split_index in range(1, len(piece)):
                parts = piece[:split_index], piece[split_index:]
                if all(part in piece_to_id or len(part) == 1 for part in parts):
                    left, right = (
                        piece_to_id.get(part, self.size + ord(part[0]))
                        for part in parts
                    )
                    self._merges[left << 32 | right] = (
                        processor.get_score(piece_id),
                        piece_id,
                    )
        self._pairs = pd.Index(np.array(list(self._merges), dtype=np.int64))
        self._scores = np.array(
            [*(score for score, _ in self._merges.values()), _NO_MERGE],
            dtype=np.float32,
        )
        self._merged = np.array(
            [piece_id for _, piece_id in self._merges.values()], dtype=np.int32
        )

        surface_bytes = [
            (
                piece.replace(_SPACE_MARK, " ")
                if piece in piece_to_id
                else processor.decode([piece_id])
            ).encode()
            for piece_id, piece in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            surface_bytes[piece_id] = bytes([byte])
        self._surfaces = pa.array(surface_bytes, pa.binary())
        self._is_silent = np.array([not surface for surface in surface_bytes])
        self._has_prefix = processor.normalize("a").startswith(_SPACE_MARK)
        self._opens_word = np.array(
            [self._has_prefix and piece.startswith(_SPACE_MARK) for piece in pieces]
        )
        self._checked_words = WordCache()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode texts to token ids. Pieces never span words, so each word is encoded and validated once, then cached."""
        normalised = [self.library.normalize(text).encode() for text in texts]
        text_offsets = counts_to_offsets([len(text) for text in normalised])
        data = np.frombuffer(b"".join(normalised), dtype=np.uint8)
        first, second, third = _SPACE_MARK.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)
        segments = pa.StringArray.from_buffers(
            len(word_offsets) - 1,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        )
        words = TextBatch(segments)
        hashes = words.hashes(
            ByteSpans(
                words.bounds[:-1], words.bounds[1:] - 1, np.arange(len(word_offsets))
            )
        )
        ids, id_offsets = self._checked_words.ids_of(
            hashes, lambda indices: self._encode_and_check(segments.take(indices))
        )
        return list_array(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode(self, ids: pa.ListArray) -> list[str]:
        offsets = counts_to_offsets(
            pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        )
        flat_ids = ids.flatten()
        joined = pc.binary_join(
            list_array(self._surfaces.take(flat_ids), offsets), pa.scalar(b"")
        )
        piece_ids, texts = flat_ids.to_numpy(), []
        for data, start, end in zip(joined.to_pylist(), offsets[:-1], offsets[1:]):
            while start < end and self._is_silent[piece_ids[start]]:
                start += 1
            prefix_length = int(start < end and self._opens_word[piece_ids[start]])
            texts.append(data[prefix_length:].decode(errors="replace_each_byte"))
        return texts

    def check(self, texts: list[str], ids: pa.ListArray) -> None:
        expected = self.library.encode(texts, num_threads=1)
        if ids.to_pylist() != expected or self.decode(ids) != [
            self.library.decode(row) for row in expected
        ]:
            raise EncodingMismatch(
                "The result differs from that of the sentencepiece library"
            )

    def _encode_and_check(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words and validate the result against the sentencepiece library.

        The leading space marker is stripped because the library adds it back. A marker on its own is a single symbol,
        so it has no merge to validate.
        """
        ids = self._encode_words(words)
        stripped = pc.utf8_slice_codeunits(words, int(self._has_prefix))
        actual = ids.filter(pc.not_equal(stripped, ""))
        expected = self.library.encode(
            stripped.filter(pc.not_equal(stripped, "")).to_pylist(), num_threads=1
        )
        flat_ids = actual.flatten().to_numpy()
        decoding_matches = self.decode(
            list_array(flat_ids, np.array([0, len(flat_ids)]))
        ) == [self.library.decode(flat_ids.tolist())]
        if not (actual.equals(pa.array(expected, actual.type)) and decoding_matches):
            raise EncodingMismatch(
                "The ids of a word differ from those of the sentencepiece library"
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = counts_to_offsets(lengths)[:-1]
        text = pc.binary_join(list_array(words, np.array([0, len(words)])), "")[
            0
        ].as_py()
        symbols = self._symbol_of_char[
            np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        ]
        counts = self._merge_in_lockstep(symbols, starts, lengths)
        for word_index in np.flatnonzero(lengths > _LOCKSTEP_CHARS):
            merged = self._merge_with_heap(
                symbols[
                    starts[word_index] : starts[word_index] + lengths[word_index]
                ].tolist()
            )
            counts[word_index] = len(merged)
            symbols[starts[word_index] : starts[word_index] + len(merged)] = merged
        return self._with_bytes(
            symbols[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to all short words in place and return each word's remaining symbol count.

        Words of equal length form a matrix, with a matching row of candidate merges per word. Applying each row's best
        merge shortens it by one symbol, and it is then batched with the words of that length.
        """
        counts = lengths.copy()
        active_words = np.empty(0, dtype=np.int64)
        rows, candidates = np.empty((0, _LOCKSTEP_CHARS), np.int32), np.empty(
            (0, _LOCKSTEP_CHARS - 1), np.int32
        )
        for length in range(_LOCKSTEP_CHARS, 1, -1):
            new_words = np.flatnonzero(lengths == length)
            new_rows = symbols[starts[new_words, None] + np.arange(length)]
            active_words, rows = np.concatenate(
                [active_words, new_words]
            ), np.concatenate([rows, new_rows])
            candidates = np.concatenate(
                [candidates, self._find(new_rows[:, :-1], new_rows[:, 1:])]
            )
            best_positions = self._scores[candidates].argmax(axis=1)
            best_merges = candidates[np.arange(len(active_words)), best_positions]
            done = best_merges < 0
            counts[active_words[done]] = length
            symbols[starts[active_words[done], None] + np.arange(length)] = rows[done]
            active_words, rows, candidates, best_positions, best_merges = (
                array[~done]
                for array in (
                    active_words,
                    rows,
                    candidates,
                    best_positions,
                    best_merges,
                )
            )
            rows = np.where(
                np.arange(length - 1) < best_positions[:, None],
                rows[:, :-1],
                rows[:, 1:],
            )
            candidates = np.where(
                np.arange(length - 2) < best_positions[:, None],
                candidates[:, :-1],
                candidates[:, 1:],
            )
            rows[np.arange(len(active_words)), best_positions] = self._merged[
                best_merges
            ]
            for positions in (best_positions - 1, best_positions):
                in_bounds = np.flatnonzero((positions >= 0) & (positions < length - 2))
                candidates[in_bounds, positions[in_bounds]] = self._find(
                    rows[in_bounds, positions[in_bounds]],
                    rows[in_bounds, positions[in_bounds] + 1],
                )
        counts[active_words] = 1
        symbols[starts[active_words]] = rows[:, 0]
        return counts

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge table, or -1 if it has no merge."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.int32).reshape(keys.shape)
        )

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap: list[tuple[float, int, int, int, int]] = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                if merge := self._merges.get(symbols[left] << 32 | symbols[right]):
                    heapq.heappush(
                        heap, (-merge[0], left, symbols[left], symbols[right], merge[1])
                    )

        for index in range(len(symbols) - 1):
            push_candidate(index, index + 1)
        while heap:
            _, left, left_symbol, right_symbol, merged = heapq.heappop(heap)
            right = next_index[left]
            if (
                symbols[left] == left_symbol
                and right < len(symbols)
                and symbols[right] == right_symbol
            ):
                symbols[left], symbols[right] = merged, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [symbol for symbol in symbols if symbol >= 0]

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback: replace each out-of-vocabulary character with the piece ids of its UTF-8 bytes."""
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype("<u4")
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths)
        ids[ids >= self.size] = self._byte_ids[
            np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return list_array(ids, counts_to_offsets(widths)[offsets])


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast[bytes]:
    return df.sparkSession.sparkContext.broadcast(
        Path(model_path or default_model_path()).read_bytes()
    )


@lru_cache(maxsize=2)
def _load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)
