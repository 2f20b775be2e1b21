"""Byte-level BPE encoding with the tokenizers library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from queuecast.llm.texts import (
    ByteSpans,
    TextBatch,
    binary_array,
    counts_to_offsets,
    concat_ranges,
)
from queuecast.llm.word_cache import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

#: Uncached words are tokenized in chunks of about this many, which is cheaper than one call per word.
_WORDS_PER_CHUNK = 128


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class BytePairEncoder:
    """Caching encoder that produces the same token IDs as tokenizing the full text without adding special tokens.

    The pre-tokenizer regex never merges whitespace with the preceding character and has no lookbehind. Text can therefore
    be split wherever whitespace begins, and each *word*, including its leading whitespace, has the same IDs in any context.
    """

    def __init__(self, definition: str, cache: WordCache | None = None) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "The vocabulary must be byte-level, with the usual split pattern and no normaliser"
            )
        added_tokens = config["added_tokens"]
        if any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        ):
            raise ValueError("The vocabulary has added tokens that span words")
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        token_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.zeros(max(token_lengths) + 1, dtype=np.int64)
        self._token_bytes[list(token_lengths)] = list(token_lengths.values())
        self._cache = cache or WordCache()

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the per-text offsets into them."""
        texts = TextBatch(column)
        is_word_start = _find_whitespace_starts(texts.data)
        # The line feed after each text is a single-token word whose ID is replaced with end_id.
        is_word_start[texts.bounds[:-1]] = is_word_start[texts.bounds[1:] - 1] = True
        word_bounds = np.append(np.flatnonzero(is_word_start), len(texts.data))
        words = ByteSpans(
            word_bounds[:-1],
            word_bounds[1:],
            np.searchsorted(word_bounds, texts.bounds),
        )
        token_ids, word_offsets = self._cache.ids_of(
            texts.hashes(words), partial(self._encode_words, texts.data, words)
        )
        text_offsets = word_offsets[words.offsets]
        token_ids[text_offsets[1:] - 1] = end_id
        return token_ids, text_offsets

    def _encode_words(
        self, data: np.ndarray, words: ByteSpans, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in chunks that preserve word boundaries, then recover word offsets from token byte lengths."""
        word_lengths = words.ends[indices] - words.starts[indices]
        word_bytes = data[concat_ranges(words.starts[indices], word_lengths)]
        byte_offsets = counts_to_offsets(word_lengths)
        is_chunk_start = ~_find_whitespace_starts(word_bytes)[byte_offsets[:-1]]
        is_chunk_start[::_WORDS_PER_CHUNK] = True
        chunks = (
            binary_array(word_bytes, byte_offsets[np.append(is_chunk_start, True)])
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            self.library.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), dtype=np.int32
        )
        return token_ids, np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> BytePairEncoder:
    """Return the encoder for a JSON tokenizer definition, cached per worker and reused across tasks."""
    return BytePairEncoder(definition)


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds known not to follow whitespace. Non-ASCII UTF-8 whitespace starts with C2 or E1 to E3."""
    is_start = (data == 32) | (data == 10)
    is_start[1:] &= data[:-1] > 32
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= data[:-3] - np.uint8(0xE1) > 2
    return is_start
