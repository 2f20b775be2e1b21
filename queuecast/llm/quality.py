"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from queuecast.llm.frames import Arrays, add_columns
from queuecast.llm.texts import (
    TextBatch,
    combine_hashes,
    distinct,
    list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    shingle_hashes,
)

SYMBOL_BYTES = b"#*$%&|<>"

#: Website boilerplate and legal notices. All apply to every text, as a site's notices may be in a different language.
BOILERPLATE_PHRASES = (
    # English
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under the",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    # French
    "abonnez-vous à notre",
    "activer javascript",
    "cliquez ici",
    "conditions d'utilisation",
    "conditions d’utilisation",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    # German
    "abonnieren sie unseren",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "hier klicken",
    "javascript aktivieren",
    "klicken sie hier",
    "nutzungsbedingungen",
    "verwendet cookies",
    # Spanish
    "aviso legal",
    "haga clic aquí",
    "haz clic aquí",
    "política de cookies",
    "política de privacidad",
    "suscríbete a nuestro",
    "términos de uso",
    "todos los derechos reservados",
    "utiliza cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""
_MENU_SEPARATOR_PATTERN = r"\s[|>»•·/]\s"
_REPEAT_WINDOW = 3

_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, n_removed_words long, kept boolean,
    clean_text string"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    Attributes:
        max_marks_per_word: Lines with more symbols and exclamation marks per word fail the punctuation rule.
        min_unended_words: Lines without terminal punctuation also fail the punctuation rule, unless they have at least
            this many words, in which case they are treated as truncated prose.
        max_separators_per_word: Lines with at least two menu separators and more than this many per word are navigation.
        max_boilerplate_words: Lines of up to this many words that contain one of ``boilerplate_phrases`` are boilerplate.
            So is any duplicate of an earlier line in the same document.
        max_lost_share: Documents that lose a larger fraction of their words are rejected.
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams also fail the base rules.
    """

    max_marks_per_word: float = 0.5
    min_unended_words: int = 20
    max_separators_per_word: float = 0.15
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``clean_text`` (the text with failing lines removed) and the ``kept`` flag, without a shuffle.

    Also adds the underlying metrics: the number of lines failing each rule, ``n_removed_words`` and, computed on the
    original text, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one), ``n_repeat_words`` and ``base_failed``. Blank lines are always retained. A null or
    empty text has zero counts and an empty ``clean_text``, and fails the minimum word count. Rows are evaluated
    independently, and an empty input produces no rows.

    Args:
        keep: Input columns to pass through. Defaults to all columns.
    """
    return add_columns(
        docs,
        text_column,
        lambda texts: _evaluate_quality(TextBatch(texts), rules),
        _QUALITY_SCHEMA,
        keep,
    )


def _evaluate_quality(texts: TextBatch, rules: QualityRules) -> Arrays:
    lines = texts.lines
    line_bounds = np.append(lines.starts, len(texts.data))
    words_per_line = np.diff(np.searchsorted(texts.words.starts, line_bounds))
    terminated_lines = pa.StringArray.from_buffers(
        len(words_per_line),
        pa.py_buffer(line_bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    )
    symbol_counts = _count_bytes(texts, SYMBOL_BYTES, line_bounds)
    is_duplicate_line = _is_duplicate(
        combine_hashes(offsets_to_segment_ids(lines.offsets), texts.hashes(lines))
    ) & (words_per_line > 0)

    mark_counts = symbol_counts + _count_bytes(texts, b"!", line_bounds)
    fails_punctuation = mark_counts > np.maximum(
        rules.max_marks_per_word * words_per_line, 1
    )
    fails_punctuation |= (words_per_line < rules.min_unended_words) & ~_matches(
        terminated_lines, _SENTENCE_END_PATTERN
    )
    separator_counts = pc.count_substring_regex(
        terminated_lines, _MENU_SEPARATOR_PATTERN
    ).to_numpy()
    is_navigation = (separator_counts >= 2) & (
        separator_counts > rules.max_separators_per_word * words_per_line
    )
    is_boilerplate = is_duplicate_line.copy()
    if rules.boilerplate_phrases:
        short_line_indices = np.flatnonzero(
            words_per_line <= rules.max_boilerplate_words
        )
        phrase_pattern = "(?i)" + "|".join(map(re.escape, rules.boilerplate_phrases))
        is_boilerplate[short_line_indices] |= _matches(
            terminated_lines.take(short_line_indices), phrase_pattern
        )
    failure_masks = [
        mask & (words_per_line > 0)
        for mask in (fails_punctuation, is_navigation, is_boilerplate)
    ]
    is_removed = np.logical_or.reduce(failure_masks)

    n_words = np.diff(texts.words.offsets)
    n_repeat_words = _count_repeat_words(texts)
    n_removed_words = segment_sums(words_per_line * is_removed, lines.offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    retained_lines = pc.binary_slice(
        terminated_lines.filter(~is_removed).cast(pa.binary()), 0, -1
    ).cast(pa.string())
    return [
        n_words,
        segment_sums(texts.in_word & (texts.data & 0xC0 != 0x80), texts.bounds),
        segment_sums(symbol_counts, lines.offsets),
        segment_sums(is_duplicate_line, lines.offsets),
        n_repeat_words,
        base_failed,
        *(segment_sums(mask, lines.offsets) for mask in failure_masks),
        n_removed_words,
        ~base_failed & (n_removed_words <= rules.max_lost_share * n_words),
        pc.binary_join(
            list_array(
                retained_lines,
                counts_to_offsets(segment_sums(~is_removed, lines.offsets)),
            ),
            "\n",
        ),
    ]


def _count_repeat_words(texts: TextBatch) -> np.ndarray:
    words = texts.words
    ngram_hashes, ngram_offsets = shingle_hashes(
        texts.hashes(words), words.offsets, _REPEAT_WINDOW
    )
    doc_indices = offsets_to_segment_ids(ngram_offsets)
    _, ngram_ids = distinct(combine_hashes(doc_indices, ngram_hashes))
    repeated_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    first_word_indices = (
        repeated_indices
        + (words.offsets - ngram_offsets)[doc_indices[repeated_indices]]
    )
    in_repeated_ngram = np.zeros(len(words.starts), dtype=bool)
    in_repeated_ngram[first_word_indices[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(in_repeated_ngram, words.offsets)


def _count_bytes(
    texts: TextBatch, target_bytes: bytes, bounds: np.ndarray
) -> np.ndarray:
    is_match = np.logical_or.reduce([texts.data == byte for byte in target_bytes])
    return np.diff(np.searchsorted(np.flatnonzero(is_match), bounds))


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    duplicate_mask = np.ones(len(values), dtype=bool)
    duplicate_mask[np.unique(values, return_index=True)[1]] = False
    return duplicate_mask


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
