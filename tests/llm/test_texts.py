"""Test word, line and shingle extraction from byte arrays against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.llm.frames import slice_batches
from queuecast.llm.texts import TextBatch, shingle_hashes
from tests.llm.support import words_of

TEXTS = st.lists(st.none() | st.text("aAb é\n\t\x00\u00a0", max_size=40), max_size=6)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_and_line_hashes_match_iff_values_are_equal(strings, lower):
    batch = TextBatch(pa.array(["cut off", *strings], pa.string())[1:], lower)
    words = [words_of(text, lower) for text in strings]
    assert np.diff(batch.words.offsets).tolist() == list(map(len, words))
    assert_same_partition(batch.hashes(batch.words).tolist(), sum(words, []))
    lines = [
        line
        for text in strings
        for line in (text or "").replace("A", "a" if lower else "A").split("\n")
    ]
    assert_same_partition(batch.hashes(batch.lines).tolist(), lines)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_are_equal(strings, width):
    batch = TextBatch(pa.array(strings, pa.string()), lower=True)
    hashes, _ = shingle_hashes(batch.hashes(batch.words), batch.words.offsets, width)
    word_lists = [words for words in map(words_of, strings) if words]
    expected = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(max(1, len(words) - width + 1))
    ]
    assert_same_partition(hashes.tolist(), expected)


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["x" * 30] * 20 + [None, "y" * 500, ""]
    slices = [
        batch.column(0).to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 100)
    ]
    assert sum(slices, []) == texts
    assert max(map(len, slices)) <= 4
