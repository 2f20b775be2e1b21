"""Test BPE merge ordering and decoding against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.llm.pieces import (
    EncodingMismatch,
    Vocabulary,
    decode_ids,
    default_model_path,
    encode_texts,
)
from queuecast.llm.queries import digest_encodings
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import collect_row_counts, read_table_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        " " * 19,
        "▁",
        "\n",
        "the",
        "ing",
        "aaaaaaaaaaaaaaaaa",
        "====",
        "<s>",
        "<0x41>",
        "é",
        "🙂",
    ]
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(default_model_path()).read_bytes())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_sentencepiece(vocabulary, texts):
    assert vocabulary.encode(texts).to_pylist() == vocabulary.library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=8)
)
def test_decode_matches_sentencepiece(vocabulary, ids):
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        vocabulary.library.decode(ids)
    ]


def test_check_raises_on_encoding_mismatch(vocabulary):
    with pytest.raises(EncodingMismatch):
        vocabulary.check(["one"], vocabulary.encode(["other"]))


def test_encode_detects_incorrect_merge_anywhere_in_batch():
    corrupted_vocabulary = Vocabulary(Path(default_model_path()).read_bytes())
    corrupted_vocabulary._merged[
        corrupted_vocabulary._merged
        == corrupted_vocabulary.library.piece_to_id("▁other")
    ] += 1
    corrupted_vocabulary.encode(["one and one"] * 40)
    with pytest.raises(EncodingMismatch):
        corrupted_vocabulary.encode(["one"] * 17 + ["one and the other"] + ["one"] * 5)


def test_digests_match_sentencepiece(spark, corpus_dir, vocabulary):
    def build_expected_row(row):
        ids = vocabulary.library.encode(row["text"] or "")
        texts = ",".join(map(str, ids)), vocabulary.library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = collect_row_counts(digest_encodings(spark, corpus_dir))
    assert sorted(actual.elements(), key=repr) == sorted(
        map(build_expected_row, read_table_rows(corpus_dir, "documents")), key=repr
    )


def test_round_trip_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    rows = decode_ids(encode_texts(odd_docs, check_every=1)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.decoded == (row.text or "").replace("▁", " ") for row in rows)
    assert (
        decode_ids(spark.sql("SELECT CAST(NULL AS array<int>) AS ids")).first().decoded
        == ""
    )
    assert encode_texts(no_docs, round_trip=True).count() == 0
