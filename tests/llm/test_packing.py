"""Test encoding and packing against the tokenizers library and a reference packer that places one piece at a time."""

import heapq
import json
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from queuecast.llm.byte_pairs import BytePairEncoder, default_vocabulary_path
from queuecast.llm.packing import (
    PackingSpec,
    split_into_pieces,
    pack_documents,
    place_pieces,
    position_ids,
    shortest_pack_first,
    unpack_sequences,
)
from queuecast.llm.queries import place_packed_pieces
from queuecast.llm.word_cache import WordCache
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_row_counts, read_table_rows

WHITE_SPACE = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", " ", " ", " ", "　"]
FRAGMENTS = st.sampled_from(
    [*WHITE_SPACE, " the", "'s", "'", "12", "...", "é", "à", "🙂", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return BytePairEncoder(
        Path(default_vocabulary_path()).read_text(), WordCache(slots=16, pool=200)
    )


def reference_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        heapq.heappush(
            fills,
            length
            + (heapq.heappop(fills) if fills and fills[0] + length <= capacity else 0),
        )
    return sorted(fills)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS | st.text(max_size=3), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_tokenizers_library(forgetful_encoder, ids_of, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()), end_id=1)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(text) for text in texts
    ]


def test_encoder_rejects_vocabulary_with_normalizer():
    config_with_normalizer = json.loads(Path(default_vocabulary_path()).read_text()) | {
        "normalizer": {"type": "NFC"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(json.dumps(config_with_normalizer))


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_pattern_fills_match_reference_packer(histogram):
    patterns = shortest_pack_first(histogram, 24)
    length_counts = Counter()
    for pattern in patterns:
        assert pattern.filled == sum(
            length * repeats for length, repeats in pattern.runs
        )
        length_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert length_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == reference_bin_fills(length_counts.elements(), 24)


def test_pattern_count_is_bounded_for_trillions_of_pieces():
    assert (
        len(
            shortest_pack_first(
                {length: 10**12 // length + length for length in range(1, 2049)}, 2048
            )
        )
        <= 3 * 2048
    )


def test_packing_query_places_each_token_once_without_gaps(
    spark, corpus_dir, data_dir, ids_of
):
    expected = Counter()
    for row in read_table_rows(corpus_dir, "documents"):
        ids = ids_of(row["text"])
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[
                row["doc_id"],
                start,
                len(piece),
                zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                len(ids),
            ] += 1
    pieces = place_packed_pieces(spark, corpus_dir).orderBy("offset").collect()
    fills = defaultdict(int)
    assert Counter(piece[:5] for piece in pieces) == expected
    for piece in pieces:
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == reference_bin_fills(
        [piece.length for piece in pieces], 2048
    )
    assert corpus_dir != data_dir or sum(fills.values()) > 0.98 * 2048 * len(fills)


def test_edge_case_documents_round_trip_through_padded_sequences(odd_docs, ids_of):
    spec = PackingSpec(capacity=1000, pad_id=7)
    actual = Counter()
    for sequence in pack_documents(odd_docs, spec).collect():
        ids = struct.unpack("<1000I", sequence.ids)
        assert set(ids[sequence.n_tokens :]) <= {7}
        actual.update(
            (piece.doc_id, piece.start, ids[piece.offset : piece.offset + piece.length])
            for piece in sequence.pieces
        )
    encoded = [(row[0], tuple(ids_of(row[1]))) for row in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, i, ids[i : i + 1000])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 1000)
    )
    assert split_into_pieces(odd_docs, keep=odd_docs.columns).where(
        "doc_id = 9001"
    ).select("`a.b`", "ids").collect() == [("mine", struct.pack("<I", 1))]


def test_packing_handles_power_of_two_length_empty_input_and_invalid_lengths(
    spark, no_docs
):
    (sequence,) = pack_documents(
        spark.sql("SELECT 5 AS doc_id, 'one two three' AS text")
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 16)
    assert pack_documents(no_docs).count() == 0
    with pytest.raises(ValueError, match="2 piece"):
        place_pieces(spark.range(6).toDF("length"), PackingSpec(capacity=4))


def test_unpacking_restores_pieces_and_position_ids_reset_per_piece(spark):
    docs = documents(
        spark, [generate_text(seed, seed) for seed in range(30)]
    ).withColumnRenamed("doc_id", "doc.id")
    spec = PackingSpec(capacity=24, pad_id=7)
    sequences = pack_documents(docs, spec, id_column="doc.id")
    columns = ["`doc.id`", "start", "length", "ids"]
    pieces = split_into_pieces(docs, spec, keep=["doc.id"])
    assert collect_row_counts(
        unpack_sequences(sequences).select(columns)
    ) == collect_row_counts(pieces.select(columns))
    for lengths, positions in sequences.select(
        "pieces.length", position_ids()
    ).collect():
        assert positions == [
            position for length in lengths for position in range(length)
        ]


def test_packing_duplicate_ids_is_independent_of_input_order(spark):
    rows = [
        (None, word, "en", "a", 3)
        for word in "one two three four five six seven eight".split()
    ]
    forward_df, reversed_df = (
        pack_documents(documents(spark, ordering), PackingSpec(capacity=6))
        for ordering in (rows, rows[::-1])
    )
    assert collect_row_counts(forward_df.drop("pieces")) == collect_row_counts(
        reversed_df.drop("pieces")
    )
