"""Tests for context-triggered piecewise hashing."""

import string
import time

import pytest
from pyspark.sql import functions as F

from queuecast.llm.fingerprints import (
    TARGET_CHUNKS,
    add_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    reference_hash,
    reference_mix,
    generate_text,
)


def similarity_to_first(spark, texts):
    fingerprints = add_fingerprint(documents(spark, texts)).orderBy("doc_id")
    first_fingerprint = F.lit(fingerprints.first().fingerprint)
    return [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(first_fingerprint, "fingerprint")
        ).collect()
    ]


def reference_signatures(text):
    """Return signatures keyed by block size, finding chunk boundaries with a byte-by-byte rolling hash."""
    data, block_size, window, hashes = text.encode(), 2, 0, {}
    while block_size * TARGET_CHUNKS < len(data):
        block_size *= 2
    for end, byte in enumerate(data[:-1], start=1):
        window = window >> 8 | byte << 48
        hashes[end] = reference_mix(window << 8) >> 32 if end >= 7 else 0

    def compute_signature(size):
        boundaries = sorted(
            {
                0,
                len(data),
                *(end for end, value in hashes.items() if value and value % size == 0),
            }
        )
        return "".join(
            (string.ascii_letters + string.digits + "+/")[
                reference_hash(data[a:b]) % 64
            ]
            for a, b in zip(boundaries, boundaries[1:])
        )

    return {size: compute_signature(size) for size in (block_size, 2 * block_size)}


def reference_edit_similarity(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return 1 - row[-1] / max(len(left), len(right), 1)


def test_fingerprints_and_similarity_match_reference(spark):
    text = generate_text(5, 500, ("é", "th", "🙂", "an"))
    texts = [
        text,
        edited(text, 1, 9),
        text[:900],
        text + generate_text(6, 500),
        text[:128],
        generate_text(7, 700),
        "1234567",
        "",
    ]
    signatures = [reference_signatures(text) for text in texts]
    fingerprints = [
        row.fingerprint
        for row in add_fingerprint(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    assert fingerprints == [
        ":".join([str(min(by_size)), *by_size.values()]) for by_size in signatures
    ]
    similarities = [
        [
            reference_edit_similarity(signatures[0][size], by_size[size])
            for size in by_size
            if size in signatures[0]
        ]
        for by_size in signatures
    ]
    assert similarity_to_first(spark, texts) == pytest.approx(
        [max(scores, default=0) for scores in similarities]
    )


def test_repetitive_megabyte_runtime_is_comparable_to_prose(spark):
    # Synthetic input: a repeated seven-byte sequence that triggers a chunk boundary at the block size used for 1 MB.
    phrase = next(
        word
        for n in range(10**7)
        if reference_mix(int.from_bytes(word := b"%07d" % n, "little") << 8) >> 32
        & 32767
        == 0
    )
    durations = []
    for text in (generate_text(8, 140_000)[: 10**6], (phrase.decode() + " ") * 125_000):
        start_time = time.perf_counter()
        pair = spark.createDataFrame(
            [(text, text[:750_000] + "x" * 250_000)], "text string, edited string"
        )
        fingerprints = add_fingerprint(add_fingerprint(pair), "edited", "other")
        length, similarity = fingerprints.select(
            F.length("fingerprint"), fingerprint_similarity("fingerprint", "other")
        ).collect()[0]
        durations.append(time.perf_counter() - start_time)
    assert (
        length > 250_000
        and similarity == pytest.approx(0.75, abs=0.01)
        and durations[1] < 2 * durations[0] + 5
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    variants = [
        text,
        "new start " + text,
        text[:1500] + " inserted " + text[1500:],
        text + " " + generate_text(2, 600),
    ]
    identical, shifted, inserted, doubled, unrelated, truncated = similarity_to_first(
        spark, [*variants, generate_text(3, 600), text[:50]]
    )
    assert identical == 1 and shifted > 0.9 and inserted > 0.9
    assert 0.3 < doubled < 0.7 and unrelated < 0.25 and truncated == 0


def test_fingerprint_covers_full_text_and_ignores_adjacent_rows(spark):
    texts = [generate_text(4, 20_000) + f" end{n}" * 9 for n in range(6)]
    rows = (
        add_fingerprint(documents(spark, [*texts, "x", texts[0]]).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert len({row.fingerprint for row in rows[:6]}) > 3
    assert rows[0].fingerprint == rows[-1].fingerprint


def test_detects_edit_at_end_of_repetitive_text(spark):
    # Synthetic input: a repeated phrase, paired with a copy whose last quarter is replaced by other words.
    texts = [((generate_text(seed, 4) + " ") * 1000)[:8000] for seed in range(20)]
    pairs = spark.createDataFrame(
        [(text, text[:6000] + generate_text(20, 600)[:2000]) for text in texts],
        "text string, edited string",
    )
    fingerprints = add_fingerprint(add_fingerprint(pairs), "edited", "other")
    rows = fingerprints.select(
        F.length(F.split("fingerprint", ":")[1]),
        fingerprint_similarity("fingerprint", "other"),
    ).collect()
    assert all(similarity < 0.9 for _, similarity in rows)
    fine_grained_similarities = [
        similarity for n_chunks, similarity in rows if n_chunks > 2 * TARGET_CHUNKS
    ]
    assert fine_grained_similarities and fine_grained_similarities == pytest.approx(
        [0.75] * len(fine_grained_similarities), abs=0.05
    )


def test_run_of_nul_bytes_is_one_chunk(spark):
    # Synthetic input: a text consisting only of NUL padding.
    _, fine, coarse = (
        add_fingerprint(documents(spark, ["\x00" * 8000]))
        .first()
        .fingerprint.split(":")
    )
    assert len(fine) == len(coarse) == 1


def test_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    rows = (
        add_fingerprint(odd_docs)
        .withColumn("own", fingerprint_similarity("fingerprint", "fingerprint"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.own == 1 and len(row.fingerprint) <= 4 * TARGET_CHUNKS + 12 for row in rows
    )
    assert {row.fingerprint for row in rows if not row.text} == {"2::"}
    assert add_fingerprint(no_docs).count() == 0
