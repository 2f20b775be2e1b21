"""Test importance resampling against SQL and pure Python reference implementations."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.llm.checksums import crc32
from queuecast.llm.queries import IMPORTANCE_RANKS_SQL, resample_towards_benchmark
from queuecast.llm.resampling import (
    ResamplingSpec,
    compute_kl_divergence,
    rank_by_importance,
    resample,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import simulate_large_tables, assert_matches_sql, collect_row_counts


def reference_ranks(rows, target_texts, spec):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        widths = range(1, spec.max_words + 1)
        return [
            zlib.crc32(b" ".join(words[i : i + n])) % spec.buckets
            for n in widths
            for i in range(len(words) - n + 1)
        ]

    raw, target = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([row[1] for row in rows], target_texts)
    )
    raw_total = raw.total() + spec.buckets
    target_total = target.total() + spec.buckets
    scored = []
    for doc_id, text, *_ in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log((target[b] + 1) * raw_total / ((raw[b] + 1) * target_total))
            )
            for b in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        id_hash = int(
            sha256(
                f"{spec.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            (
                len(tokenize(text)) < spec.min_words,
                -score,
                doc_id is None,
                doc_id,
                len(log_ratios),
                weight,
                score,
            )
        )
    sample_size = spec.percent * sum(not row[0] for row in scored) // 100
    return Counter(
        (*row[3:], rank if rank <= sample_size else None)
        for rank, row in enumerate(sorted(scored), start=1)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=9)
        | st.builds(
            lambda part, n: part * n, st.binary(max_size=8), st.integers(7, 900)
        )
    )
)
def test_crc32_matches_zlib_for_any_length(strings):
    checksums = crc32(
        np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)])
    )
    assert checksums.tolist() == [zlib.crc32(string) for string in strings]


def test_resampling_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        resample_towards_benchmark(spark, data_dir), data_dir, IMPORTANCE_RANKS_SQL
    )


def test_edge_case_rows_with_trigram_features_match_reference(spark, odd_docs):
    spec = ResamplingSpec(max_words=3, buckets=97, percent=90, min_words=2, seed=5)
    target_texts = ["The very_same ROW, É🙂", None, ""]
    target_df = spark.createDataFrame([(text,) for text in target_texts], "text string")
    expected = reference_ranks(EDGE_CASE_ROWS, target_texts, spec)
    assert (
        collect_row_counts(
            rank_by_importance(odd_docs, target_df, spec).drop("document_key")
        )
        == expected
    )
    with simulate_large_tables(spark, leg_rows=10):
        sample_df = resample(odd_docs, target_df, spec)
        assert sample_df.columns == odd_docs.columns
        assert collect_row_counts(sample_df.select("doc_id", "rank", "score")) == {
            (row[0], row[-1], "mine"): 1 for row in expected if row[-1]
        }


def test_sample_approximates_target_distribution(spark):
    def generate_target_text(seed):
        return generate_text(seed, 40, ("zu", "ki", "mo"))

    docs = documents(
        spark,
        [
            generate_target_text(seed) if seed % 5 == 0 else generate_text(seed, 40)
            for seed in range(300)
        ],
    )
    target_df = documents(
        spark, [generate_target_text(-seed) for seed in range(1000, 1400)]
    )
    spec = ResamplingSpec(1)
    sample_df = resample(docs, target_df, spec)
    assert compute_kl_divergence(
        sample_df, target_df, ResamplingSpec(1, buckets=500)
    ) < compute_kl_divergence(docs, target_df, ResamplingSpec(1, buckets=500))
    sample_rows = sample_df.collect()
    assert sorted(row.rank for row in sample_rows) == list(range(1, 31))
    assert sum(row.doc_id % 5 == 0 for row in sample_rows) >= 24


def test_handles_empty_input_and_rejects_invalid_spec(spark, no_docs):
    assert rank_by_importance(no_docs, no_docs).count() == 0
    rows = [(1, "a b a", "en", "a", 5)]
    ranked_df = rank_by_importance(documents(spark, rows), no_docs).drop("document_key")
    assert collect_row_counts(ranked_df) == reference_ranks(rows, [], ResamplingSpec())
    with pytest.raises(ValueError):
        ResamplingSpec(percent=101)


def test_kl_divergence_matches_formula_and_is_zero_for_empty_input(spark, no_docs):
    def compute_bucket_probs(text):
        counts = Counter(zlib.crc32(word.encode()) % 5 for word in text.split())
        return [(counts[bucket] + 1) / (counts.total() + 5) for bucket in range(5)]

    raw, target = "a b c d e f a", "a a a g"
    expected = sum(
        p_target * math.log(p_target / p_raw)
        for p_raw, p_target in zip(
            compute_bucket_probs(raw), compute_bucket_probs(target)
        )
    )
    assert compute_kl_divergence(
        documents(spark, [raw]),
        documents(spark, [target]),
        ResamplingSpec(1, buckets=5),
    ) == pytest.approx(expected)
    assert compute_kl_divergence(no_docs, no_docs) == 0
