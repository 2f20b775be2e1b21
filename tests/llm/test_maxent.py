"""Tests for the maximum-entropy language model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from queuecast.llm import maxent
from queuecast.llm.maxent import MaxEntSpec, score_texts, train_language_model
from queuecast.llm.queries import UNIGRAM_SCORES_SQL, score_with_language_model
from queuecast.llm.softmax_tree import GRADIENT_UNIT, WEIGHT_UNIT
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_combine,
    reference_hash,
    generate_text,
    words_of,
)
from tests.support import run_sql

SMALL_SPEC = MaxEntSpec(table_bits=12)


class ReferenceModel:
    """Token-by-token reference model that computes its own counts and reuses only the trained weights and word classes."""

    def __init__(self, texts, parameters):
        self.counts = Counter(
            token for text in texts for token in [*words_of(text), ""]
        )
        self.weights = parameters.weights / WEIGHT_UNIT
        self.classes = parameters.tree.paths.class_of_spelling
        self.masses = Counter()
        for token in [*self.counts, None]:
            self.masses.update(
                {
                    self.path(token)[:depth]: self.counts[token] + 0.1
                    for depth in range(6)
                }
            )

    def class_of(self, token):
        first, second, third = token.encode().ljust(3, b"\0")[:3]
        return int(self.classes[first << 10 | second % 32 << 5 | third % 32])

    def path(self, token):
        if token not in self.counts:
            return "fffff"
        return f"{self.class_of(token):02x}{reference_hash(token.encode()) % 4096 if token else 0:03x}"

    def decisions(self, text):
        """Yield the feature row indices, probabilities and target outcome for each softmax level of each token."""
        ids, classes = [1, 1, 1], [256, 256]
        for token in [*words_of(text), ""]:
            histories = [
                ids[-1],
                reference_combine(ids[-2], ids[-1]),
                ids[-2],
                ids[-3],
                classes[-1] * 17 + classes[-2] // 16,
            ]
            features, path = [
                reference_combine(feature_type, history)
                for feature_type, history in enumerate(histories)
            ], self.path(token)
            for level in range(5):
                salt, active_features = int("1" + path[:level], 16) * 0x85EBCA6B, (
                    features if level < 2 else features[:4]
                )
                rows = [
                    (feature ^ salt) * 0x9E3779B1 % 2**32 * len(self.weights) >> 32
                    for feature in active_features
                ]
                unnormalized = np.exp(self.weights[rows].sum(axis=0)) * [
                    self.masses[f"{path[:level]}{n:x}"] for n in range(16)
                ]
                yield rows, unnormalized / unnormalized.sum(), int(path[level], 16)
            ids.append(reference_hash(token.encode()))
            classes.append(self.class_of(token))

    def score(self, text):
        within_leaf_probs = (
            (self.counts[token] + 0.1) / self.masses[self.path(token)]
            for token in [*words_of(text), ""]
        )
        return sum(
            map(
                math.log10,
                [
                    *within_leaf_probs,
                    *(probs[target] for _, probs, target in self.decisions(text)),
                ],
            )
        )


def test_scores_and_gradients_match_reference(spark):
    texts = [generate_text(seed, 40, ("a", "É", "bo")) for seed in range(30)]
    model = train_language_model(
        documents(spark, texts), MaxEntSpec(table_bits=4, head_words=40, rounds=2)
    )
    reference = ReferenceModel(texts, model.parameters)
    eval_texts = [
        *texts[:3],
        "",
        "never seen a",
        generate_text(99, 50, ("a", "É", "bo")),
    ]
    scores = [
        row.score
        for row in score_texts(documents(spark, eval_texts), model, ["doc_id"])
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference.score(text) for text in eval_texts], rel=1e-5
    )

    # Each decision draws one negative sample, so the gradient matches the reference only in expectation.
    resampled_texts = [
        " ".join(random.Random(seed).choices(texts[0].split(), k=40))
        for seed in range(200)
    ]
    exact_gradient = np.zeros((16, 16))
    for rows, probs, target in (
        decision for text in resampled_texts for decision in reference.decisions(text)
    ):
        np.add.at(exact_gradient, rows, np.eye(16)[target] - probs)
    gradient_sums = np.zeros((16, 16, 2), dtype=np.int64)
    tree = model.parameters.tree
    tree.add_gradient(
        model.parameters.weights,
        tree.paths.encode(pa.array(resampled_texts * 50)),
        np.arange(len(resampled_texts) * 50),
        gradient_sums,
    )
    assert np.linalg.norm(
        (gradient_sums[..., 0] - gradient_sums[..., 1]) / GRADIENT_UNIT / 50
        - exact_gradient
    ) < 0.03 * np.linalg.norm(exact_gradient)


def test_model_is_independent_of_input_file_count(spark, tmp_path):
    models = []
    for n_files in (1, 8):
        documents(spark, [generate_text(seed, 60) for seed in range(200)]).repartition(
            n_files
        ).write.parquet(f"{tmp_path}/{n_files}")
        models.append(
            train_language_model(
                spark.read.parquet(f"{tmp_path}/{n_files}"),
                MaxEntSpec(table_bits=6, rounds=2),
            )
        )
    single_file_params, multi_file_params = (model.parameters for model in models)
    assert (
        single_file_params.weights.any()
        and (single_file_params.weights == multi_file_params.weights).all()
    )
    eval_docs = documents(spark, [generate_text(seed, 60) for seed in range(190, 210)])
    np.testing.assert_allclose(
        *(
            score_texts(eval_docs, model, ["doc_id"]).orderBy("doc_id").toPandas()
            for model in models
        ),
        1e-12,
    )


def test_unigram_baseline_matches_sql_and_model_beats_it_on_held_out_texts(
    spark, corpus_dir, data_dir
):
    scores = score_with_language_model(spark, corpus_dir).toPandas()
    held_out_ids = {
        int(doc_id)
        for doc_id in scores.doc_id.dropna()
        if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    assert set(scores.doc_id[scores.held_out]) == held_out_ids
    held_out_ids = ", ".join(map(str, held_out_ids))
    flagged_docs_sql = f"(SELECT *, coalesce(doc_id IN ({held_out_ids}), false) AS held_out FROM documents)"
    expected = run_sql(
        corpus_dir,
        UNIGRAM_SCORES_SQL.replace("FROM documents", f"FROM {flagged_docs_sql}"),
    ).to_pandas()
    sort_columns = ["doc_id", "n_tokens"]
    np.testing.assert_allclose(
        scores.sort_values(sort_columns)[expected.columns],
        expected.sort_values(sort_columns),
        rtol=1e-9,
    )
    if corpus_dir == data_dir:
        totals = scores[scores.held_out].sum()
        assert totals.score > totals.base_score + 0.1 * totals.n_tokens


def test_learns_word_order_and_probabilities_sum_to_one(spark):
    cycle = "one two three four five six".split()
    model = train_language_model(
        documents(spark, [" ".join(cycle * 40)] * 30), SMALL_SPEC
    )
    in_order, reversed_order = (
        score_texts(
            documents(spark, [" ".join(cycle), " ".join(cycle[::-1])]),
            model,
            ["doc_id"],
        )
        .orderBy("doc_id")
        .collect()
    )
    assert in_order.base_score == pytest.approx(reversed_order.base_score)
    assert in_order.score > in_order.base_score > reversed_order.score

    parameters = model.parameters
    tree = parameters.tree
    texts = pa.array([f"two three {word}" for word in ["", *cycle, "unseen"]])
    tokens, leaves, _, features, offsets = tree.paths.encode(texts)
    third_token_indices = offsets[:-1] + 2
    head_indices = parameters.places(tokens[third_token_indices])
    assert sorted(head_indices) == list(range(-1, len(parameters.head)))
    unigram_probs = np.where(
        head_indices < 0,
        maxent.SMOOTHING / model.total_mass,
        10 ** parameters.log_unigram[head_indices],
    )
    log_ratios = tree.lifts(
        parameters.weights,
        features[:, third_token_indices],
        np.where(head_indices < 0, tree.paths.unseen, leaves[third_token_indices]),
    )
    assert (unigram_probs * 10**log_ratios).sum() == pytest.approx(1, abs=1e-5)
    with np.errstate(divide="raise"):
        assert np.isfinite(tree.lifts(parameters.weights, features, leaves)).all()


def test_learns_collocations_of_rarer_words_with_similar_spelling(spark):
    common_words = [f"common{n}" for n in range(1100)] * 70
    random.Random(1).shuffle(common_words)
    pairs = [f"pair{n}a pair{n}b" for n in range(20)]
    docs = documents(
        spark, [" ".join(common_words[n::100]) for n in range(100)] + pairs * 60
    )
    model = train_language_model(docs)
    all_pairs = [
        f"pair{first}a pair{second}b" for first in range(20) for second in range(20)
    ]
    scores = (
        score_texts(documents(spark, all_pairs), model, ["doc_id"])
        .orderBy("doc_id")
        .toPandas()
    )
    np.testing.assert_allclose(scores.base_score, scores.base_score[0])
    score_matrix = scores.score.to_numpy().reshape(20, 20)
    max_off_diagonal = np.where(np.eye(20), -np.inf, score_matrix).max(axis=1)
    assert (score_matrix.diagonal() > max_off_diagonal + 0.3).all()


def test_tail_word_counts_are_joined_exactly(spark):
    docs = documents(spark, [generate_text(seed, 80) for seed in range(20)])
    results = []
    for head_words in (30, 10**6):
        model = train_language_model(
            docs.where("doc_id > 2"), MaxEntSpec(12, head_words, rounds=0)
        )
        assert len(model.parameters.head) <= head_words
        results.append(
            score_texts(docs, model, ["doc_id"]).orderBy("doc_id").toPandas()
        )
    np.testing.assert_allclose(*results, rtol=1e-6)
    np.testing.assert_allclose(results[0].score, results[0].base_score, rtol=1e-6)


def test_head_vocabulary_size_does_not_affect_trained_scores(spark):
    docs = documents(spark, [generate_text(seed, 80) for seed in range(20)])
    results = []
    for head_words in (30, 10**6):
        model = train_language_model(
            docs.where("doc_id > 2"), MaxEntSpec(12, head_words)
        )
        results.append(
            score_texts(docs, model, ["doc_id"]).orderBy("doc_id").toPandas()
        )
    np.testing.assert_allclose(*results, rtol=1e-6)
    assert (results[0].score > results[0].base_score + 1)[3:].all()


def test_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    model = train_language_model(odd_docs, SMALL_SPEC)
    rows = score_texts(odd_docs, model, odd_docs.columns).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        -np.inf < row.score < 0 and row.n_known == row.n_tokens for row in rows
    )
    assert {row.n_tokens for row in rows if row.doc_id in (9001, 9002, 9003)} == {1}
    assert score_texts(no_docs, model, ["doc_id"]).count() == 0
    untrained_scores = score_texts(
        odd_docs, train_language_model(no_docs, SMALL_SPEC), []
    ).collect()
    assert all(
        row.score == pytest.approx(0, abs=1e-3) and row.n_known == 0
        for row in untrained_scores
    )
