"""Test the recurrent network and toxicity scoring."""

import re

import numpy as np
import pyarrow as pa
import pytest

from queuecast.llm.queries import predict_toxicity
from queuecast.llm.recurrent import init_weights, logits_and_backward, window_logits
from queuecast.llm.toxicity import (
    ToxicitySpec,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_combine,
    reference_hash,
    generate_text,
)
from tests.support import read_table_rows

FAST_SPEC = ToxicitySpec(rounds=2, steps=40, batch=32)


def compute_reference_score(model, text):
    """Compute the toxicity score without batching, processing each word, direction and window separately."""
    feature_scores = dict(zip(model.features.tolist(), model.evidence))
    weights = model.weights
    spec = model.spec

    def featurize(word):
        prefixes = [
            reference_combine(reference_hash(word[:size]), len(word) < size)
            for size in (3, 4, 5, 6)
        ]
        ngrams = [
            reference_combine(int.from_bytes(word[i : i + 5], "little") << 16, 0)
            for i in range(len(word) - 4)
        ]
        features = [reference_hash(word), *prefixes, *ngrams]
        vectors = model.embeddings[[f % len(model.embeddings) for f in features]]
        scores = [feature_scores.get(f, 0) for f in features]
        return np.array(
            [*vectors[0], *vectors[1:].mean(axis=0), scores[0], max(scores)]
        )

    def iter_hidden_states(window, direction):
        state = np.zeros(spec.hidden)
        for inputs in window:
            input_proj = np.split(
                weights["input"][direction] @ inputs
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    word_vectors = [
        featurize(word)
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    ]
    logits = []
    for start in range(
        0, max(len(word_vectors) - spec.window, 0) + spec.stride, spec.stride
    ):
        window = [*word_vectors[start:], *np.zeros((spec.window, 8))][: spec.window]
        states = np.hstack(
            [
                list(iter_hidden_states(window, 0)),
                list(iter_hidden_states(window[::-1], 1))[::-1],
            ]
        )
        logits.append(
            np.average(
                states @ weights["output"],
                weights=np.exp(states @ weights["attention"]),
            )
            + weights["bias"][0]
        )
    return 1 / (1 + np.exp(-max(logits)))


def test_scores_match_reference_network_across_all_windows():
    # The toxic word is synthetic.
    labels = np.arange(60) % 3 == 0
    model = fit(
        pa.array(
            [
                f"{generate_text(n, 30)} {'zorglix' * int(is_toxic)}"
                for n, is_toxic in enumerate(labels)
            ]
        ),
        labels,
        FAST_SPEC,
    )
    texts = [
        "",
        "É, zorglix!",
        *(f"{generate_text(900 + n, n)} Zorglix" for n in (31, 32, 55, 56, 130)),
        generate_text(999, 100),
    ]
    assert model.score(pa.array(texts)).tolist() == pytest.approx(
        [compute_reference_score(model, text) for text in texts], rel=1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, 0, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = logits_and_backward(weights, inputs)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for steps in (1, -2):
            values += steps * perturbation
            losses.append(window_logits(weights, inputs) @ d_logits)
        values += perturbation
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_detects_unseen_toxic_word_variant_anywhere_in_long_text():
    # The toxic words are synthetic: one stem with many suffixes.
    labels = np.arange(200) % 4 == 0
    texts = [
        f"{generate_text(n, 30)} {f'Zorgl{generate_text(-n, 1)}!' * int(is_toxic)} {generate_text(1000 + n, 30)}"
        for n, is_toxic in enumerate(labels)
    ]
    model = fit(pa.array(texts), labels, FAST_SPEC)
    long_text = generate_text(5000, 5000)
    scores = model.score(
        pa.array(
            [
                f"zorglix {long_text}",
                f"{long_text} zorglix {long_text}",
                f"{long_text} zorglix",
                generate_text(5001, 60),
                "",
            ]
        )
    )
    assert scores[:3].min() > 0.5 and scores[3:].max() < 0.3


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in predict_toxicity(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    toxic, non_toxic = (
        [row for row in rows if labels[row.doc_id] == label] for label in (1, 0)
    )
    assert np.mean([row.predicted for row in toxic]) >= 0.6
    assert np.mean([row.predicted for row in non_toxic]) <= 0.05


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(9001, 0), (9004, 1), (9004, 0), (9008, 0), (9005, None), (None, 1)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(odd_docs, labels, FAST_SPEC)
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (9001, 9002, 9003)}) == 1
    assert score_toxicity(no_docs, model).count() == 0
    untrained_model = train_toxicity_model(no_docs, labels, FAST_SPEC)
    assert all(
        row.score == pytest.approx(0.1)
        for row in score_toxicity(odd_docs, untrained_model).collect()
    )
    assert drop_toxic(odd_docs, untrained_model, 0.3).collect() == odd_docs.collect()
