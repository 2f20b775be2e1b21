"""Score text toxicity with a recurrent network over sliding windows of words.

A word is a run of letters and digits. The network takes four inputs per word: the word embedding, the mean embedding
of its character n-grams, and the *evidence* for both. Evidence is a target encoding: the smoothed fraction of toxic
documents among the training documents that contain the feature. It makes a few hundred labels sufficient, and is
computed leave-one-out during training. A text's score is the maximum over its windows, so a single insult is not
diluted by a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import add_columns, quoted, unused_name
from queuecast.llm.recurrent import (
    Adam,
    Weights,
    init_weights,
    logits_and_backward,
    sigmoid,
    window_logits,
)
from queuecast.llm.texts import (
    ByteSpans,
    TextBatch,
    combine_hashes,
    distinct,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    shingle_hashes,
    sorted_unique,
)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_BYTES = np.array([3, 4, 5, 6])
_NGRAM_BYTES = 5
_EMBEDDINGS, _EMBEDDING_SIZE = 1 << 16, 3
_EVIDENCE_PRIOR = 4
_EVIDENCE_FLOOR = 0.3
_EVIDENCE_SCALE = 5
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ToxicitySpec:
    """Hyperparameters for the network, windowing and training.

    Attributes:
        max_documents: Maximum number of labelled training documents, sampled by a hash of their id.
        max_chars: Longer documents are excluded from training. Together with ``max_documents``, this bounds the data
            collected to the driver.
        rounds: Each round selects the highest-scoring window of every training document and runs ``steps`` gradient
            updates on those windows.
    """

    window: int = 32
    stride: int = 24
    hidden: int = 8
    max_documents: int = 4000
    max_chars: int = 10_000
    rounds: int = 4
    steps: int = 60
    batch: int = 128
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0


class _WordFeatures:
    """Hashed features for a batch of texts. Each distinct word has its own hash followed by its n-gram hashes."""

    def __init__(self, column: pa.Array) -> None:
        texts = TextBatch(column, lower=True)
        spans = texts.runs(_IS_WORD_BYTE[texts.data])
        self.offsets = spans.offsets
        self.hashes, self.kinds = distinct(texts.hashes(spans))
        occurrence_indices = np.zeros(len(self.hashes), dtype=np.int64)
        occurrence_indices[self.kinds] = np.arange(len(self.kinds))
        starts = spans.starts[occurrence_indices]
        sizes = (spans.ends - spans.starts)[occurrence_indices]

        ngram_counts = np.maximum(sizes - _NGRAM_BYTES + 1, 0)
        n_fixed = 1 + len(_PREFIX_BYTES)
        self.bounds = counts_to_offsets(n_fixed + ngram_counts)
        self.features = np.empty(self.bounds[-1], dtype=np.uint64)
        self.features[self.bounds[:-1]] = self.hashes
        for i, size in enumerate(_PREFIX_BYTES, start=1):
            prefixes = ByteSpans(starts, starts + np.minimum(sizes, size), self.bounds)
            self.features[self.bounds[:-1] + i] = combine_hashes(
                texts.hashes(prefixes), sizes < size
            )
        ngrams = texts.eights[concat_ranges(starts, ngram_counts)] << np.uint64(
            64 - 8 * _NGRAM_BYTES
        )
        self.features[concat_ranges(self.bounds[:-1] + n_fixed, ngram_counts)] = (
            combine_hashes(ngrams >> np.uint64(8), np.zeros(1))
        )

    def features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``features`` for ``word_ids``, and the per-word offsets into those indices."""
        counts = np.diff(self.bounds)[word_ids]
        return concat_ranges(self.bounds[word_ids], counts), counts_to_offsets(counts)

    def windows(self, spec: ToxicitySpec) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word ids covering each text, padded with -1, and the per-text window offsets."""
        counts = 1 + np.maximum(
            -(-(np.diff(self.offsets) - spec.window) // spec.stride), 0
        )
        offsets = counts_to_offsets(counts)
        text_ids = offsets_to_segment_ids(offsets)
        positions = (
            self.offsets[text_ids]
            + spec.stride * (np.arange(len(text_ids)) - offsets[text_ids])
        )[:, None]
        positions = positions + np.arange(spec.window)
        return (
            np.append(self.kinds, -1)[
                np.where(positions < self.offsets[text_ids + 1, None], positions, -1)
            ],
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. ``features`` lists those with nonzero ``evidence``, which has a trailing 0 for all others."""

    spec: ToxicitySpec
    weights: Weights
    embeddings: np.ndarray
    features: np.ndarray
    evidence: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def score(self, column: pa.Array) -> np.ndarray:
        words = _WordFeatures(column)
        evidence = self.evidence[self._index.get_indexer(words.features)]
        inputs = _build_word_inputs(
            self.embeddings, words.features, evidence, words.bounds
        )
        windows, offsets = words.windows(self.spec)
        return sigmoid(
            np.maximum.reduceat(
                _compute_logits(self.weights, inputs, windows), offsets[:-1]
            ).astype(np.float64)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    spec: ToxicitySpec = ToxicitySpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the network on a bounded sample of the documents labelled 0 or 1.

    Null ids and labels are ignored. An id with multiple labels is toxic if any label is, and an id with multiple texts
    uses the lexicographically smallest. Near duplicates are deduplicated. With no labels, every text scores 0.1.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).dropna()
    sample_key = F.xxhash64("id", F.lit(spec.seed))
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(sample_key, "id")
        .limit(spec.max_documents)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    sample = texts.join(F.broadcast(sampled_labels), "id").where(
        F.length("text") <= spec.max_chars
    )
    sample = (
        sample.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("id")
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy() > 0, spec)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    name: str = "score",
) -> DataFrame:
    """Add or replace the column ``name`` with a toxicity score from 0 to 1, without a shuffle.

    Rows are scored independently and without truncation, so an empty input returns no rows. A null or empty text is
    scored as one empty window.

    Args:
        keep: Columns to pass through. Defaults to all.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        text_column,
        lambda texts: [broadcast_model.value.score(texts)],
        f"{quoted(name)} double",
        keep,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    score_column = unused_name("score")
    return (
        score_toxicity(docs, model, text_column, name=score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )


def fit(texts: pa.Array, is_toxic: np.ndarray, spec: ToxicitySpec) -> ToxicityModel:
    """Train a model on in-memory texts."""
    rng = np.random.default_rng(spec.seed)
    unique_indices = _drop_near_duplicates(texts)
    words = _WordFeatures(texts.take(unique_indices))
    is_toxic = is_toxic[unique_indices]
    features, feature_ids = distinct(words.features)
    doc_counts, toxic_doc_counts = np.zeros((2, len(features)), dtype=np.float32)
    for start, end, label in zip(words.offsets[:-1], words.offsets[1:], is_toxic):
        doc_feature_ids = sorted_unique(
            feature_ids[words.features_of(words.kinds[start:end])[0]]
        )
        doc_counts[doc_feature_ids] += 1
        toxic_doc_counts[doc_feature_ids] += label

    base_rate = (is_toxic.sum() + 0.1) / (len(is_toxic) + 1)
    weights = init_weights(
        2 * _EMBEDDING_SIZE + 2, spec.hidden, np.log(base_rate / (1 - base_rate)), rng
    )
    embeddings = np.zeros((_EMBEDDINGS, _EMBEDDING_SIZE), dtype=np.float32)
    if len(words.hashes):
        leave_one_out_evidence = np.stack(
            [
                _compute_evidence(toxic_doc_counts - label, doc_counts - 1)[feature_ids]
                for label in (0, 1)
            ]
        )
        _run_gradient_descent(
            weights,
            embeddings,
            words,
            leave_one_out_evidence,
            is_toxic.astype(np.int64),
            spec,
            rng,
        )
    evidence = _compute_evidence(toxic_doc_counts, doc_counts)
    has_evidence = evidence > 0
    return ToxicityModel(
        spec,
        weights,
        embeddings,
        features[has_evidence],
        np.append(evidence[has_evidence], np.float32(0)),
    )


def _drop_near_duplicates(column: pa.Array) -> np.ndarray:
    """Return the index of the first text per minimum shingle hash. Duplicates would leak labels into the evidence."""
    texts = TextBatch(column, lower=True)
    shingles, offsets = shingle_hashes(
        texts.hashes(texts.words), texts.words.offsets, 5
    )
    min_hashes = [
        shingles[start:end].min(initial=2**64 - 1)
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return np.unique(np.array(min_hashes, dtype=np.uint64), return_index=True)[1]


def _compute_evidence(
    toxic_doc_counts: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    return _EVIDENCE_SCALE * np.maximum(
        toxic_doc_counts / (doc_counts + _EVIDENCE_PRIOR) - _EVIDENCE_FLOOR, 0
    )


def _build_word_inputs(
    embeddings: np.ndarray,
    features: np.ndarray,
    evidence: np.ndarray,
    feature_offsets: np.ndarray,
) -> np.ndarray:
    """Build the input matrix: one column per word, plus a trailing zero column for padding."""
    inputs = np.zeros((2 * _EMBEDDING_SIZE + 2, len(feature_offsets)), dtype=np.float32)
    starts = feature_offsets[:-1]
    vectors = embeddings.T.take(
        (features & np.uint64(_EMBEDDINGS - 1)).astype(np.int64), axis=1
    )
    inputs[:_EMBEDDING_SIZE, :-1] = word_vectors = vectors[:, starts]
    inputs[_EMBEDDING_SIZE:-2, :-1] = (
        np.add.reduceat(vectors, starts, axis=1) - word_vectors
    ) / (np.diff(feature_offsets) - 1)
    inputs[-2:, :-1] = evidence[starts], np.maximum.reduceat(evidence, starts)
    return inputs


def _compute_logits(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(windows, 1 + len(windows) // _WINDOW_BATCH_SIZE)
    return np.concatenate(
        [
            window_logits(weights, inputs.take(batch.T, axis=1).swapaxes(0, 1))
            for batch in batches
        ]
    )


def _run_gradient_descent(
    weights: Weights,
    embeddings: np.ndarray,
    words: _WordFeatures,
    evidence: np.ndarray,
    labels: np.ndarray,
    spec: ToxicitySpec,
    rng: np.random.Generator,
) -> None:
    """Minimise the cross-entropy of each document's highest-scoring window. ``evidence`` has one row per class."""
    windows, offsets = words.windows(spec)
    window_labels = labels[offsets_to_segment_ids(offsets)]
    optimiser = Adam(weights)
    for round_no in range(spec.rounds):
        window_scores = np.empty(len(windows))
        for label in (0, 1):
            inputs = _build_word_inputs(
                embeddings, words.features, evidence[label], words.bounds
            )
            label_mask = window_labels == label
            window_scores[label_mask] = (
                _compute_logits(weights, inputs, windows[label_mask])
                if round_no
                else (inputs[-1, windows[label_mask]] ** 2).sum(axis=1)
            )
        top_windows = windows[
            np.lexsort((-window_scores, offsets_to_segment_ids(offsets)))[offsets[:-1]]
        ]
        for _ in range(spec.steps):
            batch_indices = rng.integers(len(labels), size=spec.batch)
            word_ids = top_windows[batch_indices].T
            token_mask = word_ids >= 0
            feature_indices, feature_offsets = words.features_of(word_ids[token_mask])
            token_indices = offsets_to_segment_ids(feature_offsets)
            features = words.features[feature_indices]
            token_labels = np.broadcast_to(labels[batch_indices], word_ids.shape)[
                token_mask
            ]
            inputs = _build_word_inputs(
                embeddings,
                features,
                evidence[token_labels[token_indices], feature_indices],
                feature_offsets,
            )
            columns = np.where(
                token_mask, np.cumsum(token_mask).reshape(token_mask.shape) - 1, -1
            )
            logits, backward = logits_and_backward(
                weights, inputs.take(columns, axis=1).swapaxes(0, 1)
            )
            gradients, d_inputs = backward(
                (sigmoid(logits) - labels[batch_indices].astype(np.float32))
                / spec.batch
            )
            optimiser.step(gradients, spec.learning_rate * (1 - round_no / spec.rounds))
            d_words = d_inputs.swapaxes(1, 2)[token_mask]
            d_features = (
                d_words[:, _EMBEDDING_SIZE:-2] / (np.diff(feature_offsets) - 1)[:, None]
            )[token_indices]
            d_features[feature_offsets[:-1]] = d_words[:, :_EMBEDDING_SIZE]
            embedding_indices = (features & np.uint64(_EMBEDDINGS - 1)).astype(np.int64)
            for column, d_column in zip(embeddings.T, d_features.T):
                column -= spec.embedding_rate * np.bincount(
                    embedding_indices, d_column, _EMBEDDINGS
                )
