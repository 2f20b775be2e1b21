"""Executor-side computation for the ``maxent`` language model: features, probabilities and gradients for a batch of texts.

The model is a hierarchical softmax with a fan-out of 16, where each word is a path through the tree. The first two levels
select the word's class, one of 256 prefix code ranges of roughly equal mass, and the remaining levels select digits of its
hash. Each softmax uses the unigram probabilities of its outcomes as a prior and adds one weight row per context feature,
looked up by hashing the feature with the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from queuecast.llm.texts import TextBatch, combine_hashes, concat_ranges

FAN_OUT = 16
NUM_CLASSES = FAN_OUT * FAN_OUT
CLASS_LEVELS = 2
NUM_PREFIX_CODES = 1 << 18
END_TOKEN = 0
#: Weights are sent as 16-bit integers in units of 1 / WEIGHT_UNIT. Five of maximum magnitude can be summed without overflow.
WEIGHT_UNIT, MAX_WEIGHT = 1024, 6.0
#: Gradients are integers in units of 1 / GRADIENT_UNIT, so their sums do not depend on summation order.
GRADIENT_UNIT = 32

_START_TOKEN = 1
_BATCH_TOKENS = 8192
#: Number of features used at the word levels. The last feature, the context's classes, is only used to predict the class.
_WORD_FEATURES = 4


class TokenBatch(NamedTuple):
    """The tokens of a batch of texts, each with its leaf, its position in its text and its hashed context features."""

    ids: np.ndarray
    leaves: np.ndarray
    places: np.ndarray
    features: np.ndarray
    offsets: np.ndarray


def compute_prefix_codes(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a code below ``NUM_PREFIX_CODES`` for each word: its first byte and five bits each of the second and third."""
    prefixes = (
        texts.eights[starts].astype(np.int32)
        & (1 << 8 * np.minimum(ends - starts, 3).astype(np.int32)) - 1
    )
    return (prefixes & 0xFF) << 10 | (prefixes >> 8 & 31) << 5 | prefixes >> 16 & 31


@dataclass(frozen=True)
class LeafMapper:
    """Maps each token to a leaf without storing a vocabulary."""

    class_of_spelling: np.ndarray
    word_levels: int

    @classmethod
    def balanced(cls, prefix_counts: np.ndarray, word_levels: int) -> LeafMapper:
        """Partition the prefix code histogram into classes, giving each in turn an equal share of the remaining mass."""
        cumulative = np.cumsum(prefix_counts)
        classes = np.zeros(NUM_PREFIX_CODES, dtype=np.uint8)
        start = 0
        for class_id in range(1, NUM_CLASSES - 1):
            assigned = cumulative[start - 1] if start else 0
            start = min(
                np.searchsorted(
                    cumulative,
                    assigned + (cumulative[-1] - assigned) / (NUM_CLASSES - class_id),
                )
                + 1,
                NUM_PREFIX_CODES,
            )
            classes[start:] = class_id
        return cls(classes, word_levels)

    @property
    def unseen(self) -> int:
        """The last leaf, used for out-of-vocabulary words. The last class is reserved for them."""
        return NUM_CLASSES * FAN_OUT**self.word_levels - 1

    def leaves(self, token_ids: np.ndarray, prefix_codes: np.ndarray) -> np.ndarray:
        leaves_per_class = FAN_OUT**self.word_levels
        return self.class_of_spelling.take(prefix_codes).astype(
            np.int32
        ) * leaves_per_class + (token_ids & leaves_per_class - 1).astype(np.int32)

    def encode(self, column: pa.Array) -> TokenBatch:
        """Tokenize the texts and hash each token's context features.

        The features are the bigram, the trigram, the words two and three back, and the classes of the last two words.
        """
        texts = TextBatch(column, lower=True)
        words = texts.words
        ids = np.insert(
            texts.hashes(words).view(np.int64), words.offsets[1:], END_TOKEN
        )
        leaves = self.leaves(
            ids,
            np.insert(
                compute_prefix_codes(texts, words.starts, words.ends),
                words.offsets[1:],
                0,
            ),
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        classes = leaves // FAN_OUT**self.word_levels
        positions = concat_ranges(
            np.zeros(len(texts), dtype=np.int64), np.diff(offsets)
        )

        def lag(values: np.ndarray, steps: int, default: int) -> np.ndarray:
            return np.where(positions >= steps, np.roll(values, steps), default)

        bigram, *skip_grams = (lag(ids, steps, _START_TOKEN) for steps in (1, 2, 3))
        class_trigram = lag(classes, 1, NUM_CLASSES) * (FAN_OUT + 1) + lag(
            classes // FAN_OUT, 2, FAN_OUT
        )
        contexts = (
            bigram,
            combine_hashes(skip_grams[0], bigram),
            *skip_grams,
            class_trigram,
        )
        features = [
            combine_hashes(np.array([feature_type]), context).astype(np.uint32)
            for feature_type, context in enumerate(contexts)
        ]
        return TokenBatch(ids, leaves, positions, np.stack(features), offsets)


@dataclass(frozen=True)
class SoftmaxTree:
    """A hierarchical softmax. For each level, ``shares`` has one row per node: its outcomes' priors, from smoothed counts."""

    paths: LeafMapper
    shares: list[np.ndarray]

    @classmethod
    def of_leaves(cls, leaf_mapper: LeafMapper, masses: np.ndarray) -> SoftmaxTree:
        priors = []
        while len(masses) > 1:
            children = masses.reshape(-1, FAN_OUT)
            masses = children.sum(axis=1)
            priors.insert(
                0, (children / np.maximum(masses, 1e-30)[:, None]).astype(np.float32)
            )
        return cls(leaf_mapper, priors)

    def lifts(
        self, weights: np.ndarray, features: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the log10 ratio of each leaf's probability given its context to its unigram probability."""
        log_ratios = np.zeros(len(leaves))
        for _, token_indices, _, logits, scores, targets in self._decisions(
            weights, features, leaves
        ):
            target_logits = logits.ravel().take(
                np.arange(0, scores.size, FAN_OUT) + targets
            )
            log_ratios[token_indices] += target_logits / WEIGHT_UNIT - np.log(
                _cumulative_sums(scores)[-1]
            )
        return log_ratios / np.log(10)

    def add_gradient(
        self,
        weights: np.ndarray,
        batch: TokenBatch,
        text_seeds: np.ndarray,
        gradients: np.ndarray,
    ) -> None:
        """Add the batch's log-likelihood gradient to ``gradients``, which holds a positive and a negative sum per weight.

        At each node the target outcome has a gradient of one minus its probability, and the other outcomes share an equal
        negative total. That total goes to one negative outcome, sampled in proportion to its probability, which is unbiased
        and updates two weights per row instead of 16. Sampling hashes the text's seed with the token position, so the
        gradient is a deterministic function of the rows.
        """
        token_seeds = combine_hashes(
            np.repeat(text_seeds, np.diff(batch.offsets)), batch.places
        )
        for level, token_indices, rows, _, scores, targets in self._decisions(
            weights, batch.features, batch.leaves
        ):
            target_indices = np.arange(0, scores.size, FAN_OUT) + targets
            target_scores = scores.ravel().take(target_indices)
            scores.ravel()[target_indices] = 0
            cumulative = _cumulative_sums(scores)
            random_bits = combine_hashes(
                token_seeds[token_indices], np.array([level])
            ).view(np.uint32)
            uniform, dither = (
                ((random_bits[half::2] >> 9).astype(np.float32) + 0.5) / (1 << 23)
                for half in (0, 1)
            )
            negatives = (cumulative[:-1] < uniform * cumulative[-1]).sum(
                axis=0, dtype=np.uint8
            )
            residuals = (
                cumulative[-1] / (cumulative[-1] + target_scores) * GRADIENT_UNIT
                + dither
            ).astype(gradients.dtype)
            for row_offsets in rows * (2 * FAN_OUT):
                np.add.at(gradients.ravel(), row_offsets + 2 * targets, residuals)
                np.add.at(
                    gradients.ravel(), row_offsets + (2 * negatives + 1), residuals
                )

    def _decisions(
        self, weights: np.ndarray, features: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (level, token indices, weight row indices, logits, unnormalized probabilities, target outcomes).

        Tokens with only one possible outcome at a level are skipped there. A path ends where it leaves the branches seen in
        training, as there is no distribution below that point.
        """
        for level, priors in enumerate(self.shares):
            branches = leaves // FAN_OUT ** (len(self.shares) - 1 - level)
            branch_priors = priors.ravel().take(branches)
            active_indices = np.flatnonzero((branch_priors > 0) & (branch_priors < 1))
            level_features = (
                features if level < CLASS_LEVELS else features[:_WORD_FEATURES]
            )
            for start in range(0, len(active_indices), _BATCH_TOKENS):
                token_indices = active_indices[start : start + _BATCH_TOKENS]
                nodes, targets = np.divmod(branches.take(token_indices), FAN_OUT)
                rows = feature_rows(
                    level_features.take(token_indices, axis=1),
                    level,
                    nodes,
                    len(weights),
                )
                logits = weights.take(rows[0], axis=0)
                for row_indices in rows[1:]:
                    logits += weights.take(row_indices, axis=0)
                scores = np.exp(logits * np.float32(1 / WEIGHT_UNIT))
                scores *= priors.take(nodes, axis=0)
                yield level, token_indices, rows, logits, scores, targets


def feature_rows(
    features: np.ndarray, level: int, nodes: np.ndarray, n_rows: int
) -> np.ndarray:
    """Hash each feature with its node at this level to a row index in the weight table. ``n_rows`` must be a power of two."""
    salted = features ^ (nodes + FAN_OUT**level).astype(np.uint32) * np.uint32(
        0x85EBCA6B
    )
    return (salted * np.uint32(0x9E3779B1) >> 33 - n_rows.bit_length()).astype(np.intp)


def _cumulative_sums(scores: np.ndarray) -> np.ndarray:
    """Return an array whose row ``k`` is the sum of columns 0 to ``k``. The summation order is the same for every batch."""
    cumulative = scores.T.copy()
    for outcome in range(1, FAN_OUT):
        cumulative[outcome] += cumulative[outcome - 1]
    return cumulative
