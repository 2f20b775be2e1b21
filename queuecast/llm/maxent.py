"""A hashed maximum-entropy language model with a class-factored softmax, trained on the whole corpus.

``P(word | history) = P(class | history) * P(word | class, history)``, where both factors use hashed n-gram and skip-gram
features; see ``softmax_tree`` for details. Words that hash to the same leaf split its probability in proportion to their
smoothed counts. With all-zero weights the model therefore reduces to the unigram model, which is reported as the baseline.

Training is synchronous. Each document is assigned to one round by a hash of its id and text. In each round, all tasks
compute gradients against the same weights, Spark sums them, and the optimiser applies one update. Gradients are
integers, so the model does not depend on file layout, partitioning, core count or task retries.

Texts are tokenised into words, with A to Z lowercased, followed by one end token per text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.frames import (
    Arrays,
    add_columns,
    document_key,
    map_batches,
    scratch_work,
    slice_batches,
    unused_name,
)
from queuecast.llm.softmax_tree import (
    END_TOKEN,
    FAN_OUT,
    GRADIENT_UNIT,
    MAX_WEIGHT,
    NUM_PREFIX_CODES,
    WEIGHT_UNIT,
    LeafMapper,
    SoftmaxTree,
    compute_prefix_codes,
)
from queuecast.llm.texts import (
    TextBatch,
    distinct,
    list_array,
    counts_to_offsets,
    segment_sums,
)
from queuecast.storage.folders import stage, stage_measuring

SMOOTHING = 0.1

_COUNT_SLICE_BYTES = 4 << 20
#: Minimum tokens per task for each feature table row, since even a small input can produce a dense gradient.
_TASK_TOKENS_PER_ROW = 10
_MAX_TASKS_PER_CORE = 4
#: Gradients are shuffled and aggregated in blocks of this many entries.
_BLOCK_CELLS = 1 << 15
_GRADIENT_BLOCK_SCHEMA = "block int, touched binary, planes binary"


@dataclass(frozen=True)
class MaxEntSpec:
    """Model size and training hyperparameters, all independent of corpus size.

    Attributes:
        table_bits: The feature table has ``2 ** table_bits`` rows of 16 weights. A training task uses 288 bytes of
            memory per row.
        head_words: Tokens with a relative frequency of at least ``1 / head_words`` are broadcast, which caps their
            number at this value. Counts for all other tokens are looked up with a join. Does not affect scores.
        rounds: The number of update steps. Together they make one pass over the corpus.
        learning_rate: Each weight is updated by ``learning_rate * gradient / (prior + accumulated curvature)``.
        memory: The fraction of accumulated curvature retained between rounds.
        word_levels: Each class has ``16 ** word_levels`` leaves.
    """

    table_bits: int = 18
    head_words: int = 1 << 22
    rounds: int = 6
    learning_rate: float = 0.5
    prior: float = 4.0
    memory: float = 0.8
    word_levels: int = 3


@dataclass(frozen=True)
class ScoringParameters:
    """Parameters broadcast to scoring tasks. ``log_unigram`` is aligned with ``head`` and has an extra trailing 0."""

    head: np.ndarray
    log_unigram: np.ndarray
    tree: SoftmaxTree
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.head)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in ``head``, or -1 if it is missing."""
        return self._index.get_indexer(tokens)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare`` is the staged table of ``token`` and ``count`` for tokens outside the head vocabulary."""

    parameters: ScoringParameters
    rare: DataFrame
    train_tokens: int
    total_mass: float


def train_language_model(
    docs: DataFrame,
    spec: MaxEntSpec = MaxEntSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Count all tokens, then train for one epoch on the untruncated texts. Rows are not deduplicated.

    The id is only used for shuffling, so that duplicates of a text are not all assigned to the same round.
    """
    spark = docs.sparkSession
    texts = docs.select(text_column, document_key(id_column, text_column)).toDF(
        "text", "lot"
    )
    with scratch_work(spark):
        counts = map_batches(
            texts.drop("lot"), _count_tokens, "token long, spelling int, count long"
        )
        counts = counts.groupBy("token").agg(
            F.min("spelling").alias("spelling"), F.sum("count").alias("count")
        )
        counts, n_tokens, n_distinct = stage_measuring(
            counts, F.sum("count"), F.count("*"), lasting=True
        )
        n_tokens = n_tokens or 0
        tree = _build_unigram_tree(counts, spec)
        weights = _train(texts, n_tokens, tree, spec)
        in_head = F.col("count") >= n_tokens / spec.head_words
        head = counts.where(in_head).select("token", "count").toArrow()
    total_mass = n_tokens + SMOOTHING * (n_distinct + 1)
    log_unigram = np.append(
        np.log10((head["count"].to_numpy() + SMOOTHING) / total_mass), 0
    )
    parameters = ScoringParameters(head["token"].to_numpy(), log_unigram, tree, weights)
    return LanguageModel(
        parameters,
        counts.where(~in_head).select("token", "count"),
        n_tokens,
        total_mass,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str],
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

    Both scores are log10 probabilities of the whole text. A null or empty text consists of just the end token. All
    out-of-vocabulary words are treated as one word with a count of 0. A model trained on an empty corpus scores every
    text as 0. Empty input returns no rows.
    """
    row_id_column = unused_name("row")
    rare_column = unused_name("rare")
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)
    schema = f"n_tokens long, n_known long, base_score double, score double, {rare_column} array<struct<token:long, gain:double>>"
    with scratch_work(docs.sparkSession):
        head_scores = add_columns(
            docs,
            text_column,
            lambda texts: _score_head(broadcast_params.value, texts),
            schema,
            keep,
        )
        head_scores = stage(
            head_scores.withColumn(row_id_column, F.monotonically_increasing_id())
        )
        rare_tokens = head_scores.select(row_id_column, F.inline(rare_column)).join(
            model.rare, "token", "left"
        )
        log_unigram = F.log10(
            (F.coalesce("count", F.lit(0)) + SMOOTHING) / model.total_mass
        )
        gain = F.when(F.col("count").isNotNull(), F.col("gain")).otherwise(0)
        aggregates = {
            "n_known": F.count("count"),
            "base_score": F.sum(log_unigram),
            "score": F.sum(log_unigram + gain),
        }
        rare_totals = F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
        scored = head_scores.drop(rare_column).join(
            rare_tokens.groupBy(row_id_column).agg(rare_totals.alias(rare_column)),
            row_id_column,
            "left",
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col(rare_column)[name], F.lit(0))
            for name in aggregates
        }
        return stage(
            scored.withColumns(totals).drop(row_id_column, rare_column), lasting=True
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
        texts = TextBatch(batch.column("text"), lower=True)
        tokens, token_indices = distinct(texts.hashes(texts.words))
        example_indices = np.zeros(len(tokens), dtype=np.int64)
        example_indices[token_indices] = np.arange(len(token_indices))
        yield tokens, compute_prefix_codes(
            texts,
            texts.words.starts[example_indices],
            texts.words.ends[example_indices],
        ), np.bincount(token_indices)
        yield [END_TOKEN], [0], [len(texts)]


def _histogram(
    df: DataFrame, bin_column: str, n_bins: int, agg_expr: Column
) -> np.ndarray:
    bin_indices, values = df.groupBy(bin_column).agg(agg_expr).toArrow().columns
    return np.bincount(
        bin_indices.to_numpy(), values.to_numpy(), minlength=n_bins
    ).astype(np.float64)


def _build_unigram_tree(counts: DataFrame, spec: MaxEntSpec) -> SoftmaxTree:
    """Derive word classes and unigram probabilities from the token counts, using two fixed-size histograms."""
    leaf_mapper = LeafMapper.balanced(
        _histogram(counts, "spelling", NUM_PREFIX_CODES, F.sum("count")),
        spec.word_levels,
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            yield leaf_mapper.leaves(
                batch["token"].to_numpy(), batch["spelling"].to_numpy()
            ), batch["count"]

    leaf_counts = map_batches(counts, assign_leaves, "leaf int, count long")
    masses = _histogram(
        leaf_counts,
        "leaf",
        leaf_mapper.unseen + 1,
        F.sum("count") + SMOOTHING * F.count("*"),
    )
    masses[leaf_mapper.unseen] = SMOOTHING
    return SoftmaxTree.of_leaves(leaf_mapper, masses)


def _train(
    texts: DataFrame, n_tokens: int, tree: SoftmaxTree, spec: MaxEntSpec
) -> np.ndarray:
    """Fit the weights. The staged texts are partitioned by round, so each is read only once across all rounds."""
    sc = texts.sparkSession.sparkContext
    optimiser = _NewtonOptimiser(spec)
    if not spec.rounds or not n_tokens:
        return optimiser.weights()
    texts_by_round = stage(
        texts.withColumn("round", F.pmod("lot", F.lit(spec.rounds))),
        partition_by="round",
    )
    tokens_per_task = _TASK_TOKENS_PER_ROW << spec.table_bits
    n_tasks = min(
        -(-n_tokens // (spec.rounds * tokens_per_task)),
        _MAX_TASKS_PER_CORE * sc.defaultParallelism,
    )
    broadcast_tree = sc.broadcast(tree)
    for round_index in range(spec.rounds):
        broadcast_weights = sc.broadcast(optimiser.weights())
        round_texts = (
            texts_by_round.where(F.col("round") == round_index)
            .drop("round")
            .coalesce(n_tasks)
        )
        blocks = map_batches(
            round_texts,
            partial(_compute_gradient, broadcast_tree, broadcast_weights),
            _GRADIENT_BLOCK_SCHEMA,
        )
        summed = map_batches(
            blocks.repartition(n_tasks, "block").sortWithinPartitions("block"),
            _sum_gradient_blocks,
            _GRADIENT_BLOCK_SCHEMA,
        )
        optimiser.step(_unpack_gradient_blocks(summed.toArrow().to_batches()))
        broadcast_weights.destroy()
    broadcast_tree.destroy()
    return optimiser.weights()


class _NewtonOptimiser:
    """Damped diagonal Newton optimiser. Estimates curvature as the mean of the positive and negative gradient terms."""

    def __init__(self, spec: MaxEntSpec):
        self._spec = spec
        self._weights, self._curvature = np.zeros(
            (2, FAN_OUT << spec.table_bits), dtype=np.float32
        )

    def weights(self) -> np.ndarray:
        return (
            np.rint(self._weights * WEIGHT_UNIT).astype(np.int16).reshape(-1, FAN_OUT)
        )

    def step(self, blocks: Iterator[tuple[int, np.ndarray]]) -> None:
        self._curvature *= self._spec.memory
        for block_id, gradients in blocks:
            positive, negative = gradients.reshape(-1, 2).T / GRADIENT_UNIT
            block_slice = slice(
                block_id * _BLOCK_CELLS // 2, (block_id + 1) * _BLOCK_CELLS // 2
            )
            self._curvature[block_slice] += (positive + negative) / 2
            update = (
                self._spec.learning_rate
                * (positive - negative)
                / (self._spec.prior + self._curvature[block_slice])
            )
            self._weights[block_slice] = np.clip(
                self._weights[block_slice] + update, -MAX_WEIGHT, MAX_WEIGHT
            )


def _compute_gradient(
    tree: Broadcast[SoftmaxTree],
    weights: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Arrays]:
    gradients = np.zeros(2 * weights.value.size, dtype=np.int64)
    for batch in slice_batches(batches, "text"):
        tokens = tree.value.paths.encode(batch.column("text"))
        tree.value.add_gradient(
            weights.value, tokens, batch.column("lot").to_numpy(), gradients
        )
    for block_id, start in enumerate(range(0, len(gradients), _BLOCK_CELLS)):
        yield from _pack_gradient_block(
            block_id, gradients[start : start + _BLOCK_CELLS]
        )


def _sum_gradient_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for block_id, group in groupby(
        _unpack_gradient_blocks(batches), key=lambda block: block[0]
    ):
        yield from _pack_gradient_block(
            block_id, sum(gradients for _, gradients in group)
        )


def _pack_gradient_block(block_id: int, gradients: np.ndarray) -> Iterator[Arrays]:
    """Serialise nonzero entries as a bitmask plus byte planes, least significant first, so the high bytes compress well."""
    nonzero_mask = gradients != 0
    if nonzero_mask.any():
        values = gradients[nonzero_mask].astype("<i8")
        planes = (
            values.view(np.uint8)
            .reshape(-1, 8)
            .T[: (int(values.max()).bit_length() + 7) // 8]
        )
        yield [block_id], [np.packbits(nonzero_mask).tobytes()], [planes.tobytes()]


def _unpack_gradient_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, packed_mask, packed_planes in zip(*batch.columns):
            nonzero_mask = np.unpackbits(
                np.frombuffer(packed_mask.as_buffer(), np.uint8)
            ).view(bool)
            planes = np.frombuffer(packed_planes.as_buffer(), np.uint8).reshape(
                -1, np.count_nonzero(nonzero_mask)
            )
            gradients = np.zeros(len(nonzero_mask), dtype=np.int64)
            gradients[nonzero_mask] = sum(
                plane.astype(np.int64) << 8 * byte_index
                for byte_index, plane in enumerate(planes)
            )
            yield block_id.as_py(), gradients


def _score_head(model: ScoringParameters, texts: pa.Array) -> Arrays:
    """Compute both scores, excluding the unigram terms of non-head tokens, which are returned for the rare-token join.

    Whether such a token was seen in training is only known after the join. It is scored as out-of-vocabulary here and
    returned with the score adjustment to apply if the join finds a match.
    """
    tokens, leaves, _, features, offsets = model.tree.paths.encode(texts)
    head_indices = model.places(tokens)
    rare_positions = np.flatnonzero(head_indices < 0)
    lifts = model.tree.lifts(
        model.weights,
        features,
        np.where(head_indices < 0, model.tree.paths.unseen, leaves),
    )
    gains = (
        model.tree.lifts(
            model.weights, features[:, rare_positions], leaves[rare_positions]
        )
        - lifts[rare_positions]
    )
    n_known = segment_sums(head_indices >= 0, offsets)
    base_scores = segment_sums(model.log_unigram[head_indices], offsets)
    rare_tokens = pa.StructArray.from_arrays(
        [tokens[rare_positions], gains], ["token", "gain"]
    )
    rare_tokens = list_array(rare_tokens, counts_to_offsets(np.diff(offsets) - n_known))
    return (
        np.diff(offsets),
        n_known,
        base_scores,
        base_scores + segment_sums(lifts, offsets),
        rare_tokens,
    )
