"""Sample documents that resemble a target corpus, using importance resampling over hashed n-grams (Xie et al., 2023).

In this module a word is a sequence of ASCII digits, ASCII letters and non-ASCII characters, with ASCII letters lowercased.
A feature is a space-joined word n-gram, and its bucket is its CRC-32 modulo the number of buckets. Log ratios, weights
and scores are fixed-point natural logarithms (scaled by 1000 and floored), so their sums are identical on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.checksums import crc32
from queuecast.llm.frames import (
    Arrays,
    add_columns,
    document_key,
    map_batches,
    scratch_work,
    slice_batches,
    unused_name,
)
from queuecast.llm.positions import with_position
from queuecast.llm.sieves import BloomFilteredTable, deduplicate_by_key
from queuecast.llm.texts import (
    TextBatch,
    binary_array,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)
from queuecast.storage.folders import stage_measuring

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ResamplingSpec:
    """Feature hashing and sampling configuration.

    Attributes:
        max_words: Maximum n-gram length. All n-grams from length 1 up to this are counted, including duplicates.
        buckets: Number of hash buckets. Also bounds what the driver collects and sends to tasks: one value per bucket.
        percent: Percentage to sample of the documents with at least ``min_words`` words. The sample size is rounded down.
    """

    max_words: int = 2
    buckets: int = 10_000
    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.max_words < 1
            or not 1 <= self.buckets < 2**31
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "A feature needs a word, there must be a bucket, and the share must be 0 to 100 percent"
            )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    spec: ResamplingSpec = ResamplingSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_features``, ``weight``, ``score``, 1-based ``rank`` (null if not sampled) and ``document_key``.

    The weight is the mean log ratio of the document's features. The score adds Gumbel noise derived from the seed and id,
    so taking the top scores samples without replacement. Ties are broken by ascending id; a null id sorts last and seeds
    its noise as an empty string. A text that is null or has no words has weight 0. Duplicate rows are each counted and can
    each be sampled. An empty ``target`` is treated as uniform over the buckets, and empty ``docs`` produce no rows. Text is
    never shuffled.
    """
    rows = docs.select(
        id_column, document_key(id_column, text_column), text_column
    ).toDF("id", "document_key", "text")
    with scratch_work(docs.sparkSession):
        log_ratios = compute_bucket_log_ratios(
            *(compute_bucket_counts(df, spec, text_column) for df in (docs, target))
        )
        schema = "n_words long, n_features long, weight long"
        weighted = add_columns(
            rows,
            "text",
            partial(_compute_importance_weights, spec, log_ratios),
            schema,
            ["id", "document_key"],
        )
        scored = weighted.withColumns(
            {
                "score": F.col("weight") + _gumbel_noise(F.col("id"), spec.seed),
                "eligible": F.col("n_words") >= spec.min_words,
            }
        )
        scored, n_eligible = stage_measuring(scored, F.count_if("eligible"))
        sort_order = [
            F.desc("eligible"),
            F.desc("score"),
            F.asc_nulls_last("id"),
            "document_key",
        ]
        ranked = with_position(scored, sort_order, "position", lasting=True)
    rank = F.when(
        F.col("position") < spec.percent * n_eligible // 100, F.col("position") + 1
    )
    return ranked.select(
        F.col("id").alias(id_column),
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
        "document_key",
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    spec: ResamplingSpec = ResamplingSpec(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows sampled by ``rank_by_importance``, with their ``rank``. Few other rows are shuffled.

    Rows with the same id and text are represented by an arbitrary one of them.
    """
    key_column = unused_name("key")
    rank_column = unused_name("rank")
    ranks = (
        rank_by_importance(docs, target, spec, id_column, text_column)
        .select("document_key", "rank")
        .toDF(key_column, rank_column)
    )
    deduplicated = deduplicate_by_key(
        docs.withColumn(key_column, document_key(id_column, text_column)),
        ranks,
        key_column,
    )
    sampled = BloomFilteredTable(
        ranks.where(F.isnotnull(rank_column)), key_column, lasting=True
    ).join(deduplicated)
    return sampled.withColumn("rank", F.col(rank_column)).drop(key_column, rank_column)


def compute_kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    spec: ResamplingSpec = ResamplingSpec(),
    text_column: str = "text",
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) of the two bucket distributions, in nats.

    The reduction from a corpus to its sample shows whether a ``spec`` works before any model is trained on the sample.
    Add-one smoothing keeps the result finite for any input. It is 0 for two equal or two empty tables.
    """
    counts = (
        compute_bucket_counts(df, spec, text_column) + 1.0 for df in (docs, target)
    )
    docs_probs, target_probs = (smoothed / smoothed.sum() for smoothed in counts)
    return float(target_probs @ np.log(target_probs / docs_probs))


def compute_bucket_counts(
    docs: DataFrame, spec: ResamplingSpec, text_column: str = "text"
) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        counts = np.zeros(spec.buckets, dtype=np.int64)
        for batch in slice_batches(batches, "text"):
            for buckets, _ in _feature_buckets(batch.column("text"), spec):
                counts += np.bincount(buckets, minlength=spec.buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(F.col(text_column).alias("text")),
        count_partition,
        "bucket long, features long",
    )
    buckets, feature_counts = (
        partial_counts.groupBy("bucket").sum("features").toArrow().columns
    )
    totals = np.zeros(spec.buckets, dtype=np.int64)
    totals[buckets.to_numpy()] = feature_counts.to_numpy()
    return totals


def compute_bucket_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target probability to raw corpus probability, with add-one smoothing."""
    raw_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (raw_counts, target_counts)
    )
    ratios = (target_counts + 1.0) * raw_total / ((raw_counts + 1.0) * target_total)
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()],
        dtype=np.int64,
    )


def _feature_buckets(
    column: pa.Array, spec: ResamplingSpec
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length from 1 up, yield the bucket of every n-gram and the per-text offsets into that array."""
    texts = TextBatch(column, lower=True)
    data = texts.data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )
    spans = texts.runs(in_word)
    ngrams = words = binary_array(
        data[in_word], counts_to_offsets(spans.ends - spans.starts)
    )
    for width in range(1, spec.max_words + 1):
        counts = np.maximum(np.diff(spans.offsets) - width + 1, 0)
        if width > 1:
            ngram_starts = concat_ranges(spans.offsets[:-1], counts)
            ngrams = pc.binary_join_element_wise(
                *(words.take(ngram_starts + i) for i in range(width)), b" "
            )
        encoded = ngrams.dictionary_encode()
        unique_ngrams = encoded.dictionary
        checksums = crc32(
            np.frombuffer(unique_ngrams.buffers()[2] or b"", np.uint8),
            counts_to_offsets(pc.binary_length(unique_ngrams).to_numpy()),
        )
        yield (checksums % spec.buckets).take(
            encoded.indices.to_numpy()
        ), counts_to_offsets(counts)


def _compute_importance_weights(
    spec: ResamplingSpec, gains: np.ndarray, column: pa.Array
) -> Arrays:
    stats_by_width = [
        (np.diff(offsets), segment_sums(gains[buckets], offsets))
        for buckets, offsets in _feature_buckets(column, spec)
    ]
    n_features, log_ratio_sum = np.sum(stats_by_width, axis=0)
    return stats_by_width[0][0], n_features, log_ratio_sum // np.maximum(n_features, 1)


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))
