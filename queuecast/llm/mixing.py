"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per epoch. A document's virtual finish time is
``cumulative words in its source, including the document / the source's target``. Sorting all queues by that time
interleaves them so that every prefix of the stream has the target proportions. The stream is truncated at the budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.frames import (
    WORD_PATTERN,
    document_key,
    quoted,
    scratch_work,
    unused_name,
)
from queuecast.llm.sieves import deduplicate_by_key
from queuecast.operators.joins import lookup_join
from queuecast.storage.folders import stage, stage_measuring

#: Approximate minimum number of rows per range bucket when computing running totals. Does not affect results.
_RANGE_ROWS = 50


@dataclass(frozen=True)
class MixSpec:
    """Configuration for mixing sources.

    Attributes:
        weights: Positive weights, assigned to the sources in code point order (nulls last) and cycled as needed.
        budget: The size of the mix as a multiple of the total word count.
        max_epochs: The maximum number of times a document is sampled, which caps each target at this multiple of its
            source's size. The excess is redistributed to the other sources by weight.
        seed: Seed for the shuffle order within each source.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights must be positive, the budget not negative, and there must be an epoch"
            )


def plan_mix(
    docs: DataFrame,
    spec: MixSpec,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size`` in words, ``source_size``, source ``target`` and sampled words (``taken``).

    ``positions`` holds the word offset of each occurrence of the row in the stream. Documents are never split, so a
    source can miss its target by about one document. Texts that are null or have no words are never sampled. Null is
    treated as a regular source, and duplicate rows as separate documents. The result is deterministic, and empty input
    returns no rows.
    """
    source = F.col(source_column)
    word_count = F.coalesce(
        F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        F.col(id_column).alias("id"),
        source.alias("source"),
        word_count.alias("size"),
        _row_key(id_column, text_column, source_column).alias("key"),
    )
    with scratch_work(docs.sparkSession):
        doc_sizes = doc_sizes.withColumn("row", F.monotonically_increasing_id())
        doc_sizes, n_rows, n_words = stage_measuring(
            doc_sizes, F.count("*"), F.sum("size")
        )
        budget = spec.budget * (n_words or 0)
        queued = stage(
            _with_word_offsets(
                lookup_join(
                    doc_sizes,
                    stage(_allocate_source_targets(doc_sizes, spec, budget)),
                    ["source"],
                ),
                spec,
            )
        )
        stream = _interleave_sources(
            queued, spec, ranges=_range_count(n_rows * spec.max_epochs, docs)
        )
        within_budget = stream.where(F.col("position") + F.col("size") / 2 <= budget)
        sampled = within_budget.groupBy("row").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        positions = F.coalesce("positions", F.array().cast("array<long>"))
        plan = queued.join(sampled, "row", "left").select(
            F.col("id").alias(id_column),
            F.col("source").alias(source_column),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(positions)).alias("taken"),
            positions.alias("positions"),
            F.col("key").alias("row_key"),
        )
        return stage(plan, lasting=True)


def mix_sources(
    docs: DataFrame,
    spec: MixSpec,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``plan_mix``, including repeats, in stream order.

    Rows with the same id, text and source are all represented by an arbitrary one of them. Use
    ``positions.with_stored_position`` to recover the order when reading the stored result.

    Each shuffle partition holds one range of the stream, and the ranges are roughly balanced by word count. Rows are
    routed to their ranges by source and shuffle key and joined to their positions there, so a text is shuffled once per
    occurrence. The routing lookup only needs an extra shuffle if sources times ranges is too large to broadcast.
    """
    (
        key_column,
        position_column,
        epoch_column,
        partition_column,
        bucket_column,
        min_column,
        max_column,
    ) = map(unused_name, ("key", "position", "epoch", "range", "cell", "low", "high"))
    plan = plan_mix(
        docs, spec, id_column, text_column, source_column
    ).withColumnRenamed("row_key", key_column)
    n_partitions = _get_shuffle_partitions(docs)
    total_words = plan.agg(F.sum("taken")).first()[0] or 1
    shuffle_key = _shuffle_key(key_column, spec)
    bucket = F.xxhash64(F.col(source_column), F.floor(shuffle_key * n_partitions))
    samples = plan.select(
        key_column,
        bucket.alias(bucket_column),
        F.posexplode("positions").alias(epoch_column, position_column),
    )
    samples = samples.withColumn(
        partition_column,
        F.floor(F.col(position_column) / math.ceil(total_words / n_partitions)).cast(
            "int"
        ),
    )
    # Within one epoch of a source, positions increase with the shuffle key, so each range covers an interval of keys.
    intervals = stage(
        samples.groupBy(bucket_column, epoch_column, partition_column).agg(
            F.min(shuffle_key).alias(min_column), F.max(shuffle_key).alias(max_column)
        ),
        lasting=True,
    )
    deduplicated = deduplicate_by_key(
        docs.withColumn(key_column, _row_key(id_column, text_column, source_column)),
        plan,
        key_column,
    )
    routed = lookup_join(
        deduplicated.withColumn(bucket_column, bucket),
        intervals,
        [bucket_column],
        "inner",
    ).where(shuffle_key.between(F.col(min_column), F.col(max_column)))
    joined = routed.repartitionById(n_partitions, partition_column).join(
        samples.repartitionById(n_partitions, partition_column),
        [partition_column, key_column, epoch_column],
    )
    return joined.sortWithinPartitions(position_column).select(
        *map(quoted, docs.columns)
    )


def _row_key(id_column: str, text_column: str, source_column: str) -> Column:
    return F.xxhash64(document_key(id_column, text_column), source_column)


def _shuffle_key(key_column: str, spec: MixSpec) -> Column:
    """Return a seeded pseudorandom sort key in [0, 1) that orders rows within their source."""
    return F.shiftrightunsigned(F.xxhash64(key_column, F.lit(spec.seed)), 11) / 2**53


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _allocate_source_targets(df: DataFrame, spec: MixSpec, budget: float) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(level * weight, cap)``.

    Sources are sorted by the level at which they reach their cap. Assuming any prefix is capped gives a lower bound on
    the level, which is exact for the correct prefix. The unpartitioned windows only process one row per source.
    """
    sources = df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in spec.weights])[
        source_index % len(spec.weights)
    ]
    sources = sources.withColumns(
        {"weight": weight, "cap": F.col("source_size") * spec.max_epochs}
    )
    running_window = Window.orderBy(
        F.col("cap") / F.col("weight"), "source"
    ).rowsBetween(Window.unboundedPreceding, 0)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum("cap").over(running_window) - F.col("cap")
    uncapped_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    levels = sources.withColumn("level", (budget - capped_words) / uncapped_weight)
    target = F.least(
        F.col("cap").cast("double"), F.max("level").over(full_window) * F.col("weight")
    )
    return levels.select("source", "source_size", "source_rows", target.alias("target"))


def _with_word_offsets(df: DataFrame, spec: MixSpec) -> DataFrame:
    """Add ``before``, each row's word offset in its source's shuffled order."""
    shuffle_key = _shuffle_key("key", spec)
    n_ranges = _range_count(F.col("source_rows"), df)
    bucketed = df.withColumns(
        {"lot": shuffle_key, "range": F.floor(shuffle_key * n_ranges)}
    )
    return _running_total(bucketed, ["source"], ["lot", "row"], "before").drop(
        "range", "source_rows"
    )


def _interleave_sources(queued: DataFrame, spec: MixSpec, ranges: Column) -> DataFrame:
    """Return one candidate per eligible document and epoch, with its ``position`` in virtual finish time order."""
    candidates = queued.where((F.col("size") > 0) & (F.col("target") > 0))
    candidates = candidates.withColumn(
        "epoch", F.explode(F.lit(list(range(spec.max_epochs))))
    )
    finish_time = (
        F.col("epoch") * F.col("source_size") + F.col("before") + F.col("size")
    ) / F.col("target")
    # The budget runs out near virtual time 1. Candidates get sparser after that, so later ranges are wider.
    candidates = candidates.select(
        "row",
        "size",
        "lot",
        finish_time.alias("finish"),
        F.floor(F.log1p(finish_time) * ranges).alias("range"),
    )
    return _running_total(candidates, [], ["finish", "lot", "row"], "position")


def _range_count(n_rows: Column | int, df: DataFrame) -> Column:
    """Choose a range count that gives each shuffle partition many ranges but is small enough to sum in one task."""
    return F.least(
        F.ceil(F.lit(n_rows) / _RANGE_ROWS), F.lit(16 * _get_shuffle_partitions(df))
    )


def _running_total(
    df: DataFrame, keys: list[str], order_by: list[str], output_column: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size``, sorting each range separately. ``range`` must increase with ``order_by``."""
    totals = df.groupBy(*keys, "range").agg(F.sum("size").alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - F.col("total")
    offsets = totals.select(
        *(F.col(key).alias(f"of_{key}") for key in [*keys, "range"]),
        range_offset.alias("offset"),
    )
    range_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in [*keys, "range"]
    ]
    summed = df.withColumn(
        output_column, F.sum("size").over(range_window) - F.col("size")
    ).join(offsets, join_conditions)
    return summed.withColumn(
        output_column, F.col(output_column) + F.col("offset")
    ).select(*df.columns, output_column)
