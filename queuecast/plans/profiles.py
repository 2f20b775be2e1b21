"""Profile an outbox with mergeable sketches. Each profile scans the data once and shuffles only sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import body_bytes

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Distinct counts are exact up to 2^14, and beyond that have a standard error of 0.8 percent.
DISTINCT_SKETCH_LOG2_SIZE = 14

_MERGE_TASKS = 256


def profile_body_sizes(outbox: DataFrame) -> DataFrame:
    """Return the message count and the maximum, p50, p90 and p99 body size for each queue."""
    quantiles = F.percentile_approx(body_bytes(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        outbox.where(F.isnotnull("value"))
        .groupBy("queue_name")
        .agg(
            F.count("*").alias("messages"),
            F.max(body_bytes()).alias("max_bytes"),
            *(
                quantiles[i].alias(f"p{percentile}_bytes")
                for i, percentile in enumerate((50, 90, 99))
            ),
        )
    )


def profile_distinct_counts(outbox: DataFrame) -> DataFrame:
    """Return the message count and approximate distinct body and group counts for each queue and day."""
    hashed_df = outbox.where(F.isnotnull("value")).select(
        "queue_name",
        F.col("created_at").cast("date").alias("created_on"),
        _fingerprint("value").alias("body"),
        _fingerprint("group_id").alias("group"),
    )
    return hashed_df.groupBy("queue_name", "created_on").agg(
        F.count("*").alias("messages"),
        _estimate_distinct_count("body").alias("distinct_bodies"),
        _estimate_distinct_count("group").alias("distinct_groups"),
    )


def find_hot_groups(outbox: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Return the message groups with at least ``min_fraction`` of all grouped rows, and their estimated row counts.

    Groups below half the threshold are never reported, and the estimation error is under a quarter of the threshold.
    Both bounds are guaranteed: a frequent-items sketch with m counters has an error of at most 3.5 / m of the rows.
    """
    num_counters = math.ceil(16 / min_fraction)
    max_groups = math.ceil(2 / min_fraction)
    # Merge in two stages so that the final task does not receive one sketch per input partition.
    sketches = (
        outbox.where(F.isnotnull("group_id"))
        .select("group_id", (F.spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(group_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant: a global aggregate would request the sketch of an empty partition, which fails.
    merged_df = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_groups = F.expr(f"approx_top_k_estimate(sketch, {max_groups})")
    candidates = merged_df.select(
        F.inline(top_groups).alias("group_id", "estimated_rows"), "total_rows"
    )
    return candidates.where(
        F.col("estimated_rows") >= 0.75 * min_fraction * F.col("total_rows")
    )


def _fingerprint(column: str) -> Column:
    """Hash a string column, preserving nulls. Hashes are cheaper to sort, and the sketch would ignore empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def _estimate_distinct_count(column: str) -> Column:
    """Estimate the distinct count with a theta sketch.

    The sketch retains the smallest hashes, so row order and duplicates do not affect the result.
    """
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(column, DISTINCT_SKETCH_LOG2_SIZE)
    )
