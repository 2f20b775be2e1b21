"""DataFrame size estimates that do not trigger a Spark job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_plan_bytes(_get_optimized_plan(df))
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def get_num_sender_tasks(df: DataFrame) -> int:
    """Return the task count for the shuffle that precedes sending.

    Uses one task per input split, capped at ``spark.sql.shuffle.partitions``, but at least one per core.
    Senders are network-bound, so Spark must not coalesce their partitions just because they are small.
    """
    conf = _get_sql_conf(df)
    num_splits = min(
        _estimate_input_bytes(df) // conf.filesMaxPartitionBytes(),
        conf.numShufflePartitions(),
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, num_splits)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = _get_optimized_plan(df).collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _get_optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan: Any) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame) -> Any:
    return df.sparkSession._jsparkSession.sessionState().conf()
