"""Send failure and retry cost reports. Each uses partial aggregation before its shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_REASON = "Unknown"


def compute_retry_cost(send_log: DataFrame) -> DataFrame:
    """Count each task's attempts, requests and entries, and the messages redelivered by later attempts."""
    entries_df = send_log.select(
        "entry_id",
        "task_id",
        "attempt",
        "request_no",
        "msg_id",
        "accepted",
        "body_bytes",
    ).distinct()
    attempt_stats_df = (
        entries_df.groupBy("task_id", "attempt", "request_no")
        .agg(
            F.count("*").alias("entries"),
            F.count_if("accepted").alias("accepted_entries"),
        )
        .groupBy("task_id", "attempt")
        .agg(F.count("*").alias("requests"), *_totals("entries", "accepted_entries"))
        .select(
            "task_id",
            F.lit(1).alias("attempts"),
            "requests",
            "entries",
            "accepted_entries",
        )
    )

    def sum_after_first_attempt(column: str) -> Column:
        return F.sum(column) - F.min_by(column, "attempt")

    # Both union branches reuse the ``entries_df`` shuffle. A filter or join would be pushed down and force a second one.
    delivered_msg_id = F.when(F.col("accepted"), F.col("msg_id"))
    redeliveries_df = (
        entries_df.groupBy("task_id", delivered_msg_id.alias("msg_id"), "attempt")
        .agg(
            F.count(delivered_msg_id).alias("copies"),
            F.sum(F.when(delivered_msg_id.isNotNull(), F.col("body_bytes"))).alias(
                "bytes"
            ),
        )
        .groupBy("task_id", "msg_id")
        .agg(
            sum_after_first_attempt("copies").alias("repeats"),
            sum_after_first_attempt("bytes").alias("repeat_bytes"),
        )
        .drop("msg_id")
    )
    combined_df = attempt_stats_df.unionByName(
        redeliveries_df, allowMissingColumns=True
    )
    return combined_df.groupBy("task_id").agg(
        *_totals(*combined_df.drop("task_id").columns)
    )


def find_poison_messages(send_log: DataFrame, min_attempts: int = 2) -> DataFrame:
    """Find messages with sender faults in at least ``min_attempts`` attempts of a task that never delivered them."""
    entries_df = send_log.where(F.isnotnull("msg_id"))
    candidates_df = (
        entries_df.where(~F.col("accepted") & F.col("sender_fault"))
        .groupBy("task_id", "msg_id")
        .agg(
            F.count_distinct("attempt").alias("failed_attempts"),
            F.min("sent_at").alias("first_failed_at"),
            F.max("body_bytes").alias("body_bytes"),
            F.min("error_code").alias("error_code"),
        )
        .where(F.col("failed_attempts") >= min_attempts)
    )
    delivered_df = entries_df.where("accepted").select("task_id", "msg_id").distinct()
    return candidates_df.join(delivered_df, ["task_id", "msg_id"], "left_anti")


def build_error_report(send_log: DataFrame) -> DataFrame:
    """Report the count and rate of rejected or unacknowledged entries per day, queue and error code."""
    is_failed = ~F.col("accepted").eqNullSafe(True)
    # Accepted entries only count toward the total, so null their ids to let them aggregate before the shuffle.
    entries_df = send_log.select(
        "entry_id",
        F.col("sent_at").cast("date").alias("sent_on"),
        "queue_name",
        F.when(is_failed, F.coalesce("error_code", F.lit(UNKNOWN_REASON))).alias(
            "reason"
        ),
        F.when(is_failed, F.col("msg_id")).alias("msg_id"),
        F.when(is_failed, F.col("task_id")).alias("task_id"),
    ).distinct()
    daily_total = F.sum("entries").over(Window.partitionBy("sent_on", "queue_name"))
    return (
        entries_df.groupBy("sent_on", "queue_name", "reason")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("msg_id").alias("messages"),
            F.count_distinct("task_id").alias("tasks"),
        )
        .withColumn("failed_share", F.col("entries") / daily_total)
        .where(F.isnotnull("reason"))
    )


def _totals(*columns: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]
