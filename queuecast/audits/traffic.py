"""Queue traffic audits for backlog, peak send rates and misrouted messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.audits.delivery import MESSAGE_KEY_COLUMNS, get_first_acceptances
from queuecast.operators.joins import prefilter_for_join
from queuecast.sink.channel import THROTTLING_CODE_SUBSTRING
from queuecast.storage.folders import stage


def compute_hourly_backlog(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Return created and delivered counts and the end-of-hour backlog for each queue and hour with activity.

    Acceptance times that precede creation due to clock skew are clamped to the creation time. The running
    sum is computed over hourly totals, so its cost does not depend on a queue's message volume.
    """
    sendable_df = outbox.where(F.isnotnull("value") & F.isnotnull("queue_name"))
    messages_df = sendable_df.groupBy(MESSAGE_KEY_COLUMNS).agg(
        F.min("created_at").alias("created_at")
    )
    delivered_at = F.when(
        F.isnotnull("accepted_at"), F.greatest("accepted_at", "created_at")
    )
    backlog_deltas = F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("change")),
        F.struct(delivered_at.alias("at"), F.lit(-1).alias("change")),
    )
    hourly_df = (
        messages_df.join(get_first_acceptances(send_log), MESSAGE_KEY_COLUMNS, "left")
        .select("queue_name", F.inline(backlog_deltas))
        .where(F.isnotnull("at"))
        .groupBy("queue_name", F.window("at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count_if(F.col("change") > 0).alias("created"),
            F.count_if(F.col("change") < 0).alias("delivered"),
        )
    )
    cumulative_window = Window.partitionBy("queue_name").orderBy("hour_start")
    return hourly_df.withColumn(
        "backlog", F.sum(F.col("created") - F.col("delivered")).over(cumulative_window)
    )


def compute_peak_rates(send_log: DataFrame) -> DataFrame:
    """Return sent and throttled entry counts and the peak entries per second for each queue and day.

    ``calm_peak`` is the highest per-second rate without throttling, a starting point for choosing a rate limit.
    """
    entries_df = send_log.select(
        "entry_id", "queue_name", "sent_at", "error_code"
    ).distinct()
    per_second_df = entries_df.groupBy(
        "queue_name", F.window("sent_at", "1 second")["start"].alias("second")
    ).agg(
        F.count("*").alias("offered"),
        F.count_if(F.col("error_code").contains(THROTTLING_CODE_SUBSTRING)).alias(
            "throttled"
        ),
    )
    return per_second_df.groupBy(
        "queue_name", F.col("second").cast("date").alias("sent_on")
    ).agg(
        F.sum("offered").alias("offered"),
        F.sum("throttled").alias("throttled"),
        F.max("offered").alias("peak"),
        F.max(F.when(F.col("throttled") == 0, F.col("offered"))).alias("calm_peak"),
    )


def find_misrouted_tasks(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Find tasks that delivered messages to the wrong queue, grouped by actual and intended queue.

    ``still_missing`` counts the misrouted ``messages`` that no task has delivered to the intended queue.
    """
    intended_df = (
        outbox.where(F.isnotnull("queue_name"))
        .select("msg_id", F.col("queue_name").alias("meant_for"))
        .distinct()
    )
    accepted_df = send_log.where(F.col("accepted") & F.isnotnull("msg_id"))
    deliveries_df = accepted_df.select(
        "task_id", "msg_id", F.col("queue_name").alias("sent_to")
    )
    misrouted_df = stage(
        deliveries_df.join(intended_df, "msg_id")
        .where(F.col("sent_to") != F.col("meant_for"))
        .distinct()
    )
    delivery_keys_df = deliveries_df.select(
        "msg_id", F.col("sent_to").alias("meant_for")
    )
    delivery_flags_df = (
        prefilter_for_join(delivery_keys_df, misrouted_df, ["msg_id", "meant_for"])
        .distinct()
        .withColumn("arrived", F.lit(True))
    )
    return (
        misrouted_df.join(delivery_flags_df, ["msg_id", "meant_for"], "left")
        .groupBy("task_id", "sent_to", "meant_for")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("arrived")).alias("still_missing"),
        )
    )
