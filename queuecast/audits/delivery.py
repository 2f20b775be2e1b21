"""Delivery audits for completeness, duplicates, latency and ordering.

The send log is aggregated to one row per message before it is joined to the outbox, so a message with
millions of send attempts does not cause join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import is_fifo
from queuecast.functions.times import micros_between
from queuecast.operators.groups import OrderedGroups
from queuecast.plans.profiles import QUANTILE_ACCURACY
from queuecast.storage.folders import stage

MESSAGE_KEY_COLUMNS = ["queue_name", "msg_id"]
SEND_ORDER_COLUMNS = ["sent_at", "task_id", "attempt", "request_no", "pos"]


def get_first_acceptances(send_log: DataFrame) -> DataFrame:
    """Return the earliest acceptance time (``accepted_at``) for each queue and message."""
    return (
        send_log.where("accepted")
        .groupBy(MESSAGE_KEY_COLUMNS)
        .agg(F.min("sent_at").alias("accepted_at"))
    )


def reconcile(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Count expected, missing, delivered-once and duplicated messages, and unexpected entries, per queue."""
    expected_df = outbox.where(F.isnotnull("queue_name") & F.isnotnull("value")).select(
        *MESSAGE_KEY_COLUMNS, F.lit(True).alias("is_expected")
    )
    accepted_df = (
        send_log.where("accepted").select("entry_id", *MESSAGE_KEY_COLUMNS).distinct()
    )
    messages_df = (
        expected_df.unionByName(accepted_df, allowMissingColumns=True)
        .groupBy(MESSAGE_KEY_COLUMNS)
        .agg(
            (F.count("is_expected") > 0).alias("is_expected"),
            F.count("entry_id").alias("copies"),
        )
    )
    is_expected = F.col("is_expected")
    copies = F.col("copies")
    return messages_df.groupBy("queue_name").agg(
        F.count_if(is_expected).alias("expected"),
        F.count_if(is_expected & (copies == 0)).alias("missing"),
        F.count_if(is_expected & (copies == 1)).alias("arrived_once"),
        F.count_if(is_expected & (copies > 1)).alias("repeated"),
        F.sum(F.when(is_expected & (copies > 1), copies - 1).otherwise(0)).alias(
            "extra_copies"
        ),
        F.sum(F.when(is_expected, 0).otherwise(copies)).alias("unexpected"),
    )


def compute_delivery_lag_stats(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Summarize the lag from message creation to first acceptance, per queue and creation date.

    The median and 95th percentile are approximate. Worker clock skew can produce negative lags.
    """
    created_df = outbox.groupBy(MESSAGE_KEY_COLUMNS).agg(
        F.min("created_at").alias("created_at")
    )
    lag = micros_between(F.col("created_at"), F.col("accepted_at"))
    quantiles = F.percentile_approx(lag, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        created_df.join(get_first_acceptances(send_log), MESSAGE_KEY_COLUMNS)
        .groupBy("queue_name", F.col("created_at").cast("date").alias("created_on"))
        .agg(
            F.count("*").alias("delivered"),
            F.max(lag).alias("max_lag_micros"),
            quantiles[0].alias("p50_lag_micros"),
            quantiles[1].alias("p95_lag_micros"),
        )
    )


def audit_fifo_order(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Count delivered messages, out-of-order messages and distinct tasks per FIFO queue and message group.

    Only a message's first acceptance counts. A message is ``overtaken`` if a newer one was delivered before it,
    which indicates that its group was split across tasks.
    """
    messages_df = (
        outbox.where(is_fifo() & F.isnotnull("group_id"))
        .select(*MESSAGE_KEY_COLUMNS, "group_id", "created_at")
        .distinct()
    )
    first_accepted_df = (
        send_log.where(F.col("accepted") & is_fifo())
        .groupBy(MESSAGE_KEY_COLUMNS)
        .agg(F.min(F.struct(SEND_ORDER_COLUMNS)).alias("first"))
    )
    deliveries_df = stage(
        messages_df.join(first_accepted_df, MESSAGE_KEY_COLUMNS).select(
            *messages_df.columns, "first.*"
        )
    )
    group_keys = ["queue_name", "group_id"]
    creation_order = F.struct("created_at", "msg_id")
    return (
        OrderedGroups(deliveries_df, group_keys, [*SEND_ORDER_COLUMNS, "msg_id"])
        .with_max_before(creation_order, "youngest_before")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("delivered"),
            F.count_if(F.col("youngest_before") > creation_order).alias("overtaken"),
            F.count_distinct("task_id").alias("tasks"),
        )
    )
