"""Sender failure and retry scenarios. Each shard has one sender, which processes its rows in ID order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import MAX_BATCH_SIZE, MAX_REQUEST_BYTES
from queuecast.jobs.common import (
    HAS_INVALID_CHARACTER_SQL,
    HAS_NULL_ATTRIBUTE_SQL,
    NUMBERED_ROWS_SQL,
    message_count,
    read_sendable_outbox,
)
from queuecast.operators.joins import lookup_join
from queuecast.operators.senders import summarize_failures, failures, send_groups
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, sender_key
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder

SMALL_QUEUE_BYTES = 1024

log = logging.getLogger(__name__)


def _send_shards(
    df: DataFrame,
    behaviour: Behaviour,
    batch_size: int = MAX_BATCH_SIZE,
    max_attempts: int = 1,
) -> tuple[RecordingQueue, DataFrame]:
    """Run one sender per shard against a queue with the given behaviour. Returns the queue and the receipts."""
    queue = RecordingQueue(df.sparkSession, behaviour)
    options = queue.options(batch_size=batch_size, label_column="msg_id")
    return queue, send_groups(
        df, options, ["shard_id"], ["msg_id"], max_attempts=max_attempts
    )


def _read_shard_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sendable_outbox(spark, data_dir, "shard_id", "msg_id")


def stop_at_rejected_message(
    spark: SparkSession, data_dir: str, failures_path: str | None = None
) -> DataFrame:
    """Stop each sender at its first rejected message. Returns every attempted message.

    The rest of that batch is still delivered. Receipts of failed senders are appended to the table at ``failures_path``,
    and the path is logged in a warning. The default is a temporary table that lasts until the application exits.
    """
    behaviour = Behaviour(max_body_bytes=SMALL_QUEUE_BYTES)
    queue, receipts = _send_shards(
        _read_shard_bodies(spark, data_dir), behaviour, batch_size=3
    )
    failures_path = failures_path or create_temp_folder(spark, "failures")
    failures(receipts).write.parquet(failures_path, mode="append")
    if summary := summarize_failures(receipts):
        log.warning("%s. Their receipts are in %s", summary, failures_path)
    return queue.offers().select(
        sender_key("shard_id"),
        "request_no",
        "pos",
        F.col("label").alias("msg_id"),
        "accepted",
    )


OFFERS_UNTIL_REJECTION_SQL = f"""
    SELECT shard_id, place // 3 AS request_no, (place % 3)::INTEGER AS pos, msg_id, bytes <= 1024 AS accepted
    FROM ({NUMBERED_ROWS_SQL})
    QUALIFY coalesce(place // 3 <= min(place // 3) FILTER (bytes > 1024) OVER (PARTITION BY shard_id), true)"""


def summarise_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rejection reasons from each failed sender's error message, in first-seen order."""
    behaviour = Behaviour(max_body_bytes=SMALL_QUEUE_BYTES, checks_content=True)
    _, receipts = _send_shards(_read_shard_bodies(spark, data_dir), behaviour)
    reasons = F.regexp_extract("error", r"\[.*\]", 0)
    return failures(receipts).select(
        "shard_id",
        (F.col("requests") - 1).alias("request_no"),
        reasons.alias("reasons"),
    )


REJECTION_REASONS_SQL = f"""
    WITH rejected AS (
        SELECT shard_id, place // 10 AS request_no, place,
               CASE WHEN bytes = 0 THEN 'empty body' WHEN bytes > 1024 THEN 'too long'
                    WHEN {HAS_INVALID_CHARACTER_SQL} THEN 'bad character' END AS reason
        FROM ({NUMBERED_ROWS_SQL}) WHERE reason IS NOT NULL
        QUALIFY request_no = min(request_no) OVER (PARTITION BY shard_id)
    )
    SELECT shard_id, request_no, '[' || string_agg(reason, '; ' ORDER BY place) || ']' AS reasons
    FROM (SELECT shard_id, request_no, reason, min(place) AS place FROM rejected GROUP BY ALL)
    GROUP BY shard_id, request_no"""


def stop_at_refused_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop each sender at its first oversized request, which is rejected in full. Returns each sender's outcome."""
    queue, receipts = _send_shards(
        _read_shard_bodies(spark, data_dir),
        Behaviour(max_request_bytes=MAX_REQUEST_BYTES),
    )
    is_rejected = ~F.col("accepted")
    shard_stats = (
        queue.offers()
        .groupBy(sender_key("shard_id"))
        .agg(
            message_count().alias("delivered"),
            F.max(F.when(is_rejected, F.col("request_no"))).alias("refused_request_no"),
            F.sum(F.when(is_rejected, F.col("body_bytes"))).alias("refused_bytes"),
        )
    )
    return (
        receipts.select("shard_id", "failure", "rows")
        .join(shard_stats, "shard_id")
        .select(
            "shard_id",
            F.isnotnull("failure").alias("failed"),
            "delivered",
            (F.col("rows") - F.col("delivered")).alias("undelivered"),
            "refused_request_no",
            "refused_bytes",
        )
    )


REFUSED_REQUESTS_SQL = f"""
    WITH requests AS (
        SELECT shard_id, place // 10 AS request_no, count(*) AS entries, sum(bytes)::BIGINT AS bytes
        FROM ({NUMBERED_ROWS_SQL}) GROUP BY ALL
    ), shards AS (
        SELECT shard_id, sum(entries)::BIGINT AS total,
               min(request_no) FILTER (bytes > 262144) AS refused_request_no,
               arg_min(bytes, request_no) FILTER (bytes > 262144) AS refused_bytes
        FROM requests GROUP BY shard_id
    )
    SELECT shard_id, refused_request_no IS NOT NULL AS failed, coalesce(10 * refused_request_no, total) AS delivered,
           total - delivered AS undelivered, refused_request_no, refused_bytes
    FROM shards"""


def stop_at_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop each sender at its first null. Returns each sender's outcome.

    Messages already sent are not rolled back, and buffered messages are dropped.
    """
    queue, receipts = _send_shards(read_table(spark, data_dir, "outbox"), Behaviour())
    shard_stats = (
        queue.calls()
        .groupBy(sender_key("shard_id"))
        .agg(message_count().alias("delivered"))
    )
    failure_details = receipts.select(
        "shard_id", "dropped", F.col("failed_label").alias("failed_msg_id"), "null_in"
    )
    return shard_stats.join(failure_details, "shard_id")


FIRST_NULLS_SQL = f"""
    WITH checked AS (
        SELECT shard_id, msg_id, row_number() OVER (PARTITION BY shard_id ORDER BY msg_id) - 1 AS place,
               CASE WHEN msg_attributes IS NULL THEN 'msg_attributes' WHEN value IS NULL THEN 'value'
                    WHEN {HAS_NULL_ATTRIBUTE_SQL} THEN 'attribute_value' WHEN group_id IS NULL THEN 'group_id'
               END AS null_in
        FROM outbox
    ), shards AS (
        SELECT shard_id, count(*) AS total, min(place) FILTER (null_in IS NOT NULL) AS bad_place,
               min(msg_id) FILTER (null_in IS NOT NULL) AS failed_msg_id, arg_min(null_in, place) AS null_in
        FROM checked GROUP BY shard_id
    )
    SELECT shard_id, coalesce(bad_place // 10 * 10, total) AS delivered,
           coalesce(bad_place % 10, 0)::INTEGER AS dropped, failed_msg_id, null_in
    FROM shards"""


def retry_after_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry senders from the start after an outage on the third request. No messages are lost, but some are duplicated."""
    outbox = _read_shard_bodies(spark, data_dir)
    queue, receipts = _send_shards(
        outbox, Behaviour(outage_request_no=2), max_attempts=4
    )
    deliveries = queue.messages().select(
        F.col("label").alias("msg_id"), sender_key("shard_id"), "accepted"
    )
    delivery_counts = (
        outbox.select("msg_id", "shard_id", F.lit(False).alias("accepted"))
        .unionByName(deliveries)
        .groupBy("msg_id", "shard_id")
        .agg(
            F.count_if(~F.col("accepted")).alias("input_rows"),
            message_count().alias("copies"),
        )
    )
    return lookup_join(
        delivery_counts,
        receipts.select("shard_id", (F.col("attempt") + 1).alias("attempts")),
        ["shard_id"],
    )


COPIES_AFTER_RETRY_SQL = f"""
    SELECT msg_id, shard_id, count(*) AS input_rows, count(*) + count(*) FILTER (retried AND place < 20) AS copies,
           1 + retried::INTEGER AS attempts
    FROM (SELECT *, count(*) OVER (PARTITION BY shard_id) > 20 AS retried FROM ({NUMBERED_ROWS_SQL}))
    GROUP BY msg_id, shard_id, retried"""


def exhaust_retries(
    spark: SparkSession, data_dir: str, max_attempts: int = 4
) -> DataFrame:
    """Exhaust a sender's retries on a poison message. Each retry resends the messages that precede it."""
    behaviour = Behaviour(max_body_bytes=SMALL_QUEUE_BYTES)
    queue, receipts = _send_shards(
        _read_shard_bodies(spark, data_dir), behaviour, max_attempts=max_attempts
    )
    shard_stats = (
        queue.offers()
        .groupBy(sender_key("shard_id"), "request_no", "pos")
        .agg(message_count().alias("copies"), F.max("attempt").alias("attempt"))
        .groupBy("shard_id")
        .agg(
            (F.max("attempt") + 1).alias("attempts"),
            F.count_if(F.col("copies") > 0).alias("rows_delivered"),
            F.count_if(F.col("copies") == 0).alias("rows_rejected"),
            F.sum("copies").alias("copies"),
        )
    )
    return (
        receipts.select("shard_id", "failure", "rows")
        .join(shard_stats, "shard_id")
        .select(
            "shard_id",
            F.isnotnull("failure").alias("failed"),
            "attempts",
            "rows_delivered",
            "rows_rejected",
            (F.col("rows") - F.col("rows_delivered") - F.col("rows_rejected")).alias(
                "rows_never_offered"
            ),
            "copies",
        )
    )


EXHAUSTED_RETRIES_SQL = f"""
    WITH marked AS (
        SELECT shard_id, bytes <= 1024 AS fits,
               coalesce(place // 10 <= min(place // 10) FILTER (bytes > 1024) OVER (PARTITION BY shard_id), true) AS offered
        FROM ({NUMBERED_ROWS_SQL})
    )
    SELECT shard_id, NOT bool_and(fits) AS failed, CASE WHEN bool_and(fits) THEN 1 ELSE 4 END AS attempts,
           count(*) FILTER (offered AND fits) AS rows_delivered, count(*) FILTER (offered AND NOT fits) AS rows_rejected,
           count(*) FILTER (NOT offered) AS rows_never_offered, attempts * rows_delivered AS copies
    FROM marked GROUP BY shard_id"""
