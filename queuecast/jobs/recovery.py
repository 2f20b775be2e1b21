"""Resume, redrive and retry messages that earlier runs did not deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.jobs.common import read_sendable_outbox
from queuecast.operators.recovery import drain, redrive, resume
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, attribute
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder


def resume_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted runs, sending only messages not marked as accepted in the send log."""
    queue = RecordingQueue(spark)
    outbox_df = read_table(spark, data_dir, "outbox")
    send_log_df = read_table(spark, data_dir, "send_log")
    resume(
        outbox_df,
        send_log_df,
        queue.options(label_column="msg_id"),
        create_temp_folder(spark, "resume-log"),
    )
    return queue.messages().select(
        F.col("label").alias("msg_id"),
        "queue_name",
        attribute("prior_state").alias("prior_state"),
    )


UNSENT_MESSAGES_SQL = """
    SELECT msg_id, queue_name,
           CASE WHEN count(entry_id) = 0 THEN 'never_tried' WHEN bool_or(accepted IS NULL) THEN 'in_doubt'
                ELSE 'rejected' END AS prior_state
    FROM outbox LEFT JOIN send_log USING (msg_id, queue_name)
    WHERE value IS NOT NULL AND queue_name <> ''
    GROUP BY msg_id, queue_name HAVING count(*) FILTER (accepted) = 0"""


def redrive_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend messages rejected with transient errors and dead-letter those with permanent errors.

    A message counts as resent only if the queue has received it.
    """
    queue = RecordingQueue(spark)
    outbox_df = read_table(spark, data_dir, "outbox")
    send_log_df = read_table(spark, data_dir, "send_log")
    plan_df = redrive(
        send_log_df,
        outbox_df,
        queue.options(label_column="msg_id"),
        create_temp_folder(spark, "dead-letters"),
    ).drop("value")
    received_df = queue.messages().select("queue_name", F.col("label").alias("msg_id"))
    return plan_df.where(F.col("action") != "resent").unionByName(
        plan_df.join(received_df, ["queue_name", "msg_id"])
    )


REDRIVE_ACTIONS_SQL = """
    WITH entries AS (SELECT DISTINCT * FROM send_log WHERE msg_id IS NOT NULL),
    last_rejections AS (
        SELECT *, count(*) OVER (PARTITION BY queue_name, msg_id) AS rejections
        FROM entries ANTI JOIN (SELECT queue_name, msg_id FROM entries WHERE accepted) USING (queue_name, msg_id)
        WHERE NOT accepted
        QUALIFY row_number() OVER (PARTITION BY queue_name, msg_id ORDER BY sent_at DESC, entry_id DESC) = 1
    )
    SELECT queue_name, msg_id, rejections, error_code AS last_error_code,
           CASE WHEN msg_id NOT IN (SELECT msg_id FROM outbox WHERE value IS NOT NULL) THEN 'gone'
                WHEN sender_fault THEN 'dead_letter' ELSE 'resent' END AS action
    FROM last_rejections"""


def retry_until_drained(
    spark: SparkSession, data_dir: str, max_offers: int = 4
) -> DataFrame:
    """Publish to a queue that throttles each message up to five times, retrying only rejected messages."""
    queue = RecordingQueue(spark, Behaviour(throttled_attempts_modulus=6))
    dead_letter_path = create_temp_folder(spark, "dead-letters")
    messages_df = read_sendable_outbox(spark, data_dir, "msg_id").distinct()
    drain(
        messages_df,
        queue.options(label_column="msg_id"),
        dead_letter_path,
        max_offers,
        pause_seconds=0,
    )
    dead_letters_df = (
        spark.read.schema("msg_id long")
        .parquet(dead_letter_path)
        .withColumn("is_dead", F.lit(True))
    )
    return (
        queue.offers()
        .select(F.col("label").alias("msg_id"), "attempt", "accepted")
        .unionByName(dead_letters_df, allowMissingColumns=True)
        .groupBy("msg_id")
        .agg(
            F.count("attempt").cast("int").alias("offers"),
            F.min(F.when(F.col("accepted"), F.col("attempt") + 1)).alias(
                "accepted_round"
            ),
            (F.count("is_dead") > 0).alias("dead_letter"),
        )
    )


DRAINED_MESSAGES_SQL = """
    SELECT msg_id, least(needed, 4) AS offers, CASE WHEN needed <= 4 THEN needed END AS accepted_round,
           needed > 4 AS dead_letter
    FROM (SELECT DISTINCT msg_id, (strlen(value) % 6 + 1)::INTEGER AS needed FROM outbox WHERE value IS NOT NULL)"""
