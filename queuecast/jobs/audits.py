"""Audit jobs that report on past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.audits import delivery, failures, resends, traffic
from queuecast.audits.ledger import DeliveryLedger
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder

# Date ranges for incremental ledger loads. Each overlaps the previous one by a day to catch late-arriving rows.
LEDGER_INCREMENTS = (
    (None, "2025-03-06"),
    ("2025-03-05", "2025-03-11"),
    ("2025-03-10", None),
)


def load_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery ledger from overlapping send log increments and return its contents."""
    send_log = read_table(spark, data_dir, "send_log")
    ledger = DeliveryLedger(spark, create_temp_folder(spark, "ledger"))
    for since, before in LEDGER_INCREMENTS:
        ledger.load(send_log, since, before)
    return ledger.read()


DELIVERY_STATES_SQL = """
    SELECT queue_name, msg_id, count(*) AS offers, count(*) FILTER (accepted) AS accepts,
           min(sent_at) FILTER (accepted) AS first_accepted_at, max(sent_at) AS last_sent_at,
           CASE WHEN accepts > 0 THEN 'delivered' WHEN bool_or(accepted IS NULL) THEN 'in_doubt' ELSE 'rejected' END AS state
    FROM (SELECT DISTINCT * FROM send_log) WHERE msg_id IS NOT NULL GROUP BY queue_name, msg_id"""


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, delivered-once, duplicated and unexpected messages per queue."""
    return delivery.reconcile(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "send_log")
    )


RECONCILIATION_SQL = """
    WITH wanted AS (
        SELECT DISTINCT queue_name, msg_id, true AS is_wanted FROM outbox WHERE queue_name IS NOT NULL AND value IS NOT NULL
    ), arrived AS (
        SELECT queue_name, msg_id, count(DISTINCT entry_id) AS copies FROM send_log WHERE accepted GROUP BY ALL
    )
    SELECT queue_name, count(is_wanted) AS expected, count(is_wanted) FILTER (copies IS NULL) AS missing,
           count(is_wanted) FILTER (copies = 1) AS arrived_once, count(is_wanted) FILTER (copies > 1) AS repeated,
           coalesce(sum(copies - 1) FILTER (is_wanted), 0)::BIGINT AS extra_copies,
           coalesce(sum(copies) FILTER (is_wanted IS NULL), 0)::BIGINT AS unexpected
    FROM wanted FULL JOIN arrived USING (queue_name, msg_id) GROUP BY queue_name"""


def retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's request count and the duplicate messages caused by its retries."""
    return failures.compute_retry_cost(read_table(spark, data_dir, "send_log"))


RETRY_COST_SQL = """
    SELECT task_id, count(DISTINCT attempt) AS attempts, count(DISTINCT (attempt, request_no)) AS requests,
           count(*) AS entries, count(*) FILTER (accepted) AS accepted_entries, count(*) FILTER (is_repeat) AS repeats,
           coalesce(sum(body_bytes) FILTER (is_repeat), 0)::BIGINT AS repeat_bytes
    FROM (
        SELECT *, accepted AND msg_id IS NOT NULL
                  AND attempt > min(attempt) FILTER (accepted) OVER (PARTITION BY task_id, msg_id) AS is_repeat
        FROM (SELECT DISTINCT * FROM send_log)
    ) GROUP BY task_id"""


def poison_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that failed in multiple attempts, blocking the rest of their task."""
    return failures.find_poison_messages(read_table(spark, data_dir, "send_log"))


POISON_MESSAGES_SQL = """
    SELECT task_id, msg_id, count(DISTINCT attempt) FILTER (hard) AS failed_attempts,
           min(sent_at) FILTER (hard) AS first_failed_at, max(body_bytes) FILTER (hard) AS body_bytes,
           min(error_code) FILTER (hard) AS error_code
    FROM (SELECT *, NOT accepted AND sender_fault AS hard FROM send_log WHERE msg_id IS NOT NULL)
    GROUP BY task_id, msg_id HAVING failed_attempts >= 2 AND count(*) FILTER (accepted) = 0"""


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed sends and the affected messages and tasks per day, queue and error code."""
    return failures.build_error_report(read_table(spark, data_dir, "send_log"))


FAILED_SENDS_SQL = """
    SELECT sent_at::DATE AS sent_on, queue_name, coalesce(error_code, 'Unknown') AS reason, count(*) AS entries,
           count(DISTINCT msg_id) AS messages, count(DISTINCT task_id) AS tasks, count(*) / max(total) AS failed_share
    FROM (SELECT *, count(*) OVER (PARTITION BY sent_at::DATE, queue_name) AS total FROM (SELECT DISTINCT * FROM send_log))
    WHERE accepted IS NOT TRUE GROUP BY ALL"""


def fifo_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages delivered out of creation order in each FIFO message group."""
    return delivery.audit_fifo_order(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "send_log")
    )


OVERTAKEN_MESSAGES_SQL = """
    WITH deliveries AS (
        SELECT *, dense_rank() OVER (ORDER BY created_at, msg_id) AS age_rank
        FROM (SELECT DISTINCT msg_id, queue_name, group_id, created_at FROM outbox
              WHERE ends_with(queue_name, '.fifo') AND group_id IS NOT NULL)
        JOIN send_log USING (msg_id, queue_name) WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY sent_at, task_id, attempt, request_no, pos) = 1
    )
    SELECT queue_name, group_id, count(*) AS delivered, count(*) FILTER (youngest_so_far > age_rank) AS overtaken,
           count(DISTINCT task_id) AS tasks
    FROM (
        SELECT *, max(age_rank) OVER (
            PARTITION BY queue_name, group_id ORDER BY sent_at, task_id, attempt, request_no, pos, msg_id
        ) AS youngest_so_far
        FROM deliveries
    ) GROUP BY queue_name, group_id"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from message creation to first acceptance, per queue and day."""
    return delivery.compute_delivery_lag_stats(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "send_log")
    )


def resend_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each message to its original, so that all resends can share one canonical id."""
    return resends.resolve_resend_lineage(read_table(spark, data_dir, "outbox"))


RESEND_FAMILIES_SQL = """
    WITH RECURSIVE messages AS MATERIALIZED (
        SELECT DISTINCT msg_id,
               CASE WHEN resend_of < msg_id AND resend_of IN (SELECT msg_id FROM outbox) THEN resend_of END AS parent
        FROM outbox
    ), traced (msg_id, root_msg_id, depth) AS (
        SELECT msg_id, msg_id, 0 FROM messages WHERE parent IS NULL
        UNION ALL
        SELECT m.msg_id, t.root_msg_id, t.depth + 1 FROM traced AS t JOIN messages AS m ON m.parent = t.msg_id
    )
    SELECT *, count(*) OVER (PARTITION BY root_msg_id) AS family_size FROM traced"""


def hourly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of undelivered messages per queue and hour."""
    return traffic.compute_hourly_backlog(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "send_log")
    )


HOURLY_BACKLOG_SQL = """
    WITH messages AS (
        SELECT queue_name, created_at, min(sent_at) AS accepted_at
        FROM outbox LEFT JOIN (SELECT msg_id, queue_name, sent_at FROM send_log WHERE accepted) USING (msg_id, queue_name)
        WHERE value IS NOT NULL AND queue_name IS NOT NULL GROUP BY msg_id, queue_name, created_at
    ), created AS (
        SELECT queue_name, date_trunc('hour', created_at) AS hour_start, count(*) AS made FROM messages GROUP BY ALL
    ), delivered AS (
        SELECT queue_name, date_trunc('hour', greatest(accepted_at, created_at)) AS hour_start, count(*) AS taken
        FROM messages WHERE accepted_at IS NOT NULL GROUP BY ALL
    )
    SELECT queue_name, hour_start, coalesce(made, 0) AS created, coalesce(taken, 0) AS delivered,
           (sum(coalesce(made, 0) - coalesce(taken, 0)) OVER (PARTITION BY queue_name ORDER BY hour_start))::BIGINT AS backlog
    FROM created FULL JOIN delivered USING (queue_name, hour_start)"""


def peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall and unthrottled peak send rates across all workers, per queue and day."""
    return traffic.compute_peak_rates(read_table(spark, data_dir, "send_log"))


PEAK_RATES_SQL = """
    SELECT queue_name, second::DATE AS sent_on, sum(entries)::BIGINT AS offered, sum(slowed)::BIGINT AS throttled,
           max(entries) AS peak, max(entries) FILTER (slowed = 0) AS calm_peak
    FROM (
        SELECT queue_name, date_trunc('second', sent_at) AS second, count(*) AS entries,
               count(*) FILTER (error_code LIKE '%Throttl%') AS slowed
        FROM (SELECT DISTINCT * FROM send_log) GROUP BY ALL
    ) GROUP BY ALL"""


def misrouted_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that delivered to the wrong queue, and count their messages still missing from the intended queue."""
    return traffic.find_misrouted_tasks(
        read_table(spark, data_dir, "outbox"), read_table(spark, data_dir, "send_log")
    )


MISROUTED_TASKS_SQL = """
    SELECT task_id, entry.queue_name AS sent_to, outbox.queue_name AS meant_for, count(DISTINCT outbox.msg_id) AS messages,
           count(DISTINCT outbox.msg_id) FILTER (NOT EXISTS (
               SELECT 1 FROM send_log AS own
               WHERE own.accepted AND own.msg_id = outbox.msg_id AND own.queue_name = outbox.queue_name
           )) AS still_missing
    FROM send_log AS entry JOIN outbox ON outbox.msg_id = entry.msg_id AND outbox.queue_name <> entry.queue_name
    WHERE accepted GROUP BY task_id, sent_to, meant_for"""
