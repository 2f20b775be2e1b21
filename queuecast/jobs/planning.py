"""Dry-run and profiling jobs for planning a publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.jobs.common import MESSAGE_BYTES_SQL, NUMBERED_ROWS_SQL
from queuecast.plans import batch_sizes, collisions, latency, profiles
from queuecast.sources.tables import read_table


def preflight_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and oversized requests that batch sizes of 1, 3, 10 and 1000 would produce."""
    return batch_sizes.compare_batch_sizes(
        read_table(spark, data_dir, "outbox"), [1, 3, 10, 1000]
    )


BATCH_SIZE_COMPARISON_SQL = f"""
    WITH requests AS (
        SELECT batch_size, shard_id, sum(size)::BIGINT AS size
        FROM (SELECT unnest([1, 3, 10, 1000]) AS batch_size, shard_id, place, {MESSAGE_BYTES_SQL} AS size
              FROM ({NUMBERED_ROWS_SQL}))
        GROUP BY batch_size, shard_id, place // batch_size
    )
    SELECT batch_size, count(size) AS requests, count(*) FILTER (size > 262144) AS oversize_requests,
           count(DISTINCT shard_id) FILTER (size > 262144) AS failing_shards, coalesce(max(size), 0) AS max_request_bytes
    FROM (SELECT unnest([1, 3, 10, 1000]) AS batch_size) LEFT JOIN requests USING (batch_size) GROUP BY batch_size"""


def preflight_fifo_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that FIFO content-based deduplication would drop if they were sent without deduplication IDs."""
    return collisions.find_content_collisions(read_table(spark, data_dir, "outbox"))


CONTENT_COLLISIONS_SQL = """
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY queue_name, digest ORDER BY micros, msg_id) AS place
        FROM (SELECT DISTINCT msg_id, queue_name, sha256(value) AS digest, epoch_us(created_at) AS micros
              FROM outbox WHERE value IS NOT NULL AND ends_with(queue_name, '.fifo'))
    ), walk (queue_name, digest, place, msg_id, micros, kept_msg_id, kept_micros) AS (
        SELECT queue_name, digest, place, msg_id, micros, msg_id, micros FROM numbered WHERE place = 1
        UNION ALL
        SELECT n.queue_name, n.digest, n.place, n.msg_id, n.micros,
               CASE WHEN n.micros - w.kept_micros < 300000000 THEN w.kept_msg_id ELSE n.msg_id END,
               CASE WHEN n.micros - w.kept_micros < 300000000 THEN w.kept_micros ELSE n.micros END
        FROM walk AS w JOIN numbered AS n ON n.queue_name = w.queue_name AND n.digest = w.digest AND n.place = w.place + 1
    )
    SELECT msg_id, queue_name, kept_msg_id, micros - kept_micros AS gap_micros FROM walk WHERE msg_id <> kept_msg_id"""


def body_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute body size quantiles per queue, to help choose batch sizes and size limits."""
    return profiles.profile_body_sizes(read_table(spark, data_dir, "outbox"))


def distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bodies and groups per queue and day, to assess content-based deduplication and parallelism."""
    return profiles.profile_distinct_counts(read_table(spark, data_dir, "outbox"))


def hot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message groups large enough to bottleneck an ordered publish."""
    return profiles.find_hot_groups(read_table(spark, data_dir, "outbox"))


def request_latency_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict request latency from message count and payload size, to evaluate the model on held-out tasks."""
    return latency.predict_held_out(read_table(spark, data_dir, "send_log"))


def preflight_backfill_time(
    spark: SparkSession, data_dir: str, num_senders: int = 64
) -> DataFrame:
    """Use historical request latency to estimate each queue's backfill time and whether more senders would help."""
    model = latency.LatencyModel.fit(
        latency.extract_timed_requests(read_table(spark, data_dir, "send_log"))
    )
    return latency.estimate_backfill(
        read_table(spark, data_dir, "outbox"), model, num_senders
    )
