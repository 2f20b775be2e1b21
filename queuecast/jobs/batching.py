"""Jobs that demonstrate request batching and delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import (
    MAX_REQUEST_BYTES,
    is_fifo,
    is_non_empty,
    message_size_bytes,
    stable_dedup_id,
)
from queuecast.functions.text import text_lines
from queuecast.jobs.common import (
    FILE_LINES_SQL,
    HAS_NULL_ATTRIBUTE_SQL,
    MESSAGE_BYTES_SQL,
    NUMBERED_ROWS_SQL,
    message_count,
    request_count,
    read_sendable_outbox,
    total_bytes,
)
from queuecast.operators.publish import (
    ATTRIBUTED_MESSAGE_SCHEMA,
    has_null_field,
    publish_in_order,
)
from queuecast.operators.senders import raise_on_failure, send_groups, send_runs
from queuecast.rehearsal.queue import (
    RecordingQueue,
    attribute_values,
    sender_key,
    with_send_rank,
)
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder


def send_shards_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each shard's rows in ID order, in batches of ten. Returns each entry's request number and position."""
    queue = RecordingQueue(spark)
    outbox = read_sendable_outbox(spark, data_dir, "shard_id", "msg_id")
    raise_on_failure(
        send_groups(
            outbox, queue.options(label_column="msg_id"), ["shard_id"], ["msg_id"]
        )
    )
    return queue.messages().select(
        sender_key("shard_id"), "request_no", "pos", F.col("label").alias("msg_id")
    )


BATCHED_ENTRIES_SQL = f"""
    SELECT shard_id, place // 10 AS request_no, (place % 10)::INTEGER AS pos, msg_id FROM ({NUMBERED_ROWS_SQL})"""


def send_files_with_short_tail(
    spark: SparkSession, data_dir: str, batch_size: int = 3
) -> DataFrame:
    """Send each file's lines in batches, flushing any final partial batch. Returns request counts per file.

    A file's lines are exploded from one row, so they are already contiguous and ordered and need no shuffle.
    """
    queue = RecordingQueue(spark)
    files = read_table(spark, data_dir, "text_files").select("file_id", "file_text")
    lines = files.select(
        "file_id", F.explode_outer(text_lines(F.col("file_text"))).alias("value")
    )
    raise_on_failure(
        send_runs(
            lines,
            queue.options(batch_size=batch_size),
            ["file_id"],
            where=F.isnotnull("value"),
        )
    )
    entry_count = F.col("entries")
    return (
        queue.calls()
        .groupBy(sender_key("file_id"), "request_no")
        .agg(message_count().alias("entries"))
        .groupBy("file_id")
        .agg(
            F.sum(entry_count).alias("messages"),
            F.count_if(entry_count == batch_size).alias("full_requests"),
            F.coalesce(F.max_by(entry_count, "request_no") % batch_size, F.lit(0))
            .cast("int")
            .alias("tail_size"),
            F.count("request_no").alias("requests"),
        )
    )


FILE_REQUESTS_SQL = f"""
    SELECT file_id, count(line) AS messages, count(line) // 3 AS full_requests,
           (count(line) % 3)::INTEGER AS tail_size, (count(line) + 2) // 3 AS requests
    FROM text_files LEFT JOIN ({FILE_LINES_SQL}) USING (file_id) GROUP BY file_id"""


def send_shards_in_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all shards in parallel, with one queue lookup each. Returns the recorded call metrics for each receipt."""
    queue = RecordingQueue(spark)
    outbox = read_table(spark, data_dir, "outbox").select("shard_id", "value")
    receipts = raise_on_failure(
        send_groups(outbox, queue.options(), ["shard_id"], where=F.isnotnull("value"))
    )
    shard_stats = (
        queue.calls()
        .groupBy(sender_key("shard_id"))
        .agg(
            F.count_if("is_lookup").cast("int").alias("lookups"),
            message_count().alias("messages"),
            request_count().alias("requests"),
            total_bytes().alias("body_bytes"),
        )
    )
    return receipts.select("shard_id").join(shard_stats, "shard_id", "left")


SHARD_RECEIPTS_SQL = """
    SELECT shard_id, 1 AS lookups, count(value) AS messages, (count(value) + 9) // 10 AS requests,
           coalesce(sum(strlen(value)), 0)::BIGINT AS body_bytes
    FROM outbox GROUP BY shard_id"""


def send_byte_bounded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each shard's rows within the ten-message and byte limits, so no request is rejected as too large.

    Rows that contain a null or exceed the byte limit on their own are quarantined. Returns one row per request.
    """
    queue = RecordingQueue(spark)
    outbox = read_table(spark, data_dir, "outbox")
    is_invalid = has_null_field(ATTRIBUTED_MESSAGE_SCHEMA) | (
        message_size_bytes() > MAX_REQUEST_BYTES
    )
    outbox.where(is_invalid).write.parquet(
        create_temp_folder(spark, "set-aside"), mode="append"
    )
    options = queue.options(max_request_bytes=MAX_REQUEST_BYTES, label_column="msg_id")
    valid_messages = outbox.where(~is_invalid).drop("group_id")
    raise_on_failure(send_groups(valid_messages, options, ["shard_id"], ["msg_id"]))
    return (
        queue.messages()
        .groupBy(sender_key("shard_id"), "request_no")
        .agg(
            F.min_by("label", "pos").alias("first_msg_id"),
            F.max_by("label", "pos").alias("last_msg_id"),
            F.count("*").cast("int").alias("entries"),
            F.sum(message_size_bytes("body", attribute_values())).alias(
                "request_bytes"
            ),
        )
    )


BYTE_BOUNDED_REQUESTS_SQL = f"""
    WITH RECURSIVE sized AS (
        SELECT shard_id, msg_id, {MESSAGE_BYTES_SQL} AS bytes
        FROM outbox WHERE value IS NOT NULL AND NOT {HAS_NULL_ATTRIBUTE_SQL}
    ), numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY msg_id) AS place FROM sized WHERE bytes <= 262144
    ), filled (shard_id, place, msg_id, request_no, entries, request_bytes) AS (
        SELECT shard_id, place, msg_id, 0::BIGINT, 1, bytes FROM numbered WHERE place = 1
        UNION ALL
        SELECT shard_id, place, msg_id, request_no + (NOT fits)::INTEGER,
               CASE WHEN fits THEN entries + 1 ELSE 1 END, CASE WHEN fits THEN request_bytes + bytes ELSE bytes END
        FROM (
            SELECT n.*, f.request_no, f.entries, f.request_bytes,
                   f.entries < 10 AND f.request_bytes + n.bytes <= 262144 AS fits
            FROM filled AS f JOIN numbered AS n ON n.shard_id = f.shard_id AND n.place = f.place + 1
        )
    )
    SELECT shard_id, request_no, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
           max(entries) AS entries, max(request_bytes) AS request_bytes
    FROM filled GROUP BY shard_id, request_no"""


def publish_groups_in_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate FIFO messages and publish each message group in creation order across all shards."""
    queue = RecordingQueue(spark)
    outbox = read_sendable_outbox(
        spark, data_dir, "queue_name", "group_id", "created_at", "msg_id"
    )
    messages = outbox.where(is_fifo() & is_non_empty("group_id")).withColumn(
        "dedup_id", stable_dedup_id("msg_id")
    )
    options = queue.options(
        queue_name_column="queue_name",
        dedup_id_column="dedup_id",
        label_column="msg_id",
    )
    publish_in_order(messages, options, ["created_at", "msg_id"], drop_copies=True)
    received = with_send_rank(queue.messages(), "label")
    return received.select(
        "queue_name", "group_id", "send_rank", F.col("label").alias("msg_id")
    )


CREATION_ORDER_SQL = """
    SELECT queue_name, group_id,
           row_number() OVER (PARTITION BY queue_name, group_id ORDER BY created_at, msg_id) AS send_rank, msg_id
    FROM (
        SELECT DISTINCT queue_name, group_id, created_at, msg_id
        FROM outbox WHERE ends_with(queue_name, '.fifo') AND value IS NOT NULL AND group_id <> ''
    )"""
