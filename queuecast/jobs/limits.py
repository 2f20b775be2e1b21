"""Jobs that handle queue limits through dead-lettering, payload offloading, chunking and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import MAX_REQUEST_BYTES
from queuecast.jobs.common import (
    HAS_INVALID_CHARACTER_SQL,
    HAS_NULL_ATTRIBUTE_SQL,
    MESSAGE_BYTES_SQL,
    NUMBERED_ROWS_SQL,
    read_sendable_outbox,
)
from queuecast.operators.dead_letters import (
    message_checks,
    publish_or_dead_letter,
    with_verdict,
)
from queuecast.operators.oversize import PayloadStore, chunk_messages, pack_files
from queuecast.operators.publish import publish
from queuecast.operators.recovery import send_halving
from queuecast.rehearsal.connector import OWN_ACCOUNT, Behaviour
from queuecast.rehearsal.queue import (
    RecordingQueue,
    attribute,
    attribute_values,
    sender_key,
)
from queuecast.sink.options import QueueOptions
from queuecast.sources.json_lines import PUBLISHED
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder

SMALL_QUEUE_BYTES = 1024


def send_with_dead_letters(
    spark: SparkSession,
    data_dir: str,
    options: QueueOptions,
    default_account: str,
    dead_letter_path: str,
) -> None:
    """Send valid outbox rows to their queues and append invalid rows, with the reason, to a dead-letter table."""
    outbox = read_table(spark, data_dir, "outbox")
    queues = read_table(spark, data_dir, "queues")
    validated = with_verdict(
        outbox,
        queues,
        options.region,
        options.owner_account or default_account,
        message_checks(),
    )
    publish_or_dead_letter(validated, options, dead_letter_path)


def publish_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``send_with_dead_letters`` against a recording queue. Returns each row's validation result."""
    queue = RecordingQueue(spark)
    dead_letter_path = create_temp_folder(spark, "dead-letters")
    send_with_dead_letters(
        spark,
        data_dir,
        queue.options(label_column="msg_id"),
        OWN_ACCOUNT,
        dead_letter_path,
    )
    published = queue.messages().select(
        F.col("label").alias("msg_id"), F.lit(PUBLISHED).alias("verdict")
    )
    return published.unionByName(
        spark.read.schema("msg_id long, verdict string").parquet(dead_letter_path)
    )


VALIDATION_RESULTS_SQL = f"""
    SELECT msg_id,
           CASE WHEN queue_id IS NULL THEN 'unknown_queue' WHEN value IS NULL THEN 'null_body'
                WHEN value = '' THEN 'empty_body' WHEN {HAS_INVALID_CHARACTER_SQL} THEN 'bad_character'
                WHEN {HAS_NULL_ATTRIBUTE_SQL} THEN 'null_attribute'
                WHEN cardinality(msg_attributes) > 10 THEN 'too_many_attributes'
                WHEN ends_with(o.queue_name, '.fifo') AND coalesce(group_id, '') = '' THEN 'missing_group'
                WHEN {MESSAGE_BYTES_SQL} > max_bytes THEN 'too_large' ELSE 'published' END AS verdict
    FROM outbox AS o LEFT JOIN queues AS q
      ON q.queue_name = o.queue_name AND region_name = 'us-east-1' AND owner_account = '000000000001'"""


def publish_large_by_pointer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offload oversized bodies to storage and publish pointers to them. Returns the digest of each resolved payload."""
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=MAX_REQUEST_BYTES))
    store = PayloadStore(spark, create_temp_folder(spark, "payloads"))
    messages = store.check_in(
        read_sendable_outbox(spark, data_dir, "msg_id"), MAX_REQUEST_BYTES
    )
    publish(messages, queue.options(label_column="msg_id"))
    received = queue.messages().select(
        "label",
        "body_bytes",
        F.col("body").alias("value"),
        attribute_values().alias("msg_attributes"),
    )
    return store.resolve(received).select(
        F.col("label").alias("msg_id"),
        "by_pointer",
        "body_bytes",
        F.sha2("payload", 256).alias("payload_sha256"),
    )


OFFLOADED_PAYLOADS_SQL = """
    SELECT msg_id, strlen(value) > 262144 AS by_pointer,
           strlen(CASE WHEN by_pointer THEN '{"payload":"' || sha256(value) || '","bytes":' || strlen(value) || '}'
                       ELSE value END) AS body_bytes,
           sha256(value) AS payload_sha256
    FROM outbox WHERE value IS NOT NULL"""


def publish_large_in_chunks(
    spark: SparkSession, data_dir: str, max_bytes: int = SMALL_QUEUE_BYTES
) -> DataFrame:
    """Deduplicate messages and publish them in numbered chunks of at most ``max_bytes`` for consumers to reassemble."""
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=max_bytes))
    publish(
        chunk_messages(
            read_sendable_outbox(spark, data_dir, "msg_id").distinct(),
            "msg_id",
            max_bytes,
        ),
        queue.options(),
    )
    return queue.messages().select(
        attribute("msg_id").cast("long").alias("msg_id"),
        attribute("chunk_no").cast("int").alias("chunk_no"),
        attribute("chunk_count").cast("int").alias("chunk_count"),
        "body",
    )


def publish_packed_lines(
    spark: SparkSession, data_dir: str, max_bytes: int = SMALL_QUEUE_BYTES
) -> DataFrame:
    """Pack each file's lines into the fewest messages of at most ``max_bytes``. Oversized lines are quarantined."""
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=max_bytes))
    files = read_table(spark, data_dir, "text_files").select("file_id", "file_text")
    messages, oversized_lines = pack_files(files, "file_id", "file_text", max_bytes)
    oversized_lines.write.parquet(create_temp_folder(spark, "set-aside"), mode="append")
    publish(messages, queue.options())
    return queue.messages().select(
        attribute("file_id").cast("long").alias("file_id"),
        attribute("message_no").cast("long").alias("message_no"),
        F.size(F.split("body", "\n")).alias("line_count"),
        "body",
    )


def halve_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect oversized requests until they are accepted, dead-lettering any single message that is still too large.

    Returns the final requests. A request's first row has one extra send attempt for each split that produced it.
    """
    queue = RecordingQueue(spark, Behaviour(max_request_bytes=MAX_REQUEST_BYTES))
    outbox = read_sendable_outbox(spark, data_dir, "shard_id", "msg_id")
    send_halving(
        outbox,
        queue.options(),
        ["shard_id"],
        ["msg_id"],
        create_temp_folder(spark, "dead-letters"),
    )
    last_request_start = F.max_by(F.col("label") - F.col("pos"), "received_ns")
    return (
        queue.offers()
        .groupBy(sender_key("shard_id"), "label", "body_bytes")
        .agg(
            last_request_start.alias("first_pos"),
            (F.count("*") - 1).cast("int").alias("splits"),
            F.bool_or("accepted").alias("accepted"),
        )
        .groupBy("shard_id", "first_pos", "splits", "accepted")
        .agg(
            F.count("*").cast("int").alias("entries"),
            F.sum("body_bytes").alias("request_bytes"),
        )
        .select(
            "shard_id", "first_pos", "entries", "request_bytes", "splits", "accepted"
        )
    )


SPLIT_REQUESTS_SQL = f"""
    WITH RECURSIVE offered (shard_id, first_pos, sizes, splits) AS (
        SELECT shard_id, min(place), list(bytes ORDER BY place), 0 FROM ({NUMBERED_ROWS_SQL}) GROUP BY shard_id, place // 10
        UNION ALL
        SELECT shard_id, unnest([first_pos, first_pos + middle]), unnest([sizes[:middle], sizes[middle + 1:]]), splits + 1
        FROM (SELECT *, (len(sizes) + 1) // 2 AS middle FROM offered WHERE len(sizes) > 1 AND list_sum(sizes) > 262144)
    )
    SELECT shard_id, first_pos, len(sizes)::INTEGER AS entries, list_sum(sizes)::BIGINT AS request_bytes, splits,
           request_bytes <= 262144 AS accepted
    FROM offered WHERE accepted OR entries = 1"""
