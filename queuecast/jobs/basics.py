"""Basic examples of the ``sqs`` format, covering message bodies, attributes and group IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import build_attribute_map
from queuecast.jobs.common import read_sendable_outbox
from queuecast.operators.publish import publish, publish_in_order
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, with_send_rank
from queuecast.sources.tables import read_table


def write_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write outbox bodies directly with the DataFrameWriter API, one message per row and without a shuffle."""
    queue = RecordingQueue(spark)
    options = queue.options("my-test-queue", region="us-east-2")
    read_sendable_outbox(spark, data_dir).write.format("sqs").mode("append").options(
        **options.as_text()
    ).save()
    return queue.messages().select("body")


BODIES_SQL = "SELECT value AS body FROM outbox WHERE value IS NOT NULL"


def publish_overlapping(
    spark: SparkSession, data_dir: str, requests_in_flight: int = 32
) -> DataFrame:
    """Publish outbox bodies using concurrent requests to a queue with 10 ms response latency."""
    queue = RecordingQueue(spark, Behaviour(reply_ms=10))
    publish(
        read_sendable_outbox(spark, data_dir),
        queue.options(requests_in_flight=requests_in_flight),
    )
    return queue.messages().select("body")


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each document as one message. Returns the MD5 digest and size of each received body."""
    queue = RecordingQueue(spark)
    documents = (
        read_table(spark, data_dir, "documents")
        .select(F.col("text").alias("value"))
        .where(F.isnotnull("value"))
    )
    publish(documents, queue.options())
    return queue.messages().select(F.md5("body").alias("body_md5"), "body_bytes")


DOCUMENT_DIGESTS_SQL = "SELECT md5(text) AS body_md5, strlen(text) AS body_bytes FROM documents WHERE text IS NOT NULL"


def publish_tagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event ID with its type and user as attributes, so consumers can filter without parsing the body."""
    queue = RecordingQueue(spark)
    non_null_attrs = F.map_filter(
        build_attribute_map(event_type="event_type", user_id="user_id"),
        lambda _, v: v.isNotNull(),
    )
    events = read_table(spark, data_dir, "events").select(
        "event_id", "event_type", "user_id"
    )
    publish(
        events.select(
            F.col("event_id").cast("string").alias("value"),
            non_null_attrs.alias("msg_attributes"),
        ),
        queue.options(),
    )
    return (
        queue.messages()
        .select("body", F.explode("attributes").alias("name", "typed"))
        .select("body", "name", "typed.*")
    )


EVENT_TAGS_SQL = """
    SELECT event_id::VARCHAR AS body, name, 'String' AS data_type, string_value
    FROM (SELECT event_id, unnest(['event_type', 'user_id']) AS name, unnest([event_type, user_id::VARCHAR]) AS string_value
          FROM events)
    WHERE string_value IS NOT NULL"""


def publish_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each conversation as one FIFO message group, ordered by turn."""
    queue = RecordingQueue(spark)
    turns = read_table(spark, data_dir, "conversations").where(F.isnotnull("text"))
    messages = turns.select(
        F.col("conv_id").cast("string").alias("group_id"),
        "turn",
        F.col("text").alias("value"),
    )
    publish_in_order(messages, queue.options("conversations.fifo"), ["turn", "value"])
    return with_send_rank(queue.messages(), "body").drop("queue_name")


CONVERSATION_ORDER_SQL = """
    SELECT conv_id::VARCHAR AS group_id, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, text) AS send_rank,
           text AS body
    FROM conversations WHERE text IS NOT NULL"""
