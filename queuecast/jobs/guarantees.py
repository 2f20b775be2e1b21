"""Jobs that demonstrate delivery guarantees: send logs, strict ordering, completion markers and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.audits.loads import check_loads
from queuecast.functions.messages import (
    MAX_REQUEST_BYTES,
    body_bytes,
    is_fifo,
    is_non_empty,
)
from queuecast.functions.times import timestamp_ntz_literal
from queuecast.jobs.common import (
    HAS_INVALID_CHARACTER_SQL,
    HAS_NULL_ATTRIBUTE_SQL,
    MESSAGE_BYTES_SQL,
    read_sendable_outbox,
)
from queuecast.operators.archive import OutboxArchive
from queuecast.operators.hold_back import DELIVERED, HoldBackPublisher
from queuecast.operators.joins import lookup_join
from queuecast.operators.markers import (
    MARKER_SCHEMA,
    MARKER_ATTRIBUTE,
    with_load_attributes,
    publish_with_marker,
)
from queuecast.operators.publish import publish
from queuecast.operators.relay import OutboxRelay
from queuecast.operators.send_log import (
    reconcile_receipts,
    is_unreachable,
    publish_with_log,
    read_log,
)
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import (
    RecordingQueue,
    arrival_sort_key,
    attribute,
    sender_key,
    with_send_rank,
)
from queuecast.sources.tables import SCHEMAS, read_table
from queuecast.storage.folders import create_temp_folder, stage
from queuecast.storage.tables import RewritableTable

FIRST_ARCHIVE_RUN_AT = "2025-03-08"
SECOND_LOAD_FROM = "2025-03-08"


def publish_over_failing_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each shard's rows to their queues while one queue is unreachable and 10% of responses are lost.

    Each sender's rows are counted as ``confirmed``, ``in_doubt`` or ``unsent`` based on the send log. ``received`` is
    the number the queue actually accepted, which lies between ``confirmed`` and ``confirmed + in_doubt``.
    """
    queue = RecordingQueue(
        spark, Behaviour(unreachable=("mail-out",), dropped_connection_modulus=20)
    )
    log_path = create_temp_folder(spark, "send-log")
    outbox = read_sendable_outbox(
        spark, data_dir, "shard_id", "queue_name", "msg_id"
    ).where(F.isnotnull("queue_name"))
    receipts = publish_with_log(outbox, queue.options(), log_path)
    received_counts = (
        queue.messages()
        .groupBy(sender_key("shard_id"), "queue_name")
        .agg(F.count("*").alias("received"))
    )
    return (
        reconcile_receipts(receipts, read_log(spark, log_path))
        .join(received_counts, ["shard_id", "queue_name"], "left")
        .select(
            "shard_id",
            "queue_name",
            is_unreachable().alias("unreachable"),
            "confirmed",
            "in_doubt",
            "unsent",
            "received",
        )
        .fillna({"received": 0})
    )


SENDER_ACCOUNTS_SQL = """
    WITH numbered AS (
        SELECT shard_id, queue_name, strlen(value) AS bytes,
               (row_number() OVER (PARTITION BY shard_id, queue_name ORDER BY msg_id) - 1) // 10 AS request_no
        FROM outbox WHERE value IS NOT NULL AND queue_name IS NOT NULL
    ), requests AS (
        SELECT shard_id, queue_name, queue_name = 'mail-out' AS unreachable, count(*) AS entries, sum(bytes) % 20 AS fate
        FROM numbered GROUP BY shard_id, queue_name, request_no
    )
    SELECT shard_id, queue_name, unreachable,
           sum(if(NOT unreachable AND fate > 1, entries, 0))::BIGINT AS confirmed,
           sum(if(NOT unreachable AND fate <= 1, entries, 0))::BIGINT AS in_doubt,
           sum(if(unreachable, entries, 0))::BIGINT AS unsent,
           sum(if(NOT unreachable AND fate > 0, entries, 0))::BIGINT AS received
    FROM requests GROUP BY ALL"""


def archive_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outbox and archive delivered messages in three runs: once with a partial send log, twice with the full log.

    Returns each message's final row counts in the outbox and archive tables, and the run that archived it.
    """
    outbox_path = create_temp_folder(spark, "outbox")
    archive_path = create_temp_folder(spark, "archive")

    def open_outbox_table() -> RewritableTable:
        return RewritableTable(spark, outbox_path, SCHEMAS["outbox"])

    open_outbox_table().append(read_table(spark, data_dir, "outbox"))
    send_log = read_table(spark, data_dir, "send_log")
    partial_log = send_log.where(
        F.col("sent_at") < timestamp_ntz_literal(FIRST_ARCHIVE_RUN_AT)
    )
    for run_no, log_snapshot in enumerate((partial_log, send_log, send_log), start=1):
        OutboxArchive(open_outbox_table(), archive_path).move_delivered(
            log_snapshot, run_no
        )

    archived = OutboxArchive(open_outbox_table(), archive_path).read()
    return (
        archived.unionByName(open_outbox_table().read(), allowMissingColumns=True)
        .groupBy("msg_id")
        .agg(
            F.count_if(F.isnull("archived_run")).alias("outbox_rows"),
            F.count("archived_run").alias("archive_rows"),
            F.max(body_bytes()).alias("body_bytes"),
            F.max("archived_run").alias("archived_run"),
            F.max("first_accepted_at").alias("first_accepted_at"),
        )
    )


ARCHIVED_MESSAGES_SQL = f"""
    WITH confirmed AS (SELECT msg_id, queue_name, min(sent_at) AS first_accepted_at FROM send_log WHERE accepted GROUP BY ALL)
    SELECT msg_id, if(first_accepted_at IS NULL, count(*), 0) AS outbox_rows,
           (first_accepted_at IS NOT NULL)::BIGINT AS archive_rows, max(strlen(value)) AS body_bytes,
           CASE WHEN first_accepted_at < TIMESTAMP '{FIRST_ARCHIVE_RUN_AT}' THEN 1 WHEN first_accepted_at IS NOT NULL THEN 2 END
           AS archived_run,
           first_accepted_at
    FROM outbox LEFT JOIN confirmed USING (msg_id, queue_name) GROUP BY msg_id, first_accepted_at"""


def relay_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outbox and relay it in two runs to queues that reject bodies over 1,024 bytes.

    In the first run, one queue is unreachable and 10% of responses are lost. Returns each stored row with its final
    table (``place``), the ``reason`` if it was dead-lettered, and whether its queue ``received`` it.
    """
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=1024))
    failing_behaviour = Behaviour(
        max_body_bytes=1024, unreachable=("mail-out",), dropped_connection_modulus=20
    )
    relay = OutboxRelay(spark, create_temp_folder(spark, "relay"), max_faults=1)
    relay.outbox.append(read_table(spark, data_dir, "outbox"))
    relay.run(queue.options(behaviour=failing_behaviour))
    relay.run(queue.options())

    def tag_with_table(table_name: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(
            "msg_id", "queue_name", F.lit(table_name).alias("place"), *columns
        )

    deliveries = queue.messages().select(
        F.col("label").alias("msg_id"), "queue_name", F.lit(True).alias("received")
    )
    return (
        tag_with_table("dead_letters", relay.dead_letters(), "reason")
        .unionByName(
            tag_with_table("archive", relay.archive.read()), allowMissingColumns=True
        )
        .unionByName(
            tag_with_table("outbox", relay.outbox.read()), allowMissingColumns=True
        )
        .join(deliveries.distinct(), ["msg_id", "queue_name"], "left")
        .fillna({"received": False})
    )


RELAYED_MESSAGES_SQL = f"""
    WITH judged AS (
        SELECT DISTINCT msg_id, queue_name,
               CASE WHEN coalesce(queue_name, '') = '' THEN 'no_queue' WHEN value IS NULL THEN 'null_body'
                    WHEN value = '' THEN 'empty_body' WHEN {HAS_INVALID_CHARACTER_SQL} THEN 'bad_character'
                    WHEN {HAS_NULL_ATTRIBUTE_SQL} THEN 'null_attribute'
                    WHEN cardinality(msg_attributes) > 10 THEN 'too_many_attributes'
                    WHEN ends_with(queue_name, '.fifo') AND coalesce(group_id, '') = '' THEN 'missing_group'
                    WHEN {MESSAGE_BYTES_SQL} > 262144 THEN 'too_large' WHEN strlen(value) > 1024 THEN 'BodyTooLong'
               END AS reason
        FROM outbox
    )
    SELECT msg_id, queue_name, if(reason IS NULL, 'archive', 'dead_letters') AS place, reason, reason IS NULL AS received
    FROM judged"""


def publish_holding_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish FIFO messages in creation order to queues that throttle some messages and reject bodies over 1,024 bytes.

    Returns each message's ``state``, with the send attempt count (``offers``) and ``send_rank`` recorded by the queues.
    """
    queue = RecordingQueue(
        spark, Behaviour(max_body_bytes=1024, throttled_once_modulus=7)
    )
    messages = read_table(spark, data_dir, "outbox").where(
        is_fifo() & F.isnotnull("value") & is_non_empty("group_id")
    )
    publisher = HoldBackPublisher(
        spark, create_temp_folder(spark, "held"), messages.schema, ["created_at"]
    )
    publisher.publish(
        messages, queue.options(queue_name_column="queue_name"), with_attributes=False
    )

    delivered = with_send_rank(queue.messages(), "label").withColumns(
        {"msg_id": F.col("label"), "state": F.lit(DELIVERED)}
    )
    attempt_counts = (
        queue.offers()
        .groupBy(F.col("label").alias("msg_id"))
        .agg(F.count("*").cast("int").alias("offers"))
    )
    return (
        delivered.unionByName(publisher.waiting(), allowMissingColumns=True)
        .join(attempt_counts, "msg_id", "left")
        .select(
            "msg_id",
            "queue_name",
            "group_id",
            "state",
            "offers",
            "send_rank",
            "blocked_by",
        )
        .fillna({"offers": 0})
    )


HELD_MESSAGES_SQL = """
    WITH messages AS (
        SELECT DISTINCT msg_id, queue_name, group_id, created_at, strlen(value) AS bytes
        FROM outbox WHERE ends_with(queue_name, '.fifo') AND value IS NOT NULL AND group_id <> ''
    ), placed AS (
        SELECT *, row_number() OVER in_order AS place,
               first_value(if(bytes > 1024, msg_id, NULL) IGNORE NULLS)
               OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocked_by
        FROM messages WINDOW in_order AS (PARTITION BY queue_name, group_id ORDER BY created_at, msg_id)
    )
    SELECT msg_id, queue_name, group_id,
           CASE WHEN blocked_by IS NOT NULL THEN 'held' WHEN bytes > 1024 THEN 'rejected' ELSE 'delivered' END AS state,
           CASE WHEN state = 'held' THEN 0 WHEN state = 'delivered' AND bytes % 7 = 1 THEN 2 ELSE 1 END AS offers,
           if(state = 'delivered', place, NULL) AS send_rank, blocked_by
    FROM placed"""


def publish_closed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, ending each queue's load with a completion marker. Returns each marker and its arrival rank."""
    queue = RecordingQueue(spark, Behaviour(max_body_bytes=MAX_REQUEST_BYTES))
    outbox = read_sendable_outbox(spark, data_dir, "queue_name").where(
        F.isnotnull("queue_name")
    )
    publish_with_marker(outbox, queue.options(queue_name_column="queue_name"))

    markers = queue.messages().where(F.isnotnull(attribute(MARKER_ATTRIBUTE)))
    markers = stage(
        markers.select(
            "queue_name",
            F.from_json("body", MARKER_SCHEMA).alias("marker"),
            arrival_sort_key().alias("closed"),
        )
    )
    return (
        lookup_join(
            queue.messages().select("queue_name", arrival_sort_key().alias("arrived")),
            markers,
            ["queue_name"],
            "inner",
        )
        .groupBy("queue_name", "marker", "closed")
        .agg(F.count_if(F.col("arrived") <= F.col("closed")).alias("arrival_rank"))
        .select("queue_name", "marker.*", "arrival_rank")
    )


CLOSING_COUNTS_SQL = """
    SELECT queue_name, count_if(strlen(value) <= 262144)::BIGINT AS accepted,
           count_if(strlen(value) > 262144)::BIGINT AS rejected, accepted + 1 AS arrival_rank
    FROM outbox WHERE value IS NOT NULL AND queue_name IS NOT NULL GROUP BY queue_name"""


def verify_closed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as two weekly loads and run a consumer-side completeness check for each queue.

    The first load runs twice, simulating a scheduler that missed its completion. The second stops before sending its marker.
    """
    queue = RecordingQueue(spark)
    options = queue.options(queue_name_column="queue_name")
    outbox = read_sendable_outbox(
        spark, data_dir, "queue_name", "msg_id", "created_at"
    ).where(F.isnotnull("queue_name"))
    messages = stage(outbox.dropDuplicates(["msg_id"]))
    is_first_load = F.col("created_at") < timestamp_ntz_literal(SECOND_LOAD_FROM)
    for _ in range(2):
        publish_with_marker(
            with_load_attributes(messages.where(is_first_load), "week-1", "msg_id"),
            options,
            "week-1",
        )
    publish(
        with_load_attributes(messages.where(~is_first_load), "week-2", "msg_id"),
        options,
    )
    return check_loads(queue.received())


LOAD_VERDICTS_SQL = f"""
    WITH loads AS (
        SELECT queue_name, created_at < TIMESTAMP '{SECOND_LOAD_FROM}' AS closed, count(DISTINCT msg_id) AS messages
        FROM outbox WHERE value IS NOT NULL AND queue_name IS NOT NULL GROUP BY ALL
    )
    SELECT queue_name, if(closed, 'week-1', 'week-2') AS load_id, if(closed, messages, NULL) AS stated, messages AS received,
           if(closed, messages, 0) AS repeats, if(closed, 'complete', 'open') AS verdict
    FROM loads"""
