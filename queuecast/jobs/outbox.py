"""Publish the outbox to a single queue, ignoring each row's ``queue_name``."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import (
    MAX_BATCH_SIZE,
    MAX_REQUEST_BYTES,
    format_attributes,
    first_matching_check,
    stable_dedup_id,
)
from queuecast.functions.times import MICROS_PER_SECOND
from queuecast.jobs.common import (
    HAS_NULL_ATTRIBUTE_SQL,
    message_count,
    create_report_df,
    read_sendable_outbox,
)
from queuecast.operators.dead_letters import VERDICT, message_checks, split_by_verdict
from queuecast.operators.publish import (
    ATTRIBUTED_MESSAGE_SCHEMA,
    FULL_MESSAGE_SCHEMA,
    GROUPED_MESSAGE_SCHEMA,
    iter_ordered_segments,
    publish,
    publish_at_rate,
    publish_conforming,
)
from queuecast.operators.senders import raise_on_failure, send_runs
from queuecast.rehearsal.connector import Behaviour
from queuecast.rehearsal.queue import RecordingQueue, attribute_values
from queuecast.session import SETTING_PREFIX, get_configured_options
from queuecast.sink.errors import WriteRefused
from queuecast.sink.format import FORMAT
from queuecast.sink.options import QueueOptions
from queuecast.sources.json_lines import PUBLISHED
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder

DEAD_LETTER_PATH_SETTING = SETTING_PREFIX + "setAsidePath"


def publish_fifo_groups(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    """Publish each row to a FIFO queue with its message group ID. Rows with a null body or group are dead-lettered."""
    queue = RecordingQueue(spark)
    options = queue.options("my-test.fifo", endpoint=endpoint)
    publish_conforming(
        read_table(spark, data_dir, "outbox"),
        GROUPED_MESSAGE_SCHEMA,
        options,
        create_temp_folder(spark, "set-aside"),
    )
    return queue.messages().select("queue_name", "group_id", "body")


GROUPED_MESSAGES_SQL = """
    SELECT 'my-test.fifo' AS queue_name, group_id, value AS body
    FROM outbox WHERE value IS NOT NULL AND group_id IS NOT NULL"""


def publish_with_attributes(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    """Publish each row with its metadata as message attributes. Returns one row per attribute received."""
    queue = RecordingQueue(spark)
    options = queue.options("my-test", endpoint=endpoint)
    publish_conforming(
        read_table(spark, data_dir, "outbox"),
        ATTRIBUTED_MESSAGE_SCHEMA,
        options,
        create_temp_folder(spark, "set-aside"),
    )
    return (
        queue.messages()
        .select(F.sha2("body", 256).alias("body_sha256"), "attributes")
        .select(
            "body_sha256",
            F.explode_outer("attributes").alias("attribute_name", "typed"),
        )
        .select("body_sha256", "attribute_name", "typed.*")
    )


RECEIVED_ATTRIBUTES_SQL = f"""
    SELECT body_sha256, entry.key AS attribute_name, CASE WHEN entry IS NOT NULL THEN 'String' END AS data_type,
           entry.value AS string_value
    FROM (
        SELECT sha256(value) AS body_sha256,
               unnest(CASE WHEN cardinality(msg_attributes) = 0 THEN [NULL] ELSE map_entries(msg_attributes) END) AS entry
        FROM outbox WHERE value IS NOT NULL AND NOT {HAS_NULL_ATTRIBUTE_SQL}
    )"""


def publish_full_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bodies, attributes and group IDs to a cross-account queue in another region."""
    queue = RecordingQueue(spark)
    options = queue.options(
        "my-test-queue", region="us-east-2", owner_account="123456789012"
    )
    publish_conforming(
        read_table(spark, data_dir, "outbox"),
        FULL_MESSAGE_SCHEMA,
        options,
        create_temp_folder(spark, "set-aside"),
    )
    formatted_attributes = format_attributes(attribute_values()).alias("attributes")
    return queue.messages().select(
        "queue_name",
        "region_name",
        "owner_account",
        "body",
        "group_id",
        formatted_attributes,
    )


FULL_MESSAGES_SQL = f"""
    SELECT 'my-test-queue' AS queue_name, 'us-east-2' AS region_name, '123456789012' AS owner_account,
           value AS body, group_id,
           coalesce(array_to_string(
               list_transform(list_sort(map_entries(msg_attributes)), lambda e: e.key || '=' || e.value), ';'
           ), '') AS attributes
    FROM outbox WHERE value IS NOT NULL AND group_id IS NOT NULL AND NOT {HAS_NULL_ATTRIBUTE_SQL}"""


def append_only_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox in every save mode. Appends accumulate; other modes neither send nor delete messages."""
    queue = RecordingQueue(spark)
    outbox_df = read_sendable_outbox(spark, data_dir)
    report_rows, total = [], 0
    for write_no, mode in enumerate(
        ["append", "overwrite", "errorifexists", "ignore", "append"], start=1
    ):
        try:
            outbox_df.write.format(FORMAT).options(**queue.options().as_text()).mode(
                mode
            ).save()
            rejected = False
        except PySparkException as error:
            if mode == "append" or "mode" not in str(error).lower():
                raise
            rejected = True
        previous_total = total
        total = queue.messages().count()
        report_rows.append((write_no, mode, rejected, total - previous_total, total))
    return create_report_df(
        spark,
        report_rows,
        "write_no int, save_mode string, refused boolean, sent long, queue_total long",
    )


APPENDED_TOTALS_SQL = """
    SELECT write_no, save_mode, save_mode <> 'append' AS refused,
           CASE WHEN save_mode = 'append' THEN bodies ELSE 0 END AS sent, appends * bodies AS queue_total
    FROM (
        SELECT *, (SELECT count(value) FROM outbox) AS bodies
        FROM (VALUES (1, 'append', 1), (2, 'overwrite', 1), (3, 'errorifexists', 1), (4, 'ignore', 1), (5, 'append', 2))
             AS writes (write_no, save_mode, appends)
    )"""


def fresh_entry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox twice and return all entry IDs. They never repeat, so they cannot be used to deduplicate."""
    outbox_df = read_sendable_outbox(spark, data_dir)

    def publish_once(write_no: int) -> DataFrame:
        queue = RecordingQueue(spark)
        publish(outbox_df, queue.options())
        digest = F.sha2("body", 256).alias("body_sha256")
        return queue.offers().select(
            F.lit(write_no).alias("write_no"), digest, "entry_id"
        )

    return publish_once(1).unionByName(publish_once(2))


def publish_with_stable_dedup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full outbox twice. Returns the number of send attempts per deduplication ID."""
    queue = RecordingQueue(spark)
    options = queue.options(
        "rehearsal.fifo", dedup_id_column="dedup_id", label_column="msg_id"
    )
    messages_df = read_sendable_outbox(spark, data_dir, "group_id", "msg_id").where(
        F.isnotnull("group_id")
    )
    for _run in ("first run", "rerun"):
        publish(messages_df.withColumn("dedup_id", stable_dedup_id("msg_id")), options)
    grouped_attempts = queue.offers().groupBy(
        "dedup_id", F.col("label").alias("msg_id"), "group_id"
    )
    return grouped_attempts.agg(F.count("*").alias("offers"))


DEDUP_ID_OFFERS_SQL = """
    SELECT sha256(msg_id::VARCHAR) AS dedup_id, msg_id, group_id, 2 * count(*) AS offers
    FROM outbox WHERE value IS NOT NULL AND group_id IS NOT NULL GROUP BY msg_id, group_id"""


def backfill_at_rate(
    spark: SparkSession, data_dir: str, messages_per_second: int = 100_000
) -> DataFrame:
    """Run a rate-limited backfill of the outbox to a queue that still throttles 1% of requests.

    Returns per-second traffic counts, bucketed by the queue's receive time.
    """
    queue = RecordingQueue(spark, Behaviour(throttled_request_every=100))
    publish_at_rate(
        read_sendable_outbox(spark, data_dir), queue.options(), messages_per_second
    )
    received_second = F.timestamp_seconds(
        F.expr(f"received_ns div {1000 * MICROS_PER_SECOND}")
    )
    return (
        queue.offers()
        .groupBy(received_second.alias("second"))
        .agg(
            F.count("*").alias("offered"),
            message_count().alias("accepted"),
            F.count("error_code").alias("throttled"),
            F.lit(messages_per_second).cast("long").alias("allowed"),
        )
    )


def publish_to_configured_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``send_outbox`` against the hosted queue configured by ``spark.queuecast.queueName`` and related settings.

    ``spark.queuecast.setAsidePath`` must then point to a persistent dead-letter table. Workers authenticate
    with their default credentials and call only GetQueueUrl and SendMessageBatch. If no queue is configured,
    this is a dry run against a recording queue.
    """
    options = QueueOptions.parse(
        {"batchSize": str(MAX_BATCH_SIZE), **get_configured_options(spark)}
    )
    dead_letter_path = spark.conf.get(DEAD_LETTER_PATH_SETTING, None)
    dry_run = not options.queue_name
    if dry_run:
        dry_run_options = RecordingQueue(spark).options()
        overrides = {
            name: getattr(dry_run_options, name)
            for name in ("queue_name", "connector", "connector_config")
        }
        options = replace(options, **overrides)
        dead_letter_path = dead_letter_path or create_temp_folder(spark, "set-aside")
    if not dead_letter_path:
        raise WriteRefused(
            f"Set {DEAD_LETTER_PATH_SETTING} to a table for the rows that cannot be sent"
        )
    return send_outbox(spark, data_dir, options, dead_letter_path).select(
        F.lit(dry_run).alias("dry_run"), "*"
    )


def send_outbox(
    spark: SparkSession, data_dir: str, options: QueueOptions, dead_letter_path: str
) -> DataFrame:
    """Publish the outbox to one queue, enforcing the service limits. Returns one row of totals.

    Invalid rows are appended, with their ``verdict``, to the table at ``dead_letter_path``. For FIFO queues, each
    message group is sent in creation order with deduplication IDs. Any send failure raises ``SendFailure``.
    """
    options.require_queue()
    if options.batch_size > MAX_BATCH_SIZE:
        raise WriteRefused(
            f"The service takes at most {MAX_BATCH_SIZE} messages in a request, not {options.batch_size}"
        )
    options = replace(
        options, max_request_bytes=options.max_request_bytes or MAX_REQUEST_BYTES
    )
    outbox_df = read_table(spark, data_dir, "outbox").withColumns(
        {
            "queue_name": F.lit(options.queue_name),
            "max_bytes": F.lit(options.max_request_bytes),
        }
    )
    valid_df, invalid_df = split_by_verdict(
        outbox_df.withColumn(VERDICT, first_matching_check(message_checks(), PUBLISHED))
    )
    if options.queue_name.endswith(".fifo"):
        options = replace(options, dedup_id_column="dedup_id")
        segments = iter_ordered_segments(
            valid_df.withColumn("dedup_id", stable_dedup_id("msg_id")),
            options,
            ["created_at", "msg_id"],
        )
    else:
        segments = [valid_df.drop("group_id")]
    dead_letter_metrics = Observation()
    invalid_df.observe(dead_letter_metrics, F.count("*").alias("rows")).write.parquet(
        dead_letter_path, mode="append"
    )
    receipts_df = reduce(
        DataFrame.union,
        [
            raise_on_failure(send_runs(segment_df, options, senders=[]))
            for segment_df in segments
        ],
    )
    return receipts_df.agg(
        F.max("queue_url").alias("queue_url"),
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"),
        F.lit(dead_letter_metrics.get["rows"]).cast("long").alias("set_aside"),
        F.lit(dead_letter_path).alias("set_aside_path"),
    )
