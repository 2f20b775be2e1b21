"""Publish typed rows and raw JSON as messages. Results are read back from the received message bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.bodies import from_json_body, row_to_json_body
from queuecast.functions.messages import format_attributes
from queuecast.functions.times import timestamp_ntz_literal
from queuecast.operators.changes import publish_changes
from queuecast.operators.dead_letters import publish_spooled
from queuecast.operators.nesting import with_children
from queuecast.operators.publish import publish
from queuecast.rehearsal.queue import RecordingQueue, attribute_values
from queuecast.sources.json_lines import PUBLISHED
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder


def publish_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each purchase event as a JSON object with its event ID, user ID and unparsed properties."""
    queue = RecordingQueue(spark)
    events_df = read_table(spark, data_dir, "events")
    purchases_df = events_df.where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "props"
    )
    publish(
        purchases_df.select(row_to_json_body(purchases_df).alias("value")),
        queue.options(),
    )
    parsed_event = from_json_body("body", "event_id long, user_id long, props string")
    return queue.messages().select("body", F.inline(F.array(parsed_event)))


def publish_orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order and its sorted line items as one nested message, using the customer key as the group ID."""
    queue = RecordingQueue(spark)
    orders_df = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    line_items_df = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("o_orderkey"),
        F.col("l_linenumber").alias("line"),
        F.col("l_partkey").alias("part"),
    )
    customer_key = F.col("o_custkey").cast("string")
    body = F.concat(
        F.lit('{"order":'),
        "o_orderkey",
        F.lit(',"customer":'),
        F.coalesce(customer_key, F.lit("null")),
        F.lit(',"lines":'),
        "lines",
        F.lit("}"),
    )
    messages_df = with_children(
        orders_df, line_items_df, "o_orderkey", ["line", "part"], "lines"
    ).select(
        "o_orderkey",
        body.alias("value"),
        F.coalesce(customer_key, F.lit("none")).alias("group_id"),
    )
    publish(messages_df, queue.options("rehearsal.fifo", label_column="o_orderkey"))
    return queue.messages().select(
        F.col("label").alias("o_orderkey"), "group_id", "body"
    )


ORDER_MESSAGES_SQL = """
    SELECT o_orderkey, coalesce(o_custkey::VARCHAR, 'none') AS group_id,
           to_json({'order': o_orderkey, 'customer': o_custkey, 'lines': coalesce(lines, [])})::VARCHAR AS body
    FROM orders LEFT JOIN (
        SELECT l_orderkey,
               list({'line': l_linenumber, 'part': l_partkey} ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST) AS lines
        FROM lineitem GROUP BY l_orderkey
    ) ON l_orderkey = o_orderkey"""


def publish_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each change record as lossless JSON, including decimal, date/time, array, struct and binary columns."""
    queue = RecordingQueue(spark)
    changes_df = read_table(spark, data_dir, "record_changes")
    publish(
        changes_df.select(row_to_json_body(changes_df).alias("value")), queue.options()
    )
    body_schema = """
        record_id long, revision int, tier string, changed_at string, due_on string, balance string,
        token string, tag_list array<string>, place struct<town:string>"""
    return (
        queue.messages()
        .select(F.inline(F.array(from_json_body("body", body_schema))))
        .select(
            "record_id",
            "revision",
            "tier",
            *(
                F.col(name).alias(f"{name}_text")
                for name in ("changed_at", "due_on", "balance", "token")
            ),
            F.array_size("tag_list").alias("tag_count"),
            "place.town",
        )
    )


RECORD_TEXTS_SQL = """
    SELECT record_id, revision, tier, strftime(changed_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS changed_at_text,
           due_on::VARCHAR AS due_on_text, balance::VARCHAR AS balance_text, base64(token) AS token_text,
           len(tag_list)::INTEGER AS tag_count, place.town AS town
    FROM record_changes"""


def publish_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid records from the spool files and quarantine the rest. Returns each line's ``verdict``."""
    queue = RecordingQueue(spark)
    quarantine_path = create_temp_folder(spark, "quarantine")
    lines_df = read_table(spark, data_dir, "spool_lines")
    publish_spooled(
        lines_df, "line_text", queue.options(label_column="line_id"), quarantine_path
    )
    published_df = queue.messages().select(
        F.col("label").alias("line_id"),
        F.lit(PUBLISHED).alias("verdict"),
        "body",
        "group_id",
        format_attributes(attribute_values()).alias("attributes"),
    )
    quarantined_df = spark.read.schema("line_id long, verdict string").parquet(
        quarantine_path
    )
    return published_df.unionByName(quarantined_df, allowMissingColumns=True)


def publish_changed_records(
    spark: SparkSession, data_dir: str, first_run_at: str = "2025-03-08"
) -> DataFrame:
    """Publish changes before ``first_run_at``, then process the full feed incrementally using the saved state."""
    change_feed_df = read_table(spark, data_dir, "record_changes")
    state_path = create_temp_folder(spark, "published-state")
    parsed_change = from_json_body(
        "body",
        "record_id long, action string, revision int, tier string, balance decimal(18,2)",
    )

    def run_publisher(run_no: int, changes_df: DataFrame) -> DataFrame:
        queue = RecordingQueue(spark)
        publish_changes(changes_df, ["tier", "balance"], queue.options(), state_path)
        return queue.messages().select(
            F.lit(run_no).alias("run_no"), F.inline(F.array(parsed_change))
        )

    first_run_df = run_publisher(
        1,
        change_feed_df.where(F.col("changed_at") < timestamp_ntz_literal(first_run_at)),
    )
    return first_run_df.unionByName(run_publisher(2, change_feed_df))


CHANGED_RECORDS_SQL = """
    WITH first_run AS (
        SELECT DISTINCT ON (record_id) * FROM record_changes
        WHERE changed_at < TIMESTAMP '2025-03-08' ORDER BY record_id, revision DESC
    ), state AS (
        SELECT * FROM first_run WHERE change_kind <> 'delete'
    ), second_run AS (
        SELECT DISTINCT ON (record_id) * FROM record_changes ORDER BY record_id, revision DESC
    )
    SELECT 1 AS run_no, record_id, 'created' AS action, revision, tier, balance FROM state
    UNION ALL
    SELECT 2, now.record_id,
           CASE WHEN now.change_kind = 'delete' THEN CASE WHEN state.record_id IS NOT NULL THEN 'deleted' END
                WHEN state.record_id IS NULL THEN 'created'
                WHEN now.tier IS DISTINCT FROM state.tier OR now.balance IS DISTINCT FROM state.balance THEN 'updated'
           END AS action,
           now.revision, now.tier, now.balance
    FROM second_run AS now LEFT JOIN state ON state.record_id = now.record_id WHERE action IS NOT NULL"""
