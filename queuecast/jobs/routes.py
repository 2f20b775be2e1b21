"""Route messages by queue name, account, region and endpoint. Each row of ``routes`` defines one write.

Most of these jobs exercise one route option and leave the others at their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.jobs.common import message_count, request_count, read_sendable_outbox
from queuecast.operators.routing import (
    validate_routes,
    publish_routes,
    send_routes,
    send_to_named_queues,
)
from queuecast.operators.senders import raise_on_failure
from queuecast.rehearsal.connector import OWN_ACCOUNT, Behaviour
from queuecast.rehearsal.queue import (
    RecordingQueue,
    behaviour_from_catalogue,
    sender_key,
)
from queuecast.sink.errors import LookupFailed
from queuecast.sink.options import QueueOptions
from queuecast.sources.json_lines import PUBLISHED
from queuecast.sources.tables import read_table
from queuecast.storage.folders import create_temp_folder


def _read_validated_routes(
    spark: SparkSession, data_dir: str, *option_columns: str
) -> DataFrame:
    return validate_routes(
        read_table(spark, data_dir, "routes").select(
            "route_id", "queue_name", *option_columns
        )
    )


def _load_catalog_behaviour(spark: SparkSession, data_dir: str) -> Behaviour:
    return behaviour_from_catalogue(read_table(spark, data_dir, "queues"))


def _summarise_route_traffic(queue: RecordingQueue) -> DataFrame:
    """Return connection settings, queue lookup details and delivery counts for each route that made an API call."""
    return (
        queue.calls()
        .groupBy(sender_key("route_id"), "client_region", "client_endpoint", "queue_id")
        .agg(
            F.max("lookup_owner").alias("lookup_owner"),
            message_count().alias("delivered"),
            request_count().alias("requests"),
        )
    )


def _send_over_routes(
    spark: SparkSession,
    data_dir: str,
    routes_df: DataFrame,
    behaviour: Behaviour = Behaviour(),
) -> DataFrame:
    """Route the outbox to a recording queue and return per-route traffic. Only lookup failures are tolerated."""
    queue = RecordingQueue(spark, behaviour)
    receipts_df = send_routes(
        read_sendable_outbox(spark, data_dir, "queue_name"), routes_df, queue.options()
    )
    raise_on_failure(receipts_df.where(F.col("failure") != LookupFailed.kind))
    return _summarise_route_traffic(queue)


# Routes joined with their count of sendable outbox rows.
_ROUTE_ROWS_SQL = """
    SELECT *, coalesce(bodies, 0) AS to_send
    FROM routes LEFT JOIN (SELECT queue_name, count(value) AS bodies FROM outbox GROUP BY ALL) USING (queue_name)"""
_BATCH_SIZE_SQL = """
    CASE WHEN batch_size IS NULL THEN 1000
         WHEN regexp_full_match(batch_size, '[+-]?[0-9]+') THEN try_cast(batch_size AS INTEGER) END"""
_SERVICE_SQL = r"regexp_replace(upper(coalesce(service, 'SQS')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def route_by_queue_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each row by its ``queue_name``. A failed lookup delivers no messages and does not create the queue."""
    queue = RecordingQueue(spark, _load_catalog_behaviour(spark, data_dir))
    receipts_df = send_to_named_queues(
        read_sendable_outbox(spark, data_dir, "queue_name"), queue.options()
    )
    calls_df = queue.calls().select("queue_name", "queue_id", "accepted")
    return (
        receipts_df.select("queue_name", "rows")
        .unionByName(calls_df, allowMissingColumns=True)
        .groupBy("queue_name")
        .agg(
            F.max("queue_id").alias("queue_id"),
            message_count().alias("delivered"),
            (F.sum("rows") - message_count()).alias("undelivered"),
        )
    )


NAMED_QUEUES_SQL = """
    SELECT o.queue_name, queue_id, CASE WHEN queue_id IS NULL THEN 0 ELSE count(*) END AS delivered,
           count(*) - delivered AS undelivered
    FROM outbox AS o LEFT JOIN queues AS q
      ON q.queue_name = o.queue_name AND region_name = 'us-east-1' AND owner_account = '000000000001'
    WHERE value IS NOT NULL GROUP BY o.queue_name, queue_id"""


def route_across_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to cross-account queues by passing the owner account in the queue lookup."""
    routes_df = _read_validated_routes(spark, data_dir, "owner_account")
    traffic_df = _send_over_routes(
        spark, data_dir, routes_df, _load_catalog_behaviour(spark, data_dir)
    )
    return traffic_df.select("route_id", "lookup_owner", "queue_id", "delivered")


ACCOUNT_ROUTES_SQL = f"""
    SELECT route_id, nullif(r.owner_account, '') AS lookup_owner, queue_id,
           CASE WHEN queue_id IS NULL THEN 0 ELSE to_send END AS delivered
    FROM ({_ROUTE_ROWS_SQL}) AS r LEFT JOIN queues AS q
      ON q.queue_name = r.queue_name AND q.region_name = 'us-east-1'
     AND q.owner_account = coalesce(nullif(r.owner_account, ''), '000000000001')"""


def route_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to each route's queue in its configured region."""
    routes_df = _read_validated_routes(spark, data_dir, "region_name")
    traffic_df = _send_over_routes(
        spark, data_dir, routes_df, _load_catalog_behaviour(spark, data_dir)
    )
    return traffic_df.select("route_id", "client_region", "queue_id", "delivered")


REGION_ROUTES_SQL = f"""
    SELECT route_id, coalesce(r.region_name, 'us-east-1') AS client_region, queue_id,
           CASE WHEN queue_id IS NULL THEN 0 ELSE to_send END AS delivered
    FROM ({_ROUTE_ROWS_SQL}) AS r LEFT JOIN queues AS q
      ON q.queue_name = r.queue_name AND q.region_name = coalesce(r.region_name, 'us-east-1')
     AND q.owner_account = '000000000001'"""


def route_through_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish through a custom service endpoint. Returns the endpoint and region configured for each client."""
    traffic_df = _send_over_routes(
        spark,
        data_dir,
        _read_validated_routes(spark, data_dir, "endpoint", "region_name"),
    )
    return traffic_df.select(
        "route_id", "client_endpoint", "client_region", "delivered"
    )


ENDPOINT_ROUTES_SQL = f"""
    SELECT route_id, nullif(endpoint, '') AS client_endpoint, coalesce(region_name, 'us-east-1') AS client_region,
           to_send AS delivered
    FROM ({_ROUTE_ROWS_SQL})"""


def route_with_service_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject routes with an unsupported service. Both SQS and SNS routes deliver to the queue."""
    routes_df = _read_validated_routes(spark, data_dir, "service")
    return (
        routes_df.join(
            _send_over_routes(spark, data_dir, routes_df), "route_id", "left"
        )
        .select(
            "route_id", F.isnotnull("refusal").alias("refused"), "service", "delivered"
        )
        .fillna({"delivered": 0})
    )


SERVICE_ROUTES_SQL = f"""
    SELECT route_id, chosen NOT IN ('SQS', 'SNS') AS refused, CASE WHEN NOT refused THEN chosen END AS service,
           CASE WHEN refused THEN 0 ELSE to_send END AS delivered
    FROM (SELECT route_id, to_send, {_SERVICE_SQL} AS chosen FROM ({_ROUTE_ROWS_SQL}))"""


def route_with_batch_size_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each route's batch size, with one sender per shard. Routes with a non-integer size are rejected."""
    queue = RecordingQueue(spark)
    routes_df = _read_validated_routes(spark, data_dir, "batch_size")
    outbox_df = read_sendable_outbox(spark, data_dir, "queue_name", "shard_id")
    raise_on_failure(
        send_routes(outbox_df, routes_df, queue.options(), senders=["shard_id"])
    )
    return (
        routes_df.join(_summarise_route_traffic(queue), "route_id", "left")
        .select(
            "route_id",
            F.isnotnull("refusal").alias("refused"),
            F.col("batch_size").alias("effective_size"),
            F.col("delivered").alias("messages"),
            "requests",
        )
        .fillna({"messages": 0, "requests": 0})
    )


BATCH_SIZE_ROUTES_SQL = f"""
    WITH sized AS (
        SELECT route_id, queue_name, CASE WHEN size < 1 THEN 1 ELSE size END AS effective_size
        FROM (SELECT *, {_BATCH_SIZE_SQL} AS size FROM routes)
    ), shards AS (
        SELECT queue_name, count(*) AS bodies FROM outbox WHERE value IS NOT NULL GROUP BY queue_name, shard_id
    )
    SELECT route_id, effective_size IS NULL AS refused, effective_size, coalesce(sum(bodies), 0)::BIGINT AS messages,
           coalesce(sum((bodies + effective_size - 1) // effective_size), 0)::BIGINT AS requests
    FROM sized LEFT JOIN shards ON shards.queue_name = sized.queue_name AND effective_size IS NOT NULL
    GROUP BY route_id, effective_size"""


def send_over_all_routes(
    spark: SparkSession,
    data_dir: str,
    options: QueueOptions,
    caller_account: str,
    dead_letter_path: str,
) -> DataFrame:
    """Fan out the outbox to all routes, applying every route option. Returns each route's validation error or failure."""
    outbox_df = read_sendable_outbox(spark, data_dir, "queue_name", "msg_id")
    routes_df = read_table(spark, data_dir, "routes")
    queues_df = read_table(spark, data_dir, "queues")
    return publish_routes(
        outbox_df, routes_df, queues_df, options, caller_account, dead_letter_path
    )[0]


def publish_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``send_over_all_routes`` against a recording queue. Returns each route's outcome and delivery counts."""
    queue = RecordingQueue(spark, _load_catalog_behaviour(spark, data_dir))
    dead_letter_path = create_temp_folder(spark, "set-aside")
    routes_df = send_over_all_routes(
        spark, data_dir, queue.options(), OWN_ACCOUNT, dead_letter_path
    )
    oversized_df = spark.read.schema("route_id long").parquet(dead_letter_path)
    return (
        routes_df.select(
            "route_id",
            F.coalesce("refusal", "failure", F.lit(PUBLISHED)).alias("outcome"),
        )
        .join(
            _summarise_route_traffic(queue).select("route_id", "queue_id", "delivered"),
            "route_id",
            "left",
        )
        .join(
            oversized_df.groupBy("route_id").agg(F.count("*").alias("set_aside")),
            "route_id",
            "left",
        )
        .fillna({"delivered": 0, "set_aside": 0})
    )


ROUTE_OUTCOMES_SQL = f"""
    WITH judged AS (
        SELECT route_id, r.queue_name, queue_id, max_bytes,
               CASE WHEN lower(save_mode) IS DISTINCT FROM 'append' THEN 'bad_mode'
                    WHEN {_BATCH_SIZE_SQL} IS NULL THEN 'bad_batch_size'
                    WHEN {_SERVICE_SQL} NOT IN ('SQS', 'SNS') THEN 'bad_service'
                    WHEN queue_id IS NULL THEN 'no_queue' ELSE 'published' END AS outcome
        FROM routes AS r LEFT JOIN queues AS q
          ON q.queue_name = r.queue_name AND q.region_name = coalesce(r.region_name, 'us-east-1')
         AND q.owner_account = coalesce(nullif(r.owner_account, ''), '000000000001')
    )
    SELECT route_id, outcome, max(queue_id) FILTER (outcome = 'published') AS queue_id,
           count(*) FILTER (strlen(value) <= max_bytes) AS delivered,
           count(*) FILTER (strlen(value) > max_bytes) AS set_aside
    FROM judged LEFT JOIN outbox ON outbox.queue_name = judged.queue_name AND outcome = 'published'
    GROUP BY route_id, outcome"""
