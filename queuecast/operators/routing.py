"""Fan out one table to many configured writes in a single pass.

A route defines one write: it selects the rows matching its ``queue_name`` and sends them with its own options.
Routes are rows of a table, so one scan of the source feeds all of them. An invalid route does not block the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import body_bytes, first_matching_check
from queuecast.operators.joins import lookup_join
from queuecast.operators.senders import send_groups, send_runs
from queuecast.sink.messages import BODY
from queuecast.sink.options import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_REGION,
    DEFAULT_SERVICE,
    INTEGER_PATTERN,
    SAVE_MODE,
    SERVICES,
    QueueOptions,
)
from queuecast.storage.folders import stage

ROUTE_OPTIONS = (
    "queue_name",
    "region",
    "endpoint",
    "owner_account",
    "batch_size",
    "service",
)

_IS_MESSAGE = "_is_message"


def validate_routes(routes: DataFrame) -> DataFrame:
    """Apply the rules of ``QueueOptions.parse`` to a table of routes.

    Returns ``route_id``, the normalised ``ROUTE_OPTIONS`` and ``refusal``: ``bad_mode``, ``bad_batch_size``,
    ``bad_service`` or null. Options without a column in ``routes`` use their defaults.
    """

    def get_option(name: str, default: str | None = None) -> Column:
        return (
            F.coalesce(name, F.lit(default))
            if name in routes.columns
            else F.lit(default).cast("string")
        )

    raw_batch_size = get_option("batch_size", str(DEFAULT_BATCH_SIZE))
    batch_size = F.when(
        raw_batch_size.rlike(rf"\A{INTEGER_PATTERN}\z"), raw_batch_size.try_cast("int")
    )
    service = F.regexp_replace(
        F.upper(get_option("service", DEFAULT_SERVICE)),
        r"\A[\x00-\x20]+|[\x00-\x20]+\z",
        "",
    )
    mode = F.lower("save_mode") if "save_mode" in routes.columns else F.lit(SAVE_MODE)
    checks = {
        "bad_mode": ~mode.eqNullSafe(SAVE_MODE),
        "bad_batch_size": batch_size.isNull(),
        "bad_service": ~service.isin(*SERVICES),
    }
    return routes.select(
        "route_id",
        "queue_name",
        get_option("region_name", DEFAULT_REGION).alias("region"),
        F.nullif(get_option("endpoint"), F.lit("")).alias("endpoint"),
        F.nullif(get_option("owner_account"), F.lit("")).alias("owner_account"),
        F.when(batch_size < 1, 1).otherwise(batch_size).alias("batch_size"),
        F.when(service.isin(*SERVICES), service).alias("service"),
        first_matching_check(checks).alias("refusal"),
    )


def send_routes(
    messages: DataFrame,
    validated_routes: DataFrame,
    options: QueueOptions,
    senders: Sequence[str] = (),
) -> DataFrame:
    """Send ``messages`` over every route that passed validation, and return the senders' receipts.

    Each route looks up its queue even if it has no rows, so that a wrong address is detected immediately.

    Args:
        senders: Columns that partition a route's rows among senders. If empty, each task runs one sender
            per route and nothing is shuffled.
    """
    routes = validated_routes.where(F.isnull("refusal")).select(
        "route_id", *ROUTE_OPTIONS
    )
    return _send(
        lookup_join(messages, routes, ["queue_name"], "inner"), routes, options, senders
    )


def send_to_named_queues(messages: DataFrame, options: QueueOptions) -> DataFrame:
    """Send each row to the queue in its ``queue_name``. A failed lookup does not affect other queues."""
    return send_runs(
        messages.sortWithinPartitions("queue_name"),
        options,
        [],
        own_options=["queue_name"],
    )


def publish_routes(
    messages: DataFrame,
    routes: DataFrame,
    queues: DataFrame,
    options: QueueOptions,
    default_account: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Validate ``routes`` against the catalogue of ``queues``, then send over the valid ones.

    Messages too large for a route's queue are appended, with their ``route_id``, to ``quarantine_path``. This
    needs a separate scan, in which only bodies above the smallest size limit are joined to the routes.

    Returns:
        The validated routes and the senders' receipts. Each route has its ``queue_id`` (or a ``refusal`` of
        ``no_queue`` if the catalogue has no match), plus a ``failure`` and ``error`` if any of its senders failed.
    """
    routes_with_account = validate_routes(routes).withColumn(
        "account", F.coalesce("owner_account", F.lit(default_account))
    )
    validated_routes = stage(
        lookup_join(
            routes_with_account,
            build_queue_catalogue(queues),
            ["queue_name", "region", "account"],
        )
        .withColumn(
            "refusal", F.coalesce("refusal", F.when(F.isnull("queue_id"), "no_queue"))
        )
        .drop("account")
    )
    usable_routes = validated_routes.where(F.isnull("refusal")).select(
        "route_id", *ROUTE_OPTIONS, "max_bytes"
    )
    is_oversized = body_bytes() > F.col("max_bytes")
    oversized_candidates = messages.where(
        body_bytes() > F.lit(usable_routes.agg(F.min("max_bytes")).first()[0])
    )
    oversized = lookup_join(
        oversized_candidates, usable_routes, ["queue_name"], "inner"
    ).where(is_oversized)
    oversized.select("route_id", *messages.columns).write.parquet(
        quarantine_path, mode="append"
    )
    routed = lookup_join(messages, usable_routes, ["queue_name"], "inner").where(
        ~is_oversized | F.isnull(BODY)
    )
    receipts = _send(routed, usable_routes, options, senders=())
    route_failures = receipts.groupBy("route_id").agg(
        F.min("failure").alias("failure"), F.min("error").alias("error")
    )
    return validated_routes.join(route_failures, "route_id", "left"), receipts


def build_queue_catalogue(queues: DataFrame) -> DataFrame:
    """Return one row per ``queue_name``, ``region`` and ``account``, with ``queue_id`` and ``max_bytes``."""
    address_columns = [
        "queue_name",
        F.col("region_name").alias("region"),
        F.col("owner_account").alias("account"),
    ]
    return queues.groupBy(address_columns).agg(
        F.min("queue_id").alias("queue_id"),
        F.min_by("max_bytes", "queue_id").alias("max_bytes"),
    )


def _send(
    routed: DataFrame, routes: DataFrame, options: QueueOptions, senders: Sequence[str]
) -> DataFrame:
    rows = routed.withColumn(_IS_MESSAGE, F.lit(True)).unionByName(
        routes, allowMissingColumns=True
    )
    send_kwargs = {"own_options": ROUTE_OPTIONS, "where": F.col(_IS_MESSAGE)}
    if senders:
        return send_groups(rows, options, ["route_id", *senders], **send_kwargs)
    return send_runs(rows, options, ["route_id"], interleaved=True, **send_kwargs)
