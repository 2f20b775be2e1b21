"""Publish over unreliable connections, and maintain the send log used for restarts and audits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators.senders import send_groups
from queuecast.sink.errors import LookupFailed
from queuecast.sink.options import QueueOptions
from queuecast.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def publish_with_log(
    rows: DataFrame,
    options: QueueOptions,
    log_path: str,
    senders: Sequence[str] = ("shard_id",),
    id_column: str = "msg_id",
) -> DataFrame:
    """Send each row to the queue in its ``queue_name``, append every attempted entry to a send log, and return receipts.

    Each combination of ``senders`` and queue sends its rows once each, in id order, regardless of the replies.
    Entries whose reply is lost are logged with ``accepted`` null and the code ``NoReply``: the queue may or may not
    have received them. A sender whose queue lookup fails sends and logs nothing, and does not block the others. Its
    receipt matches ``is_unreachable``, and a warning reports the number of such senders.

    A very large sender is processed in segments and the log is appended after each one, so a crashed run keeps the log
    of its completed segments. Entries sent by a lost task are not logged; Spark retries the task and the retry is logged.
    """
    send_options = replace(options, label_column=id_column)
    receipts = send_groups(
        rows,
        send_options,
        senders,
        [id_column],
        own_options=["queue_name"],
        log_path=log_path,
    )
    num_unreachable, sample_error = (
        receipts.where(is_unreachable()).agg(F.count("*"), F.min("error")).first()
    )
    if num_unreachable:
        log.warning(
            "%d sender(s) could not reach their queue and sent nothing, for example: %s",
            num_unreachable,
            sample_error,
        )
    return receipts


def is_unreachable() -> Column:
    """Return a predicate for the receipts of senders whose queue lookup failed."""
    return F.col("failure").eqNullSafe(LookupFailed.kind)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the send log of all runs."""
    return spark.read.schema(SCHEMAS["send_log"]).parquet(log_path)


def reconcile_receipts(receipts: DataFrame, send_log: DataFrame) -> DataFrame:
    """Use the log to split each receipt's ``rows`` into ``confirmed`` (got a reply), ``in_doubt`` (no reply) and ``unsent``."""
    log_counts = send_log.groupBy("task_id").agg(
        F.count("accepted").alias("confirmed"),
        F.count_if(F.isnull("accepted")).alias("in_doubt"),
    )
    receipts_with_counts = receipts.join(log_counts, "task_id", "left").fillna(
        {"confirmed": 0, "in_doubt": 0}
    )
    return receipts_with_counts.withColumn(
        "unsent", F.col("rows") - F.col("confirmed") - F.col("in_doubt")
    )
