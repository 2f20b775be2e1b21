"""Recover from send failures without resending entire partitions."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import build_attribute_map, is_non_empty
from queuecast.operators.groups import OrderedGroups
from queuecast.operators.joins import prefilter_for_join
from queuecast.operators.offers import send_with_replies
from queuecast.operators.publish import publish
from queuecast.sink.channel import backoff_seconds
from queuecast.sink.messages import ATTRIBUTES, BODY
from queuecast.sink.options import QueueOptions
from queuecast.sources.tables import SCHEMAS
from queuecast.storage.folders import passing_stages, stage, stage_measuring
from queuecast.storage.tables import COMMIT_NO, CommitTable

POSITION = "position"

_MESSAGE_KEY = ["msg_id", "queue_name"]


def find_unsent_messages(outbox: DataFrame, send_log: DataFrame) -> DataFrame:
    """Return the deduplicated, sendable messages that their target queue has not accepted.

    ``prior_state`` is ``never_tried``, ``in_doubt`` if a send attempt got no reply, or ``rejected`` otherwise.
    """
    history = (
        send_log.where(F.isnotnull("msg_id"))
        .groupBy(_MESSAGE_KEY)
        .agg(
            F.bool_or("accepted").alias("done"),
            F.bool_or(F.isnull("accepted")).alias("in_doubt"),
        )
    )
    # Deduplicate on the join keys so that the bodies are shuffled only once.
    messages = (
        outbox.where(F.isnotnull(BODY) & is_non_empty("queue_name"))
        .select(*_MESSAGE_KEY, BODY)
        .dropDuplicates(_MESSAGE_KEY)
    )
    prior_state = (
        F.when(F.isnull("in_doubt"), "never_tried")
        .when(F.col("in_doubt"), "in_doubt")
        .otherwise("rejected")
    )
    return (
        messages.join(history, _MESSAGE_KEY, "left")
        .where(~F.col("done").eqNullSafe(True))
        .select(*_MESSAGE_KEY, BODY, prior_state.alias("prior_state"))
    )


def resume(
    outbox: DataFrame, send_log: DataFrame, options: QueueOptions, resume_log_path: str
) -> DataFrame:
    """Send the remaining unsent messages, log the replies at ``resume_log_path`` and return the new log rows.

    The next call reads that log along with ``send_log``, so it retries only the messages not accepted this time.
    Each message carries its ``prior_state`` as an attribute, since consumers may already have received in-doubt messages.
    """
    resume_log = CommitTable(outbox.sparkSession, resume_log_path, SCHEMAS["send_log"])
    unsent = find_unsent_messages(
        outbox, send_log.unionByName(resume_log.read().drop(COMMIT_NO))
    )
    messages = unsent.withColumn(
        ATTRIBUTES, build_attribute_map(prior_state="prior_state")
    )
    commit = resume_log.commit(
        send_with_replies(messages, replace(options, queue_name_column="queue_name"))
    )
    return resume_log.read([commit]).drop(COMMIT_NO)


def plan_redrive(send_log: DataFrame, outbox: DataFrame) -> DataFrame:
    """Choose an action for each message that a queue rejected and never accepted, based on its latest rejection.

    ``action`` is ``gone`` if the outbox no longer has its body, ``dead_letter`` if the rejection was a
    sender fault, and ``resent`` otherwise.
    """
    replies = send_log.where(F.isnotnull("msg_id") & F.isnotnull("accepted")).select(
        "entry_id",
        "msg_id",
        "queue_name",
        "accepted",
        "sent_at",
        "error_code",
        "sender_fault",
    )
    latest_rejection = F.max(
        F.struct("sent_at", "entry_id", "error_code", "sender_fault")
    )
    rejected = stage(
        replies.where(~F.col("accepted"))
        .distinct()
        .groupBy(_MESSAGE_KEY)
        .agg(F.count("*").alias("rejections"), latest_rejection.alias("last"))
        .join(
            replies.where("accepted").select(_MESSAGE_KEY).distinct(),
            _MESSAGE_KEY,
            "left_anti",
        )
    )
    bodies = prefilter_for_join(
        outbox.where(F.isnotnull(BODY)).select("msg_id", BODY), rejected, ["msg_id"]
    ).dropDuplicates(["msg_id"])
    action = (
        F.when(F.isnull(BODY), "gone")
        .when(F.col("last.sender_fault"), "dead_letter")
        .otherwise("resent")
    )
    return rejected.join(bodies, "msg_id", "left").select(
        "queue_name",
        "msg_id",
        "rejections",
        F.col("last.error_code").alias("last_error_code"),
        action.alias("action"),
        BODY,
    )


def redrive(
    send_log: DataFrame, outbox: DataFrame, options: QueueOptions, dead_letter_path: str
) -> DataFrame:
    """Execute ``plan_redrive``: append dead letters to a table, resend retryable messages and return the plan."""
    plan = stage(plan_redrive(send_log, outbox))
    plan.where(F.col("action") == "dead_letter").write.parquet(
        dead_letter_path, mode="append"
    )
    publish(
        plan.where(F.col("action") == "resent"),
        replace(options, queue_name_column="queue_name"),
    )
    return plan


@passing_stages()
def drain(
    rows: DataFrame,
    options: QueueOptions,
    dead_letter_path: str,
    max_offers: int = 4,
    pause_seconds: float = 1.0,
) -> None:
    """Send ``rows`` and retry only those that were not accepted, for up to ``max_offers`` attempts in total.

    Rows that exhaust their attempts or are rejected with a sender fault are appended to
    ``dead_letter_path`` with their last ``error_code``. The backoff doubles after each attempt.
    """
    if max_offers < 1:
        raise ValueError("Messages must be offered at least once")
    is_retryable = ~F.col("sender_fault").eqNullSafe(True)
    pending, dead_letters = rows, None
    for attempt in range(max_offers):
        replies = send_with_replies(pending, options, attempt=attempt).where(
            ~F.col("accepted").eqNullSafe(True)
        )
        rejected = replies.select(*rows.columns, "error_code", "sender_fault")
        failed, num_retryable = stage_measuring(rejected, F.count_if(is_retryable))
        is_last_attempt = not num_retryable or attempt == max_offers - 1
        new_dead_letters = failed if is_last_attempt else failed.where(~is_retryable)
        dead_letters = (
            new_dead_letters
            if dead_letters is None
            else dead_letters.unionByName(new_dead_letters)
        )
        if is_last_attempt:
            break
        pending = failed.where(is_retryable).select(rows.columns)
        time.sleep(backoff_seconds(attempt, pause_seconds))
    dead_letters.write.parquet(dead_letter_path, mode="append")


@passing_stages()
def send_halving(
    rows: DataFrame,
    options: QueueOptions,
    senders: Sequence[str],
    order: Sequence[str],
    dead_letter_path: str,
) -> None:
    """Send each sender's rows in full batches, splitting a batch in half whenever the queue rejects it as too large.

    Rows that are too large on their own, or otherwise rejected, are appended to ``dead_letter_path``. Each entry
    is labelled with its row's ``position`` within its sender. Requests are independent, so those of
    a very large sender are distributed across all tasks.
    """
    groups = OrderedGroups(rows, senders, order)
    numbered = groups.numbered(POSITION)
    if groups.cut is not None:
        numbered = numbered.repartition(
            *senders, F.floor(F.col(POSITION) / options.batch_size)
        )
    sorted_rows = numbered.sortWithinPartitions(*senders, POSITION)
    replies = send_with_replies(
        sorted_rows,
        replace(options, label_column=POSITION),
        senders=senders,
        halve_refused=True,
    )
    unsent = replies.where(~F.col("accepted").eqNullSafe(True))
    unsent.select(*rows.columns, POSITION, "error_code").write.parquet(
        dead_letter_path, mode="append"
    )
