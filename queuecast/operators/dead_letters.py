"""Validate rows before publishing and dead-letter those that a queue would reject, so that they cannot fail the job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.messages import (
    MAX_ATTRIBUTES,
    body_bytes,
    first_matching_check,
    has_invalid_character,
    has_null_value,
    is_fifo,
    is_non_empty,
    message_size_bytes,
)
from queuecast.operators.joins import lookup_join
from queuecast.operators.publish import publish
from queuecast.operators.routing import build_queue_catalogue
from queuecast.session import settings
from queuecast.sink.messages import ATTRIBUTES, BODY, GROUP
from queuecast.sink.options import QueueOptions
from queuecast.sources.json_lines import PUBLISHED, parse_messages
from queuecast.storage.folders import passing_stages, stage

VERDICT = "verdict"

# A worker stops reading while it writes a result, so a result larger than the socket buffer can deadlock both ends.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}


def message_checks() -> dict[str, Column]:
    """Return all of the service's rejection conditions, keyed by reason. They need ``queue_name`` and ``max_bytes``."""
    return {
        "null_body": F.isnull(BODY),
        "empty_body": body_bytes() == 0,
        "bad_character": has_invalid_character(),
        "null_attribute": F.isnull(ATTRIBUTES) | has_null_value(),
        "too_many_attributes": F.size(ATTRIBUTES) > MAX_ATTRIBUTES,
        "missing_group": is_fifo() & ~is_non_empty(GROUP),
        "too_large": message_size_bytes() > F.col("max_bytes"),
    }


def body_checks() -> dict[str, Column]:
    """Return the rejection conditions for body-only messages."""
    return {
        "no_body": ~is_non_empty(BODY),
        "too_large": body_bytes() > F.col("max_bytes"),
    }


def with_verdict(
    rows: DataFrame,
    queues: DataFrame,
    region: str,
    account: str,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Add a ``verdict`` column: ``unknown_queue``, the first matching check or ``published``, in order of precedence.

    Each row's queue is looked up by ``queue_name`` within ``region`` and ``account``.
    """
    available_queues = build_queue_catalogue(queues).where(
        (F.col("region") == region) & (F.col("account") == account)
    )
    verdict = first_matching_check(
        {"unknown_queue": F.isnull("max_bytes"), **checks}, PUBLISHED
    )
    rows_with_limits = lookup_join(
        rows, available_queues.select("queue_name", "max_bytes"), ["queue_name"]
    )
    return rows_with_limits.select(*rows.columns, verdict.alias(VERDICT))


def split_by_verdict(checked_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``checked_rows`` into valid rows to publish and dead letters."""
    is_valid = F.col(VERDICT) == PUBLISHED
    return checked_rows.where(is_valid), checked_rows.where(~is_valid)


def publish_or_dead_letter(
    checked_rows: DataFrame, options: QueueOptions, dead_letter_path: str
) -> None:
    """Append rejected rows, with all columns, to the dead-letter table and publish the rest to their ``queue_name``.

    The message group is set only for FIFO queues.
    """
    valid, dead_letters = split_by_verdict(checked_rows)
    dead_letters.write.parquet(dead_letter_path, mode="append")
    messages = valid.withColumn(GROUP, F.when(is_fifo(), F.col(GROUP)))
    publish(
        messages,
        replace(options, queue_name_column="queue_name", optional_group_column=GROUP),
    )


@passing_stages()
def publish_spooled(
    lines: DataFrame, column: str, options: QueueOptions, quarantine_path: str
) -> None:
    """Publish valid JSON Lines records and append invalid lines, unchanged, to the quarantine table."""
    parsed = parse_messages(lines, column)
    # Parsing is expensive, so stage the result to run it only once. Valid lines no longer need their raw text.
    with settings(lines.sparkSession, _SMALL_BATCH_CONF):
        checked_rows = stage(
            parsed.withColumn(
                column, F.when(F.col(VERDICT) != PUBLISHED, F.col(column))
            )
        )
    valid, invalid = split_by_verdict(checked_rows)
    invalid.select(*lines.columns, VERDICT).write.parquet(
        quarantine_path, mode="append"
    )
    publish(valid, replace(options, optional_group_column=GROUP))
