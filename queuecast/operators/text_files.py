"""Publish lines from text files as raw messages or tagged events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.messages import build_attribute_map
from queuecast.operators.publish import publish, repartition_for_send
from queuecast.sink.messages import ATTRIBUTES
from queuecast.sink.options import QueueOptions
from queuecast.sources.text import read_lines

DEFAULT_EVENT_TYPE = "dummy"


def publish_lines(
    spark: SparkSession, path: str, options: QueueOptions, tasks: int | None = None
) -> None:
    """Send each line of the text files at ``path`` as one message, including empty and duplicate lines.

    Line order is preserved within each input split, unless ``tasks`` is set to repartition the lines.
    """
    publish(repartition_for_send(read_lines(spark, path), tasks), options)


def publish_line_events(
    spark: SparkSession,
    path: str,
    options: QueueOptions,
    event_type: str = DEFAULT_EVENT_TYPE,
    tasks: int | None = None,
) -> str:
    """Like ``publish_lines``, but add the same event attributes to every message and return the run's event ID."""
    event_id = str(uuid.uuid4())
    publish(
        with_envelope(
            repartition_for_send(read_lines(spark, path), tasks), event_type, event_id
        ),
        options,
    )
    return event_id


def with_envelope(df: DataFrame, event_type: str, event_id: str) -> DataFrame:
    """Set the ``eventType`` and ``eventId`` message attributes on every row.

    The ID is a literal in the query plan, so it is stable across task retries and lets consumers distinguish runs.
    """
    return df.withColumn(
        ATTRIBUTES,
        build_attribute_map(eventType=F.lit(event_type), eventId=F.lit(event_id)),
    )
