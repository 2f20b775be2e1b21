"""Publish one digest per window and event type instead of one message per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from queuecast.functions.bodies import row_to_json_body
from queuecast.sink.messages import BODY
from queuecast.sink.options import QueueOptions
from queuecast.streaming.publish import update_writer

DIGEST_SCHEMA = "window_start timestamp_ntz, event_type string, event_count long, first_ts timestamp_ntz, last_ts timestamp_ntz"


def digest_writer(
    events_df: DataFrame,
    options: QueueOptions,
    checkpoint_path: str,
    window: str = "1 hour",
) -> DataStreamWriter:
    """Send a JSON digest (``DIGEST_SCHEMA``) per window and ``event_type`` whenever a batch creates or updates it.

    There is no watermark, so late events are never dropped. State is one small row per window and event type,
    and each task pre-aggregates its events before the shuffle. For a given window and event type, the digest
    with the highest count is the latest.
    """
    digests_df = (
        events_df.where(F.isnotnull("ts"))
        .groupBy(F.window("ts", window).alias("window"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "event_type",
            "event_count",
            "first_ts",
            "last_ts",
        )
    )
    return update_writer(
        digests_df.select(row_to_json_body(digests_df).alias(BODY)),
        options,
        checkpoint_path,
    )
