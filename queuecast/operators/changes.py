"""Detect and publish changes in a feed of record revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.bodies import row_to_json_body
from queuecast.operators.publish import publish
from queuecast.sink.messages import BODY
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import passing_stages, stage
from queuecast.storage.tables import DELETED, KeyedTable


def detect_changes(
    feed: DataFrame, published: DataFrame, watched: Sequence[str]
) -> DataFrame:
    """Compare each record's latest revision in ``feed`` with its last ``published`` state.

    Returns ``record_id``, ``action``, ``revision`` and the ``watched`` columns of the records that were
    ``created``, ``updated`` in a watched column, or ``deleted``.
    """
    latest_revision = F.max_by(
        F.struct("revision", "change_kind", *watched), "revision"
    ).alias("newest")
    current = (
        feed.groupBy("record_id").agg(latest_revision).select("record_id", "newest.*")
    )
    previous = published.select("record_id", F.struct(*watched).alias("before"))
    is_active = F.col("change_kind") != "delete"
    was_published = F.isnotnull("before")
    action = (
        F.when(is_active & ~was_published, "created")
        .when(is_active & (F.struct(*watched) != F.col("before")), "updated")
        .when(~is_active & was_published, "deleted")
    )
    joined = current.join(previous, "record_id", "left")
    return joined.select(
        "record_id", action.alias("action"), "revision", *watched
    ).where(F.isnotnull("action"))


def published_state(
    feed: DataFrame, watched: Sequence[str], state_path: str
) -> KeyedTable:
    """Return the state table holding the last published ``watched`` values of each active record."""
    return KeyedTable(
        feed.sparkSession,
        state_path,
        feed.select("record_id", *watched).schema,
        ["record_id"],
    )


@passing_stages()
def publish_changes(
    feed: DataFrame, watched: Sequence[str], options: QueueOptions, state_path: str
) -> None:
    """Publish one JSON message per changed record, then upsert the changes into the state table at ``state_path``.

    State is updated only after all messages are sent, so an interrupted run is replayed (at-least-once delivery).
    """
    state = published_state(feed, watched, state_path)
    changes = stage(detect_changes(feed, state.read(), watched))
    publish(changes.select(row_to_json_body(changes).alias(BODY)), options)
    state.upsert(changes.withColumn(DELETED, F.col("action") == "deleted"))
