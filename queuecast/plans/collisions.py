"""Find messages that a FIFO queue would silently drop through content-based deduplication.

The queue retains a message, drops duplicates of its body until the deduplication interval expires, and then
retains the next one. Whether a message is retained therefore depends on all earlier messages with the same body.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.functions.messages import is_fifo
from queuecast.functions.times import MICROS_PER_SECOND, epoch_micros
from queuecast.operators.chains import find_roots, find_terminal_links
from queuecast.operators.groups import LAST_SEGMENT, SEGMENT, OrderedGroups
from queuecast.session import register
from queuecast.storage.folders import stage

DEDUP_INTERVAL_SECONDS = 300

_CONTENT_KEY = ["queue_name", "digest"]
_TIME_ORDER = ["at", "msg_id"]
_DROPPED_SCHEMA = "msg_id long, queue_name string, kept_msg_id long, gap_micros long"
_NO_NODE = -1


def find_content_collisions(
    outbox: DataFrame, interval_seconds: int = DEDUP_INTERVAL_SECONDS
) -> DataFrame:
    """Return one row per dropped message, with the retained message it duplicates and the time between them.

    Bodies too frequent for one task, such as heartbeats, are split into segments. Each segment is seeded with
    the last message retained before it, so all segments can be processed in parallel.
    """
    if interval_seconds < 1:
        raise ValueError("The deduplication interval must be positive")
    register(outbox.sparkSession)
    interval_micros = interval_seconds * MICROS_PER_SECOND
    messages = outbox.where(F.isnotnull("value") & is_fifo()).select(
        "msg_id",
        "queue_name",
        F.unhex(F.sha2("value", 256)).alias("digest"),
        epoch_micros(F.col("created_at")).alias("at"),
    )
    groups = OrderedGroups(stage(messages.distinct()), _CONTENT_KEY, _TIME_ORDER)
    segments = groups.whole
    if groups.cut is not None:
        seed_messages = _find_last_kept_before_segments(groups.cut, interval_micros)
        segments = segments.unionByName(groups.cut).unionByName(
            seed_messages, allowMissingColumns=True
        )
    return _simulate_deduplication(segments, interval_micros)


def _simulate_deduplication(segments: DataFrame, interval_micros: int) -> DataFrame:
    """Simulate the queue's deduplication within each segment and return the dropped messages.

    Only messages with a duplicate less than one interval away are transferred from the JVM to Python.
    """
    window = Window.partitionBy(*_CONTENT_KEY, SEGMENT).orderBy(_TIME_ORDER)
    candidates = (
        segments.withColumn(
            "follows",
            F.coalesce(
                F.col("at") - F.lag("at").over(window) < interval_micros, F.lit(False)
            ),
        )
        .withColumn(
            "precedes", F.lead("at").over(window) - F.col("at") < interval_micros
        )
        .where(F.col("follows") | F.col("precedes"))
        .sortWithinPartitions(*_CONTENT_KEY, SEGMENT, *_TIME_ORDER)
    )

    def match_to_retained(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retained_id = retained_at = 0
        for batch in batches:
            retained_ids, gaps = [], []
            for msg_id, created_at, has_recent_duplicate in zip(
                *(batch[name].to_pylist() for name in ("msg_id", "at", "follows"))
            ):
                if (
                    not has_recent_duplicate
                    or created_at - retained_at >= interval_micros
                ):
                    retained_id, retained_at = msg_id, created_at
                retained_ids.append(retained_id)
                gaps.append(created_at - retained_at)
            match_columns = {
                "kept_msg_id": pa.array(retained_ids, pa.int64()),
                "gap_micros": pa.array(gaps, pa.int64()),
            }
            yield pa.record_batch(
                {"msg_id": batch["msg_id"], "queue_name": batch["queue_name"]}
                | match_columns
            )

    matched_df = candidates.select("msg_id", "queue_name", "at", "follows").mapInArrow(
        match_to_retained, _DROPPED_SCHEMA
    )
    return matched_df.where(F.col("msg_id") != F.col("kept_msg_id"))


def _find_last_kept_before_segments(
    segments: DataFrame, interval_micros: int
) -> DataFrame:
    """Find the last message retained before each segment except the first, without a sequential scan.

    The queue retains the maximum number of messages spaced at least one interval apart. The count up to any
    message can also be computed backwards, by repeatedly linking to the latest message at least one interval
    earlier. These parent links form a forest whose depths can be computed in a few passes, and the earliest
    message at each depth is the retained one. A link that crosses a segment boundary always points into the
    tail of another segment, so only the tails are needed.
    """
    tails = stage(
        _get_segment_tails(segments.drop(LAST_SEGMENT), interval_micros).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    arrivals = tails.select(
        *_CONTENT_KEY, *_TIME_ORDER, "node", F.lit(False).alias("is_probe")
    )
    probes = tails.select(
        *_CONTENT_KEY,
        F.col("steps_out_to").alias("at"),
        "node",
        "length",
        F.lit(True).alias("is_probe"),
    )
    timeline = arrivals.unionByName(probes, allowMissingColumns=True)
    parent_links = (
        OrderedGroups(timeline, _CONTENT_KEY, ["at", "is_probe", "node"])
        .with_max_before(
            F.when(~F.col("is_probe"), F.struct(*_TIME_ORDER, "node")), "earlier"
        )
        .where("is_probe")
        .select(
            "node",
            F.coalesce("earlier.node", F.lit(_NO_NODE)).alias("parent"),
            "length",
        )
    )
    tails_with_depth = tails.join(find_roots(parent_links), "node")
    retained_df = tails_with_depth.groupBy(*_CONTENT_KEY, "depth").agg(
        F.min(F.struct(_TIME_ORDER)).alias("kept")
    )
    max_depths = tails_with_depth.groupBy(*_CONTENT_KEY, SEGMENT).agg(
        F.max("depth").alias("depth")
    )
    return max_depths.join(retained_df, [*_CONTENT_KEY, "depth"]).select(
        *_CONTENT_KEY, (F.col(SEGMENT) + 1).alias(SEGMENT), "kept.*"
    )


def _get_segment_tails(segments: DataFrame, interval_micros: int) -> DataFrame:
    """Return the messages in each segment's last interval, plus the one immediately before them.

    For each message, ``length`` is the number of parent links followed to leave the segment. The last of those
    links points to the latest message at or before the ``steps_out_to`` timestamp.
    """

    def extract_tail(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by([(name, "ascending") for name in _TIME_ORDER])
        timestamps = segment["at"].to_numpy()
        parents = (
            np.searchsorted(timestamps, timestamps - interval_micros, side="right") - 1
        )
        roots, lengths = find_terminal_links(
            parents, np.ones(len(timestamps), np.int32)
        )
        annotated = segment.append_column("length", pa.array(lengths)).append_column(
            "steps_out_to", pa.array(timestamps[roots] - interval_micros)
        )
        return annotated[max(parents[-1], 0) :]

    schema = StructType(
        [
            *segments.schema.toNullable(),
            *StructType.fromDDL("length int, steps_out_to long"),
        ]
    )
    return segments.groupBy(*_CONTENT_KEY, SEGMENT).applyInArrow(extract_tail, schema)
