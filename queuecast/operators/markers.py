"""Send an end-of-load marker message so consumers can distinguish a complete publish from a partial one."""

from __future__ import annotations

import threading
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuecast.functions.messages import build_attribute_map, stable_dedup_id
from queuecast.operators.publish import select_message_columns, publish
from queuecast.session import register
from queuecast.sink.channel import Channel, Rejection
from queuecast.sink.connector import Caller, Connector
from queuecast.sink.format import send_partition
from queuecast.sink.messages import ATTRIBUTES, BODY, GROUP, Entry, MessageColumns
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import passing_stages, stage

#: The attribute set only on markers. Its value is the load id.
MARKER_ATTRIBUTE = "closesLoad"
#: The attributes consumers use to match a message to its load and detect duplicates.
LOAD_ATTRIBUTE, ROW_ATTRIBUTE = "load", "loadRow"
#: The schema of a marker's JSON body.
MARKER_SCHEMA = "accepted long, rejected long, checksum long"
CHECKSUM_MODULUS = 2**32

_TOTALS_SCHEMA = pa.schema(
    {
        "queue_name": pa.string(),
        "accepted": pa.int64(),
        "rejected": pa.int64(),
        "checksum": pa.int64(),
    }
)


def with_load_attributes(rows: DataFrame, load_id: str, id_column: str) -> DataFrame:
    """Add the load id and row id message attributes required by ``audits.loads``. Row ids must be unique."""
    attributes = build_attribute_map(
        **{LOAD_ATTRIBUTE: F.lit(load_id), ROW_ATTRIBUTE: id_column}
    )
    if ATTRIBUTES in rows.columns:
        attributes = F.map_concat(
            F.map_filter(
                ATTRIBUTES, lambda name, _: ~name.isin(LOAD_ATTRIBUTE, ROW_ATTRIBUTE)
            ),
            attributes,
        )
    return rows.withColumn(ATTRIBUTES, attributes)


@passing_stages()
def publish_with_marker(
    rows: DataFrame, options: QueueOptions, load_id: str | None = None
) -> DataFrame:
    """Publish ``rows`` from all partitions in parallel, then send one marker per queue and return the per-queue totals.

    A marker contains the ``accepted`` and ``rejected`` message counts, based on the queue's replies, and an
    order-independent ``checksum``: the sum of the CRC-32 of the accepted bodies modulo 2^32.

    Rejected messages do not fail the job. Any other error fails its task as in a plain write; if the task exhausts its
    retries, this raises and no markers are sent. A marker counts each row once, so consumers must drop duplicates from
    task retries before reconciling. Only one row of totals per task and queue is shuffled.

    Args:
        load_id: Defaults to a new UUID. If the messages have groups, it is also the marker's group id.
    """
    messages = select_message_columns(rows, options)
    columns = MessageColumns.bind(messages.schema, options)
    register(rows.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        channels: list[_CountingChannel] = []

        def open_channel(*args) -> Channel:
            channels.append(_CountingChannel(*args))
            return channels[-1]

        send_partition(
            batches,
            options,
            columns,
            Caller(attempt=TaskContext.get().attemptNumber()),
            open_channel,
        )
        yield pa.RecordBatch.from_pylist(
            [channel.tally for channel in channels], _TOTALS_SCHEMA
        )

    # Materialize the task totals so that losing an executor cannot resend data after a marker.
    task_totals = stage(messages.mapInArrow(send, from_arrow_schema(_TOTALS_SCHEMA)))
    if not columns.queue_name:
        task_totals = task_totals.union(
            rows.sparkSession.range(1).select(
                F.lit(options.queue_name), "id", "id", "id"
            )
        )
    totals = task_totals.groupBy("queue_name").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        (F.sum("checksum") % CHECKSUM_MODULUS).alias("checksum"),
    )
    totals = stage(totals, lasting=True)
    _send_markers(
        totals,
        options,
        load_id or str(uuid.uuid4()),
        grouped=bool(columns.group or columns.optional_group),
    )
    return totals


def _send_markers(
    totals: DataFrame, options: QueueOptions, load_id: str, grouped: bool
) -> None:
    markers = totals.select(
        "queue_name",
        F.to_json(F.struct("accepted", "rejected", "checksum")).alias(BODY),
        build_attribute_map(**{MARKER_ATTRIBUTE: F.lit(load_id)}).alias(ATTRIBUTES),
    )
    if grouped:
        markers = markers.withColumns(
            {GROUP: F.lit(load_id), "dedup_id": stable_dedup_id(F.lit(load_id))}
        )
    column_options = {
        "queue_name_column": "queue_name",
        "dedup_id_column": "dedup_id" if grouped else None,
    }
    publish(
        markers,
        replace(
            options, **column_options, optional_group_column=None, label_column=None
        ),
    )


class _CountingChannel(Channel):
    """Counts one queue's accepted and rejected messages without reporting rejections to the sender."""

    def __init__(self, connector: Connector, options: QueueOptions, caller: Caller):
        super().__init__(connector, options, caller)
        self.tally = {
            "queue_name": options.queue_name,
            "accepted": 0,
            "rejected": 0,
            "checksum": 0,
        }
        self._counting = threading.Lock()

    def send(self, entries: list[Entry]) -> dict[str, Rejection]:
        rejections = super().send(entries)
        checksums = [
            zlib.crc32(entry["MessageBody"].encode())
            for entry in entries
            if entry["Id"] not in rejections
        ]
        with self._counting:
            self.tally["accepted"] += len(checksums)
            self.tally["rejected"] += len(entries) - len(checksums)
            self.tally["checksum"] = (
                self.tally["checksum"] + sum(checksums)
            ) % CHECKSUM_MODULUS
        return {}
