"""Send rows to their queues and return each row's reply as columns. Rejections do not fail the job."""

from __future__ import annotations

import secrets
import time
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuecast.operators.runs import iter_key_runs
from queuecast.session import register
from queuecast.sink.channel import Channel, Outcome, Rejection, get_outcomes
from queuecast.sink.connector import Caller, Connector, connect
from queuecast.sink.errors import LookupFailed, NoReply, ServiceError, WriteRefused
from queuecast.sink.messages import BODY, Entry, MessageColumns
from queuecast.sink.options import QueueOptions
from queuecast.sink.sender import Sender

# Fields recorded for each row: send log columns, plus the number of times its request was split.
REPLY_SCHEMA = pa.schema(
    {
        "entry_id": pa.string(),
        "task_id": pa.int64(),
        "attempt": pa.int32(),
        "request_no": pa.int32(),
        "pos": pa.int32(),
        "sent_at": pa.timestamp("us"),
        "duration_ms": pa.float64(),
        "accepted": pa.bool_(),
        "error_code": pa.string(),
        "sender_fault": pa.bool_(),
        "splits": pa.int32(),
    }
)
NO_REPLY = NoReply.code

_REQUEST_STRUCT = pa.struct(
    map(
        REPLY_SCHEMA.field,
        ["task_id", "attempt", "request_no", "sent_at", "duration_ms", "splits"],
    )
)
_OUTCOME_STRUCT = pa.struct(
    map(REPLY_SCHEMA.field, ["accepted", "error_code", "sender_fault"])
)


def send_with_replies(
    rows: DataFrame,
    options: QueueOptions,
    *,
    senders: Sequence[str] = (),
    attempt: int = 0,
    halve_refused: bool = False,
) -> DataFrame:
    """Return ``rows`` with ``body_bytes`` and the ``REPLY_SCHEMA`` columns. The body is null for accepted rows.

    There is no shuffle, and only the replies are returned from Python; the rows are buffered in the JVM. Sending
    is lazy and repeats every time the replies are evaluated, so write the result to a table once and read from that.

    Args:
        senders: Columns that identify a sender. A new request starts whenever their values change.
        attempt: The attempt number to record in the log.
        halve_refused: Recursively split requests rejected as too long in half, down to single entries.
    """
    options.require_queue()
    if options.requests_in_flight > 1:
        raise WriteRefused(
            "Replies are logged in row order, so requestsInFlight must be 1"
        )
    columns = MessageColumns.bind(rows.schema, options)
    register(rows.sparkSession)
    keys = list(senders)
    if columns.queue_name:
        keys = list(dict.fromkeys([columns.queue_name, *keys]))
        rows = rows.sortWithinPartitions(*keys)

    def send(messages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with connect(options) as connector:
            recorder = _ReplyRecordingChannel(connector, attempt, halve_refused)
            current_key, sender = None, None
            for batch in map(pa.RecordBatch.from_struct_array, messages):
                entries = columns.entries(batch)
                for key, start, stop in iter_key_runs(batch, keys):
                    if key != current_key:
                        if sender:
                            sender.finish()
                        queue_options = replace(
                            options,
                            queue_name=dict(key).get(
                                columns.queue_name, options.queue_name
                            ),
                        )
                        current_key, sender = key, Sender(
                            recorder.open(queue_options, Caller(key, attempt)),
                            queue_options,
                        )
                    for entry in entries[start:stop]:
                        sender.add(entry)
                yield from recorder.answered()
            if sender:
                sender.finish()
                yield from recorder.answered()

    send_udf = F.arrow_udf(
        send, from_arrow_schema(REPLY_SCHEMA, prefer_timestamp_ntz=True)
    ).asNondeterministic()
    message = F.struct(*dict.fromkeys([*keys, *columns.names]))
    results = rows.withColumn("_reply", send_udf(message)).select(
        *rows.columns, "_reply.*"
    )
    unaccepted_body = F.when(~F.col("accepted").eqNullSafe(True), F.col(BODY))
    return results.withColumns(
        {"body_bytes": F.octet_length(BODY), BODY: unaccepted_body}
    )


class _ReplyRecordingChannel:
    """Wraps a channel to record replies in row order without reporting rejections to the sender."""

    def __init__(self, connector: Connector, attempt: int, halve_refused: bool):
        self._connector = connector
        self._task = (secrets.randbits(63), attempt)
        self._halve_refused = halve_refused
        self._request_numbers = count()
        self._channel: Channel | LookupFailed | None = None
        self._clear()

    def open(self, options: QueueOptions, caller: Caller) -> _ReplyRecordingChannel:
        """Switch to the next queue. If the lookup fails, that error is recorded for all of the queue's rows."""
        try:
            self._channel = Channel(self._connector, options, caller)
        except LookupFailed as failure:
            self._channel = failure
        return self

    def send(self, entries: list[Entry], splits: int = 0) -> dict[str, Rejection]:
        request_no = next(self._request_numbers)
        sent_at = time.time_ns() // 1000
        start_time = time.perf_counter()
        outcomes = self._outcomes(entries)
        if outcomes is None:
            middle = (len(entries) + 1) // 2
            return self.send(entries[:middle], splits + 1) | self.send(
                entries[middle:], splits + 1
            )
        self._requests.append(
            (
                *self._task,
                request_no,
                sent_at,
                (time.perf_counter() - start_time) * 1000,
                splits,
            )
        )
        self._sizes.append(len(entries))
        self._entry_ids += [entry["Id"] for entry in entries]
        self._entry_outcomes += outcomes
        return {}

    def answered(self) -> Iterator[pa.StructArray]:
        """Yield any replies recorded since the last call and clear the buffer."""
        if not self._requests:
            return
        sizes = np.array(self._sizes)
        request_indices = np.repeat(np.arange(len(sizes)), sizes)
        columns = {
            "entry_id": self._entry_ids,
            "pos": np.arange(len(request_indices))
            - (np.cumsum(sizes) - sizes)[request_indices],
        }
        for structs in (
            pa.array(self._requests, _REQUEST_STRUCT).take(request_indices),
            pa.array(self._entry_outcomes, _OUTCOME_STRUCT),
        ):
            columns |= dict(zip(structs.type.names, structs.flatten()))
        self._clear()
        yield pa.record_batch(columns, schema=REPLY_SCHEMA).to_struct_array()

    def _clear(self) -> None:
        self._requests: list[tuple] = []
        self._sizes: list[int] = []
        self._entry_ids: list[str] = []
        self._entry_outcomes: list[Outcome] = []

    def _outcomes(self, entries: list[Entry]) -> list[Outcome] | None:
        """Send one request and return each entry's outcome, or None if the request should be split in half."""
        if isinstance(self._channel, LookupFailed):
            return get_outcomes(entries, self._channel)
        try:
            return get_outcomes(entries, self._channel.send(entries))
        except (ServiceError, NoReply) as failure:
            if (
                self._halve_refused
                and len(entries) > 1
                and failure.code.endswith("RequestTooLong")
            ):
                return None
            return get_outcomes(entries, failure)
