"""Preserve FIFO order under throttling and rejections: send a message only after its predecessors are accepted.

A queue accepts or rejects each entry of a request independently, so a message could overtake a rejected one from the
same group and request. To prevent this, requests are batched across groups, with at most one message per group.
"""

from __future__ import annotations

import time
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from queuecast.functions.messages import stable_dedup_id
from queuecast.operators.groups import LAST_SEGMENT, SEGMENT, OrderedGroups
from queuecast.operators.joins import lookup_join
from queuecast.operators.runs import Key, iter_key_runs
from queuecast.operators.sizes import get_num_sender_tasks
from queuecast.session import register
from queuecast.sink.channel import Channel, Outcome, backoff_seconds, get_outcomes
from queuecast.sink.connector import Caller, Connector, connect
from queuecast.sink.errors import (
    LookupFailed,
    NoReply,
    NullInMessage,
    ServiceError,
    WriteRefused,
)
from queuecast.sink.messages import (
    ATTRIBUTES,
    GROUP,
    LABEL_SEPARATOR,
    Entry,
    MessageColumns,
    entry_bytes,
    random_ids,
    to_string_list,
)
from queuecast.sink.options import QueueOptions
from queuecast.storage.folders import passing_stages, stage, stage_measuring
from queuecast.storage.tables import COMMIT_NO, CommitTable

DELIVERED = "delivered"
REJECTED = "rejected"
HELD = "held"
NULL_IN_MESSAGE = "NullInMessage"

_VERDICT_SCHEMA = pa.schema(
    {
        "state": pa.string(),
        "blocked_by": pa.int64(),
        "error_code": pa.string(),
        "for_good": pa.bool_(),
    }
)
_PREVIOUS_ERROR = "_earlier_error"
_DEDUP_ID = "_dedup_id"


class HoldBackPublisher:
    """Publishes to FIFO queues, persisting undelivered messages between runs in the table at ``path``.

    If a message is throttled or its reply is lost, it is retried with the same deduplication id before its
    group continues. A rejected message blocks the rest of its group, but no other group.

    Args:
        schema: The schema of the rows to publish. Undelivered rows are stored with all their columns.
        order: The sort columns within each queue and ``group_id``; ``id_column`` breaks ties.
        id_column: An integer column that identifies a message. Rows with the same id are deduplicated.
        max_offers: The maximum number of send attempts before a message is marked rejected until the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order: Sequence[str],
        id_column: str = "msg_id",
        max_offers: int = 10,
    ):
        self._table = CommitTable(
            spark, path, StructType([*schema, *from_arrow_schema(_VERDICT_SCHEMA)])
        )
        self._columns = schema.names
        self._order = list(dict.fromkeys([*order, id_column]))
        self._id = id_column
        self._max_offers = max_offers

    def waiting(self) -> DataFrame:
        """Return the rows that the last run did not deliver, with their ``state``.

        A ``rejected`` row has an ``error_code``, and ``for_good`` is true if the failure is permanent. A ``held``
        row was never sent, and ``blocked_by`` is the id of the rejected message blocking it.
        """
        return self._table.read([self._table.last_commit()]).drop(COMMIT_NO)

    @passing_stages()
    def publish(
        self,
        rows: DataFrame,
        options: QueueOptions,
        discarded_ids: DataFrame | None = None,
        with_attributes: bool = True,
    ) -> None:
        """Send ``rows`` together with pending messages from earlier runs, and store any that remain undelivered.

        A permanently rejected message is not retried, and keeps blocking its group, until a row with the same id
        replaces it or its id is in ``discarded_ids``. An interrupted run commits nothing and can be rerun.

        Args:
            with_attributes: Whether to send ``msg_attributes``, if the rows have them.
        """
        options.require_queue()
        if GROUP not in self._columns or options.optional_group_column:
            raise WriteRefused(f"Messages are held back by their column {GROUP}")
        register(rows.sparkSession)
        messages = self._with_waiting(
            rows.select(self._columns), discarded_ids
        ).withColumn(_DEDUP_ID, stable_dedup_id(self._id))
        send_options = replace(
            options,
            label_column=self._id,
            dedup_id_column=options.dedup_id_column or _DEDUP_ID,
        )
        keys = [name for name in (options.queue_name_column, GROUP) if name]
        columns = MessageColumns.bind(
            (messages if with_attributes else messages.drop(ATTRIBUTES)).schema,
            send_options,
        )
        undelivered = self._send_legs(
            OrderedGroups(messages, keys, self._order, drop_copies=True),
            send_options,
            columns,
        )
        self._table.commit(
            reduce(
                DataFrame.union,
                (df.select(self._table.schema.names) for df in undelivered),
            )
        )

    def _with_waiting(
        self, rows: DataFrame, discarded_ids: DataFrame | None
    ) -> DataFrame:
        pending = self.waiting().join(rows, self._id, "left_anti")
        if discarded_ids is not None:
            pending = pending.join(discarded_ids, self._id, "left_anti")
        previous_error = F.when(F.col("for_good"), F.col("error_code")).alias(
            _PREVIOUS_ERROR
        )
        return pending.select(*self._columns, previous_error).unionByName(
            rows, allowMissingColumns=True
        )

    def _send_legs(
        self, groups: OrderedGroups, options: QueueOptions, columns: MessageColumns
    ) -> Iterator[DataFrame]:
        """Send segments in order and yield the undelivered rows. Later segments of a blocked group never reach a sender."""
        blocks_later_segments = (F.col("state") == REJECTED) & ~F.col(LAST_SEGMENT)
        blockers, total_blocked = None, 0
        for segment in range(groups.leg_count):
            rows = (
                groups.leg(segment)
                if blockers is None
                else lookup_join(
                    groups.leg(segment), blockers, groups.keys, "left_anti"
                )
            )
            partitioned = rows.repartition(
                groups.tasks_for_leg(segment, get_num_sender_tasks(rows)), *groups.keys
            )
            sorted_rows = partitioned.dropDuplicates(
                [*groups.keys, *groups.order]
            ).sortWithinPartitions(*groups.keys, *groups.order)
            results = _send_in_order(
                sorted_rows, options, columns, groups.keys, self._max_offers
            )
            undelivered, num_blocked = stage_measuring(
                results,
                F.count_if(blocks_later_segments),
                keep=F.col("state") != DELIVERED,
            )
            yield undelivered
            if num_blocked:
                new_blockers = undelivered.where(blocks_later_segments).select(
                    *groups.keys, self._id, SEGMENT
                )
                new_blockers = new_blockers.toDF(
                    *groups.keys, "blocked_by", "_blocked_in"
                )
                blockers = stage(
                    new_blockers if blockers is None else blockers.union(new_blockers)
                )
                total_blocked = total_blocked + num_blocked
                if total_blocked == groups.large.count:
                    break
        if blockers is not None:
            held_rows = lookup_join(groups.cut, blockers, groups.keys, "inner").where(
                F.col(SEGMENT) > F.col("_blocked_in")
            )
            yield held_rows.withColumns(
                {
                    "state": F.lit(HELD),
                    "error_code": F.lit(None),
                    "for_good": F.lit(None),
                }
            )


def _send_in_order(
    sorted_rows: DataFrame,
    options: QueueOptions,
    columns: MessageColumns,
    keys: list[str],
    max_offers: int,
) -> DataFrame:
    """Send rows already sorted by group and add delivery status columns. Only the status is returned from Python."""

    def send(messages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with connect(options) as connector:
            sender = _GroupSender(connector, options, columns, keys, max_offers)
            for batch in map(pa.RecordBatch.from_struct_array, messages):
                yield pa.array(sender.send(batch), pa.struct(_VERDICT_SCHEMA))

    send_udf = F.arrow_udf(
        send, from_arrow_schema(_VERDICT_SCHEMA)
    ).asNondeterministic()
    results = sorted_rows.withColumn(
        "_verdict", send_udf(F.struct(*columns.names, _PREVIOUS_ERROR))
    )
    return results.select(*sorted_rows.columns, "_verdict.*")


@dataclass
class _GroupCursor:
    """Tracks one group within an Arrow batch: ``row`` is the next index to send and ``halt`` is the exclusive end.

    Once the cursor reaches ``halt``, ``failure`` is the reason ``row`` cannot be sent, or None if no rows remain.
    """

    row: int
    halt: int
    failure: Outcome | None = None
    offers: int = 0


class _GroupSender:
    """Sends a task's sorted rows one Arrow batch at a time. Only the last blocked group is tracked across batches."""

    def __init__(
        self,
        connector: Connector,
        options: QueueOptions,
        columns: MessageColumns,
        keys: list[str],
        max_offers: int,
    ):
        self._connector = connector
        self._options = replace(options, throttle_retries=0)
        self._columns = columns
        self._keys = keys
        self._max_offers = max_offers
        self._blocked: dict[Key, int] = {}
        self._channel: dict[str | None, Channel | LookupFailed] = {}

    def send(self, batch: pa.RecordBatch) -> list[tuple]:
        """Send a batch and return the delivery status of each row."""
        entries = self._columns.entries(batch)
        ids = batch[self._columns.label]
        error_codes = [
            code or (NULL_IN_MESSAGE if isinstance(entry, NullInMessage) else None)
            for entry, code in zip(entries, to_string_list(batch[_PREVIOUS_ERROR]))
        ]
        runs = list(iter_key_runs(batch, self._keys))
        cursors = {}
        cursors_by_queue = defaultdict(list)
        for key, start, stop in runs:
            if key not in self._blocked:
                sendable_end = next(
                    (row for row in range(start, stop) if error_codes[row]), stop
                )
                cursors[key] = _GroupCursor(
                    start,
                    sendable_end,
                    (
                        Outcome(False, error_codes[sendable_end], True)
                        if sendable_end < stop
                        else None
                    ),
                )
                cursors_by_queue[
                    dict(key).get(self._columns.queue_name, self._options.queue_name)
                ].append(cursors[key])
        for queue_name, queue_cursors in cursors_by_queue.items():
            self._drain(queue_name, queue_cursors, entries)

        statuses = []
        for key, start, stop in runs:
            if cursor := cursors.get(key):
                statuses += [(DELIVERED, None, None, None)] * (cursor.row - start)
                if not cursor.failure:
                    continue
                statuses.append(
                    (
                        REJECTED,
                        None,
                        cursor.failure.error_code,
                        bool(cursor.failure.sender_fault),
                    )
                )
                self._blocked = {key: ids[cursor.row].as_py()}
            statuses += [(HELD, self._blocked[key], None, None)] * (
                stop - len(statuses)
            )
        return statuses

    def _drain(
        self, queue_name: str | None, cursors: list[_GroupCursor], entries: list[Entry]
    ) -> None:
        """Send until every group finishes or fails. The largest start first, so smaller ones can fill their requests."""
        active = deque(
            sorted(
                (cursor for cursor in cursors if cursor.row < cursor.halt),
                key=lambda cursor: cursor.row - cursor.halt,
            )
        )
        while active:
            request = self._next_request(active, entries)
            # Skip backoff on the first retry, since a round trip has already elapsed.
            if (failed_attempts := max(cursor.offers for cursor in request)) > 1:
                time.sleep(backoff_seconds(failed_attempts - 2))
            request_entries = [
                (
                    _with_new_id(entries[cursor.row])
                    if cursor.offers
                    else entries[cursor.row]
                )
                for cursor in request
            ]
            channel = self._open(queue_name)
            for cursor, outcome in zip(request, _outcomes(channel, request_entries)):
                cursor.row, cursor.offers = (
                    (cursor.row + 1, 0)
                    if outcome.accepted
                    else (cursor.row, cursor.offers + 1)
                )
                if (
                    outcome.sender_fault
                    or cursor.offers >= self._max_offers
                    or isinstance(channel, LookupFailed)
                ):
                    cursor.halt, cursor.failure = cursor.row, outcome
            active.extendleft(
                cursor for cursor in reversed(request) if cursor.row < cursor.halt
            )

    def _next_request(
        self, active: deque[_GroupCursor], entries: list[Entry]
    ) -> list[_GroupCursor]:
        request = []
        remaining_bytes = self._options.max_request_bytes
        while active and len(request) < self._options.batch_size:
            if remaining_bytes is not None:
                remaining_bytes -= entry_bytes(entries[active[0].row])
                if remaining_bytes < 0 and request:
                    break
            request.append(active.popleft())
        return request

    def _open(self, queue_name: str | None) -> Channel | LookupFailed:
        """Return the queue's channel or lookup error. Rows are sorted by queue, so only the latest is cached."""
        if queue_name not in self._channel:
            try:
                channel = Channel(
                    self._connector,
                    replace(self._options, queue_name=queue_name),
                    Caller(),
                )
            except LookupFailed as failure:
                channel = failure
            self._channel = {queue_name: channel}
        return self._channel[queue_name]


def _outcomes(channel: Channel | LookupFailed, entries: list[Entry]) -> list[Outcome]:
    """Send one request. If it fails with a sender fault, retry its entries individually to isolate the invalid one."""
    if isinstance(channel, LookupFailed):
        return [Outcome(False, channel.code, sender_fault=False)] * len(entries)
    try:
        return get_outcomes(entries, channel.send(entries))
    except (ServiceError, NoReply) as failure:
        if (
            isinstance(failure, ServiceError)
            and failure.sender_fault
            and len(entries) > 1
        ):
            return [
                outcome for entry in entries for outcome in _outcomes(channel, [entry])
            ]
        return get_outcomes(entries, failure)


def _with_new_id(entry: Entry) -> Entry:
    _, separator, label = entry["Id"].partition(LABEL_SEPARATOR)
    return entry | {"Id": random_ids(1)[0] + separator + label}
