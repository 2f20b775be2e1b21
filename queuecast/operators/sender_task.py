"""Executor-side logic for the keyed senders in ``senders``: send the rows of each key and yield its receipt."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import compress
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuecast.operators.groups import LAST_SEGMENT
from queuecast.operators.runs import Key, iter_key_runs
from queuecast.session import register
from queuecast.sink.channel import Channel
from queuecast.sink.connector import Caller, Connector, connect
from queuecast.sink.errors import NullInMessage, SendFailure
from queuecast.sink.logged import LoggedChannel, task_id
from queuecast.sink.messages import Entry, MessageColumns, to_string_list
from queuecast.sink.options import QueueOptions
from queuecast.sink.sender import ConcurrentSender, Progress, Sender
from queuecast.sources.tables import SCHEMAS

RECEIPT_SCHEMA = """
    attempt int, queue_url string, rows long, requests long, delivered long, dropped int,
    failure string, error string, null_in string, failed_label long"""

# True for rows to send. Other rows are placeholders that keep their sender in the plan.
WANTED = "_wanted"
# Serialised sender state, emitted instead of a receipt after a non-final segment and read at the start of the next.
HANDOVER = "_handover"
# Send log entries, emitted alongside the receipt when logging is enabled.
LOGGED = "_logged"


@dataclass(frozen=True)
class SenderTask:
    """Configuration shared by all tasks of one send attempt.

    Attributes:
        goes_on: If True, a sender records its first failure and sends its remaining rows. Otherwise it stops there.
        interleaved: Rows of different senders are interleaved, so all senders stay open until the task ends.
        logged_run: If set, senders log every attempted entry, under task ids derived from this run id.
    """

    options: QueueOptions
    columns: MessageColumns
    keys: list[str]
    own_options: list[str]
    schema: StructType
    attempt: int = 0
    goes_on: bool = False
    interleaved: bool = False
    logged_run: str | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        options: QueueOptions,
        senders: Sequence[str],
        option_columns: Sequence[str],
    ) -> SenderTask:
        """Build a task, validating the options and columns before anything is sent."""
        if options.queue_name_column:
            raise ValueError(
                "A sender has one queue; list queue_name in own_options in place of queue_name_column"
            )
        if "queue_name" not in option_columns:
            options.require_queue()
        register(rows.sparkSession)
        keys = list(dict.fromkeys([*senders, *option_columns]))
        schema = StructType(
            [
                *(rows.schema[key] for key in keys),
                *StructType.fromDDL(f"{RECEIPT_SCHEMA}, {HANDOVER} string"),
            ]
        )
        return cls(
            options,
            MessageColumns.bind(rows.schema, options),
            keys,
            list(option_columns),
            schema,
        )

    def with_log(self) -> SenderTask:
        """Return a copy of this task whose senders emit ``LOGGED`` and include their ``task_id`` in their receipt."""
        log_fields = StructType.fromDDL(
            f"task_id long, {LOGGED} array<struct<{SCHEMAS['send_log']}>>"
        )
        return replace(
            self,
            schema=StructType([*self.schema, *log_fields]),
            logged_run=uuid.uuid4().hex,
        )

    def select(
        self, rows: DataFrame, where: Column | None, order: Sequence[str] = ()
    ) -> DataFrame:
        """Select only the columns that senders need, so that no others are read or shuffled."""
        should_send = F.lit(True) if where is None else where
        return rows.select(
            *dict.fromkeys([*self.keys, *order, *self.columns.names]),
            should_send.alias(WANTED),
        )

    def run(self, sorted_rows: DataFrame) -> DataFrame:
        """Send rows that are contiguous per sender, with any handover rows before that sender's messages."""

        def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = to_arrow_schema(self.schema)
            with connect(self.options) as connector, ThreadPoolExecutor(
                self.options.requests_in_flight
            ) as thread_pool:
                for receipts in self._send_partition(batches, connector, thread_pool):
                    if receipts:
                        yield pa.RecordBatch.from_pylist(receipts, schema)

        return sorted_rows.mapInArrow(send, self.schema)

    def _send_partition(
        self,
        batches: Iterable[pa.RecordBatch],
        connector: Connector,
        thread_pool: Executor,
    ) -> Iterator[list[dict]]:
        senders: dict[Key, _KeyedSender] = {}
        for batch in batches:
            if self.interleaved:
                batch = batch.sort_by([(key, "ascending") for key in self.keys])
            entries = self.columns.entries(batch)
            send_mask = (
                batch[WANTED].fill_null(False).to_numpy(zero_copy_only=False).tolist()
            )
            handovers = (
                to_string_list(batch[HANDOVER])
                if HANDOVER in batch.schema.names
                else []
            )
            receipts = []
            for key, start, stop in iter_key_runs(batch, self.keys):
                prior_states = [
                    _Receipt(**json.loads(state_json))
                    for state_json in handovers[start:stop]
                    if state_json
                ]
                if key not in senders:
                    if senders and not self.interleaved:
                        receipts += senders.popitem()[1].finish()
                    senders[key] = self._start(
                        connector,
                        thread_pool,
                        key,
                        prior_states[0] if prior_states else _Receipt(),
                    )
                current_sender = senders[key]
                for prior_state in prior_states:
                    current_sender.take_over(prior_state)
                current_sender.send(
                    list(compress(entries[start:stop], send_mask[start:stop]))
                )
                current_sender.on_last_leg = batch[LAST_SEGMENT][stop - 1].as_py()
            yield receipts + [
                row for sender in senders.values() for row in sender.logged()
            ]
        yield [row for sender in senders.values() for row in sender.finish()]

    def _start(
        self,
        connector: Connector,
        thread_pool: Executor,
        key: Key,
        prior_state: _Receipt,
    ) -> _KeyedSender:
        overrides = {name: value for name, value in key if name in self.own_options}
        options = replace(self.options, **overrides) if overrides else self.options
        caller = Caller(key, self.attempt, prior_state.requests)
        return _KeyedSender(
            connector,
            thread_pool,
            options,
            caller,
            prior_state,
            self.goes_on,
            self.logged_run,
        )


def count_only_handover() -> Column:
    """Aggregate a failed sender's rows into a handover that only adds to its row count."""
    return F.to_json(F.struct(F.count_if(WANTED).alias("rows"))).alias(HANDOVER)


@dataclass
class _Receipt(Progress):
    """A sender's progress and failure state, used as its final receipt and as the handover between segments."""

    queue_url: str | None = None
    rows: int = 0
    dropped: int = 0
    failure: str | None = None
    error: str | None = None
    null_in: str | None = None
    failed_label: int | None = None

    def note(
        self,
        failure: str | None,
        error: str | None,
        null_in: str | None,
        failed_label: int | None,
    ) -> None:
        """Record a failure unless one is already recorded."""
        if not self.failure:
            self.failure, self.error, self.null_in, self.failed_label = (
                failure,
                error,
                null_in,
                failed_label,
            )


class _KeyedSender:
    """Sends one segment for one key and records failures in its receipt. Once stopped, it only counts rows."""

    def __init__(
        self,
        connector: Connector,
        thread_pool: Executor,
        options: QueueOptions,
        caller: Caller,
        prior_state: _Receipt,
        goes_on: bool,
        logged_run: str | None,
    ):
        self.key = caller.sender
        self.on_last_leg = True
        self._attempt = caller.attempt
        self._goes_on = goes_on
        self._receipt = receipt = _Receipt(queue_url=prior_state.queue_url)
        self._sender: Sender | None = None
        self._task_id = logged_run and task_id(logged_run, caller)
        self._log: list[tuple] = []
        if not prior_state.failure or goes_on and prior_state.queue_url:
            with self._noting_failure():
                if logged_run:
                    channel = LoggedChannel(
                        connector,
                        options,
                        caller,
                        prior_state.queue_url,
                        self._task_id,
                        self._log,
                    )
                else:
                    channel = Channel(connector, options, caller, prior_state.queue_url)
                receipt.queue_url = channel.url
                if options.requests_in_flight > 1:
                    self._sender = ConcurrentSender(
                        channel, options, thread_pool, receipt
                    )
                else:
                    self._sender = Sender(channel, options, receipt)
                if goes_on:
                    self._sender.on_failure = self._note

    def take_over(self, prior_state: _Receipt) -> None:
        """Resume from an earlier segment by merging its counters, failure and buffered entries."""
        receipt = self._receipt
        for counter in ("rows", "requests", "delivered", "dropped"):
            setattr(
                receipt,
                counter,
                getattr(receipt, counter) + getattr(prior_state, counter),
            )
        receipt.note(
            prior_state.failure,
            prior_state.error,
            prior_state.null_in,
            prior_state.failed_label,
        )
        if self._has_stopped:
            receipt.dropped += len(prior_state.waiting)
        self._add(prior_state.waiting)

    def send(self, entries: list[Entry | NullInMessage]) -> None:
        self._receipt.rows += len(entries)
        self._add(entries)

    def logged(self) -> list[dict[str, Any]]:
        """Drain the log buffer into one output row, or return an empty list if nothing was logged since the last call."""
        entries, self._log[:] = self._log[:], []
        return [dict(self.key) | {LOGGED: entries}] if entries else []

    def finish(self) -> list[dict[str, Any]]:
        """Return the remaining log entries and the receipt or handover. A handover row sets ``failure`` only if it was fatal."""
        receipt = self._receipt
        if self._sender:
            self._sender.on_failure = self._note
            if self.on_last_leg and not self._has_stopped:
                self._sender.flush()
            self._sender.await_replies()
        if self._has_stopped:
            receipt.dropped, receipt.waiting = (
                receipt.dropped + len(receipt.waiting),
                [],
            )
        if not self.on_last_leg:
            final_row = {
                HANDOVER: json.dumps(vars(receipt)),
                "failure": receipt.failure if self._has_stopped else None,
            }
        else:
            final_row = vars(receipt) | {
                "attempt": self._attempt,
                "task_id": self._task_id,
            }
        return [*self.logged(), dict(self.key) | final_row]

    @property
    def _has_stopped(self) -> bool:
        return self._sender is None or bool(self._receipt.failure) and not self._goes_on

    def _add(self, entries: list[Entry | NullInMessage]) -> None:
        if not self._has_stopped:
            with self._noting_failure():
                for entry in entries:
                    self._sender.add(entry)

    def _note(self, failure: SendFailure) -> None:
        null_location = (
            (failure.part, failure.label)
            if isinstance(failure, NullInMessage)
            else (None, None)
        )
        self._receipt.note(failure.kind, str(failure), *null_location)

    @contextmanager
    def _noting_failure(self) -> Iterator[None]:
        try:
            yield
        except SendFailure as failure:
            self._note(failure)
