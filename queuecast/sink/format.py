"""The ``sqs`` data source for ``df.write`` and ``df.writeStream``.

Each partition is sent independently. A send error fails the task, and Spark retries it from the first row.
Sent messages are not rolled back, so delivery is at-least-once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from queuecast.sink.channel import Channel
from queuecast.sink.connector import Caller, Connector, connect
from queuecast.sink.errors import NullInMessage
from queuecast.sink.messages import MessageColumns, to_string_list
from queuecast.sink.options import DEFAULT_SERVICE, QueueOptions, require_append
from queuecast.sink.sender import ConcurrentSender, Sender

FORMAT = "sqs"

log = logging.getLogger(__name__)


@dataclass
class TaskReceipt(WriterCommitMessage):
    """Commit message returned by a task after all its rows are sent."""

    partition_id: int
    task_id: int
    requests: int
    delivered: int


class QueueDataSource(DataSource):
    """Write-only data source that publishes each row as one queue message."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "value string"

    def writer(self, schema: StructType, overwrite: bool) -> QueueWriter:
        return QueueWriter(*self._checked(schema, overwrite))

    def streamWriter(self, schema: StructType, overwrite: bool) -> QueueStreamWriter:
        return QueueStreamWriter(*self._checked(schema, overwrite))

    def _checked(
        self, schema: StructType, overwrite: bool
    ) -> tuple[QueueOptions, MessageColumns]:
        require_append("overwrite" if overwrite else "append")
        options = QueueOptions.parse(self.options)
        options.require_queue()
        if options.service != DEFAULT_SERVICE:
            log.warning(
                "Option service=%s has no effect: messages go to the queue",
                options.service,
            )
        return options, MessageColumns.bind(schema, options)


@dataclass
class _PartitionWriter:
    options: QueueOptions
    columns: MessageColumns

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskReceipt:
        task_context = TaskContext.get()
        senders = send_partition(
            iterator,
            self.options,
            self.columns,
            Caller(attempt=task_context.attemptNumber()),
        )
        return TaskReceipt(
            partition_id=task_context.partitionId(),
            task_id=task_context.taskAttemptId(),
            requests=sum(sender.progress.requests for sender in senders),
            delivered=sum(sender.progress.delivered for sender in senders),
        )


class QueueWriter(_PartitionWriter, DataSourceArrowWriter):
    """Batch writer. Commit and abort are no-ops because sent messages are immediately visible."""


class QueueStreamWriter(_PartitionWriter, DataSourceStreamArrowWriter):
    """Micro-batch writer. Spark commits a batch to the checkpoint only after all its tasks have succeeded."""


def send_partition(
    batches: Iterable[pa.RecordBatch],
    options: QueueOptions,
    columns: MessageColumns,
    caller: Caller,
    channel_factory: Callable[[Connector, QueueOptions, Caller], Channel] = Channel,
) -> list[Sender]:
    """Send the rows of one partition in order, using one sender per destination queue.

    A fixed queue name is resolved before the first row, so even an empty write detects an invalid name.
    """
    with connect(options) as connector, ThreadPoolExecutor(
        options.requests_in_flight
    ) as thread_pool:
        senders: dict[str, Sender] = {}

        def create_sender(queue_name: str) -> Sender:
            queue_options = replace(options, queue_name=queue_name)
            channel = channel_factory(connector, queue_options, caller)
            is_concurrent = options.requests_in_flight > 1
            senders[queue_name] = (
                ConcurrentSender(channel, queue_options, thread_pool)
                if is_concurrent
                else Sender(channel, queue_options)
            )
            return senders[queue_name]

        if columns.queue_name is None:
            sender = create_sender(options.queue_name)
            for batch in batches:
                for entry in columns.entries(batch):
                    sender.add(entry)
        else:
            for batch in batches:
                for queue_name, entry in zip(
                    to_string_list(batch.column(columns.queue_name)),
                    columns.entries(batch),
                ):
                    if isinstance(entry, NullInMessage):
                        raise entry
                    (senders.get(queue_name) or create_sender(queue_name)).add(entry)
        for sender in senders.values():
            sender.finish()
        return list(senders.values())
