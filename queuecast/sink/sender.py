"""Senders that batch an ordered stream of messages into requests, failing fast by default."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from concurrent.futures import Executor, Future
from dataclasses import dataclass, field

from queuecast.sink.channel import Channel, Rejection
from queuecast.sink.errors import MessagesRejected, NullInMessage, SendFailure
from queuecast.sink.messages import Entry, entry_bytes
from queuecast.sink.options import QueueOptions


@dataclass
class Progress:
    """A sender's counters and buffered entries. The buffer holds at most one batch."""

    requests: int = 0
    delivered: int = 0
    waiting: list[Entry] = field(default_factory=list)
    waiting_bytes: int = 0


def stop(failure: SendFailure) -> None:
    """Raise ``failure``. This is the default ``on_failure`` handler."""
    raise failure


class Sender:
    """Buffers entries and sends each batch when it is full. Call ``finish`` to flush the final partial batch.

    Failures are passed to ``on_failure``. If a custom handler returns without raising, sending continues.
    """

    def __init__(
        self, channel: Channel, options: QueueOptions, progress: Progress | None = None
    ):
        self.on_failure: Callable[[SendFailure], None] = stop
        self._channel = channel
        self._batch_size = options.batch_size
        self._max_bytes = options.max_request_bytes
        self.progress = progress or Progress()

    def add(self, entry: Entry | NullInMessage) -> None:
        if isinstance(entry, NullInMessage):
            self.on_failure(entry)
            return
        progress = self.progress
        if self._max_bytes:
            size = entry_bytes(entry)
            if progress.waiting_bytes + size > self._max_bytes:
                self.flush()
            progress.waiting_bytes += size
        progress.waiting.append(entry)
        if len(progress.waiting) >= self._batch_size:
            self.flush()

    def flush(self) -> None:
        """Send the buffered entries, if any."""
        progress = self.progress
        batch, progress.waiting, progress.waiting_bytes = progress.waiting, [], 0
        if not batch:
            return
        progress.requests += 1
        self._send(batch)

    def finish(self) -> None:
        """Flush the final partial batch and wait for all requests to complete."""
        self.flush()
        self.await_replies()

    def await_replies(self, all_but: int = 0) -> None:
        """Block until at most ``all_but`` requests remain in flight."""

    def _send(self, batch: list[Entry]) -> None:
        self._settle(len(batch), lambda: self._channel.send(batch))

    def _settle(
        self, num_entries: int, get_rejections: Callable[[], dict[str, Rejection]]
    ) -> None:
        try:
            rejections = get_rejections()
        except SendFailure as failure:
            self.on_failure(failure)
            return
        self.progress.delivered += num_entries - len(rejections)
        if rejections:
            self.on_failure(
                MessagesRejected(rejection.reason for rejection in rejections.values())
            )


class ConcurrentSender(Sender):
    """Builds new batches while earlier requests are in flight, so the task does not block on each response.

    Requests may arrive out of order, and a failure does not cancel those already in flight.
    """

    def __init__(
        self,
        channel: Channel,
        options: QueueOptions,
        thread_pool: Executor,
        progress: Progress | None = None,
    ):
        super().__init__(channel, options, progress)
        self._threads = thread_pool
        self._most_under_way = options.requests_in_flight
        self._under_way: deque[tuple[int, Future]] = deque()

    def await_replies(self, all_but: int = 0) -> None:
        while len(self._under_way) > all_but:
            num_entries, future = self._under_way.popleft()
            self._settle(num_entries, future.result)

    def _send(self, batch: list[Entry]) -> None:
        self._under_way.append(
            (len(batch), self._threads.submit(self._channel.send, batch))
        )
        self.await_replies(all_but=self._most_under_way - 1)
