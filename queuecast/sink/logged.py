"""A channel that logs every entry it sends, along with the outcome."""

from __future__ import annotations

import hashlib
import time
from itertools import count

from queuecast.sink.channel import Channel, Rejection, get_outcomes
from queuecast.sink.connector import Caller, Connector
from queuecast.sink.errors import NoReply, ServiceError
from queuecast.sink.messages import LABEL_SEPARATOR, Entry, text_bytes
from queuecast.sink.options import QueueOptions


def task_id(run_id: str, caller: Caller) -> int:
    """Return a sender's id in the send log: stable across its tasks and retries, but different for each run."""
    digest = hashlib.blake2b(
        repr((run_id, caller.sender)).encode(), digest_size=8
    ).digest()
    return int.from_bytes(digest, "big") >> 1


class LoggedChannel(Channel):
    """Appends one send log row per entry to ``log_rows``, using the entry's label as ``msg_id``."""

    def __init__(
        self,
        connector: Connector,
        options: QueueOptions,
        caller: Caller,
        url: str | None,
        sender_id: int,
        log_rows: list[tuple],
    ):
        super().__init__(connector, options, caller, url)
        self._sender = (options.queue_name, sender_id, caller.attempt)
        self._request_numbers = count(caller.first_request_no)
        self._log = log_rows

    def send(self, entries: list[Entry]) -> dict[str, Rejection]:
        sent_at = time.time_ns() // 1000
        start_time = time.perf_counter()
        try:
            result = super().send(entries)
        except (ServiceError, NoReply) as error:
            result = error
        request_key = (*self._sender, next(self._request_numbers))
        timings = (sent_at, (time.perf_counter() - start_time) * 1000)
        for pos, (entry, outcome) in enumerate(
            zip(entries, get_outcomes(entries, result))
        ):
            label = entry["Id"].partition(LABEL_SEPARATOR)[2]
            body_bytes = text_bytes(entry["MessageBody"])
            self._log.append(
                (
                    entry["Id"],
                    int(label) if label else None,
                    *request_key,
                    pos,
                    body_bytes,
                    *timings,
                    *outcome,
                )
            )
        if isinstance(result, Exception):
            raise result
        return result
