"""Executor side of the simulated queue: fake clients that record every call and respond deterministically.

They use the service SDK's request and response formats, so a simulated run exercises the same code as a live write.
"""

from __future__ import annotations

import json
import re
import threading
import time
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

import pyarrow.parquet as pq

from queuecast.rehearsal.journal import Journal
from queuecast.sink.connector import Caller
from queuecast.sink.messages import LABEL_SEPARATOR, Entry, entry_bytes, text_bytes
from queuecast.storage.folders import get_arrow_filesystem

OWN_ACCOUNT = "000000000001"

_URL_PREFIX = "rehearsal://"
_BEFORE_TAKING, _AFTER_TAKING = 0, 1
_THROTTLED = ("Throttled", "slow down", False)
_INVALID_CHARACTER = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


@dataclass(frozen=True)
class Behaviour:
    """Response and fault injection settings for the simulated queue.

    By default, every queue exists and accepts all messages.

    Attributes:
        queues: The only queues that exist, as (name, region, owner account, queue ID).
        catalogue: URI of a Parquet table of queues, read by each task. Overrides ``queues``.
        unreachable: Names of queues whose lookup fails with a connection error.
        max_body_bytes: Reject individual messages whose body exceeds this size.
        checks_content: Reject empty bodies and control characters other than tab, LF and CR.
        max_request_bytes: Reject the entire request if it exceeds this size.
        outage_request_no: Reject the request with this number on each sender's first attempt.
        lost_reply_request_no: Accept each sender's request with this number, then drop the connection.
        dropped_connection_modulus: Drop the connection based on a request's total body size in bytes modulo this
            value: before the request is processed if the remainder is 0, and after if it is 1.
        throttled_request_every: Throttle all entries in every nth request.
        throttled_attempts_modulus: Throttle a message for its first k attempts, where k is its body size in
            bytes modulo this value.
        throttled_once_modulus: Throttle the first send of a message whose body size in bytes modulo this value is 1.
            Messages are identified by their labels.
        reply_ms: Simulated latency per request, in milliseconds.
    """

    queues: tuple[tuple[str, str, str, int], ...] | None = None
    catalogue: str | None = None
    unreachable: tuple[str, ...] = ()
    max_body_bytes: int | None = None
    checks_content: bool = False
    max_request_bytes: int | None = None
    outage_request_no: int | None = None
    lost_reply_request_no: int | None = None
    dropped_connection_modulus: int | None = None
    throttled_request_every: int | None = None
    throttled_attempts_modulus: int | None = None
    throttled_once_modulus: int | None = None
    reply_ms: float = 0

    def queue_ids(self) -> dict[tuple[str, str, str], int] | None:
        """Return queue IDs keyed by (name, region, owner), or None if every queue is assumed to exist."""
        queues = self.queues
        if self.catalogue:
            filesystem, folder = get_arrow_filesystem(self.catalogue)
            queues = zip(
                *pq.read_table(folder, filesystem=filesystem).to_pydict().values()
            )
        return (
            None if queues is None else {tuple(queue[:3]): queue[3] for queue in queues}
        )

    def connection_loss(self, entries: list[Entry], request_no: int) -> int | None:
        """Return the phase of this request in which the connection drops, or None if it stays open."""
        if request_no == self.lost_reply_request_no:
            return _AFTER_TAKING
        if self.dropped_connection_modulus:
            remainder = (
                sum(text_bytes(entry["MessageBody"]) for entry in entries)
                % self.dropped_connection_modulus
            )
            return remainder if remainder in (_BEFORE_TAKING, _AFTER_TAKING) else None
        return None

    def refusal(
        self, entries: list[Entry], request_no: int, attempt: int
    ) -> tuple[str, str, int] | None:
        """Return the request-level error as (code, reason, HTTP status), or None if there is none."""
        if (
            self.max_request_bytes
            and sum(map(entry_bytes, entries)) > self.max_request_bytes
        ):
            return (
                "BatchRequestTooLong",
                f"a request may hold {self.max_request_bytes} bytes",
                400,
            )
        if request_no == self.outage_request_no and attempt == 0:
            return "ServiceUnavailable", "try again later", 503
        return None

    def rejection(
        self, body: str, request_no: int, attempt: int
    ) -> tuple[str, str, bool] | None:
        """Return the message-level error as (code, reason, sender fault flag), or None if there is none."""
        if self.checks_content and not body:
            return "EmptyBody", "empty body", True
        if self.max_body_bytes and text_bytes(body) > self.max_body_bytes:
            return "BodyTooLong", "too long", True
        if self.checks_content and _INVALID_CHARACTER.search(body):
            return "BadCharacter", "bad character", True
        if (
            self.throttled_request_every
            and (request_no + 1) % self.throttled_request_every == 0
        ):
            return _THROTTLED
        if (
            self.throttled_attempts_modulus
            and attempt < text_bytes(body) % self.throttled_attempts_modulus
        ):
            return _THROTTLED
        return None


class FakeClientError(Exception):
    """An error response with the same structure as the SDK's ``ClientError``."""

    def __init__(self, code: str, reason: str, status: int = 400):
        super().__init__(f"{code}: {reason}")
        self.response = {
            "Error": {"Code": code, "Message": reason},
            "ResponseMetadata": {"HTTPStatusCode": status},
        }


class RecordingConnector:
    """Per-task connector. ``config`` is the JSON produced by ``RecordingQueue.options``."""

    def __init__(self, config: str):
        settings = json.loads(config)
        self.behaviour = Behaviour(**settings["behaviour"])
        self.journal = Journal(settings["folder"], settings["every_task_attempt"])
        self.queue_ids = self.behaviour.queue_ids()
        self.lock = threading.Lock()
        self._clock = 0

    def client(
        self, region: str, endpoint: str | None, caller: Caller
    ) -> RecordingClient:
        return RecordingClient(self, region, endpoint, caller)

    def close(self) -> None:
        self.journal.close()

    def now(self) -> int:
        """Return a strictly increasing timestamp in nanoseconds since the Unix epoch."""
        self._clock = max(self._clock + 1, time.time_ns())
        return self._clock


class RecordingClient:
    """Per-sender client for the recording queue."""

    def __init__(
        self,
        connector: RecordingConnector,
        region: str,
        endpoint: str | None,
        caller: Caller,
    ):
        self._connector = connector
        self._caller = caller
        self._next_request_no = caller.first_request_no
        self._connection = {
            "sender": [
                (name, None if value is None else str(value))
                for name, value in caller.sender
            ],
            "attempt": caller.attempt,
            "client_region": region,
            "client_endpoint": endpoint,
        }
        self._addresses: dict[str, dict[str, Any]] = {}
        self._throttled_labels: set[str] = set()

    def get_queue_url(
        self, QueueName: str, QueueOwnerAWSAccountId: str | None = None
    ) -> dict[str, Any]:
        queue_key = (
            QueueName,
            self._connection["client_region"],
            QueueOwnerAWSAccountId or OWN_ACCOUNT,
        )
        url = _URL_PREFIX + "/".join(quote(part, safe="") for part in queue_key)
        call_metadata = self._address(url) | {"lookup_owner": QueueOwnerAWSAccountId}
        with self._connector.lock:
            self._connector.journal.add_lookup(call_metadata, self._connector.now())
        if QueueName in self._connector.behaviour.unreachable:
            raise ConnectionRefusedError(f"queue {QueueName!r} cannot be reached")
        if (
            self._connector.queue_ids is not None
            and queue_key not in self._connector.queue_ids
        ):
            raise FakeClientError(
                "QueueDoesNotExist", f"there is no queue {QueueName!r}"
            )
        return {"QueueUrl": url}

    def send_message_batch(self, QueueUrl: str, Entries: list[Entry]) -> dict[str, Any]:
        behaviour = self._connector.behaviour
        attempt = self._caller.attempt
        with self._connector.lock:
            request_no, self._next_request_no = (
                self._next_request_no,
                self._next_request_no + 1,
            )
            disconnect_phase = behaviour.connection_loss(Entries, request_no)
            if disconnect_phase == _BEFORE_TAKING:
                raise ConnectionResetError(
                    "the connection was lost before the request arrived"
                )
            request_error = behaviour.refusal(Entries, request_no, attempt)
            errors = [
                request_error
                or behaviour.rejection(entry["MessageBody"], request_no, attempt)
                for entry in Entries
            ]
            if behaviour.throttled_once_modulus:
                errors = [
                    error or self._throttling(entry)
                    for entry, error in zip(Entries, errors)
                ]
            error_codes = [error and error[0] for error in errors]
            self._connector.journal.add_request(
                self._address(QueueUrl),
                self._connector.now(),
                request_no,
                Entries,
                error_codes,
            )
        if behaviour.reply_ms:
            time.sleep(behaviour.reply_ms / 1000)
        if request_error:
            raise FakeClientError(*request_error)
        if disconnect_phase == _AFTER_TAKING:
            raise ConnectionResetError("the connection was lost before the reply came")
        failed_entries = [
            {
                "Id": entry["Id"],
                "Code": error[0],
                "Message": error[1],
                "SenderFault": error[2],
            }
            for entry, error in zip(Entries, errors)
            if error
        ]
        return {"Failed": failed_entries}

    def _throttling(self, entry: Entry) -> tuple[str, str, bool] | None:
        if (
            text_bytes(entry["MessageBody"])
            % self._connector.behaviour.throttled_once_modulus
            != 1
        ):
            return None
        label = entry["Id"].rpartition(LABEL_SEPARATOR)[2]
        self._throttled_labels ^= {label}
        return _THROTTLED if label in self._throttled_labels else None

    def _address(self, url: str) -> dict[str, Any]:
        if url not in self._addresses:
            queue_key = tuple(map(unquote, url.removeprefix(_URL_PREFIX).split("/")))
            queue_id = (self._connector.queue_ids or {}).get(queue_key)
            queue_fields = dict(
                zip(("queue_name", "region_name", "owner_account"), queue_key)
            )
            self._addresses[url] = (
                self._connection | queue_fields | {"queue_id": queue_id}
            )
        return self._addresses[url]
