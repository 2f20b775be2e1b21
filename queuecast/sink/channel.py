"""Queue URL resolution and batch sends, with rate limiting and retries on throttling."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Callable
from typing import Any, NamedTuple

from queuecast.sink.connector import Caller, Connector
from queuecast.sink.errors import LookupFailed, NoReply, RequestRefused, ServiceError
from queuecast.sink.messages import Entry
from queuecast.sink.options import QueueOptions

INITIAL_BACKOFF_SECONDS = 0.05
MAX_BACKOFF_SECONDS = 20.0
# Matches the error codes Throttled, RequestThrottled and ThrottlingException.
THROTTLING_CODE_SUBSTRING = "Throttl"
# Base classes of the SDK's transport errors, which do not extend OSError. Matched by name because the SDK is optional.
TRANSPORT_ERRORS = {"ConnectionError", "HTTPClientError"}


class Rejection(NamedTuple):
    """Error details for one entry rejected by the queue."""

    code: str
    reason: str
    sender_fault: bool


class Outcome(NamedTuple):
    """Result of sending one entry, as recorded in the send log. ``accepted`` is None if there was no response."""

    accepted: bool | None
    error_code: str | None = None
    sender_fault: bool | None = None


ACCEPTED = Outcome(True)


class Channel:
    """Sends requests to one queue. Thread-safe, with a rate limit shared across threads.

    The queue URL is resolved once, unless a ``url`` from an earlier task is provided.
    """

    def __init__(
        self,
        connector: Connector,
        options: QueueOptions,
        caller: Caller,
        url: str | None = None,
    ):
        self._client = connector.client(options.region, options.endpoint, caller)
        self._options = options
        self._turn = threading.Lock()
        self._last_sent = time.monotonic()
        self.url = url or self._look_up()

    def send(self, entries: list[Entry]) -> dict[str, Rejection]:
        """Send one batch request and return its rejections keyed by entry id, in response order.

        Throttled entries are retried with backoff, up to ``throttle_retries`` times. If a later message in the same
        group was accepted, the entry is reported as rejected instead, to avoid silently reordering the group.

        Raises:
            RequestRefused: If the service rejected the entire request.
            NoReply: If the connection failed.
        """
        rejections: dict[str, Rejection] = {}
        for attempt in range(self._options.throttle_retries):
            try:
                failures = self._send_once(entries)
            except RequestRefused as error:
                if not is_throttling(error.code):
                    raise
            else:
                retry_ids = {
                    entry_id
                    for entry_id, rejection in failures.items()
                    if is_throttling(rejection.code)
                }
                retry_ids -= _find_out_of_order_ids(entries, failures)
                rejections |= {
                    entry_id: rejection
                    for entry_id, rejection in failures.items()
                    if entry_id not in retry_ids
                }
                entries = [entry for entry in entries if entry["Id"] in retry_ids]
                if not entries:
                    return rejections
            time.sleep(backoff_seconds(attempt))
        return rejections | self._send_once(entries)

    def _look_up(self) -> str:
        name = self._options.queue_name
        owner = self._options.owner_account
        if name is None:
            raise LookupFailed("The queue name is null", "MissingParameter")
        request = {"QueueName": name} | (
            {"QueueOwnerAWSAccountId": owner} if owner else {}
        )
        try:
            return _call_sdk(self._client.get_queue_url, request, LookupFailed)[
                "QueueUrl"
            ]
        except NoReply as error:
            raise LookupFailed(str(error), error.code, sender_fault=False) from error

    def _send_once(self, entries: list[Entry]) -> dict[str, Rejection]:
        self._wait_for_turn(len(entries))
        response = _call_sdk(
            self._client.send_message_batch,
            {"QueueUrl": self.url, "Entries": entries},
            RequestRefused,
        )
        return {
            failure["Id"]: Rejection(
                failure["Code"],
                failure.get("Message") or failure["Code"],
                failure["SenderFault"],
            )
            for failure in response.get("Failed", ())
        }

    def _wait_for_turn(self, num_messages: int) -> None:
        """Apply the rate limit delay before sending, so that a new or retried task cannot start with a burst."""
        if rate := self._options.task_messages_per_second:
            with self._turn:
                time.sleep(
                    max(0.0, self._last_sent + num_messages / rate - time.monotonic())
                )
                self._last_sent = time.monotonic()


def get_outcomes(
    entries: list[Entry], result: dict[str, Rejection] | ServiceError | NoReply
) -> list[Outcome]:
    """Return the outcome of each entry, given either per-entry rejections or a request-level error."""
    if isinstance(result, NoReply):
        return [Outcome(None, result.code)] * len(entries)
    if isinstance(result, ServiceError):
        return [Outcome(False, result.code, result.sender_fault)] * len(entries)
    if not result:
        return [ACCEPTED] * len(entries)
    rejections = (result.get(entry["Id"]) for entry in entries)
    return [
        (
            Outcome(False, rejection.code, rejection.sender_fault)
            if rejection
            else ACCEPTED
        )
        for rejection in rejections
    ]


def is_throttling(code: str) -> bool:
    """Return whether an error code indicates throttling."""
    return THROTTLING_CODE_SUBSTRING in code


def backoff_seconds(attempt: int, base_delay: float = INITIAL_BACKOFF_SECONDS) -> float:
    """Compute exponential backoff with full jitter, so that throttled workers do not all retry at once."""
    return random.uniform(
        0, min(MAX_BACKOFF_SECONDS, base_delay * 2 ** min(attempt, 30))
    )


def _find_out_of_order_ids(
    entries: list[Entry], rejections: dict[str, Rejection]
) -> set[str]:
    """Return the ids of entries that precede an accepted entry in the same message group."""
    out_of_order_ids, accepted_groups = set(), set()
    for entry in reversed(entries):
        group_id = entry.get("MessageGroupId")
        if group_id in accepted_groups:
            out_of_order_ids.add(entry["Id"])
        elif group_id is not None and entry["Id"] not in rejections:
            accepted_groups.add(group_id)
    return out_of_order_ids


def _call_sdk(
    method: Callable[..., dict[str, Any]],
    request: dict[str, Any],
    error_cls: type[ServiceError],
) -> dict:
    """Call the SDK, wrapping service errors in ``error_cls`` and transport errors in ``NoReply``. Others propagate."""
    try:
        return method(**request)
    except Exception as error:
        if isinstance(error, OSError) or TRANSPORT_ERRORS & {
            base.__name__ for base in type(error).__mro__
        }:
            raise NoReply(str(error)) from error
        response = getattr(error, "response", None)
        if not isinstance(response, dict) or "Error" not in response:
            raise
        code = response["Error"].get("Code") or "Unknown"
        is_server_error = (
            response.get("ResponseMetadata", {}).get("HTTPStatusCode", 400) >= 500
        )
        raise error_cls(
            str(error), code, not (is_server_error or is_throttling(code))
        ) from error
