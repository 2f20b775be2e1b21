"""Exceptions raised when writing to a queue."""

from __future__ import annotations

from collections.abc import Iterable


class WriteRefused(ValueError):
    """The write has invalid options, columns or save mode. No messages have been sent."""


class SendFailure(Exception):
    """Base class for errors that stop a sender. Messages already sent are not rolled back."""

    kind = "failed"


class ServiceError(SendFailure):
    """The service returned a request-level error."""

    def __init__(self, message: str, code: str, sender_fault: bool = True):
        super().__init__(message)
        self.code = code
        self.sender_fault = sender_fault


class LookupFailed(ServiceError):
    """The queue name could not be resolved to a URL."""

    kind = "lookup_failed"


class RequestRefused(ServiceError):
    """The service rejected an entire batch request."""

    kind = "request_refused"


class NoReply(SendFailure):
    """The connection failed before a response was received. The messages may or may not have been delivered."""

    kind = "no_reply"
    code = "NoReply"


class MessagesRejected(SendFailure):
    """Partial batch failure: the queue rejected some messages and accepted the rest."""

    kind = "messages_rejected"

    def __init__(self, reasons: Iterable[str]):
        distinct_reasons = "; ".join(dict.fromkeys(reasons))
        super().__init__(
            f"The queue rejected some messages of a request: [{distinct_reasons}]"
        )


class NullInMessage(SendFailure):
    """A row has a null in a required message field."""

    kind = "null_in_message"

    def __init__(self, part: str, label: int | None = None):
        row_description = "a row" if label is None else f"row {label}"
        super().__init__(
            f"Cannot make a message of {row_description}: its {part} is null"
        )
        self.part = part
        self.label = label
