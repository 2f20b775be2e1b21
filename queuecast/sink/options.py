"""Parse and validate write options, including destination and batching settings."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from queuecast.sink.errors import WriteRefused

# Defaults and allowed values of the write options.
DEFAULT_REGION = "us-east-1"
DEFAULT_BATCH_SIZE = 1000
DEFAULT_SERVICE = "SQS"
SERVICES = ("SQS", "SNS")
SAVE_MODE = "append"
# Also the size of the connection pool, which opens connections lazily.
MAX_REQUESTS_IN_FLIGHT = 1024

INTEGER_PATTERN = r"[+-]?[0-9]+"
HOSTED_CONNECTOR = "queuecast.sink.connector:HostedConnector"

# Maps QueueOptions fields to their ``DataFrameWriter.option`` keys.
OPTION_NAMES = {
    "queue_name": "queueName",
    "region": "region",
    "endpoint": "endpoint",
    "owner_account": "queueOwnerAWSAccountId",
    "batch_size": "batchSize",
    "service": "service",
    "max_request_bytes": "maxRequestBytes",
    "requests_in_flight": "requestsInFlight",
    "task_messages_per_second": "taskMessagesPerSecond",
    "throttle_retries": "throttleRetries",
    "queue_name_column": "queueNameColumn",
    "dedup_id_column": "deduplicationIdColumn",
    "optional_group_column": "optionalGroupColumn",
    "label_column": "labelColumn",
    "connector": "connector",
    "connector_config": "connectorConfig",
}
_POSITIVE_INT_FIELDS = (
    "max_request_bytes",
    "requests_in_flight",
    "task_messages_per_second",
)
_INTEGER_FIELDS = ("batch_size", "throttle_retries", *_POSITIVE_INT_FIELDS)
_TRIM_CHARS = "".join(map(chr, range(0x21)))


@dataclass(frozen=True)
class QueueOptions:
    """Validated and normalised write options. Credentials are never passed as options.

    Attributes:
        queue_name: Name of an existing queue. The writer never creates it.
        region: Passed to the client without validation, even when ``endpoint`` is set.
        endpoint: Service URL that overrides the default regional endpoint.
        owner_account: Account that owns the queue, if different from the caller's.
        batch_size: Messages per request; values below 1 are treated as 1. Amazon SQS accepts at most 10.
        service: ``SQS`` or ``SNS``. Both deliver to the queue.
        max_request_bytes: Flush a batch early if adding the next message would exceed this size.
        requests_in_flight: Maximum concurrent requests per task. Values above 1 do not preserve ordering,
            so they are rejected for grouped messages, ordered senders and ``send_with_replies``.
        task_messages_per_second: Rate limit per task.
        throttle_retries: Maximum number of retries, with backoff, for throttled messages before failing.
        queue_name_column: String column with each row's destination queue. Overrides ``queue_name``.
        dedup_id_column: String column with each message's FIFO deduplication id. It may be null when
            the optional group is null, so one write can target both FIFO and standard queues.
        optional_group_column: Nullable string column used instead of ``group_id``; null means no group.
        label_column: Integer column appended to each entry's random id, so that responses and client
            logs can be traced to a row. Entry ids are not visible to consumers.
        connector: ``module:callable`` that creates the connector providing a task's service clients.
        connector_config: Configuration string passed to that callable.
    """

    queue_name: str | None = None
    region: str = DEFAULT_REGION
    endpoint: str | None = None
    owner_account: str | None = None
    batch_size: int = DEFAULT_BATCH_SIZE
    service: str = DEFAULT_SERVICE
    max_request_bytes: int | None = None
    requests_in_flight: int = 1
    task_messages_per_second: int | None = None
    throttle_retries: int = 0
    queue_name_column: str | None = None
    dedup_id_column: str | None = None
    optional_group_column: str | None = None
    label_column: str | None = None
    connector: str = HOSTED_CONNECTOR
    connector_config: str = ""

    def __post_init__(self) -> None:
        service = self.service.upper().strip(_TRIM_CHARS)
        if service not in SERVICES:
            raise WriteRefused(
                f"Option service must be one of {', '.join(SERVICES)}, not {self.service!r}"
            )
        for field in _POSITIVE_INT_FIELDS:
            limit = getattr(self, field)
            if limit is not None and limit < 1:
                raise WriteRefused(
                    f"Option {OPTION_NAMES[field]} must be positive, not {limit}"
                )
        if self.requests_in_flight > MAX_REQUESTS_IN_FLIGHT:
            raise WriteRefused(
                f"Option requestsInFlight may be at most {MAX_REQUESTS_IN_FLIGHT}"
            )
        object.__setattr__(self, "service", service)
        object.__setattr__(self, "endpoint", self.endpoint or None)
        object.__setattr__(self, "owner_account", self.owner_account or None)
        object.__setattr__(self, "batch_size", max(self.batch_size, 1))

    @classmethod
    def parse(cls, options: Mapping[str, str | None]) -> QueueOptions:
        """Parse user-supplied options. Keys are case-insensitive; unknown keys and None values are ignored."""
        raw_options = {
            key.lower(): value for key, value in options.items() if value is not None
        }
        fields = {}
        for field, name in OPTION_NAMES.items():
            if name.lower() in raw_options:
                value = raw_options[name.lower()]
                fields[field] = (
                    _parse_integer(name, value) if field in _INTEGER_FIELDS else value
                )
        return cls(**fields)

    def as_text(self) -> dict[str, str]:
        """Serialise the options to strings for ``DataFrameWriter.options``."""
        values = {name: getattr(self, field) for field, name in OPTION_NAMES.items()}
        return {name: str(value) for name, value in values.items() if value is not None}

    def require_queue(self) -> None:
        """Raise ``WriteRefused`` if neither a queue name nor a queue name column is set."""
        if not self.queue_name and not self.queue_name_column:
            raise WriteRefused("Option queueName is required")


def require_append(mode: str) -> None:
    """Reject save modes other than append, since a queue cannot be overwritten or checked for existing data."""
    if mode.lower() != SAVE_MODE:
        raise WriteRefused(
            f"Save mode {mode!r} is not supported; a queue can only be appended to"
        )


def _parse_integer(name: str, value: str) -> int:
    if re.fullmatch(INTEGER_PATTERN, value) and -(2**31) <= int(value) < 2**31:
        return int(value)
    raise WriteRefused(f"Option {name} must be a 32-bit integer, not {value!r}")
